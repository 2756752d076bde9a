"""Fetch listing pages and histories from a quote vendor, on the executors."""

import datetime
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from time import sleep
from urllib.error import HTTPError
from urllib.request import HTTPCookieProcessor, build_opener

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Returns the response body for a URL, or raises OSError.
Transport = Callable[[str], bytes]
RESPONSE_SCHEMA = pa.schema(
    [
        ("fetched_at", pa.timestamp("us", "UTC")),
        ("body", pa.string()),
        ("error", pa.string()),
    ]
)
# A task flushes its buffered responses once their bodies total this many characters.
BATCH_CHARACTERS = 4 << 20


@dataclass(frozen=True)
class VendorConfig:
    """Vendor endpoints, concurrency limit and retry settings.

    ``listing_url`` supports the placeholders ``{board}``, ``{page}`` and ``{size}``;
    ``history_url`` supports ``{symbol}``, ``{begin}`` and ``{end}``. If ``session_url`` is set,
    each connection requests it first and keeps its cookies. ``transport`` overrides the default
    HTTP client. A listing that declares more than ``max_pages`` pages is reported as invalid.
    """

    listing_url: str
    history_url: str
    session_url: str | None = None
    headers: Mapping[str, str] = field(default_factory=dict)
    connections: int = 10
    attempts: int = 3
    retry_seconds: float = 1.0
    timeout_seconds: float = 30.0
    transport: Transport | None = None
    max_pages: int = 1_000_000


def format_url(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` in the template with the URL-encoded value of that column."""
    url = F.lit(template)
    for name, value in values.items():
        encoded = F.replace(
            F.url_encode(value.cast("string")), F.lit("+"), F.lit("%20")
        )
        url = F.replace(url, F.lit(f"{{{name}}}"), encoded)
    return url


def download(requests: DataFrame, config: VendorConfig) -> DataFrame:
    """Fetch each row's ``url`` and add ``fetched_at``, ``body`` and ``error`` columns.

    Each task uses one connection. A request that exhausts its retries yields a null body and its
    last error instead of failing the job. Requests are read-only, so tasks are safe to retry.
    """
    # Capture only plain values and local functions, so executors do not need this package.
    session_url = config.session_url
    headers = dict(config.headers)
    transport = config.transport
    timeout = config.timeout_seconds
    backoff_delays = [0.0] + [
        config.retry_seconds * 2**retry for retry in range(config.attempts - 1)
    ]

    def connect() -> Transport:
        opener = build_opener(HTTPCookieProcessor())
        opener.addheaders = list({**dict(opener.addheaders), **headers}.items())

        def http_get(url: str) -> bytes:
            with opener.open(url, timeout=timeout) as response:
                return response.read()

        if session_url:
            (transport or http_get)(session_url)
        return transport or http_get

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fetch = None
        for batch in batches:
            responses, buffered_chars = [], 0
            for row_idx, url in enumerate(batch["url"].to_pylist()):
                body = error = None
                for delay in backoff_delays:
                    sleep(delay)
                    try:
                        fetch = fetch or connect()
                        body, error = fetch(url).decode(errors="replace"), None
                        break
                    except (OSError, HTTPException) as exc:
                        error = f"{type(exc).__name__}: {exc}"
                        if isinstance(exc, HTTPError) and exc.code == 404:
                            break
                        fetch = None
                now = datetime.datetime.now(datetime.timezone.utc)
                responses.append({"fetched_at": now, "body": body, "error": error})
                buffered_chars += len(body or "")
                if buffered_chars >= BATCH_CHARACTERS or row_idx + 1 == len(batch):
                    request_batch = batch[row_idx + 1 - len(responses) : row_idx + 1]
                    columns = (
                        request_batch.columns
                        + pa.RecordBatch.from_pylist(responses, RESPONSE_SCHEMA).columns
                    )
                    yield pa.record_batch(
                        columns,
                        names=request_batch.schema.names + RESPONSE_SCHEMA.names,
                    )
                    responses, buffered_chars = [], 0

    schema = (
        f"{requests.schema.toDDL()}, fetched_at timestamp, body string, error string"
    )
    return requests.repartition(config.connections, "url").mapInArrow(
        fetch_partition, schema
    )
