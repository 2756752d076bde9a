"""Ingest raw vendor responses into the landing tables, ahead of stage one.

Responses are not validated here. Failed requests are stored with a null body for auditing.
Each batch of requests is appended before the next starts, so an interruption loses at most one.
"""

import datetime
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from risecast.operators.histories import grade_responses, history_coverage
from risecast.operators.listing import PAGE_SIZE, crawl_extents, listed_symbols
from risecast.operators.long_windows import with_running_totals
from risecast.sources.files import Folder
from risecast.sources.scratch import materialize, create_scratch_dir
from risecast.sources.tables import read_table, overwrite_table, create_small_df
from risecast.sources.vendor import VendorConfig, download, format_url

# Start date for full-history requests.
HISTORY_BEGIN = datetime.date(1900, 1, 1)
ANSWER = ("fetched_at", "body", "error")
# Batch sizing, in requests per connection. Batches start small so that data is written early.
FIRST_WAVE, WAVE_GROWTH, FULL_WAVE = 5, 4, 500
# Each batch scans the requests and triggers its own jobs, so long fetches use larger batches.
MAX_FULL_WAVES = 20
PAGES_PER_BLOCK = 1000
# First pages fetched within this interval belong to the same crawl pass over the boards.
SAME_PASS = datetime.timedelta(hours=1)


def create_crawls(spark: SparkSession, boards: Sequence[str]) -> DataFrame:
    """Create one row per ``board``, each with a unique ``crawl_id``."""
    rows = create_small_df(spark, [(board,) for board in boards], "board string")
    return rows.withColumn("crawl_id", F.xxhash64("board", F.lit(_now())))


def ingest_listings(
    crawls: DataFrame, vendor: VendorConfig, data_dir: str
) -> DataFrame:
    """Crawl each board's symbol list into ``listing_pages``, and return the new rows.

    Each crawl's first page is ingested first to get the page count. If the count exceeds
    ``vendor.max_pages``, the crawl stops and its second page is recorded as failed with that error.
    """
    url = format_url(
        vendor.listing_url,
        board=F.col("board"),
        page=F.col("page_no"),
        size=F.lit(PAGE_SIZE),
    )
    table_path = f"{data_dir}/listing_pages.parquet"
    page_id = F.xxhash64("crawl_id", "page_no", "fetched_at").alias("page_id")

    def ingest_pages(pages: DataFrame) -> DataFrame:
        requests = pages.select("crawl_id", "page_no", url.alias("url"))
        return _ingest_in_batches(requests, vendor, page_id, table_path)

    first_pages = ingest_pages(crawls.withColumn("page_no", F.lit(1)))
    page_counts = materialize(
        crawls.join(crawl_extents(first_pages), "crawl_id"), "extents"
    )
    is_within_limit = F.col("expected_pages") <= vendor.max_pages
    error_template = (
        f"impossible count: %d symbols need more than {vendor.max_pages} pages"
    )
    failure_columns = {
        "page_no": F.lit(2),
        "fetched_at": F.lit(_now()),
        "body": F.lit(None).cast("string"),
        "error": F.format_string(error_template, "declared_count"),
    }
    rejected_pages = (
        page_counts.filter(~is_within_limit)
        .withColumns(failure_columns)
        .select(page_id, *first_pages.columns[1:])
    )
    if not rejected_pages.isEmpty():
        rejected_pages.write.mode("append").parquet(table_path)

    last_page = F.col("expected_pages").cast("int")
    block_start = F.col("block")
    block_end = F.least(block_start + PAGES_PER_BLOCK - 1, last_page)
    remaining_pages = (
        page_counts.filter(is_within_limit & (F.col("expected_pages") > 1))
        .withColumn(
            "block", F.explode(F.sequence(F.lit(2), last_page, F.lit(PAGES_PER_BLOCK)))
        )
        .repartition("crawl_id", block_start)
        .withColumn("page_no", F.explode(F.sequence(block_start, block_end)))
    )
    return first_pages.unionByName(rejected_pages).unionByName(
        ingest_pages(remaining_pages)
    )


def ingest_histories(
    symbols: DataFrame,
    vendor: VendorConfig,
    data_dir: str,
    until: datetime.date | None = None,
) -> DataFrame:
    """Fetch each symbol's full history into ``history_responses``, and return the new rows."""
    url = format_url(
        vendor.history_url,
        symbol=F.col("symbol"),
        begin=F.lit(HISTORY_BEGIN),
        end=F.lit(until or datetime.date.today()),
    )
    requests = symbols.select("symbol", url.alias("url"))
    fetch_id = F.xxhash64("symbol", "fetched_at").alias("fetch_id")
    return _ingest_in_batches(
        requests, vendor, fetch_id, f"{data_dir}/history_responses.parquet"
    )


def symbols_to_fetch(
    spark: SparkSession, data_dir: str, since: datetime.datetime | None = None
) -> DataFrame:
    """Return symbols listed at or after ``since`` with no valid history fetched since then.

    ``since`` defaults to the start of the latest ingested crawl pass, regardless of its age.
    """
    pages = read_table(spark, data_dir, "listing_pages")
    fetched_at = F.col("fetched_at")
    is_recent = fetched_at >= (
        F.lit(since) if since else _get_latest_crawl_start(pages)
    )
    symbols = listed_symbols(pages.filter(is_recent))
    if not Folder(spark, data_dir).has("history_responses.parquet"):
        return symbols
    graded_responses = grade_responses(
        read_table(spark, data_dir, "history_responses").filter(is_recent)
    )
    coverage = history_coverage(symbols, graded_responses)
    return coverage.filter(F.col("status").isin("missing", "failed")).select("symbol")


def _get_latest_crawl_start(pages: DataFrame) -> Column:
    first_pages = pages.filter(F.col("page_no") == 1)
    latest_fetched_at = first_pages.agg(F.max("fetched_at")).scalar()
    latest_pass_pages = first_pages.filter(
        F.col("fetched_at") >= latest_fetched_at - SAME_PASS
    )
    start_micros = latest_pass_pages.agg(F.unix_micros(F.min("fetched_at"))).first()[0]
    if start_micros is None:
        raise ValueError("no crawl has landed, so there is no fetch to resume")
    return F.timestamp_micros(F.lit(start_micros))


def _ingest_in_batches(
    requests: DataFrame, vendor: VendorConfig, row_id: Column, table_path: str
) -> DataFrame:
    """Fetch each request's ``url``, append the responses to the table, and return them."""
    key_columns = requests.drop("url").columns
    with_increment = requests.withColumn("one", F.lit(1))
    numbered = with_running_totals(
        with_increment, [], F.struct(*key_columns), {"number": "one"}
    )
    numbered = materialize(numbered, "requests")
    staging_dir = create_scratch_dir(requests.sparkSession, "fetched")
    for start, end in _iter_batch_ranges(numbered.count(), vendor.connections):
        responses = download(
            numbered.filter(F.col("number").between(start, end)), vendor
        )
        staged = overwrite_table(
            responses.select(row_id, *key_columns, *ANSWER),
            f"{staging_dir}/from-{start}",
        )
        staged.write.mode("append").parquet(table_path)
    return requests.sparkSession.read.parquet(staging_dir, recursiveFileLookup=True)


def _iter_batch_ranges(
    request_count: int, connections: int
) -> Iterator[tuple[int, int]]:
    """Yield each batch's 1-based, inclusive request range. Always yields at least one batch."""
    max_batch_size = max(
        FULL_WAVE, math.ceil(request_count / connections / MAX_FULL_WAVES)
    )
    offset, batch_size = 0, FIRST_WAVE
    while offset < max(request_count, 1):
        yield offset + 1, offset + batch_size * connections
        offset = offset + batch_size * connections
        batch_size = min(batch_size * WAVE_GROWTH, max_batch_size)


def _now() -> datetime.datetime:
    return datetime.datetime.now(datetime.timezone.utc)
