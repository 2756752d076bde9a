"""Test ingestion from a fake vendor backed by local files or a stub transport function."""

import datetime
import json
from urllib.error import HTTPError

import pytest
from pyspark.errors import PythonException
from risecast.plans import landing
from risecast.sources.tables import read_table, create_small_df
from risecast.sources.vendor import VendorConfig, download
from tests.support import (
    collect_column,
    make_date,
    make_timestamp,
    collect_records,
    make_vendor_bar,
    write_tables,
)


@pytest.fixture
def site(tmp_path):
    """Write fake responses: board "main" has three pages plus an extra one; "S7" has no history yet."""
    site_dir = tmp_path / "site"
    site_dir.mkdir()
    for page_no in range(1, 5):
        stocks = [{"symbol": f"S{2 * page_no + offset}"} for offset in (0, 1)]
        body = json.dumps({"count": {"count": 61}, "stocks": stocks})
        (site_dir / f"main-{page_no}-30.json").write_text(body)
    for i in range(2, 7):
        (site_dir / f"S{i}.json").write_text(
            json.dumps({"chartlist": [make_vendor_bar(0)]})
        )
    return site_dir


def test_interrupted_fetch_resumes_days_later_with_only_remaining_symbols(
    spark, tmp_path
):
    def make_page(page_id, symbols, fetched_at):
        body = json.dumps({"stocks": [{"symbol": symbol} for symbol in symbols]})
        keys = {"page_id": page_id, "crawl_id": page_id, "page_no": 1}
        return {**keys, "fetched_at": fetched_at, "body": body}

    def fake_transport(url):
        if url == "S17":
            raise RuntimeError("stopped")
        return b'{"chartlist":[]}'

    symbols = [f"S{i:02}" for i in range(30)]
    board_pages = [
        make_page(1, symbols[:20], make_timestamp(0, 23.99)),
        make_page(2, symbols[20:], make_timestamp(1, 0.01)),
    ]
    data_dir = write_tables(
        tmp_path,
        listing_pages=[make_page(0, ["DELISTED"], make_timestamp(-1)), *board_pages],
    )
    vendor = VendorConfig("", "{symbol}", connections=2, transport=fake_transport)
    with pytest.raises(PythonException, match="stopped"):
        landing.ingest_histories(
            landing.symbols_to_fetch(spark, data_dir), vendor, data_dir
        )
    assert (
        sorted(collect_column(landing.symbols_to_fetch(spark, data_dir), "symbol"))
        == symbols[10:]
    )
    early_cutoff = datetime.datetime(2000, 1, 1, tzinfo=datetime.timezone.utc)
    assert "DELISTED" in collect_column(
        landing.symbols_to_fetch(spark, data_dir, early_cutoff), "symbol"
    )


def test_invalid_symbol_count_fails_only_affected_crawl(spark, tmp_path, monkeypatch):
    def fake_transport(url):
        return json.dumps(
            {"count": {"count": int(url.split("/")[0])}, "stocks": []}
        ).encode()

    monkeypatch.setattr(landing, "PAGES_PER_BLOCK", 3)
    crawls = create_small_df(
        spark, [(1, "240"), (2, "999999999999")], "crawl_id bigint, board string"
    )
    vendor = VendorConfig("{board}/{page}", "", connections=1, transport=fake_transport)
    [failed_page] = collect_records(
        landing.ingest_listings(crawls, vendor, str(tmp_path)).filter("body IS NULL")
    )
    assert failed_page["error"].startswith("impossible count: 999999999999 symbols")
    ingested_df = read_table(spark, str(tmp_path), "listing_pages").select(
        "crawl_id", "page_no"
    )
    assert sorted(map(tuple, ingested_df.collect())) == [
        *((1, n) for n in range(1, 9)),
        (2, 1),
        (2, 2),
    ]


def test_failed_requests_are_retried_in_a_new_session(spark, tmp_path):
    requested_urls = []

    def fake_transport(url):
        requested_urls.append(url)
        if "GONE" in url:
            raise HTTPError(
                url, 404, f"asked {requested_urls.count(url)} time", None, None
            )
        if "DOWN" in url or ("A%20%26B" in url and requested_urls.count(url) < 3):
            raise TimeoutError(f"asked {requested_urls.count(url)} times")
        return " then ".join(requested_urls[-2:]).encode()

    vendor = VendorConfig(
        "", "{symbol}/{begin}/{end}", "login", retry_seconds=0, transport=fake_transport
    )
    symbols = create_small_df(spark, [("A &B",), ("GONE",), ("DOWN",)], "symbol string")
    rows = collect_records(
        landing.ingest_histories(symbols, vendor, str(tmp_path), until=make_date(0))
    )
    assert {row["symbol"]: (row["body"], row["error"]) for row in rows} == {
        "A &B": ("login then A%20%26B/1900-01-01/2024-01-01", None),
        "GONE": (None, "HTTPError: HTTP Error 404: asked 1 time"),
        "DOWN": (None, "TimeoutError: asked 3 times"),
    }


def test_large_fetch_covers_all_requests_in_few_batches():
    batch_ranges = list(landing._iter_batch_ranges(5_000_000, connections=10))
    assert len(batch_ranges) < 30
    assert [first for first, _ in batch_ranges] == [
        1,
        *(last + 1 for _, last in batch_ranges[:-1]),
    ]
    assert batch_ranges[-1][0] <= 5_000_000 <= batch_ranges[-1][1]
    assert max(last - first + 1 for first, last in batch_ranges) == 5_000_000 // 20


def test_responses_match_requests_across_batches(spark):
    vendor = VendorConfig(
        "", "", connections=1, transport=lambda url: url.encode() * 1_500_000
    )
    responses = download(spark.range(8).selectExpr("string(id) AS url"), vendor)
    assert sorted(
        collect_column(responses.filter("body = repeat(url, 1500000)"), "url")
    ) == list("01234567")
