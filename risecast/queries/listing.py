"""Queries over the raw pages of the vendor's symbol listing."""

from pyspark.sql import DataFrame, SparkSession

from risecast.operators import listing
from risecast.sources.tables import read_table

LISTING_CTES = """
    pages AS (
        SELECT *, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day,
            coalesce(json_type(try_cast(body AS JSON), '$.stocks') = 'ARRAY', false) AS is_usable
        FROM listing_pages
    ),
    taken_pages AS (
        SELECT *, try_cast(body AS JSON) AS page FROM pages WHERE is_usable
        QUALIFY row_number() OVER (
            PARTITION BY crawl_id, page_no ORDER BY fetched_at DESC, page_id DESC) = 1
    ),
    crawls AS (
        SELECT crawl_id,
            coalesce(CASE WHEN json_type(page, '$.count.count') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(page ->> '$.count.count' AS BIGINT) END, 0) AS declared_count,
            greatest(1, ceil(declared_count / 30))::BIGINT AS expected_pages
        FROM taken_pages WHERE page_no = 1
    ),
    entries AS (
        SELECT crawl_id, page_id, fetched_at, fetch_day, entry_no,
            entry ->> '$.symbol' AS symbol, entry ->> '$.code' AS code, entry ->> '$.name' AS name,
            CASE WHEN json_type(entry, '$.percent') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(entry ->> '$.percent' AS DOUBLE) END AS "percent"
        FROM taken_pages JOIN crawls USING (crawl_id),
            unnest(json_extract(page, '$.stocks[*]')) WITH ORDINALITY AS listed(entry, entry_no)
        WHERE page_no BETWEEN 1 AND expected_pages AND symbol IS NOT NULL
    )"""


def symbol_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the universe of symbols to fetch, each with its latest vendor code and name."""
    pages_df = read_table(spark, data_dir, "listing_pages")
    return listing.describe_symbols(listing.listed_entries(pages_df))


SYMBOL_LIST_SQL = f"""
    WITH {LISTING_CTES}
    SELECT symbol,
        last(code ORDER BY fetched_at, page_id, entry_no) AS code,
        last(name ORDER BY fetched_at, page_id, entry_no) AS name,
        count(DISTINCT crawl_id) AS crawls, min(fetch_day) AS first_day, max(fetch_day) AS last_day
    FROM entries GROUP BY symbol
"""


def listing_crawl_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each crawl for missing pages and symbols to detect incomplete listings."""
    return listing.audit_crawls(read_table(spark, data_dir, "listing_pages"))


LISTING_CRAWL_AUDIT_SQL = f"""
    WITH {LISTING_CTES},
    contents AS (
        SELECT *,
            expected_pages - (SELECT count(*) FROM taken_pages p WHERE p.crawl_id = c.crawl_id
                AND page_no BETWEEN 1 AND expected_pages) AS missing_pages,
            (SELECT count(*) FROM taken_pages p WHERE p.crawl_id = c.crawl_id
                AND page_no NOT BETWEEN 1 AND expected_pages) AS surplus_pages,
            (SELECT count(*) FROM entries e WHERE e.crawl_id = c.crawl_id) AS entries,
            (SELECT count(DISTINCT symbol) FROM entries e WHERE e.crawl_id = c.crawl_id) AS symbols
        FROM crawls c
    )
    SELECT *, coalesce(missing_pages = 0 AND symbols = declared_count, false) AS is_complete
    FROM (
        SELECT crawl_id, count(*) AS responses, count(*) FILTER (NOT is_usable) AS unusable
        FROM pages GROUP BY crawl_id
    ) LEFT JOIN contents USING (crawl_id)
"""


def listing_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 30 gainers across all boards."""
    return listing.top_movers(
        listing.listed_entries(read_table(spark, data_dir, "listing_pages"))
    )


LISTING_TOP_MOVERS_SQL = f"""
    WITH {LISTING_CTES},
    daily AS (
        SELECT * FROM entries
        QUALIFY row_number() OVER (PARTITION BY fetch_day, symbol
            ORDER BY fetched_at DESC, page_id DESC, entry_no DESC) = 1
    )
    SELECT fetch_day AS listing_day,
        row_number() OVER (PARTITION BY fetch_day ORDER BY "percent" DESC, symbol)::INT AS place,
        symbol, name, "percent"
    FROM daily WHERE isfinite("percent") QUALIFY place <= 30
"""
