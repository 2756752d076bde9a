"""Queries over the raw price history responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risecast.operators import histories, listing
from risecast.queries.listing import LISTING_CTES
from risecast.schemas import BAR_VALUE_COLUMNS
from risecast.sources.tables import read_table

VALUE_LIST = ", ".join(BAR_VALUE_COLUMNS)
JSON_VALUE_LIST = ", ".join(
    f"""CASE WHEN json_type(bar, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(bar ->> '$.{name}' AS DOUBLE) END AS {name}"""
    for name in BAR_VALUE_COLUMNS
)
RESPONSE_CTES = rf"""
    responses AS (
        SELECT fetch_id, symbol, fetched_at, try_cast(body AS JSON) AS document,
            CASE WHEN json_type(document, '$.chartlist') = 'ARRAY'
                THEN json_extract(document, '$.chartlist[*]') END AS chartlist
        FROM history_responses
    ),
    elements AS (
        SELECT fetch_id, symbol, (place - 1)::INT AS pos, bar, bar ->> '$.time' AS written,
            CASE WHEN regexp_full_match(written,
                    '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z][a-z] \d\d \d\d:\d\d:\d\d '
                    || '[+-]([01]\d|2[0-3])[0-5]\d \d\d\d\d')
                THEN try_strptime(written[5:20] || written[27:], '%b %d %H:%M:%S %Y')::DATE
            END AS time,
            {JSON_VALUE_LIST},
            bool_and(json_type(bar) = 'OBJECT') OVER (PARTITION BY fetch_id) AS all_objects
        FROM (
            SELECT fetch_id, symbol, unnest(chartlist) AS bar,
                generate_subscripts(chartlist, 1) AS place
            FROM responses
        )
    ),
    grades AS (
        SELECT fetch_id, symbol, fetched_at, len(chartlist) AS bars,
            bars - (SELECT count(time) FROM elements e WHERE e.fetch_id = r.fetch_id) AS bad_times,
            CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                WHEN chartlist IS NULL THEN 'no_chartlist'
                WHEN bars = 0 THEN 'empty'
                WHEN fetch_id IN (SELECT fetch_id FROM elements WHERE time IS NULL) THEN 'bad_time'
                ELSE 'ok' END AS status
        FROM responses r
    ),
    usable AS (
        SELECT *, lag(fetch_id) OVER fetches AS previous_fetch_id,
            lead(fetch_id) OVER fetches IS NULL AS is_latest
        FROM grades WHERE status IN ('ok', 'empty')
        WINDOW fetches AS (PARTITION BY symbol ORDER BY fetched_at, fetch_id)
    )"""


def history_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each response into typed bars in vendor order, listing any extra field names."""
    parsed_df = histories.parse_histories(
        read_table(spark, data_dir, "history_responses")
    )
    field_names = F.array_join(
        F.sort_array(F.array_distinct(F.map_keys("other_fields"))), ","
    )
    return histories.unpack_bars(parsed_df, "fetch_id", "symbol").withColumn(
        "other_fields", field_names
    )


HISTORY_BARS_SQL = f"""
    WITH {RESPONSE_CTES}
    SELECT fetch_id, symbol, pos, time, {VALUE_LIST},
        coalesce(list_string_agg(list_sort(list_distinct(
            [name FOR name IN json_keys(bar) IF name NOT IN {("time", *BAR_VALUE_COLUMNS)}]
        ))), '') AS other_fields
    FROM elements WHERE all_objects
"""


def history_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the presence and completeness of bar fields to detect vendor schema drift."""
    return histories.field_census(read_table(spark, data_dir, "history_responses"))


HISTORY_FIELD_CENSUS_SQL = f"""
    WITH {RESPONSE_CTES},
    fields AS (
        SELECT symbol, field_name, json_type(bar, '$."' || field_name || '"') AS kind
        FROM (SELECT *, unnest(list_distinct(json_keys(bar))) AS field_name FROM elements)
        WHERE all_objects
    )
    SELECT field_name, count(*) AS present,
        (SELECT count(*) FROM elements WHERE all_objects) - count(*) AS absent,
        count(*) FILTER (kind = 'NULL') AS null_count,
        count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_count,
        count(*) FILTER (kind IN ('VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT')) AS other_count,
        count(DISTINCT symbol) AS symbols
    FROM fields GROUP BY field_name
"""


def history_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit responses for parse, date and ordering errors; flag each symbol's latest valid one."""
    return histories.audit_responses(read_table(spark, data_dir, "history_responses"))


HISTORY_RESPONSE_AUDIT_SQL = f"""
    WITH {RESPONSE_CTES}
    SELECT fetch_id, symbol, status, bars, bad_times,
        CASE WHEN bars IS NOT NULL THEN (
            SELECT count(*)
            FROM elements a JOIN elements b ON b.fetch_id = a.fetch_id AND b.pos = a.pos + 1
            WHERE a.fetch_id = g.fetch_id AND b.time <= a.time
        ) END AS out_of_order,
        fetch_id IN (SELECT fetch_id FROM usable WHERE is_latest) AS is_chosen
    FROM grades g
"""


def symbol_history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which symbols have a valid history and which need fetching when a crawl resumes."""
    return histories.history_coverage(
        listing.listed_symbols(read_table(spark, data_dir, "listing_pages")),
        histories.grade_responses(read_table(spark, data_dir, "history_responses")),
    )


SYMBOL_HISTORY_COVERAGE_SQL = f"""
    WITH {LISTING_CTES}, {RESPONSE_CTES}
    SELECT symbol,
        CASE WHEN symbol NOT IN (SELECT symbol FROM entries) THEN 'unlisted'
            WHEN answers IS NULL THEN 'missing' WHEN bars IS NULL THEN 'failed'
            WHEN bars = 0 THEN 'empty' ELSE 'stored' END AS status,
        coalesce(answers, 0) AS responses, bars
    FROM (SELECT symbol FROM entries UNION SELECT symbol FROM grades)
    LEFT JOIN (SELECT symbol, count(*) AS answers FROM grades GROUP BY symbol) USING (symbol)
    LEFT JOIN (SELECT symbol, bars FROM usable WHERE is_latest) USING (symbol)
"""


def history_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each fetch against the previous one. Changed bars require a full refresh."""
    return histories.find_restatements(read_table(spark, data_dir, "history_responses"))


HISTORY_RESTATEMENTS_SQL = f"""
    WITH {RESPONSE_CTES},
    days AS (
        SELECT fetch_id, time, [open, high, low, close] AS prices FROM elements
        QUALIFY pos = max(pos) OVER (PARTITION BY fetch_id, time)
    ),
    compared AS (
        SELECT fetch_id, newer.prices AS new_prices, older.prices AS old_prices
        FROM days newer FULL JOIN (
            SELECT u.fetch_id, time, prices
            FROM usable u JOIN days d ON d.fetch_id = u.previous_fetch_id
        ) older USING (fetch_id, time)
    )
    SELECT fetch_id, previous_fetch_id, symbol,
        count(new_prices) FILTER (old_prices IS NULL) AS added,
        count(old_prices) FILTER (new_prices IS NULL) AS removed,
        count(*) FILTER (new_prices <> old_prices) AS changed,
        count(*) FILTER (new_prices = old_prices) AS unchanged
    FROM usable LEFT JOIN compared USING (fetch_id)
    WHERE previous_fetch_id IS NOT NULL GROUP BY ALL
"""
