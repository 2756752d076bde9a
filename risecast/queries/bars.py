"""Queries over daily bar deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risecast.functions.features import bar_features
from risecast.functions.keys import row_index
from risecast.operators import bars, indicators, quality
from risecast.plans.stores import BarStore
from risecast.queries.histories import VALUE_LIST
from risecast.queries.inputs import read_series
from risecast.schemas import BAR_KEY, BAR_VALUE_COLUMNS
from risecast.sources.scratch import create_scratch_dir
from risecast.sources.tables import read_table

# SQL templates: ``{deliveries}`` is a table with an ``is_stored`` tie-breaker (true ranks first).
SERIES_OF = """
        SELECT *, (row_number() OVER (PARTITION BY code ORDER BY time) - 1)::INT AS pos,
            count(*) OVER (PARTITION BY code) AS n
        FROM (
            SELECT * FROM {deliveries}
            QUALIFY row_number() OVER (
                PARTITION BY code, time ORDER BY fetched_at DESC, bar_id DESC, is_stored DESC) = 1
        )"""
STORED_SERIES = SERIES_OF.format(
    deliveries="(SELECT *, true AS is_stored FROM daily_bars)"
)
UPDATED_SERIES = SERIES_OF.format(
    deliveries="""(SELECT *, true AS is_stored FROM daily_bars
        UNION ALL BY NAME SELECT *, false AS is_stored FROM bar_updates)"""
)
FEATURES_OF_BAR = """[
    CASE WHEN open = 0 THEN 1 ELSE (high - open) / open END,
    CASE WHEN open = 0 THEN 1 ELSE (open - low) / open END,
    CASE WHEN close = 0 THEN 1 ELSE (high - close) / close END,
    CASE WHEN close = 0 THEN 1 ELSE (close - low) / close END,
    chg, macd, dif, dea]"""


def bar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each code's deduplicated bars, numbered by time: the input to all later stages."""
    numbered = read_series(spark, data_dir).withColumn("pos", bars.position())
    index = row_index(F.col("pos"), F.col("code")).alias("index")
    return numbered.select(
        "code", "pos", index, "time", "bar_id", *BAR_VALUE_COLUMNS, "volume"
    )


BAR_SERIES_SQL = f"""
    SELECT code, pos, pos || '-' || code AS index, time, bar_id, {VALUE_LIST}, volume
    FROM ({STORED_SERIES})
"""


def history_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each code's history length, freshness and potential dataset row count."""
    return bars.compute_history_lengths(read_table(spark, data_dir, "daily_bars"))


HISTORY_LENGTH_SQL = """
    SELECT code, count(DISTINCT time) AS bars, min(time) AS first_time, max(time) AS last_time,
        greatest(bars - 4, 0) AS training_positions, bars >= 3 AS is_scorable,
        ((SELECT max(time) FROM daily_bars) - max(time))::INT AS days_behind
    FROM daily_bars GROUP BY code
"""


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each code's latest three bars and their mean close."""
    latest = bars.latest_with_mean_close(read_series(spark, data_dir))
    return latest.select("code", "recency", "time", *BAR_VALUE_COLUMNS, "mean_close")


LATEST_BARS_SQL = f"""
    SELECT code, (n - pos)::INT AS recency, time, {VALUE_LIST},
        CASE WHEN count(close) OVER same_code = 3 THEN sum(close) OVER same_code / 3
        END AS mean_close
    FROM ({STORED_SERIES}) WHERE n - pos <= 3 WINDOW same_code AS (PARTITION BY code)
"""


def bar_shape_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight features per current bar: four zero-safe price ratios and four indicators."""
    current_bars = bars.deduplicate_bars(read_table(spark, data_dir, "daily_bars"))
    return current_bars.withColumn("features", bar_features()).select(
        *BAR_KEY, "features.*"
    )


BAR_SHAPE_FEATURES_SQL = f"""
    SELECT code, time, {", ".join(f"features[{n}] AS col{n}" for n in range(1, 9))}
    FROM (SELECT *, {FEATURES_OF_BAR} AS features FROM ({STORED_SERIES}))
"""


def bar_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered bars, restated closes and late-arriving bars per code."""
    return bars.audit_deliveries(read_table(spark, data_dir, "daily_bars"))


BAR_DELIVERY_AUDIT_SQL = """
    WITH days AS (
        SELECT code, count(*) AS copies, count(DISTINCT bar_id) AS versions,
            first(close ORDER BY fetched_at, bar_id) AS first_close,
            last(close ORDER BY fetched_at, bar_id) AS last_close,
            make_timestamp(epoch_us(min(fetched_at)))::DATE - time AS delay
        FROM daily_bars GROUP BY code, time
    )
    SELECT code, sum(copies)::BIGINT AS n_rows, sum(versions)::BIGINT AS deliveries,
        count(*) AS bars, count(*) FILTER (versions > 1) AS redelivered,
        count(*) FILTER (first_close IS DISTINCT FROM last_close) AS restated,
        count(*) FILTER (delay > 0) AS late, max(delay)::INT AS max_delay
    FROM days GROUP BY code
"""


def bar_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each code for invalid prices and for indicators inconsistent with the prices."""
    return quality.audit_values(read_series(spark, data_dir))


BAR_VALUE_AUDIT_SQL = f"""
    WITH series AS ({STORED_SERIES}),
    judged AS (
        SELECT b.code, b.time,
            [price FOR price IN [b.open, b.high, b.low, b.close] IF isfinite(price)] AS prices,
            list_min(prices) <= 0 AS is_non_positive,
            (isfinite(b.high) AND b.high < list_max(prices))
                OR (isfinite(b.low) AND b.low > list_min(prices)) AS is_out_of_range,
            abs(b.chg - (b.close - a.close)) AS chg_gap,
            abs(b.macd - 2 * (b.dif - b.dea)) AS macd_gap,
            isfinite(chg_gap) AND chg_gap > 0.015 AS has_wrong_chg,
            isfinite(macd_gap) AND macd_gap > 0.025 AS has_wrong_macd
        FROM series b LEFT JOIN series a ON a.code = b.code AND a.pos = b.pos - 1
    )
    SELECT code, count(*) AS bars, count(*) FILTER (is_non_positive) AS non_positive,
        count(*) FILTER (is_out_of_range) AS out_of_range,
        count(*) FILTER (has_wrong_chg) AS wrong_chg,
        count(*) FILTER (has_wrong_macd) AS wrong_macd,
        max(time) FILTER (is_non_positive OR is_out_of_range OR has_wrong_chg OR has_wrong_macd)
            AS last_fault_time
    FROM judged GROUP BY code
"""


def indicator_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the four indicators from each code's closes and count fillable missing values."""
    return indicators.rebuild_indicators(read_series(spark, data_dir))


INDICATOR_REBUILD_SQL = f"""
    WITH RECURSIVE series AS MATERIALIZED ({STORED_SERIES}),
    closes AS MATERIALIZED (
        SELECT code, time, close, row_number() OVER (PARTITION BY code ORDER BY time) AS step
        FROM series WHERE isfinite(close)
    ),
    averages(code, time, step, close, chg, fast, slow, dea) AS (
        SELECT code, time, step, close, NULL::DOUBLE, close, close, 0::DOUBLE
        FROM closes WHERE step = 1
        UNION ALL
        SELECT c.code, c.time, c.step, c.close, c.close - a.close,
            a.fast + (c.close - a.fast) * 2 / 13 AS next_fast,
            a.slow + (c.close - a.slow) * 2 / 27 AS next_slow,
            a.dea + (next_fast - next_slow - a.dea) * 2 / 10
        FROM averages a JOIN closes c ON c.code = a.code AND c.step = a.step + 1
    ),
    rebuilt AS (
        SELECT code, time, chg, 2 * (fast - slow - dea) AS macd, fast - slow AS dif, dea
        FROM averages
    )
    SELECT code, time, r.chg, r.macd, r.dif, r.dea,
        len([pair FOR pair IN [[r.chg, s.chg], [r.macd, s.macd], [r.dif, s.dif], [r.dea, s.dea]]
            IF isfinite(pair[1]) AND isfinite(pair[2]) IS NOT TRUE])::INT AS fillable
    FROM series s LEFT JOIN rebuilt r USING (code, time)
"""


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trading days skipped between consecutive bars, due to suspensions or missing data."""
    return bars.find_gaps(read_table(spark, data_dir, "daily_bars"))


TRADING_GAPS_SQL = f"""
    WITH series AS ({STORED_SERIES})
    SELECT a.code, a.time AS before_time, b.time AS after_time, count(*)::INT AS missed_days,
        (b.time - a.time)::INT AS calendar_days
    FROM series a JOIN series b ON b.code = a.code AND b.pos = a.pos + 1
    JOIN (SELECT DISTINCT time FROM daily_bars) market
        ON market.time > a.time AND market.time < b.time
    GROUP BY ALL
"""


def bar_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current bars, upsert a week of updates, and return each bar with its outcome."""
    store = BarStore(spark, create_scratch_dir(spark, "bar-store"))
    store.update(read_table(spark, data_dir, "daily_bars"))
    base_commit = store.table.last_commit()
    store.update(read_table(spark, data_dir, "bar_updates"))
    return store.read_with_outcomes(base_commit).select(
        *BAR_KEY, "bar_id", *BAR_VALUE_COLUMNS, "volume", "outcome"
    )


BAR_STORE_UPSERT_SQL = f"""
    SELECT code, time, bar_id, {VALUE_LIST}, volume,
        CASE WHEN is_stored THEN 'kept'
            WHEN EXISTS (FROM daily_bars d WHERE d.code = u.code AND d.time = u.time)
                THEN 'replaced'
            ELSE 'inserted' END AS outcome
    FROM ({UPDATED_SERIES}) u
"""
