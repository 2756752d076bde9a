"""Queries that generate labels from forward returns and evaluate the labelling rule."""

from pyspark.sql import DataFrame, SparkSession

from risecast.operators import labels
from risecast.queries.bars import STORED_SERIES
from risecast.queries.inputs import read_series

# Joins each bar in ``series`` to the first bar, two or more ahead, that closes at least 10% higher.
HITS_CTE = """
    hits AS (
        SELECT base.*, hit.pos AS hit_pos, hit.time AS hit_time,
            coalesce(hit.pos <= base.pos + 11, false) AS rose
        FROM series base LEFT JOIN LATERAL (
            SELECT min(later.pos) AS pos, min(later.time) AS time FROM series later
            WHERE later.code = base.code AND later.pos >= base.pos + 2
                AND NOT isnan(later.close) AND later.close >= 1.1::DOUBLE * base.close
        ) hit ON true
    )"""


def forward_target_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each three-bar window by whether the close rose 10% within its forward window."""
    return labels.forward_labels(read_series(spark, data_dir))


FORWARD_TARGET_LABELS_SQL = f"""
    WITH series AS ({STORED_SERIES}), {HITS_CTE}
    SELECT code, pos - 2 AS pos, time AS third_time, close AS third_close,
        least(n - hits.pos - 2, 10)::INT AS frame_bars, rose::DOUBLE AS label,
        CASE WHEN rose THEN hit_pos END AS hit_pos
    FROM hits WHERE hits.pos >= 2 AND hits.pos + 2 < n
"""


def mean_close_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels based on the three-bar mean close alongside the standard labels."""
    return labels.mean_base_labels(read_series(spark, data_dir))


MEAN_CLOSE_LABELS_SQL = f"""
    WITH series AS ({STORED_SERIES}), {HITS_CTE},
    means AS (
        SELECT a.code, a.pos, (a.close + b.close + c.close) / 3 AS mean_close, c.rose
        FROM series a JOIN series b ON b.code = a.code AND b.pos = a.pos + 1
        JOIN hits c ON c.code = a.code AND c.pos = a.pos + 2
        WHERE a.pos + 4 < a.n
    )
    SELECT code, pos, mean_close,
        EXISTS (
            FROM series later WHERE later.code = m.code AND later.pos - m.pos BETWEEN 4 AND 13
                AND NOT isnan(later.close) AND later.close >= 1.1::DOUBLE * mean_close
        )::DOUBLE AS mean_label,
        rose::DOUBLE AS label
    FROM means m
"""


def label_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive label rate for each combination of return threshold and horizon."""
    return labels.sweep_rules(read_series(spark, data_dir))


LABEL_PARAMETER_SWEEP_SQL = f"""
    WITH series AS ({STORED_SERIES}),
    rules AS (
        SELECT *, unnest([5, 10, 20]) AS horizon
        FROM (VALUES (5, 1.05::DOUBLE), (10, 1.1::DOUBLE), (20, 1.2::DOUBLE))
            AS rises(rise_percent, factor)
    ),
    judged AS (
        SELECT rise_percent, horizon, base.pos, base.pos + 1 + horizon >= base.n AS is_cut,
            EXISTS (
                FROM series later
                WHERE later.code = base.code AND later.pos - base.pos BETWEEN 2 AND 1 + horizon
                    AND NOT isnan(later.close) AND later.close >= factor * base.close
            ) AS rose
        FROM rules LEFT JOIN series base ON base.pos >= 2 AND base.pos + 2 < base.n
    )
    SELECT rise_percent, horizon, count(pos) AS cases, count(*) FILTER (rose) AS positives,
        count(*) FILTER (is_cut AND NOT rose) AS unsettled,
        positives / nullif(cases, 0) AS positive_rate
    FROM judged GROUP BY rise_percent, horizon
"""


def label_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly positive label rates, showing how truncated forward windows lower them."""
    return labels.monthly_label_rates(read_series(spark, data_dir))


LABEL_RATE_BY_MONTH_SQL = f"""
    WITH series AS ({STORED_SERIES}), {HITS_CTE}
    SELECT date_trunc('month', time)::DATE AS month_start, count(DISTINCT code) AS codes,
        count(*) AS cases, count(*) FILTER (rose) AS positives,
        count(*) FILTER (pos + 11 < n) AS full_cases, positives / cases AS positive_rate,
        count(*) FILTER (rose AND pos + 11 < n) / nullif(full_cases, 0) AS full_positive_rate
    FROM hits WHERE pos >= 2 AND pos + 2 < n GROUP BY month_start
"""


def bars_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each bar's uncapped time to its 10% target, to check the horizon is long enough."""
    return labels.waits_for_target(read_series(spark, data_dir))


BARS_TO_TARGET_SQL = f"""
    WITH series AS ({STORED_SERIES}), {HITS_CTE}
    SELECT code, time, hit_time, hit_pos - pos AS wait_bars, (hit_time - time)::INT AS wait_days,
        rose AS in_frame
    FROM hits WHERE isfinite(close) AND close > 0
"""


def forward_gain_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly quantiles of the maximum forward-window return to assess the 10% target."""
    return labels.monthly_gain_quantiles(read_series(spark, data_dir))
