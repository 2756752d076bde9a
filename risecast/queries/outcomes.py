"""Queries that evaluate past scores against realized prices."""

from pyspark.sql import DataFrame, SparkSession

from risecast.operators import metrics, outcomes
from risecast.operators.signals import SCORE_KEY, final_scores, has_p_rise
from risecast.queries.bars import STORED_SERIES
from risecast.queries.inputs import read_signals
from risecast.queries.signals import SCORES_CTE
from risecast.schemas import RUN_KEY
from risecast.sources.tables import read_table

# Derives each score's outcome from the bars after its run date. Requires a ``series`` table.
OUTCOME_CTES = f"""{SCORES_CTE},
    later_bars AS (
        SELECT model, run_date, index, time, close,
            NOT isnan(close) AND close >= target AS is_hit,
            row_number() OVER (PARTITION BY model, run_date, index ORDER BY time)::INT AS bar_no
        FROM scores JOIN series ON series.code = scores.code AND time > run_date
    ),
    outcomes AS (
        SELECT *, (hit_bar IS NOT NULL)::INT AS label,
            CASE WHEN hit_bar IS NOT NULL THEN 'hit' WHEN end_time IS NOT NULL THEN 'missed'
                ELSE 'open' END AS status
        FROM scores LEFT JOIN (
            SELECT model, run_date, index,
                min(bar_no) FILTER (is_hit) AS hit_bar, min(time) FILTER (is_hit) AS hit_time,
                min_by(close, time) FILTER (is_hit) AS hit_close,
                max(close) FILTER (NOT isnan(close)) AS best_close,
                min(time) FILTER (bar_no = 11) AS end_time,
                min(close) FILTER (bar_no = 11) AS end_close
            FROM later_bars WHERE bar_no BETWEEN 2 AND 11 GROUP BY ALL
        ) USING (model, run_date, index)
    )"""


def signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each published signal as hit within the horizon, missed or still open."""
    return _read_signal_outcomes(spark, data_dir).select(
        *SCORE_KEY, "code", "target", "status", "hit_bar", "hit_time", "best_close"
    )


SIGNAL_OUTCOMES_SQL = f"""
    WITH series AS ({STORED_SERIES}), {OUTCOME_CTES}
    SELECT model, run_date, index, code, target, status, hit_bar, hit_time, best_close
    FROM outcomes WHERE is_signal
"""


def non_overlapping_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actionable signals, allowing at most one open position per model and code."""
    return outcomes.actionable_signals(_read_signal_outcomes(spark, data_dir))


NON_OVERLAPPING_SIGNALS_SQL = f"""
    WITH RECURSIVE series AS ({STORED_SERIES}), {OUTCOME_CTES},
    offers AS MATERIALIZED (
        SELECT model, code, run_date, index, bid, status, coalesce(hit_time, end_time) AS exit_time,
            coalesce(hit_close, end_close) AS exit_close
        FROM outcomes WHERE is_signal AND code IS NOT NULL
    ),
    taken AS (
        SELECT 1 AS turn, * FROM offers
        QUALIFY row_number() OVER (PARTITION BY model, code ORDER BY run_date, index) = 1
        UNION ALL
        SELECT turn + 1, o.* FROM taken t
        JOIN offers o ON o.model = t.model AND o.code = t.code AND o.run_date >= t.exit_time
        QUALIFY row_number() OVER (PARTITION BY o.model, o.code ORDER BY o.run_date, o.index) = 1
    )
    SELECT model, code, turn, run_date, index, bid, status, exit_time, exit_close FROM taken
"""


def signal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the simulated returns from trading each model's signals, by month."""
    return outcomes.trade_returns(non_overlapping_signals(spark, data_dir))


SIGNAL_RETURNS_SQL = f"""
    SELECT model, date_trunc('month', run_date)::DATE AS month_start, count(*) AS trades,
        count(*) FILTER (status = 'hit') AS hits, count(*) FILTER (status = 'open') AS still_open,
        count(gain) AS priced, count(*) FILTER (gain < 0) AS losses, avg(gain) AS mean_return,
        min(gain) AS worst_return, avg(exit_time - run_date) AS mean_days_held
    FROM (
        SELECT *, CASE WHEN isfinite(bid + exit_close) AND least(bid, exit_close) > 0
            THEN exit_close / bid - 1 END AS gain
        FROM ({NON_OVERLAPPING_SIGNALS_SQL})
    )
    GROUP BY model, month_start
"""


def model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each past run's confusion matrix and RMSE, the random forest selection metric."""
    return metrics.confusion_metrics(_read_labelled_scores(spark, data_dir), RUN_KEY)


MODEL_RMSE_SQL = f"""
    WITH series AS ({STORED_SERIES}), {OUTCOME_CTES}
    SELECT model, run_date,
        count(*) FILTER (is_signal AND label = 1) AS true_pos,
        count(*) FILTER (is_signal AND label = 0) AS false_pos,
        count(*) FILTER (NOT is_signal AND label = 1) AS false_neg,
        count(*) FILTER (NOT is_signal AND label = 0) AS true_neg,
        sqrt(avg((is_signal::INT - label) ** 2)) AS rmse, avg(label) FILTER (is_signal) AS hit_rate
    FROM outcomes WHERE end_time IS NOT NULL GROUP BY model, run_date
"""


def model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each model's past predicted probabilities."""
    return metrics.roc_auc(
        _read_labelled_scores(spark, data_dir).filter(has_p_rise()), ["model"]
    )


MODEL_AUC_SQL = f"""
    WITH series AS ({STORED_SERIES}), {OUTCOME_CTES},
    ranked AS (
        SELECT model, label, rank() OVER (PARTITION BY model ORDER BY p)
            + (count(*) OVER (PARTITION BY model, p) - 1) / 2 AS mid_rank
        FROM outcomes WHERE end_time IS NOT NULL AND p IS NOT NULL
    )
    SELECT model, count(*) FILTER (label = 1) AS positives,
        count(*) FILTER (label = 0) AS negatives,
        (sum(mid_rank * label) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM ranked GROUP BY model
"""


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with observed hit rates in ten bins."""
    return metrics.calibration_curve(
        _read_labelled_scores(spark, data_dir).filter(has_p_rise()), ["model"]
    )


MODEL_CALIBRATION_SQL = f"""
    WITH series AS ({STORED_SERIES}), {OUTCOME_CTES}
    SELECT model, least(floor(10 * p), 9)::INT AS band, count(*) AS scores,
        count(*) FILTER (label = 1) AS positives, avg(p) AS mean_p, avg(label) AS hit_rate
    FROM outcomes WHERE end_time IS NOT NULL AND p IS NOT NULL GROUP BY model, band
"""


def model_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve at 1,000 points, for choosing a probability threshold."""
    return metrics.roc_curve(
        _read_labelled_scores(spark, data_dir).filter(has_p_rise()), ["model"]
    )


def _read_signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    signals_df = read_signals(spark, data_dir)
    return outcomes.with_outcomes(signals_df, read_table(spark, data_dir, "daily_bars"))


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores_df = final_scores(read_table(spark, data_dir, "past_scores"))
    return outcomes.with_true_labels(
        scores_df, read_table(spark, data_dir, "daily_bars")
    )
