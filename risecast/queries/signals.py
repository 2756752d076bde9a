"""Queries that report and publish the signals of past runs."""

from pyspark.sql import DataFrame, SparkSession

from risecast.operators import signals
from risecast.plans.outputs import OutputPaths
from risecast.queries.inputs import read_signals
from risecast.queries.listing import SYMBOL_LIST_SQL, symbol_list
from risecast.sources.results import read_results, write_results
from risecast.sources.scratch import create_scratch_dir
from risecast.sources.tables import read_table

SCORES_CTE = """
    scores AS (
        SELECT DISTINCT *, prediction > 0 AND NOT isnan(prediction) AS is_signal,
            CASE WHEN probability[2] BETWEEN 0 AND 1 THEN probability[2] END AS p,
            CASE WHEN contains(index, '-') THEN index[strpos(index, '-') + 1:] END AS code
        FROM past_scores QUALIFY attempt = max(attempt) OVER (PARTITION BY model, run_date)
    )"""


def signal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each run's signals for publication, including their buy and sell prices."""
    return signals.format_signal_report(read_signals(spark, data_dir)).select(
        *signals.SCORE_KEY, "code", "bid_price", "target", "prob", "prediction", "line"
    )


SIGNAL_REPORT_SQL = f"""
    WITH {SCORES_CTE},
    texts AS (
        SELECT model, run_date, index, split_part(index, '-', 2) AS code,
            replace(bid::VARCHAR, 'nan', 'NaN') AS bid_price,
            replace(target::VARCHAR, 'nan', 'NaN') AS target,
            replace(replace(lower(probability::VARCHAR), ' ', ''), 'nan', 'NaN') AS prob, prediction
        FROM scores WHERE is_signal
    )
    SELECT *, code || ': buy at ' || bid_price || ', sell at ' || target || ', probabilities '
        || prob || ', prediction ' || prediction AS line
    FROM texts
"""


def publish_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one JSON result per model and run date, then read the entries back."""
    results_path = OutputPaths(create_scratch_dir(spark, "results")).results
    past_scores_df = read_table(spark, data_dir, "past_scores")
    write_results(
        signals.final_signals(past_scores_df), results_path, runs=past_scores_df
    )
    return read_results(spark, results_path)


PUBLISH_RESULTS_SQL = f"""
    WITH {SCORES_CTE}
    SELECT model, run_date, split_part(index, '-', 2) AS code, bid AS bid_price, target,
        probability[1] AS p_no_rise, probability[2] AS p_rise
    FROM scores WHERE is_signal
"""


def top_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top 20 signals by predicted probability, with company names."""
    return signals.top_signals_per_run(
        read_signals(spark, data_dir), symbol_list(spark, data_dir)
    )


TOP_SIGNALS_SQL = f"""
    WITH {SCORES_CTE}
    SELECT model, run_date,
        row_number() OVER (PARTITION BY model, run_date ORDER BY p DESC, index)::INT AS place,
        index, scores.code, name, bid, target, p AS p_rise
    FROM scores LEFT JOIN ({SYMBOL_LIST_SQL}) ON symbol = scores.code
    WHERE is_signal AND p IS NOT NULL QUALIFY place <= 20
"""


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report model agreement for each code and run date with at least one signal."""
    return signals.compare_models(
        signals.filter_latest_attempts(read_table(spark, data_dir, "past_scores"))
    )


MODEL_AGREEMENT_SQL = f"""
    WITH {SCORES_CTE}
    SELECT run_date, code, count(DISTINCT model) AS models_scoring,
        count(DISTINCT model) FILTER (is_signal) AS models_signalling,
        min(p) AS min_p, max(p) AS max_p,
        models_signalling >= 2 AND models_signalling = models_scoring AS is_agreed
    FROM scores WHERE p IS NOT NULL AND code IS NOT NULL
    GROUP BY run_date, code HAVING bool_or(is_signal)
"""
