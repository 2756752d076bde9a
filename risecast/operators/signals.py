"""Operators over model scores and signals (rows predicted to rise)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from risecast.functions.keys import published_code, full_code
from risecast.functions.numbers import nan_to_null
from risecast.operators.groups import join_lookup, top_n_per_key
from risecast.schemas import RUN_KEY

SCORE_KEY = (*RUN_KEY, "index")
REPORT_LINE_FORMAT = "%s: buy at %s, sell at %s, probabilities %s, prediction %s"


def filter_latest_attempts(past_scores: DataFrame) -> DataFrame:
    """Return the rows from each run's latest attempt, including duplicates.

    Adds ``code``, parsed from the index, and ``p_rise``, which is null if outside [0, 1].
    """
    latest_attempts = past_scores.groupBy(*RUN_KEY).agg(
        F.max("attempt").alias("attempt")
    )
    rows = join_lookup(
        past_scores, latest_attempts, [*RUN_KEY, "attempt"], "left_semi"
    ).drop("attempt")
    p_rise = F.get("probability", 1)
    return rows.withColumns(
        {
            "code": full_code(F.col("index")),
            "p_rise": F.when(p_rise.between(0, 1), p_rise),
        }
    )


def final_scores(past_scores: DataFrame) -> DataFrame:
    """Return the deduplicated output of ``filter_latest_attempts``."""
    return _deduplicate_scores(filter_latest_attempts(past_scores))


def final_signals(past_scores: DataFrame) -> DataFrame:
    """Return the signals in ``final_scores``, filtering out other rows before the shuffle."""
    return _deduplicate_scores(filter_latest_attempts(past_scores).filter(is_signal()))


def is_signal() -> Column:
    return F.coalesce(nan_to_null(F.col("prediction")) > 0, F.lit(False))


def has_p_rise() -> Column:
    return F.col("p_rise").isNotNull()


def format_signal_report(scores: DataFrame) -> DataFrame:
    """Format signals for publishing, using strings that round-trip to the same numbers."""
    probabilities = F.array_join(
        F.col("probability").cast("array<string>"), ",", "null"
    )
    report_columns = {
        "code": published_code(F.col("index")),
        "bid_price": F.col("bid").cast("string"),
        "target": F.col("target").cast("string"),
        "prob": F.concat(F.lit("["), probabilities, F.lit("]")),
    }
    return (
        scores.filter(is_signal())
        .withColumns(report_columns)
        .withColumn(
            "line", F.format_string(REPORT_LINE_FORMAT, *report_columns, "prediction")
        )
    )


def top_signals_per_run(
    signals: DataFrame, symbols: DataFrame, count: int = 20
) -> DataFrame:
    """Return each run's top signals by ``p_rise``, with company names for listed symbols."""
    signals_with_p_rise = signals.filter(has_p_rise())
    top_signals = top_n_per_key(
        signals_with_p_rise, RUN_KEY, [F.desc("p_rise"), "index"], count, "place"
    )
    company_names = symbols.select(F.col("symbol").alias("code"), "name")
    return top_signals.join(company_names, "code", "left").select(
        *RUN_KEY, "place", "index", "code", "name", "bid", "target", "p_rise"
    )


def compare_models(scores: DataFrame) -> DataFrame:
    """Report, per run date and signalled code, whether all models that scored it agree.

    Duplicate scores do not affect the result.
    """
    votes = (
        scores.filter(has_p_rise() & F.col("code").isNotNull())
        .groupBy("run_date", "code", "model")
        .agg(
            F.bool_or(is_signal()).alias("signals"),
            F.min("p_rise").alias("min_p"),
            F.max("p_rise").alias("max_p"),
        )
    )
    vote_counts = votes.groupBy("run_date", "code").agg(
        F.count("*").alias("models_scoring"),
        F.count_if("signals").alias("models_signalling"),
        F.min("min_p").alias("min_p"),
        F.max("max_p").alias("max_p"),
    )
    signalling_count = F.col("models_signalling")
    return vote_counts.filter(signalling_count > 0).withColumn(
        "is_agreed",
        (signalling_count >= 2) & (signalling_count == F.col("models_scoring")),
    )


def _deduplicate_scores(scores: DataFrame) -> DataFrame:
    """Drop duplicates. ``code`` derives from the index, but adding it to the key avoids a sort."""
    return scores.dropDuplicates([*SCORE_KEY, "code"])
