"""Score streaming input with a fitted model and publish the predicted price rises."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from risecast.learning.packages import Package
from risecast.operators.datasets import flatten
from risecast.operators.features import find_invalid_rows
from risecast.sources.results import result_lines
from risecast.streaming.runner import await_all, checkpointed_writer

SCORES_SCHEMA = (
    "index string, code string, bid double, target double, probability array<double>, "
    "p_rise double, prediction double"
)


def start_scoring(
    scoring_df: DataFrame, model: Package, path: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Start appending to ``scores``, ``signals`` (JSON lines) and ``rejects`` under ``path``.

    Scoring is stateless and needs no shuffle. Spark's file sink writes each batch exactly once.
    """
    scores_df = model.score(flatten(scoring_df))
    sinks = [
        ("scores", "parquet", scores_df),
        ("signals", "text", result_lines(scores_df)),
        ("rejects", "parquet", find_invalid_rows(scoring=scoring_df)),
    ]
    return [
        checkpointed_writer(df, f"{path}/checkpoint/{name}", interval).start(
            f"{path}/{name}", sink_format
        )
        for name, sink_format, df in sinks
    ]


def score_available(scoring_df: DataFrame, model: Package, path: str) -> DataFrame:
    """Score all currently available input and return every score written so far."""
    await_all(start_scoring(scoring_df, model, path))
    return read_scores(scoring_df.sparkSession, path)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCORES_SCHEMA).parquet(f"{path}/scores")
