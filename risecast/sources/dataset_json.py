"""Read and write the training and scoring sets as nested JSON for exchange with other tools."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risecast.operators.datasets import flatten
from risecast.schemas import SCORING_ROWS_SCHEMA, TRAINING_ROWS_SCHEMA
from risecast.sources.tables import overwrite_writer

# Temp view names for the flattened datasets.
TRAINING_VIEW = "stock"
SCORING_VIEW = "test_stock"

KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
ROWS_PER_FILE = 20_000


def write_training_json(
    df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Overwrite ``path`` with files that each contain one JSON array of training rows.

    Each array is written and parsed as a whole, so rows are bucketed by a hash of their unique
    index. This keeps every file close to ``rows_per_file`` rows even if the data is skewed by code.
    """
    num_files = max(1, math.ceil(df.count() / rows_per_file))
    json_arrays_df = (
        df.select(
            F.pmod(F.xxhash64("index"), F.lit(num_files)).alias("file_no"),
            F.struct(*df.columns).alias("row"),
        )
        .repartition("file_no")
        .groupBy("file_no")
        .agg(F.to_json(F.collect_list("row"), KEEP_NULLS_OPTIONS).alias("value"))
    )
    overwrite_writer(json_arrays_df.select("value")).option(
        "maxRecordsPerFile", 1
    ).text(path)


def write_scoring_json(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with scoring rows in JSON Lines format."""
    overwrite_writer(df).options(**KEEP_NULLS_OPTIONS).json(path)


def read_training_json(spark: SparkSession, path: str) -> DataFrame:
    """Read nested training rows. ``code`` may be a field or a ``code=CODE`` partition directory."""
    return spark.read.schema(TRAINING_ROWS_SCHEMA).json(path)


def read_scoring_json(spark: SparkSession, path: str) -> DataFrame:
    """Read nested scoring rows. ``code`` may be a field or a ``code=CODE`` partition directory."""
    return spark.read.schema(SCORING_ROWS_SCHEMA).json(path)


def register_views(training_df: DataFrame, scoring_df: DataFrame) -> None:
    """Register both datasets as temp views with their 24 features flattened."""
    flatten(training_df).createOrReplaceTempView(TRAINING_VIEW)
    flatten(scoring_df).createOrReplaceTempView(SCORING_VIEW)
