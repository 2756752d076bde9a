"""Shared readers that load and clean the input tables of a data directory."""

from pyspark.sql import DataFrame, SparkSession

from risecast.operators.bars import deduplicate_series
from risecast.operators.features import filter_valid_rows
from risecast.operators.signals import final_signals
from risecast.sources.tables import read_table


def read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of each code's bars, ready for window functions."""
    return deduplicate_series(read_table(spark, data_dir, "daily_bars"))


def read_usable_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training rows that are valid model input."""
    return filter_valid_rows(read_table(spark, data_dir, "training_rows"))


def read_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the signals published by past runs."""
    return final_signals(read_table(spark, data_dir, "past_scores"))
