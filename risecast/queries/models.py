"""Queries that fit, tune, validate and apply the models. All use a fixed seed."""

from pyspark.sql import DataFrame, SparkSession

from risecast.learning import inspection, tuning, validation
from risecast.learning.examples import search_examples, training_examples
from risecast.learning.models import Boosted, Forest
from risecast.learning.packages import Package
from risecast.operators.datasets import (
    build_dated_training_rows,
    flatten,
    build_historical_scoring_rows,
)
from risecast.plans.outputs import OutputPaths
from risecast.plans.training import fit_and_save, fit_and_score, package_and_compare
from risecast.queries.inputs import read_series
from risecast.sources.scratch import create_scratch_dir
from risecast.sources.tables import read_table, overwrite_table


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest (10 trees, depth 5) and score the training and scoring sets."""
    return _fit_and_score(Forest(), spark, data_dir)


def boosted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GBT model (10 trees, depth 5) and score the training and scoring sets."""
    return _fit_and_score(Boosted(), spark, data_dir)


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune random forest size and depth, refit the best model and report each candidate's error."""
    return tuning.tune_forest(_read_training_examples(spark, data_dir)).report


def boosted_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune GBT depth and iteration count, refit the best model and report each candidate's AUC."""
    return tuning.tune_boosted(
        search_examples(read_table(spark, data_dir, "training_rows"))
    ).report


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold GBT scores for the training rows, with folds grouped by code."""
    return validation.score_out_of_fold(read_table(spark, data_dir, "training_rows"))


def walk_forward_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest by scoring each quarter with a random forest trained only on earlier data."""
    return validation.score_walk_forward(
        build_dated_training_rows(read_series(spark, data_dir))
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importances of the 24 features using a 50-tree random forest."""
    return inspection.feature_importances(_read_training_examples(spark, data_dir))


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss after each of 20 boosting iterations to help choose the iteration count."""
    return inspection.loss_curve(_read_training_examples(spark, data_dir))


def saved_model_history_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a random forest, then write scores for every historical three-bar window."""
    output_paths = OutputPaths(create_scratch_dir(spark, "history-scores"))
    fit_and_save(Forest(), read_table(spark, data_dir, "training_rows"), output_paths)
    scoring_df = build_historical_scoring_rows(read_series(spark, data_dir))
    scores_df = Package.load(output_paths.model).score(flatten(scoring_df))
    return overwrite_table(scores_df.drop("probability"), output_paths.scores)


def packaged_model_scores(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Save both models with their feature assemblers under ``path`` and score flattened rows."""
    return package_and_compare(
        read_table(spark, data_dir, "training_rows"),
        read_table(spark, data_dir, "scoring_rows"),
        OutputPaths(path or create_scratch_dir(spark, "packages")),
    )


def _read_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_examples(read_table(spark, data_dir, "training_rows"))


def _fit_and_score(
    settings: Forest | Boosted, spark: SparkSession, data_dir: str
) -> DataFrame:
    scores_df = fit_and_score(
        settings,
        read_table(spark, data_dir, "training_rows"),
        read_table(spark, data_dir, "scoring_rows"),
        OutputPaths(create_scratch_dir(spark, "row-rejects")),
    )
    return scores_df.select(
        "kind", "index", "label", "bid", "target", "p_rise", "prediction"
    )
