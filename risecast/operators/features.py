"""Validation and statistics for the 24 features of nested training and scoring rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from risecast.functions.features import (
    feature_array,
    invalid_feature_reason,
    feature_name,
)
from risecast.functions.numbers import is_finite, normalize_negative_zero
from risecast.operators.datasets import union_datasets
from risecast.schemas import BAR_SLOTS, FEATURES

# Maximum cardinality at which each model would treat a feature as categorical.
FOREST_MAX_CATEGORIES = 15
BOOSTED_MAX_CATEGORIES = 4

TREE_BINS = 32
QUANTILE_ACCURACY = 1000
# The distinct-count sketch is exact up to 2**14 values; above that, its error is about 0.8%.
SKETCH_SIZE_LOG2 = 14
# Each task sends one sketch per feature to a single merge, so the task count must be bounded.
MAX_SKETCH_TASKS = 10_000


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Keep rows with 24 finite features and, if labelled, a label of 0 or 1."""
    return df.filter(_invalid_row_reason(df).isNull())


def find_invalid_rows(**datasets: DataFrame) -> DataFrame:
    """Return ``kind``, ``index`` and ``reason`` for each invalid row in the named datasets."""
    reasons = {
        kind: df.select("index", _invalid_row_reason(df).alias("reason"))
        for kind, df in datasets.items()
    }
    return union_datasets(**reasons).filter(F.col("reason").isNotNull())


def assemble_features(df: DataFrame) -> DataFrame:
    """Replace the three bar structs with a single ``features`` array."""
    return df.withColumn("features", feature_array()).drop(*BAR_SLOTS)


def label_frequencies(training: DataFrame) -> DataFrame:
    """Compute each label's share of rows and its index by descending frequency."""
    counts = training.groupBy("label").agg(F.count("*").alias("n_rows"))
    # The unpartitioned windows process only one row per label.
    label_index = F.row_number().over(Window.orderBy(F.desc("n_rows"), "label")) - 1
    return counts.select(
        "*",
        (F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy())).alias("share"),
        label_index.alias("label_index"),
        (label_index != F.col("label")).alias("is_swapped"),
    )


def pattern_rates(training: DataFrame) -> DataFrame:
    """Compute hit rate and lift per pattern of three moves (Up, Down, Flat) and MACD sign."""
    changes = [F.col(f"{slot}.col5") for slot in BAR_SLOTS]
    moves = [
        F.when(change > 0, "U").when(change < 0, "D").otherwise("F")
        for change in changes
    ]
    patterns = training.groupBy(
        F.concat(*moves).alias("moves"),
        (F.col("third.col6") > 0).alias("macd_positive"),
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("code").alias("codes"),
        F.count_if(F.col("label") == 1).alias("positives"),
    )
    # The unpartitioned window processes at most 54 patterns.
    global_window = Window.partitionBy()
    base_rate = F.sum("positives").over(global_window) / F.sum("n_rows").over(
        global_window
    )
    hit_rate = F.col("positives") / F.col("n_rows")
    return patterns.withColumns(
        {"hit_rate": hit_rate, "lift": F.try_divide(hit_rate, base_rate)}
    )


def profile_features(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Compute missing counts and summary statistics per feature, by label and for scoring rows."""
    label = F.col("label")
    groups = training.select(
        F.when(label == 0, "label_0").when(label == 1, "label_1").alias("group_name"),
        *BAR_SLOTS,
    ).unionByName(scoring.select(F.lit("scoring").alias("group_name"), *BAR_SLOTS))
    value = F.col("value")
    finite = F.when(is_finite(value), value)
    profiles = (
        unpivot_features(groups.filter(F.col("group_name").isNotNull()), "group_name")
        .groupBy("group_name", "feature")
        .agg(
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(~is_finite(value)).alias("non_finite_count"),
            F.count(finite).alias("finite_count"),
            F.min(finite).alias("min_value"),
            F.max(finite).alias("max_value"),
            F.avg(finite).alias("mean_value"),
            F.stddev_samp(finite).alias("std_value"),
        )
    )
    return _with_feature_names(profiles)


def compute_bin_boundaries(training: DataFrame, bins: int = TREE_BINS) -> DataFrame:
    """Compute equal-frequency bin boundaries per feature, with a rank error of at most 0.001."""
    boundaries = _approx_bin_boundaries(training, bins).select(
        "feature", F.posexplode("boundaries").alias("cut", "boundary"), "n_rows"
    )
    return _with_feature_names(boundaries.withColumn("cut", F.col("cut") + 1))


def estimate_cardinalities(training: DataFrame) -> DataFrame:
    """Estimate each feature's cardinality and whether each model would treat it as categorical."""
    features = training.sparkSession.range(len(FEATURES), numPartitions=1).toDF(
        "feature"
    )
    counts = features.join(_approx_distinct_counts(training), "feature", "left").fillna(
        0
    )
    return _with_feature_names(counts).withColumns(
        {
            "forest_categorical": F.col("distinct_estimate") <= FOREST_MAX_CATEGORIES,
            "boosted_categorical": F.col("distinct_estimate") <= BOOSTED_MAX_CATEGORIES,
        }
    )


def index_categories(
    training: DataFrame, scoring: DataFrame, max_categories: int = FOREST_MAX_CATEGORIES
) -> DataFrame:
    """Index the values of low-cardinality training features: zero first, then ascending.

    Values that appear only in scoring rows get a null category. Features are first selected with
    distinct-count sketches, so the values of continuous features are never shuffled.
    """
    # Safe to broadcast: at most one row for each of the 24 features.
    categorical = F.broadcast(
        _approx_distinct_counts(training).filter(
            F.col("distinct_estimate") <= max_categories
        )
    )

    def count_values(df: DataFrame, count_col: str) -> DataFrame:
        return (
            unpivot_features(df)
            .join(categorical, "feature", "left_semi")
            .groupBy(
                "feature",
                normalize_negative_zero(F.col("value")).alias("feature_value"),
            )
            .agg(F.count("*").alias(count_col))
        )

    category_window = Window.partitionBy("feature").orderBy(
        F.col("feature_value") != 0, "feature_value"
    )
    categories = (
        count_values(training, "training_count")
        .withColumn("category", F.row_number().over(category_window) - 1)
        .join(
            count_values(scoring, "scoring_count"), ["feature", "feature_value"], "full"
        )
        .fillna({"training_count": 0, "scoring_count": 0})
    )
    return _with_feature_names(categories).select(
        "feature", "feature_value", "category", "training_count", "scoring_count"
    )


def unpivot_features(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot to long format: ``id_cols``, the zero-based ``feature`` index and its ``value``."""
    return df.select(*id_cols, F.posexplode(feature_array()).alias("feature", "value"))


def _invalid_row_reason(df: DataFrame) -> Column:
    if "label" not in df.columns:
        return invalid_feature_reason()
    has_valid_label = F.coalesce(F.col("label").isin(0.0, 1.0), F.lit(False))
    return invalid_feature_reason().when(~has_valid_label, "bad_label")


def _with_feature_names(df: DataFrame) -> DataFrame:
    return df.withColumn("feature", feature_name(F.col("feature")))


def _approx_bin_boundaries(df: DataFrame, bins: int) -> DataFrame:
    quantiles = [i / bins for i in range(1, bins)]
    boundaries = F.percentile_approx(
        normalize_negative_zero(F.col("value")), quantiles, QUANTILE_ACCURACY
    )
    return _aggregate_per_feature(df, boundaries.alias("boundaries"))


def _approx_distinct_counts(df: DataFrame) -> DataFrame:
    sketch = F.theta_sketch_agg(
        normalize_negative_zero(F.col("value")), SKETCH_SIZE_LOG2
    )
    return _aggregate_per_feature(
        df, F.theta_sketch_estimate(sketch).alias("distinct_estimate")
    )


def _aggregate_per_feature(df: DataFrame, agg_expr: Column) -> DataFrame:
    values = unpivot_features(df.coalesce(MAX_SKETCH_TASKS))
    return values.groupBy("feature").agg(F.count("*").alias("n_rows"), agg_expr)
