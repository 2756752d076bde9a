"""Exact per-group metrics for labelled scores (``label``, ``p_rise``, ``prediction``)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from risecast.operators.groups import join_lookup
from risecast.operators.long_windows import with_running_totals
from risecast.operators.signals import is_signal
from risecast.sources.scratch import materialize


def confusion_metrics(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion matrix counts, RMSE of the predicted class, and hit rate (precision)."""
    predicted = is_signal()
    actual = F.col("label") == 1
    return scores.groupBy(*group_cols).agg(
        F.count_if(predicted & actual).alias("true_pos"),
        F.count_if(predicted & ~actual).alias("false_pos"),
        F.count_if(~predicted & actual).alias("false_neg"),
        F.count_if(~predicted & ~actual).alias("true_neg"),
        F.sqrt(F.count_if(predicted != actual) / F.count("*")).alias("rmse"),
        F.try_divide(F.count_if(predicted & actual), F.count_if(predicted)).alias(
            "hit_rate"
        ),
    )


def calibration_curve(
    scores: DataFrame, group_cols: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compare mean predicted probability with the observed positive rate in equal-width bins."""
    bin_index = F.least(F.floor(F.col("p_rise") * bins), F.lit(bins - 1)).cast("int")
    return scores.groupBy(*group_cols, bin_index.alias("band")).agg(
        F.count("*").alias("scores"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.avg("p_rise").alias("mean_p"),
        F.avg("label").alias("hit_rate"),
    )


def roc_auc(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly.

    Ties count as half. To avoid enumerating pairs, the negatives at each probability are
    multiplied by the number of positives ranked above it.
    """
    positives_above = F.col("true_pos") - F.col("positives_at") / 2
    totals = (
        _count_by_threshold(scores, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("positives_at").alias("positives"),
            F.sum("negatives_at").alias("negatives"),
            F.sum(F.col("negatives_at") * positives_above).alias("wins"),
        )
    )
    pair_count = F.col("positives").cast("double") * F.col("negatives")
    return totals.withColumn("auc", F.try_divide("wins", pair_count)).drop("wins")


def roc_curve(
    scores: DataFrame, group_cols: Sequence[str], points: int = 1000
) -> DataFrame:
    """Compute the ROC curve at evenly spaced score quantiles for each group with both labels.

    Point k uses the highest threshold that classifies at least k/points of the scores as positive.
    """
    thresholds = _count_by_threshold(scores, group_cols)
    totals = thresholds.groupBy(*group_cols).agg(
        F.sum("positives_at").alias("positives"),
        F.sum("negatives_at").alias("negatives"),
    )
    two_class_totals = totals.filter("positives > 0 AND negatives > 0")
    predicted_pos = "true_pos + false_pos"
    tied = "positives_at + negatives_at"
    point_ranges = (
        join_lookup(thresholds, materialize(two_class_totals, "totals"), group_cols)
        .selectExpr(
            "*",
            f"({predicted_pos} - ({tied})) * {points} div (positives + negatives) + 1 AS first_point",
            f"({predicted_pos}) * {points} div (positives + negatives) AS last_point",
        )
        .filter("first_point <= last_point")
    )
    return point_ranges.select(
        *group_cols,
        F.explode(F.sequence("first_point", "last_point").cast("array<int>")).alias(
            "point_no"
        ),
        "positives",
        "negatives",
        F.col("p_rise").alias("threshold"),
        (F.col("false_pos") / F.col("negatives")).alias("false_pos_rate"),
        (F.col("true_pos") / F.col("positives")).alias("true_pos_rate"),
    )


def _count_by_threshold(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count labels at each distinct probability, and cumulatively at or above it."""
    counts = scores.groupBy(*group_cols, "p_rise").agg(
        F.count_if(F.col("label") == 1).alias("positives_at"),
        F.count_if(F.col("label") == 0).alias("negatives_at"),
    )
    totals = {"true_pos": "positives_at", "false_pos": "negatives_at"}
    return with_running_totals(counts, group_cols, F.desc("p_rise"), totals)
