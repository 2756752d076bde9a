"""Out-of-sample scoring without label leakage.

Adjacent training rows share bars and look-ahead windows, so a random row split overestimates model
performance. These splits hold out entire stock codes or future periods instead.
"""

import datetime
from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from risecast.learning.examples import (
    SEED,
    NoTrainingRows,
    deal,
    run_fits,
    training_examples,
)
from risecast.learning.models import Boosted, Forest, score
from risecast.learning.tuning import FOLDS
from risecast.sources.scratch import cached, materialize
from risecast.sources.tables import create_small_df

QUARTER_SCORES_SCHEMA = (
    "index string, quarter_start date, label double, p_rise double, prediction double"
)


def score_out_of_fold(
    training_df: DataFrame, estimator: Forest | Boosted = Boosted(), seed: int = SEED
) -> DataFrame:
    """Score each usable training row with a model fitted on the other folds, grouped by code."""
    split = deal(training_examples(training_df, "code"), "code", [1] * FOLDS, seed)
    folds = [fold for fold in range(FOLDS) if split.can_hold_out(fold)]
    if not folds:
        raise NoTrainingRows(
            "holding a code out needs usable rows of at least two codes"
        )

    def score_fold(fold: int) -> DataFrame:
        return score(estimator.fit(split.without(fold), seed), split.only(fold))

    scores = run_fits(split.rows, [partial(score_fold, fold) for fold in folds])
    return reduce(DataFrame.unionByName, scores).select(
        "index", "code", "label", F.col("part").alias("fold"), "p_rise", "prediction"
    )


def score_walk_forward(
    dated_training_df: DataFrame,
    estimator: Forest | Boosted = Forest(),
    seed: int = SEED,
) -> DataFrame:
    """Score each quarter with a model fitted on rows whose look-ahead window ended before it.

    Quarters are skipped unless their training data contains both classes.
    """
    spark = dated_training_df.sparkSession
    empty_scores = create_small_df(spark, [], QUARTER_SCORES_SCHEMA)
    cache_stack = ExitStack()

    # Each quarter scans all examples four times, which is much cheaper from the columnar cache
    # than from a checkpoint of serialized rows.
    def cache_vectors(vectors: DataFrame) -> DataFrame:
        cache_stack.enter_context(cached(vectors)).count()
        return vectors

    def score_quarter(examples: DataFrame, start: datetime.date) -> DataFrame:
        model = estimator.fit(examples.filter(F.col("frame_end") < start), seed)
        return score(model, examples.filter(F.col("quarter_start") == start))

    with cache_stack:
        with cached(
            dated_training_df.withColumn("quarter_start", F.trunc("time", "quarter"))
        ) as df:
            quarters = _get_trainable_quarters(df)
            if not quarters:
                return empty_scores
            examples = training_examples(
                df, "quarter_start", "frame_end", store=cache_vectors
            )
        scores = run_fits(
            examples,
            [partial(score_quarter, examples, quarter) for quarter in quarters],
        )
        all_scores = reduce(DataFrame.unionByName, scores).select(*empty_scores.columns)
        return materialize(all_scores, "quarter-scores")


def _get_trainable_quarters(df: DataFrame) -> list[datetime.date]:
    min_end_exprs = [
        F.min(F.when(F.col("label") == label, F.col("frame_end"))) for label in (0, 1)
    ]
    quarters, *min_end_dates = df.agg(
        F.collect_set("quarter_start"), *min_end_exprs
    ).first()
    if None in min_end_dates:
        return []
    return sorted(start for start in quarters if start > max(min_end_dates))
