"""Model diagnostics: feature importances and loss curves."""

from functools import partial

from pyspark.sql import DataFrame

from risecast.concurrency import side_by_side
from risecast.learning.examples import SEED, NoTrainingRows, deal
from risecast.learning.models import Boosted, Forest
from risecast.learning.tuning import HOLDOUT_WEIGHTS, VALIDATION
from risecast.schemas import BAR_FEATURES, BAR_SLOTS, FEATURES
from risecast.sources.tables import create_small_df

IMPORTANCES_SCHEMA = "feature string, bar string, importance double, place int"
LOSS_CURVE_SCHEMA = "rounds int, n_rows bigint, fit_loss double, validation_loss double, is_best boolean"


def feature_importances(
    examples: DataFrame, forest: Forest = Forest(trees=50), seed: int = SEED
) -> DataFrame:
    """Fit a random forest and rank features by their share of the decrease in Gini impurity."""
    importances = forest.fit(examples, seed).featureImportances.toArray().tolist()
    ranked_indices = sorted(range(len(FEATURES)), key=lambda i: -importances[i])
    rows = [
        (FEATURES[i], BAR_SLOTS[i // len(BAR_FEATURES)], importances[i], rank)
        for rank, i in enumerate(ranked_indices, start=1)
    ]
    return create_small_df(examples.sparkSession, rows, IMPORTANCES_SCHEMA)


def loss_curve(
    examples: DataFrame, boosted: Boosted = Boosted(rounds=20), seed: int = SEED
) -> DataFrame:
    """Compute the log loss after each boosting round on the training set and a 20% holdout."""
    spark = examples.sparkSession
    split = deal(examples, "index", HOLDOUT_WEIGHTS, seed)
    if not split.can_hold_out(VALIDATION):
        raise NoTrainingRows("too few usable training rows to hold some out")
    datasets = [split.without(VALIDATION), split.only(VALIDATION)]
    model = boosted.fit(datasets[0], seed)
    curves = side_by_side(
        spark, [partial(model.evaluateEachIteration, df) for df in datasets]
    )
    # Spark reports the deviance, which is twice the log loss.
    train_loss, validation_loss = (
        [deviance / 2 for deviance in curve] for curve in curves
    )
    best_index = validation_loss.index(min(validation_loss))
    rows = [
        (i + 1, sum(split.sizes), train_loss[i], validation_loss[i], i == best_index)
        for i in range(len(train_loss))
    ]
    return create_small_df(spark, rows, LOSS_CURVE_SCHEMA)
