"""Test the ROC metrics against their mathematical definitions."""

import random

import pytest

from risecast.operators import metrics
from risecast.queries.bars import STORED_SERIES
from risecast.queries.outcomes import OUTCOME_CTES, model_roc_curve
from risecast.sources.tables import create_small_df
from tests.support import assert_is_quantile, pairwise_auc, collect_records, run_sql

pytestmark = pytest.mark.usefixtures("as_if_large")

LABELLED_SCORES_SQL = f"""
    WITH series AS ({STORED_SERIES}), {OUTCOME_CTES}
    SELECT model, label, p AS p_rise FROM outcomes WHERE end_time IS NOT NULL AND p IS NOT NULL
"""


@pytest.fixture(scope="module")
def scores(spark):
    rng = random.Random(2)
    continuous_scores = [rng.random() for _ in range(1500)]
    rows = [
        ("fine", p_rise, float(rng.random() < p_rise)) for p_rise in continuous_scores
    ]
    rows += [
        ("tied", rng.randrange(4) / 4, float(rng.random() < 0.3)) for _ in range(200)
    ]
    rows += [("constant", 0.5, 1.0), ("constant", 0.5, 0.0), ("one_label", 0.5, 1.0)]
    return create_small_df(spark, rows, "model string, p_rise double, label double")


def assert_valid_roc_curves(points, scores):
    model_labels = {(row["model"], row["label"]) for row in scores}
    models = {
        model for model, label in model_labels if (model, 1 - label) in model_labels
    }
    assert models and {point["model"] for point in points} == models
    for model in models:
        model_rows = [row for row in scores if row["model"] == model]
        negatives, positives = (
            [row["p_rise"] for row in model_rows if row["label"] == n] for n in (0, 1)
        )
        curve = {
            point["point_no"]: point for point in points if point["model"] == model
        }
        assert sorted(curve) == list(range(1, 1001))
        assert curve[1000]["threshold"] == min(positives + negatives)
        for point_no, point in curve.items():
            threshold = point["threshold"]
            assert_is_quantile(
                threshold, positives + negatives, 1 - point_no / 1000, 1e-9
            )
            assert (point["positives"], point["negatives"]) == (
                len(positives),
                len(negatives),
            )
            assert point["true_pos_rate"] == sum(
                p >= threshold for p in positives
            ) / len(positives)
            assert point["false_pos_rate"] == sum(
                p >= threshold for p in negatives
            ) / len(negatives)
    assert len(points) == 1000 * len(models)


def test_auc_equals_fraction_of_correctly_ranked_pairs(scores):
    auc_by_model = {
        row["model"]: row["auc"]
        for row in collect_records(metrics.roc_auc(scores, ["model"]))
    }
    assert auc_by_model.pop("one_label") is None
    rows = collect_records(scores)
    assert auc_by_model == {
        model: pytest.approx(
            pairwise_auc([row for row in rows if row["model"] == model])
        )
        for model in ("fine", "tied", "constant")
    }


def test_roc_points_are_exact(scores):
    assert_valid_roc_curves(
        collect_records(metrics.roc_curve(scores, ["model"])), collect_records(scores)
    )


def test_roc_curves_on_edge_case_past_scores(spark, odd_dir):
    assert_valid_roc_curves(
        collect_records(model_roc_curve(spark, odd_dir)),
        run_sql(LABELLED_SCORES_SQL, odd_dir),
    )
