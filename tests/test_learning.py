"""Test that the models learn the available signal and that validation avoids data leakage."""

import math
import random
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from risecast.learning import validation
from risecast.operators.datasets import flatten
from risecast.queries import models
from risecast.queries.labels import forward_target_labels
from risecast.queries.streams import stream_model_scoring
from risecast.schemas import FEATURES
from tests.support import (
    assert_same_rows,
    make_date,
    make_nested_row,
    pairwise_auc,
    collect_records,
    run_sql,
    get_reference_sql,
    table,
)

PREDICTIVE_FEATURE_INDEX = FEATURES.index("col22")


def make_separable_rows(num_rows, threshold=0.8, seed=0):
    """Build rows labelled positive iff one feature exceeds the threshold. Other features are noise."""
    rng = random.Random(seed)
    vectors = [[rng.random() for _ in FEATURES] for _ in range(num_rows)]
    return [
        make_nested_row(
            pos,
            f"C{pos % 30}",
            vector,
            label=float(vector[PREDICTIVE_FEATURE_INDEX] > threshold),
            bid=1.0,
        )
        for pos, vector in enumerate(vectors)
    ]


def test_walk_forward_excludes_scored_quarter_from_training(spark):
    def make_training_df(rows, day, frame_end_day):
        date_columns = {
            "time": F.lit(make_date(day)),
            "frame_end": F.lit(make_date(frame_end_day)),
        }
        return table(spark, "training_rows", rows).withColumns(date_columns)

    rows = make_separable_rows(900)
    flipped_rows = [{**row, "label": 1 - row["label"]} for row in rows[200:]]
    history_df = (
        make_training_df(rows[:200], 10, 25)
        .unionByName(make_training_df(flipped_rows[:500], 85, 91))
        .unionByName(make_training_df(flipped_rows[500:], 100, 115))
    )
    scores = collect_records(validation.score_walk_forward(history_df))
    assert [row["quarter_start"] for row in scores] == [make_date(91)] * 200
    assert pairwise_auc(scores) < 0.1
    assert validation.score_walk_forward(make_training_df(rows, 10, 25)).isEmpty()


@pytest.mark.parametrize("query", [models.forest_scores, models.boosted_scores])
def test_untuned_models_score_exactly_the_valid_rows(spark, odd_dir, sample_dir, query):
    passthrough_columns = ["kind", "index", "label", "bid", "target"]
    expected = run_sql(
        f"SELECT {', '.join(passthrough_columns)} FROM ({get_reference_sql('feature_vectors')})",
        odd_dir,
    )
    assert_same_rows(
        collect_records(query(spark, odd_dir).select(*passthrough_columns)), expected
    )

    training_scores = collect_records(
        query(spark, sample_dir).filter("kind = 'training'")
    )
    assert pairwise_auc(training_scores) > 0.72
    assert abs(fmean(row["p_rise"] - row["label"] for row in training_scores)) < 0.1


def test_saved_model_streaming_scores_match_batch_scores(spark, odd_dir):
    streamed_df = stream_model_scoring(spark, odd_dir)
    batch_df = models.boosted_scores(spark, odd_dir).filter("kind = 'scoring'")
    assert_same_rows(
        collect_records(streamed_df),
        collect_records(batch_df.select(*streamed_df.columns)),
    )


def test_out_of_fold_scores_on_sample_data(spark, sample_dir):
    rows = collect_records(models.out_of_fold_scores(spark, sample_dir))
    codes_by_fold = defaultdict(set)
    for row in rows:
        codes_by_fold[row["fold"]].add(row["code"])
    assert sorted(codes_by_fold) == [0, 1, 2]
    assert sum(map(len, codes_by_fold.values())) == len(
        set.union(*codes_by_fold.values())
    )
    assert len(rows) == sum(
        row["n_rows"] for row in run_sql(get_reference_sql("label_index"), sample_dir)
    )
    assert 0.5 < pairwise_auc(rows) < 0.9


def test_walk_forward_scores_on_sample_data(spark, sample_dir):
    rows = collect_records(models.walk_forward_scores(spark, sample_dir))
    assert len({row["index"] for row in rows}) == len(rows)
    assert 0.65 < pairwise_auc(rows) < 0.9


def test_feature_importances_on_sample_data(spark, sample_dir):
    rows = collect_records(
        models.forest_feature_importance(spark, sample_dir).orderBy("place")
    )
    importances = [row["importance"] for row in rows]
    assert len(importances) == 24 and importances == sorted(importances, reverse=True)
    assert sum(importances) == pytest.approx(1)
    importance_by_bar = defaultdict(float)
    for row in rows:
        importance_by_bar[row["bar"]] += row["importance"]
    assert importance_by_bar["third"] > importance_by_bar["first"]


def test_loss_curve_on_sample_data(spark, sample_dir):
    rows = collect_records(
        models.boosting_round_curve(spark, sample_dir).orderBy("rounds")
    )
    [best_loss] = [row["validation_loss"] for row in rows if row["is_best"]]
    assert len(rows) == 20 and rows[-1]["fit_loss"] < rows[0]["fit_loss"]
    assert 0.15 < best_loss == min(row["validation_loss"] for row in rows) < 0.6


def test_saved_forest_generalizes_to_other_codes(spark, sample_dir):
    labels = forward_target_labels(spark, sample_dir).withColumnRenamed(
        "third_time", "time"
    )
    scores = models.saved_model_history_scores(spark, sample_dir).join(
        labels, ["code", "time"]
    )
    assert pairwise_auc(collect_records(scores)) > 0.65
