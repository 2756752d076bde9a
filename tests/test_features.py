"""Check sketch-based feature statistics against exact values."""

import math
import random
from collections import Counter

import pytest

from risecast.operators import features
from risecast.queries.features import feature_cardinality, feature_split_bins
from risecast.schemas import FEATURES
from tests.support import (
    assert_is_quantile,
    collect_column,
    make_nested_row,
    collect_records,
    table,
    write_tables,
)

# Cardinality of each of the leading features. The remaining features are continuous.
LOW_CARDINALITY_FEATURES = (1, 4, 5, 15, 16)


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(5)
    return [
        [
            float(i % cardinality) or rng.choice([0.0, -0.0])
            for cardinality in LOW_CARDINALITY_FEATURES
        ]
        + [rng.gauss(0, 1) for _ in FEATURES[len(LOW_CARDINALITY_FEATURES) :]]
        for i in range(1500)
    ]


@pytest.fixture(scope="module")
def values(vectors):
    return dict(zip(FEATURES, zip(*vectors)))


@pytest.fixture(scope="module")
def data_dir(vectors, tmp_path_factory):
    rows = [
        make_nested_row(pos, "A", vector, label=1.0)
        for pos, vector in enumerate(vectors)
    ]
    return write_tables(
        tmp_path_factory.mktemp("features"), training_rows=rows + make_invalid_rows()
    )


def make_invalid_rows():
    valid_features = [99.0] * (len(FEATURES) - 1)
    return [
        make_nested_row(0, "X", [*valid_features, None], label=1.0),
        make_nested_row(1, "X", [*valid_features, math.nan], label=1.0),
        make_nested_row(2, "X", [*valid_features, -math.inf], label=0.0),
        make_nested_row(3, "X", [*valid_features, 1.0], label=2.0),
        {
            **make_nested_row(4, "X", [*valid_features, math.nan], label=0.0),
            "second": None,
        },
    ]


def test_invalid_rows_are_reported_with_reason(spark):
    invalid_df = table(spark, "training_rows", make_invalid_rows())
    assert features.filter_valid_rows(invalid_df).isEmpty()
    assert {
        row["index"]: row["reason"]
        for row in collect_records(features.find_invalid_rows(set=invalid_df))
    } == {
        "0-X": "null_feature",
        "1-X": "non_finite_feature",
        "2-X": "non_finite_feature",
        "3-X": "bad_label",
        "4-X": "null_feature",
    }


def test_split_bins_are_quantiles(spark, data_dir, values):
    rows = collect_records(feature_split_bins(spark, data_dir))
    assert Counter(row["cut"] for row in rows) == dict.fromkeys(
        range(1, 32), len(FEATURES)
    )
    for row in rows:
        assert row["n_rows"] == 1500
        assert_is_quantile(
            row["boundary"], values[row["feature"]], row["cut"] / 32, 0.005
        )


def test_cardinality_estimates_and_categorical_thresholds(spark, data_dir, values):
    rows = collect_records(feature_cardinality(spark, data_dir))
    assert sorted(row["feature"] for row in rows) == sorted(FEATURES)
    for row in rows:
        n_distinct = len(set(values[row["feature"]]))
        assert (row["n_rows"], row["distinct_estimate"]) == (1500, n_distinct)
        assert (row["forest_categorical"], row["boosted_categorical"]) == (
            n_distinct <= 15,
            n_distinct <= 4,
        )


def test_statistics_with_no_valid_rows(spark, tmp_path):
    input_dir = write_tables(tmp_path, training_rows=make_invalid_rows())
    assert feature_split_bins(spark, input_dir).isEmpty()
    assert collect_column(
        feature_cardinality(spark, input_dir), "distinct_estimate"
    ) == [0] * len(FEATURES)


def test_category_index_puts_zero_first_and_is_null_for_unseen_values(spark):
    def make_features_df(table_name, first_feature_values):
        vectors = [
            [value] + [float(pos)] * 23
            for pos, value in enumerate(first_feature_values)
        ]
        return table(
            spark,
            table_name,
            [make_nested_row(pos, "A", vector) for pos, vector in enumerate(vectors)],
        )

    training_df = make_features_df("training_rows", [2.0, -1.0, 0.0, -0.0, 2.0])
    categories_df = features.index_categories(
        training_df, make_features_df("scoring_rows", [2.0, 7.0]), 3
    )
    assert {tuple(row.values()) for row in collect_records(categories_df)} == {
        ("col1", 0.0, 0, 2, 0),
        ("col1", -1.0, 1, 1, 0),
        ("col1", 2.0, 2, 2, 1),
        ("col1", 7.0, None, 0, 1),
    }
