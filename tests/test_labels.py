"""Test the labelling rule on worked examples, and other rules against a pure Python reference."""

import math
import random
from collections import defaultdict

import pytest

from risecast.operators import datasets
from risecast.operators.bars import deduplicate_series
from risecast.queries.labels import forward_gain_quantiles
from risecast.rules import TEN_PERCENT_RULE
from tests.odd_market import make_edge_case_tables
from tests.support import (
    assert_is_quantile,
    collect_column,
    make_deliveries,
    collect_records,
    table,
)


def make_series(spark, **closes_by_code):
    rows = [
        row
        for i, (code, closes) in enumerate(closes_by_code.items())
        for row in make_deliveries(code, closes, first_id=1000 * i)
    ]
    return deduplicate_series(table(spark, "daily_bars", rows))


def labels_by_index(bars, rule=TEN_PERCENT_RULE):
    return {
        row["index"]: row["label"]
        for row in collect_records(datasets.training_rows(bars, rule))
    }


def test_target_is_inclusive_and_next_bar_is_skipped(spark):
    bars = make_series(spark, A=[10, 10, 10, 10, 11, 10.5, 10.9, 9])
    assert labels_by_index(bars) == {"0-A": 1.0, "1-A": 0.0, "2-A": 0.0, "3-A": 0.0}
    [latest] = collect_records(datasets.scoring_rows(bars))
    assert (latest["index"], latest["bid"], latest["target"]) == ("7-A", 9.0, 1.1 * 9.0)
    assert list(latest["third"].values()) == [
        0.2,
        0.2,
        3 / 9,
        1 / 9,
        0.1,
        0.2,
        0.3,
        0.4,
    ]


def test_target_uses_double_precision(spark):
    assert labels_by_index(make_series(spark, A=[100, 100, 100, 100, 110])) == {
        "0-A": 0.0
    }


def test_label_window_spans_ten_bars(spark):
    labels = labels_by_index(
        make_series(spark, IN=[10] * 13 + [20], OUT=[10] * 14 + [20])
    )
    assert (labels["0-IN"], labels["0-OUT"], labels["1-OUT"]) == (1.0, 0.0, 1.0)


def test_short_histories(spark):
    bars = make_series(spark, **{f"N{length}": [10] * length for length in range(1, 6)})
    assert list(labels_by_index(bars)) == ["0-N5"]
    assert sorted(collect_column(datasets.scoring_rows(bars), "index")) == [
        "2-N3",
        "3-N4",
        "4-N5",
    ]
    assert sorted(collect_column(datasets.find_rejects(bars), "code")) == ["N1", "N2"]


def test_null_price_rejects_code_and_nan_rejects_only_affected_rows(spark):
    bars = make_series(spark, NULL=[None] + [10] * 7, NAN=[math.nan] + [10] * 7)
    assert sorted(labels_by_index(bars)) == ["1-NAN", "2-NAN", "3-NAN"]
    assert collect_column(datasets.scoring_rows(bars), "code") == ["NAN"]
    assert {
        tuple(row.values()) for row in collect_records(datasets.find_rejects(bars))
    } == {
        ("NULL", "code", 0, "null_price"),
        ("NAN", "training", 0, "non_finite_feature"),
    }


def test_gain_quantiles_match_python_reference(spark, odd_dir):
    closes_by_code = defaultdict(dict)
    raw_bars = make_edge_case_tables()["daily_bars"]
    for row in sorted(
        raw_bars, key=lambda row: (row["time"], row["fetched_at"], row["bar_id"])
    ):
        closes_by_code[row["code"]][row["time"]] = (
            math.nan if row["close"] is None else row["close"]
        )
    gains_by_month = defaultdict(list)
    for history in closes_by_code.values():
        closes = list(history.values())
        for pos, time in list(enumerate(history))[2:-11]:
            future_closes = list(filter(math.isfinite, closes[pos + 2 : pos + 12]))
            if future_closes and 0 < closes[pos] < math.inf:
                gains_by_month[time.replace(day=1)].append(
                    max(future_closes) / closes[pos] - 1
                )

    rows = collect_records(forward_gain_quantiles(spark, odd_dir))
    assert len(rows) == 6 * len(gains_by_month) > 0
    for row in rows:
        assert row["cases"] == len(gains_by_month[row["month_start"]])
        assert_is_quantile(
            row["gain"], gains_by_month[row["month_start"]], row["pct"] / 100, 0.005
        )
