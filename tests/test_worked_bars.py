"""Test bar, label and feature queries against hand-calculated results."""

import datetime
import math

from tests.support import (
    make_date,
    make_deliveries,
    make_delivery,
    make_timestamp,
    make_nested_row,
)

BARS = [
    *make_deliveries("A", [1.0, 2.0, 3.0, 4.0, 5.0]),
    make_delivery(4, "A", 4, 5.0),
    make_delivery(10, "A", 4, 8.0, fetched_at=make_timestamp(6)),
    make_delivery(11, "A", 3, 4.0, fetched_at=make_timestamp(6)),
    make_delivery(20, "B", 0, 7.0, fetched_at=make_timestamp(2, 23.9)),
    make_delivery(21, "B", 9, None),
]
# For the third bar (close 10), the next close is skipped and 11.5 is seventh in the label window.
RISING_BARS = make_deliveries(
    "R", [13.0, 13.0, 10.0, 20.0, *[10.0] * 6, 11.5, *[10.0] * 3]
)
SHORT = make_deliveries("S", [7.0, 7.0, 10.0, 10.0, 10.6], first_id=100)


def test_history_length(worked):
    assert worked("history_length", daily_bars=BARS) == [
        ("A", 5, make_date(0), make_date(4), 1, True, 5),
        ("B", 2, make_date(0), make_date(9), 0, False, 0),
    ]


def test_latest_bars(worked):
    rows = worked(
        "latest_bars", "code", "recency", "time", "close", "mean_close", daily_bars=BARS
    )
    assert rows == [
        ("A", 1, make_date(4), 8.0, 5.0),
        ("A", 2, make_date(3), 4.0, 5.0),
        ("A", 3, make_date(2), 3.0, 5.0),
        ("B", 1, make_date(9), None, None),
        ("B", 2, make_date(0), 7.0, None),
    ]


def test_trading_gaps(worked):
    assert worked("trading_gaps", daily_bars=BARS) == [
        ("B", make_date(0), make_date(9), 4, 9)
    ]


def test_bar_delivery_audit(worked):
    assert worked("bar_delivery_audit", daily_bars=BARS) == [
        ("A", 8, 7, 5, 2, 1, 0, 0),
        ("B", 2, 2, 2, 0, 0, 1, 2),
    ]


def test_bar_value_audit(worked):
    valid_indicators = {"macd": -0.2, "dif": 0.3, "dea": 0.4}
    bars = [
        make_delivery(0, "A", 0, 10.0, low=0.0, **valid_indicators),
        make_delivery(1, "A", 1, 13.0, chg=3.01, **valid_indicators),
        make_delivery(2, "A", 2, 10.0, chg=3.0, macd=0.2),
        make_delivery(3, "A", 3, math.nan, **valid_indicators),
        make_delivery(4, "B", 0, **valid_indicators),
    ]
    assert worked("bar_value_audit", daily_bars=bars) == [
        ("A", 4, 1, 1, 1, 1, make_date(2)),
        ("B", 1, 0, 0, 0, 0, None),
    ]


def test_indicator_rebuild(worked):
    # A price jump of 351 shifts the fast and slow EMAs by 54 and 26 respectively.
    bars = [
        make_delivery(0, "A", 0, 0.0, chg=None, dif=None),
        make_delivery(1, "A", 1, math.nan, dea=None),
        make_delivery(2, "A", 5, 351.0, chg=math.inf, macd=None),
    ]
    assert worked("indicator_rebuild", daily_bars=bars) == [
        ("A", make_date(0), None, 0.0, 0.0, 0.0, 1),
        ("A", make_date(1), None, None, None, None, 0),
        ("A", make_date(5), 351.0, 44.8, 28.0, 5.6, 2),
    ]


def test_mean_close_labels(worked):
    rows = worked("mean_close_labels", daily_bars=RISING_BARS + SHORT)
    assert len(rows) == 11
    assert [rows[0], rows[4], rows[7], rows[10]] == [
        ("R", 0, 12.0, 0.0, 1.0),
        ("R", 4, 10.0, 1.0, 1.0),
        ("R", 7, 10.0, 0.0, 0.0),
        ("S", 0, 8.0, 1.0, 0.0),
    ]


def test_label_parameter_sweep(worked):
    # R gains 15% within five bars from positions 4 to 8, and within ten bars from position 2.
    columns = ["rise_percent", "horizon", "cases", "positives", "unsettled"]
    assert worked(
        "label_parameter_sweep", *columns, daily_bars=RISING_BARS + SHORT
    ) == [
        (5, 5, 11, 6, 3),
        (5, 10, 11, 7, 4),
        (5, 20, 11, 7, 4),
        (10, 5, 11, 5, 4),
        (10, 10, 11, 6, 5),
        (10, 20, 11, 6, 5),
        (20, 5, 11, 0, 5),
        (20, 10, 11, 0, 10),
        (20, 20, 11, 0, 11),
    ]


def test_label_rate_by_month(worked):
    month_boundary_bars = [
        make_delivery(200 + n, "L", 29 + n, close)
        for n, close in enumerate([1.0] * 4 + [2.0])
    ]
    assert worked(
        "label_rate_by_month", daily_bars=RISING_BARS + SHORT + month_boundary_bars
    ) == [
        (make_date(0), 2, 11, 6, 1, 0.545455, 1.0),
        (make_date(31), 1, 1, 1, 0, 1.0, None),
    ]


def test_scoring_set_backfill(worked):
    bars = [
        *make_deliveries("A", [1.0, 2.0, 8.0]),
        make_delivery(10, "A", 2, 4.0, fetched_at=make_timestamp(31, 0)),
        make_delivery(11, "A", 30, 6.0, fetched_at=make_timestamp(31, 0)),
        make_delivery(12, "A", 40, 10.0),
        make_delivery(13, "A", 70, 10.0, open=None),
        *make_deliveries("SHORT", [1.0, 2.0], first_id=100),
    ]
    # col3, col11 and col20 are (12 - close) / close for each of the three bars.
    columns = ["as_of", "index", "col3", "col11", "col20", "bid", "target"]
    assert worked("scoring_set_backfill", *columns, daily_bars=bars) == [
        (datetime.date(2024, 1, 31), "2-A", 11.0, 5.0, 0.5, 8.0, 8.8),
        (datetime.date(2024, 2, 29), "4-A", 2.0, 1.0, 0.2, 10.0, 11.0),
    ]


def make_constant_row(pos, code, value, **extra_fields):
    return make_nested_row(pos, code, [value] * 24, **extra_fields)


SAMPLE_TRAINING_ROWS = [
    make_constant_row(0, "A", 1.0, label=1.0),
    make_constant_row(1, "A", 3.0, label=1.0),
    make_constant_row(0, "B", 5.0, label=0.0),
    make_constant_row(1, "B", -0.0, label=1.0),
    make_constant_row(2, "B", math.nan, label=0.0),
    make_constant_row(3, "B", None, label=0.0),
    make_constant_row(4, "B", -1.0, label=2.0),
]


def test_label_index(worked):
    assert worked("label_index", training_rows=SAMPLE_TRAINING_ROWS) == [
        (0.0, 1, 0.25, 1, True),
        (1.0, 3, 0.75, 0, True),
    ]


def test_feature_profile(worked):
    scoring_rows = [make_constant_row(9, "A", math.inf, bid=1.0, target=1.1)]
    rows = worked(
        "feature_profile", training_rows=SAMPLE_TRAINING_ROWS, scoring_rows=scoring_rows
    )
    assert len(rows) == 72
    assert [row for row in rows if row[1] == "col19"] == [
        ("label_0", "col19", 1, 1, 1, 5.0, 5.0, 5.0, None),
        ("label_1", "col19", 0, 0, 3, 0.0, 3.0, 1.333333, 1.527525),
        ("scoring", "col19", 0, 1, 0, None, None, None, None),
    ]


def test_pattern_hit_rates(worked):
    assert worked("pattern_hit_rates", training_rows=SAMPLE_TRAINING_ROWS) == [
        ("FFF", False, 1, 1, 1, 1.0, 1.333333),
        ("UUU", True, 3, 2, 2, 0.666667, 0.888889),
    ]


def test_saved_model_history_scores_returns_one_row_per_valid_three_bar_window(worked):
    bars = make_deliveries(
        "A", [1.0, 2.0, 3.0, 4.0, None, 6.0, 7.0, 8.0, math.nan, 10.0]
    )
    tables = {
        "daily_bars": bars + make_deliveries("B", [1.0, 2.0], 100),
        "training_rows": SAMPLE_TRAINING_ROWS[:2],
    }
    assert worked("saved_model_history_scores", **tables) == [
        ("A", make_date(2), 3.0, 3.3, 1.0, 1.0),
        ("A", make_date(3), 4.0, 4.4, 1.0, 1.0),
        ("A", make_date(7), 8.0, 8.8, 1.0, 1.0),
    ]
