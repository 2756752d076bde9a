"""Test past score outcomes against hand-calculated results. Each score has bid 10 and target 11."""

import math

from tests.support import make_date, make_deliveries, make_past_score

# A closes at 12 on day 1 (skipped for a day 0 run) and at 11 on day 4. B never rises.
BARS = [
    *make_deliveries("A", [10.0, 12.0, math.nan, 10.0, 11.0, *[9.0] * 14]),
    *make_deliveries("B", [10.0] * 12, first_id=100),
]
SIGNALS = [
    make_past_score("0-A", 0.9, attempt=2),
    make_past_score("0-A", 0.9, attempt=2),
    make_past_score("0-REPLACED", 0.9),
    make_past_score("2-A", 0.8, run_day=2),
    make_past_score("4-A", 0.85, run_day=4),
    make_past_score("15-A", 0.7, run_day=15),
    make_past_score("16-A", 0.7, run_day=16),
]
SCORES = [
    *SIGNALS,
    make_past_score("0-B", 0.1, attempt=2),
    make_past_score("0-A", 0.3, "other"),
]


def test_signal_outcomes(worked):
    scores = [*SCORES, make_past_score("nodash", 0.6, run_day=20)]
    columns = ["run_date", "code", "status", "hit_bar", "hit_time", "best_close"]
    assert worked("signal_outcomes", *columns, past_scores=scores, daily_bars=BARS) == [
        (make_date(0), "A", "hit", 4, make_date(4), 11.0),
        (make_date(2), "A", "hit", 2, make_date(4), 11.0),
        (make_date(4), "A", "missed", None, None, 9.0),
        (make_date(15), "A", "open", None, None, 9.0),
        (make_date(16), "A", "open", None, None, 9.0),
        (make_date(20), None, "open", None, None, None),
    ]


def test_non_overlapping_signals(worked):
    assert worked("non_overlapping_signals", past_scores=SCORES, daily_bars=BARS) == [
        ("forest", "A", 1, make_date(0), "0-A", 10.0, "hit", make_date(4), 11.0),
        ("forest", "A", 2, make_date(4), "4-A", 10.0, "missed", make_date(15), 9.0),
        ("forest", "A", 3, make_date(15), "15-A", 10.0, "open", None, None),
    ]


def test_signal_returns(worked):
    assert worked("signal_returns", past_scores=SCORES, daily_bars=BARS) == [
        ("forest", make_date(0), 3, 1, 1, 2, 1, 0.0, -0.1, 7.5)
    ]


def test_model_rmse(worked):
    assert worked("model_rmse", past_scores=SCORES, daily_bars=BARS) == [
        ("forest", make_date(0), 1, 0, 0, 1, 0.0, 1.0),
        ("forest", make_date(2), 1, 0, 0, 0, 0.0, 1.0),
        ("forest", make_date(4), 0, 1, 0, 0, 1.0, 0.0),
        ("other", make_date(0), 0, 0, 1, 0, 1.0, None),
    ]


def test_model_calibration(worked):
    assert worked("model_calibration", past_scores=SCORES, daily_bars=BARS) == [
        ("forest", 1, 1, 0, 0.1, 0.0),
        ("forest", 8, 2, 1, 0.825, 0.5),
        ("forest", 9, 1, 1, 0.9, 1.0),
        ("other", 3, 1, 1, 0.3, 1.0),
    ]


def test_model_agreement(worked):
    scores = [
        *SCORES[:4],
        *SCORES[-2:],
        make_past_score("2-A", 0.6, "other", run_day=2),
    ]
    scores += [
        make_past_score("2-B", 0.7, run_day=2),
        make_past_score("2-B", 1.5, "other", run_day=2),
    ]
    assert worked("model_agreement", past_scores=scores) == [
        (make_date(0), "A", 2, 1, 0.3, 0.9, False),
        (make_date(2), "A", 2, 2, 0.6, 0.8, True),
        (make_date(2), "B", 1, 1, 0.7, 0.7, False),
    ]
