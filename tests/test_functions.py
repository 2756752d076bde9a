"""Edge case tests for column expressions. The malformed JSON is synthetic."""

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from risecast.functions import dates, keys, numbers, payloads
from risecast.operators.signals import format_signal_report
from risecast.rules import RiseRule
from risecast.sources.tables import create_small_df
from tests.support import collect_column, make_timestamp, make_past_score, table

MARCH_4 = datetime.date(2024, 3, 4)


def apply_column_function(spark, function, inputs, *input_types):
    column_names = [f"input_{i}" for i in range(len(input_types))]
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    df = create_small_df(
        spark, rows, ", ".join(map(" ".join, zip(column_names, input_types)))
    )
    return collect_column(
        df.select(function(*map(F.col, column_names)).alias("output")), "output"
    )


def assert_cases(spark, function, cases, *input_types):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, *input_types)))
        == cases
    )


def test_safe_divide_always_returns_one_for_zero_divisor(spark):
    cases = {
        (1.0, 4.0): 0.25,
        (1.0, -4.0): -0.25,
        (5.0, 0.0): 1.0,
        (None, -0.0): 1.0,
        (math.nan, 0.0): 1.0,
        (None, 2.0): None,
        (2.0, None): None,
    }
    assert_cases(spark, numbers.safe_divide, cases, "double", "double")


def test_reaches_target_is_false_for_null_and_nan(spark):
    cases = {
        (11.0, 11.0): True,
        (10.9, 11.0): False,
        (math.inf, 11.0): True,
        (math.nan, 11.0): False,
        (math.inf, math.nan): False,
        (math.nan, math.nan): False,
        (None, 11.0): False,
        (11.0, None): False,
    }
    assert_cases(spark, numbers.reaches_target, cases, "double", "double")


def test_parses_vendor_dates_without_timezone_conversion(spark):
    cases = {
        "Mon Mar 04 00:00:00 +0800 2024": MARCH_4,
        "Mon Mar 04 23:59:59 -1100 2024": MARCH_4,
        "Sun Mar 04 00:00:00 +0800 2024": MARCH_4,
        "Thu Feb 29 00:00:00 +0000 2024": datetime.date(2024, 2, 29),
        "Wed Feb 29 00:00:00 +0000 2023": None,
        "Mon Mar 04 24:00:00 +0800 2024": None,
        "Mon Mar 04 00:00:00 2024": None,
        "Mon Mar 04 00:00:00 +0800 2024\n": None,
        "2024-03-04": None,
        "": None,
        None: None,
    }
    assert_cases(spark, dates.parse_vendor_date, cases, "string")


def test_parse_iso_date_requires_yyyy_mm_dd(spark):
    cases = {
        "2024-03-04": MARCH_4,
        "2024-3-4": None,
        "2024": None,
        "2024-03-04T00": None,
    }
    assert_cases(spark, dates.parse_iso_date, cases, "string")


def test_utc_date_and_unix_hour_ignore_session_timezone(spark):
    before_epoch = datetime.datetime(
        1969, 12, 31, 23, 59, 59, 500, datetime.timezone.utc
    )
    timestamps = [make_timestamp(0, 0), make_timestamp(0, 23.999), before_epoch]
    assert_cases(
        spark, dates.utc_date, {ts: ts.date() for ts in timestamps}, "timestamp"
    )
    expected_hours = {ts: ts.timestamp() // 3600 for ts in timestamps}
    assert_cases(spark, dates.unix_hour, expected_hours, "timestamp")


def test_extracts_codes_from_index(spark):
    assert_cases(
        spark,
        keys.full_code,
        {"7-A-B": "A-B", "7-007": "007", "7-": "", "7": None},
        "string",
    )
    assert_cases(
        spark,
        keys.published_code,
        {"7-A-B": "A", "7-007": "007", "7-": "", "7": ""},
        "string",
    )


def test_is_json_object_requires_single_complete_object(spark):
    cases = {
        "{}": True,
        ' {"a": NaN, "success": [1]}\n': True,
        '{"a": 1} {"a": 2}': False,
        '{"a": 1}, "b": 2': False,
        '{"a": 1}}': False,
        '{"a": 1': False,
        "{'a': 1}": False,
        '[{"a": 1}]': False,
        '"text"': False,
        "null": False,
        "": False,
        None: False,
    }
    assert_cases(spark, payloads.is_json_object, cases, "string")


def test_non_numeric_value_parses_as_null_without_affecting_other_fields(spark):
    values = [
        '"--"',
        '"1.5"',
        '"NaN"',
        ' "-Infinity"',
        "true",
        "[1]",
        '{"close": 3}',
        "null",
    ]
    lines = [f'[{{"open": {value}, "close": 2}}, {{"open": 1e1}}]' for value in values]
    for bars in apply_column_function(spark, payloads.parse_file_bars, lines, "string"):
        assert [(bar["open"], bar["close"]) for bar in bars] == [
            (None, 2.0),
            (10.0, None),
        ]


def test_parse_file_bars_reads_only_first_line(spark):
    cases = {"[{}]\n[{},{}]": 1, "[{},{}]\r\nx": 2, "[]": 0}
    cases |= dict.fromkeys(["\n[{}]", "{}", "[1]", "[{}],[{}]"])
    assert_cases(
        spark,
        lambda content: F.array_size(payloads.parse_file_bars(content)),
        cases,
        "string",
    )


def test_extra_vendor_fields_are_preserved_as_strings(spark):
    body = '{"chartlist":[{"open":1,"volume":1200,"percent":-1.25,"note":"ex","lots":null}]}'
    [[bar]] = apply_column_function(
        spark, payloads.parse_response_bars_with_extra_fields, [body], "string"
    )
    expected = {"volume": "1200", "percent": "-1.25", "note": "ex", "lots": None}
    assert dict(bar["other_fields"]) == expected


def test_published_prices_use_shortest_round_trip_representation(spark):
    rng = random.Random(1)
    prices = [
        9.0,
        1.1 * 100,
        0.001,
        -0.0,
        *[10 ** rng.uniform(-3, 7) for _ in range(5000)],
    ]
    scores_df = table(
        spark,
        "past_scores",
        [make_past_score("1-A", 0.75, bid=price) for price in prices],
    )
    assert collect_column(format_signal_report(scores_df), "bid_price") == [
        repr(price) for price in prices
    ]


@pytest.mark.parametrize(
    "settings", [{"factor": 0}, {"skipped_bars": -1}, {"horizon": 0}]
)
def test_rise_rule_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        RiseRule(**settings)
