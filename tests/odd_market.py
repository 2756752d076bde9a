"""Generate all eight input tables for a small market with a wide range of data quality issues.

All data is synthetic, including the deliberately malformed responses and files.
"""

import itertools
import json
import math
import random

from risecast.schemas import BAR_VALUE_COLUMNS, FEATURES
from tests.support import (
    make_date,
    make_delivery,
    make_timestamp,
    make_nested_row,
    make_past_score,
    make_response,
    make_vendor_bar,
)

HOT_CODE = "HOT"
EDGE_CASE_CODES = ["000001", "1", "qa7", "QA7", "QA7-B", "QA7.W", "a b+c%41", "é=ü"]
CODES = [HOT_CODE, *EDGE_CASE_CODES, *[f"QB{i}" for i in range(12)]]
SERIES_LENGTHS = dict(
    zip(CODES, itertools.cycle([70, 40, 1, 2, 3, 30, 5, 4, 14, 15, 100]))
)
EDGE_CASE_NUMBERS = [0.0, -0.0, -3.5, math.nan, math.inf, -math.inf]
MALFORMED_BODIES = [
    None,
    "",
    "<html>busy</html>",
    "[]",
    "null",
    '{"error":"later"}',
    '{"stocks":{},"chartlist":7}',
    '{"stocks":[],"chartlist":[]} and more',
    '{"stocks":[{"symbol":"CUT"}],"chartlist":[{"open":1',
]


def make_edge_case_tables(seed=7):
    rng = random.Random(seed)
    stored, updates = _make_deliveries(rng)
    return {
        "listing_pages": _make_pages(rng),
        "history_responses": _make_responses(rng),
        "raw_files": _files(rng),
        "daily_bars": stored,
        "bar_updates": updates,
        "training_rows": _make_training_rows(rng),
        "scoring_rows": _make_scoring_rows(rng),
        "past_scores": _make_past_scores(rng),
    }


def _random_walk(rng, length):
    """Yield (day number, bar values) pairs for a random price walk with date gaps."""
    day_number, close = rng.randrange(5), 10.0
    for _ in range(length):
        day_number += rng.choice([1, 1, 1, 1, 3])
        open_price = close
        close = round(close * rng.uniform(0.94, 1.07), 2)
        prices = [
            open_price,
            max(open_price, close) + 0.25,
            min(open_price, close) - 0.25,
            close,
        ]
        values = dict(
            zip(
                BAR_VALUE_COLUMNS,
                prices + [round(rng.gauss(0, 1), 1) for _ in range(4)],
            )
        )
        if rng.random() < 0.08:
            values[rng.choice(BAR_VALUE_COLUMNS)] = rng.choice(
                [*EDGE_CASE_NUMBERS, None]
            )
        yield day_number, values


def _make_deliveries(rng):
    bar_ids = itertools.count()
    stored, updates = [], []
    for code in CODES:
        for day_number, values in _random_walk(rng, SERIES_LENGTHS[code]):
            for version in range(5 if code == HOT_CODE else rng.choice([1, 1, 1, 2])):
                if version:
                    values = {**values, "close": round(rng.uniform(8, 13), 2)}
                delay_days = rng.choice([0, 0, 0, 0, 0, 1, 20, 45, -1])
                fetched_at = make_timestamp(
                    day_number + delay_days, rng.choice([0, 8, 8, 23.99])
                )
                row = make_delivery(
                    next(bar_ids), code, day_number, fetched_at=fetched_at, **values
                )
                is_update = day_number > 110 or rng.random() < 0.03
                (updates if is_update else stored).append(row)
    base_row = next(row for row in stored if row["code"] == "QB3")
    stored.append(
        {
            **base_row,
            "bar_id": next(bar_ids),
            "low": None,
            "fetched_at": make_timestamp(150),
        }
    )
    updates.append(
        {**base_row, "bar_id": next(bar_ids), "fetched_at": make_timestamp(151)}
    )
    updates.append(make_delivery(next(bar_ids), "000001", 200, high=None, volume=None))
    updates += [
        make_delivery(next(bar_ids), "NEW", day_number, 10.0 + day_number)
        for day_number in range(7)
    ]
    updates += rng.sample(stored, 10) + updates[:5]
    stored += rng.sample(stored, 30)
    rng.shuffle(stored)
    return stored, updates


def _make_json_bars(rng, length):
    bars = [
        make_vendor_bar(day_number, **values, volume=100)
        for day_number, values in _random_walk(rng, length)
    ]
    for bar in bars:
        if rng.random() < 0.01:
            bar[rng.choice(BAR_VALUE_COLUMNS)] = rng.choice(
                ["--", "NaN", "1.5", True, [1], {}]
            )
        if rng.random() < 0.005:
            del bar[rng.choice(BAR_VALUE_COLUMNS)]
        if rng.random() < 0.1:
            bar |= rng.choice(
                [{"open": 10}, {"Note": "ex"}, {"lots": None}, {"é": {"a": [1]}}]
            )
    if length > 3 and rng.random() < 0.3:
        bars[1:3] = [bars[2], bars[1], {**bars[1], "close": 9}]
    return bars


def _make_responses(rng):
    bodies = [(rng.choice(CODES), body) for body in MALFORMED_BODIES] + [
        ("FAILING", None)
    ]
    for symbol in [*CODES[:-2], "UNLISTED"]:
        bars = _make_json_bars(rng, SERIES_LENGTHS.get(symbol, 6))
        for _ in range(15 if symbol == HOT_CODE else rng.choice([1, 2, 3])):
            restated = [
                {**bar, "low": 7.5} if rng.random() < 0.1 else bar for bar in bars
            ]
            bodies.append(
                (symbol, restated[rng.randrange(2) : len(bars) - rng.randrange(2)])
            )
    for invalid_time in (None, 5, "2024-01-02", "Fri Feb 30 00:00:00 +0800 2024"):
        bodies.append(
            (
                rng.choice(CODES),
                [make_vendor_bar(0), make_vendor_bar(1, time=invalid_time)],
            )
        )
    bodies += [
        ("QB0", []),
        ("QB1", [make_vendor_bar(0), 3]),
        ("QB2", [None, make_vendor_bar(0)]),
    ]
    bodies.append(
        ("ZONED", [make_vendor_bar(0, time="Sun Mar 04 23:30:00 -1100 2024")])
    )
    rng.shuffle(bodies)
    return [
        make_response(fetch_id, symbol, body, make_timestamp(rng.randrange(3)))
        for fetch_id, (symbol, body) in enumerate(bodies)
    ]


def _make_pages(rng):
    def make_entry():
        symbol = rng.choice([*CODES, "FAILING", "NEVER", "ZONED", "QA7 ", None])
        name = rng.choice(["Acme ", 'Say "hi"', "名称", None])
        percent = rng.choice([1.5, 1.5, 10, -2.25, 0.0, None, "--", math.nan])
        return {
            "symbol": symbol,
            "code": rng.choice("0123"),
            "name": name,
            "percent": percent,
        }

    def make_body(count):
        return json.dumps(
            {"count": {"count": count}, "stocks": [make_entry() for _ in range(12)]}
        )

    pages = [(1, page_no, make_body(9000)) for page_no in range(1, 120)]
    for crawl_id, count in enumerate([61, 60, 12, 0, -5, None, "61", 61.5], start=2):
        pages += [(crawl_id, page_no, make_body(count)) for page_no in (0, 1, 1, 2, 4)]
    pages += [(20, 2, make_body(61)), (21, 1, '{"count":{"count":0},"stocks":[]}')]
    pages += [
        (rng.choice([2, 3, 20, 22]), 1, malformed) for malformed in MALFORMED_BODIES
    ]
    rng.shuffle(pages)
    return [
        {
            "page_id": page_id,
            "crawl_id": crawl_id,
            "page_no": page_no,
            "fetched_at": make_timestamp(rng.randrange(3), rng.choice([0, 23.9])),
            "body": text,
        }
        for page_id, (crawl_id, page_no, text) in enumerate(pages)
    ]


def _files(rng):
    def make_content(length):
        bars = _make_json_bars(rng, length)
        for day_number, bar in enumerate(bars):
            bar["time"] = rng.choice(
                [make_date(day_number).isoformat()] * 20 + ["2024-02-30", "x", None]
            )
        return json.dumps(bars) + rng.choice(["", "\n", "\n[]", "\r\nmore"])

    files = {
        f"raw_data/code={code}/{code}.json": make_content(SERIES_LENGTHS[code])
        for code in CODES
    }
    for path in (
        "code=QB0/again.json",
        "stray.json",
        "code=/a.json",
        "code=QB1/deep/a.json",
    ):
        files[f"raw_data/{path}"] = make_content(6)
    for i, malformed in enumerate(
        [*MALFORMED_BODIES, "[\n{}]", "[{}, 1]", "[null]", "[{}]"]
    ):
        files[f"raw_data/code=BROKEN{i}/a.json"] = malformed
    return [{"path": path, "content": text} for path, text in files.items()]


def _make_features(rng):
    values = [round(rng.gauss(0, 1), 1) for _ in FEATURES]
    if rng.random() < 0.2:
        values[rng.randrange(len(values))] = rng.choice([*EDGE_CASE_NUMBERS, None])
    return values


def _make_training_rows(rng):
    labels = [0.0] * 6 + [1.0] * 9 + [2.0, math.nan]
    rows = [
        make_nested_row(pos, code, _make_features(rng), label=rng.choice(labels))
        for code in CODES
        for pos in range(SERIES_LENGTHS[code])
    ]
    rows[0]["second"] = None
    return rows


def _make_scoring_rows(rng):
    bids = [rng.choice([9.0, 100.0, math.nan]) for _ in CODES]
    rows = [
        make_nested_row(
            SERIES_LENGTHS[code], code, _make_features(rng), bid=bid, target=1.1 * bid
        )
        for code, bid in zip(CODES, bids)
    ]
    rows[0]["first"] = None
    return rows


def _make_past_scores(rng):
    indexes = [f"7-{code}" for code in [*CODES, "NEW", "NO_BARS"]] + ["nodash", "7-"]
    indexes += [f"{pos}-{HOT_CODE}" for pos in range(10, 20)]
    invalid_overrides = [
        {"probability": []},
        {"probability": [0.5, None]},
        {"probability": [-0.5, 1.5]},
        {"probability": [math.nan, math.nan]},
        {"prediction": math.nan},
        {"prediction": 2.0},
        {"target": math.nan},
    ]
    rows = []
    for model, run_day in itertools.product(["forest", "007"], [0, 3, 20, 21, 50, 100]):
        for attempt in range(1, rng.choice([2, 3])):
            for index in rng.sample(indexes, 28):
                bid = round(rng.uniform(8, 12), 2)
                overrides = {"attempt": attempt, "bid": bid, "target": 1.1 * bid}
                overrides |= rng.choice(invalid_overrides) if rng.random() < 0.1 else {}
                rows.append(
                    make_past_score(
                        index, rng.randrange(17) / 16, model, run_day, **overrides
                    )
                )
    rows += [make_past_score(f"{pos}-QB1", 0.75, "crowded", 5) for pos in range(120)]
    rows.append(make_past_score("7-QB1", 0.25, "quiet", 5))
    return rows + rng.sample(rows, 20)
