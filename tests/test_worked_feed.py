"""Test listing and history queries against hand-calculated results. All responses are synthetic."""

import json
import math

from tests.support import (
    make_date,
    make_timestamp,
    make_past_score,
    make_response,
    make_vendor_bar,
)


def make_page(page_id, crawl_id, page_no, stocks, count=0, fetch_day=0):
    entries = [
        dict(zip(("symbol", "name", "percent", "code"), stock))
        for stock in stocks or ()
    ]
    body = (
        json.dumps({"count": {"count": count}, "stocks": entries})
        if stocks
        else "<html>"
    )
    keys = {"page_id": page_id, "crawl_id": crawl_id, "page_no": page_no}
    return {**keys, "fetched_at": make_timestamp(fetch_day), "body": body}


PAGES = [
    make_page(1, 1, 1, [("REPLACED", "r", 9.0)], count=99),
    make_page(
        2,
        1,
        1,
        [("A", "old", 2.0, "1"), ("a", "lower", 5.0), (None, "none", 7.0)],
        count=61,
    ),
    make_page(3, 1, 1, None),
    make_page(4, 1, 3, [("B", "b", 5.0), ("A", "mid", 1.0, "1"), ("N", "n", "--")]),
    make_page(5, 1, 4, [("SURPLUS", "s", 9.0)]),
    make_page(6, 2, 1, [("A", "new ", -1.0, "01")], count=1, fetch_day=3),
    make_page(7, 3, 2, [("HEADLESS", "h", 9.0)]),
]


def test_symbol_list(worked):
    assert worked("symbol_list", listing_pages=PAGES) == [
        ("A", "01", "new ", 2, make_date(0), make_date(3)),
        ("B", None, "b", 1, make_date(0), make_date(0)),
        ("N", None, "n", 1, make_date(0), make_date(0)),
        ("a", None, "lower", 1, make_date(0), make_date(0)),
    ]


def test_listing_crawl_audit(worked):
    assert worked("listing_crawl_audit", listing_pages=PAGES) == [
        (1, 5, 1, 61, 3, 1, 1, 5, 4, False),
        (2, 1, 0, 1, 1, 0, 0, 1, 1, True),
        (3, 1, 0, None, None, None, None, None, None, False),
    ]


def test_listing_top_movers(worked):
    assert worked("listing_top_movers", listing_pages=PAGES) == [
        (make_date(0), 1, "B", "b", 5.0),
        (make_date(0), 2, "a", "lower", 5.0),
        (make_date(0), 3, "A", "mid", 1.0),
        (make_date(3), 1, "A", "new ", -1.0),
    ]


def test_history_field_census(worked):
    responses = [
        make_response(
            1, "A", [{"open": 1, "note": "x"}, {"open": math.nan}, {"open": None}]
        ),
        make_response(2, "B", [{"open": "--"}]),
        make_response(3, "C", [{"open": 1}, 7]),
    ]
    assert worked("history_field_census", history_responses=responses) == [
        ("note", 1, 3, 0, 0, 1, 1),
        ("open", 4, 0, 1, 2, 1, 2),
    ]


VALID_BODY = json.dumps({"chartlist": [make_vendor_bar(9)]})
RESPONSES = [
    make_response(1, "A", [make_vendor_bar(1), make_vendor_bar(0), make_vendor_bar(0)]),
    make_response(2, "A", [json.dumps(make_vendor_bar(0))]),
    make_response(3, "A", VALID_BODY + '],"k":[1'),
    make_response(4, "A", VALID_BODY + "]}"),
    make_response(5, "A", [make_vendor_bar(0, math.nan), 3, make_vendor_bar(1)]),
    make_response(6, "B", []),
    make_response(7, "N", '{"error":"busy"}'),
    make_response(8, "UNLISTED", [make_vendor_bar(0)]),
]


def test_history_response_audit(worked):
    assert worked("history_response_audit", history_responses=RESPONSES) == [
        (1, "A", "ok", 3, 0, 2, True),
        (2, "A", "bad_time", 1, 1, 0, False),
        (3, "A", "unreadable", None, None, None, False),
        (4, "A", "unreadable", None, None, None, False),
        (5, "A", "bad_time", 3, 1, 0, False),
        (6, "B", "empty", 0, 0, 0, True),
        (7, "N", "no_chartlist", None, None, None, False),
        (8, "UNLISTED", "ok", 1, 0, 0, True),
    ]


def test_symbol_history_coverage(worked):
    assert worked(
        "symbol_history_coverage", listing_pages=PAGES, history_responses=RESPONSES
    ) == [
        ("A", "stored", 5, 3),
        ("B", "empty", 1, 0),
        ("N", "failed", 1, None),
        ("UNLISTED", "unlisted", 1, 1),
        ("a", "missing", 0, None),
    ]


def test_history_restatements(worked):
    original_bars = [
        make_vendor_bar(0),
        make_vendor_bar(1, math.nan),
        make_vendor_bar(2, 0.0),
        make_vendor_bar(3, 5.0),
    ]
    restated_bars = [
        make_vendor_bar(1, math.nan),
        make_vendor_bar(2, -0.0),
        make_vendor_bar(3, 5),
        make_vendor_bar(3, 6),
    ]
    responses = [
        make_response(9, "A", original_bars, make_timestamp(1)),
        make_response(2, "A", "cut off", make_timestamp(2)),
        make_response(
            3,
            "A",
            [*restated_bars, make_vendor_bar(4), make_vendor_bar(5)],
            make_timestamp(3),
        ),
        make_response(4, "A", [], make_timestamp(3)),
        make_response(5, "ONCE", original_bars),
    ]
    assert worked("history_restatements", history_responses=responses) == [
        (3, 9, "A", 2, 1, 1, 2),
        (4, 3, "A", 0, 5, 0, 0),
    ]


def test_top_signals(worked):
    scores = [make_past_score(f"{n:02}-B-X", 0.6) for n in range(25)]
    scores += [
        make_past_score("1-A", 0.9),
        make_past_score("1-A", 0.9),
        make_past_score("1-N", 0.4),
    ]
    rows = worked(
        "top_signals", "place", "index", "name", past_scores=scores, listing_pages=PAGES
    )
    assert rows == [
        (1, "1-A", "new "),
        *((n + 2, f"{n:02}-B-X", None) for n in range(19)),
    ]
