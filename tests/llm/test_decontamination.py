"""Tests for exact matching and removal of benchmark n-grams."""

import random
import re

import pytest

from risecast.llm import words
from risecast.llm.decontamination import WindowSet, find_contamination
from risecast.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap
from risecast.sources.tables import create_small_df
from tests.llm.support import (
    assert_extra_columns_preserved,
    run_corpus_sql,
    make_documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan, collect_records

ITEMS_SCHEMA = "item_id long, text string"


def reference_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_hits(text, items, ngram_size):
    doc_words = reference_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = reference_words(item_text)
        length = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + length])
            for i in range(len(item_words) - length + 1)
        }
        for i in range(len(doc_words) - length + 1) if length else []:
            if tuple(doc_words[i : i + length]) in ngrams:
                hit_positions.update(range(i, i + length))
                matched_ids.add(item_id)
    clean_words = [word for i, word in enumerate(doc_words) if i not in hit_positions]
    return (
        len(doc_words),
        len(hit_positions),
        sorted(str(x) for x in matched_ids - {None}),
        clean_words,
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, 200], ids=["one pass", "in shares"]
)
def test_hits_match_brute_force_search(spark, broadcast_bytes):
    rng = random.Random(9)
    fragments = ["a ", "A_", "b, ", "b\n", "é-", "É ", "7 ", "averyveryverylongword "]
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 40)), "web") for n in range(300)
    ] + edge_case_rows()
    items = [(10, "a b a b a 7")] * 2 + [(9, "B-A.b a"), (100, "É é"), (None, "7 7 7")]
    items += [(1, None), (2, "?!"), (3, "AVERYVERYVERYLONGWORD 7"), (4, "漢字")]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "n_hit", "Item_Ids", "_earlier"
    )
    result_df = find_contamination(
        docs_df, create_small_df(spark, items, ITEMS_SCHEMA), 4, broadcast_bytes
    )
    assert "Exchange" not in physical_plan(result_df)
    result = collect_records(result_df)

    assert (
        len(result) == len(rows)
        and 20 < sum(row["contaminated"] for row in result) < 280
    )
    for row in result:
        actual = (
            row["n_words"],
            row["n_hit"],
            row["item_ids"],
            reference_words(row["clean_text"]),
        )
        assert actual == reference_hits(row["text"], items, 4)
        assert row["contaminated"] == (row["clean_text"] != row["text"])
    assert_extra_columns_preserved(result)


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(words, "mixed", lambda values: values * 0)
    windows = WindowSet(["1", "2"], [b"red fox", b"old dog"], 2)
    assert windows.scan([b"a red dog", b"an old dog"]) == [
        (3, [], []),
        (3, [(1, 3)], ["2"]),
    ]


def test_empty_documents_or_empty_benchmark(spark):
    docs_df = make_documents(spark, [(1, "a b")])
    items_df = create_small_df(spark, [(1, "a b")], ITEMS_SCHEMA)
    assert find_contamination(docs_df.limit(0), items_df).isEmpty()
    [row] = collect_records(find_contamination(docs_df, items_df.limit(0)))
    assert (row["n_words"], row["contaminated"]) == (2, False)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(BENCHMARK_OVERLAP_SQL, sample_dir)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(collect_records(benchmark_overlap(spark, sample_dir)), expected)
