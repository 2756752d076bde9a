"""Tests that source mixing meets the per-source targets set by capped water-filling."""

from collections import Counter

import pytest

from risecast.llm.mixing import mix_sources, repeat_rows
from tests.llm.support import (
    assert_extra_columns_preserved,
    assert_no_python_nodes,
    make_documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import collect_records


def make_source_rows(first_id, source, count, words=10):
    return [(first_id + i, "w " * words, source) for i in range(count)]


def sampled_by_source(rows):
    sampled_words = Counter()
    for row in rows:
        sampled_words[row["source"]] += row["taken"]
    return sampled_words


@pytest.mark.usefixtures("as_if_large")
def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # In code point order, Z, a, é, null get weights 5, 2, 1, 5. Z is capped at 300 of 60,000 words.
    # That raises a from 9,231 to 14,925, above its 12,000 cap. The remaining 47,700 are split 1:5.
    rows = make_source_rows(0, "Z", 10) + make_source_rows(100, "a", 400)
    rows += make_source_rows(1000, "é", 3590) + make_source_rows(5000, None, 2000)
    mixed_df = mix_sources(make_documents(spark, rows), (5, 2, 1))
    assert_no_python_nodes(mixed_df)
    result = collect_records(mixed_df)

    targets = {"Z": 300, "a": 12_000, "é": 7_950, None: 39_750}
    assert {row["source"]: row["target"] for row in result} == pytest.approx(targets)
    assert sampled_by_source(result) == pytest.approx(targets, abs=5)
    copies = {(row["source"], row["copies"]) for row in result}
    assert copies == {("Z", 3), ("a", 3), ("é", 0), ("é", 1), (None, 1), (None, 2)}
    repeat_counts = Counter(
        row["doc_id"] for row in collect_records(repeat_rows(mixed_df).select("doc_id"))
    )
    assert repeat_counts == Counter({row["doc_id"]: row["copies"] for row in result})


def test_mixing_edge_case_rows_is_independent_of_partitioning(spark):
    rows = (
        edge_case_rows()
        + make_source_rows(0, "a", 50, words=7)
        + make_source_rows(100, "unnamed", 5)
    )
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "size", "Target", "_plan", "_source"
    )
    weights = {"a": 1, "b": 1, "c": 200, None: 1}
    result = collect_records(mix_sources(docs_df, weights))
    repartitioned_result = collect_records(mix_sources(docs_df.repartition(5), weights))
    assert sorted(map(repr, result)) == sorted(map(repr, repartitioned_result))

    assert len(result) == len(rows)
    assert_extra_columns_preserved(result)
    assert all(
        row["size"] == len((row["text"] or "").encode().split()) for row in result
    )
    assert all(
        row["taken"] == row["size"] * row["copies"] <= 3 * row["size"] for row in result
    )
    sampled_words = sampled_by_source(result)
    assert sampled_words["unnamed"] == sampled_words[None] == 0
    [target] = {row["target"] for row in result if row["source"] == "a"}
    assert sampled_words["a"] == pytest.approx(target, abs=3.5)


def test_empty_input(spark):
    assert mix_sources(make_documents(spark, []), (5, 2, 1)).isEmpty()
