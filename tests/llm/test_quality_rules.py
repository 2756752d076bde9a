"""Tests for removing boilerplate lines and rejecting documents that are mostly boilerplate."""

import random
from collections import Counter

import pytest

from risecast.llm.quality_rules import apply_quality_rules
from risecast.llm.queries import QUALITY_VERDICTS_SQL, quality_verdicts
from tests.llm.support import (
    assert_extra_columns_preserved,
    assert_no_python_nodes,
    collect_by_doc_id,
    run_corpus_sql,
    make_documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_records


def reference_metrics(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    }


@pytest.mark.usefixtures("as_if_large")
def test_line_frequency_counts_distinct_documents_per_host(spark):
    def make_banner(page):
        return f"Page {page}: " + (
            "Accept all cookies!" if page % 2 else "ACCEPT  all cookies"
        )

    notice = random_text("notice", 100)
    rows = [
        (n, f"{make_banner(n)}\n{random_text(n, 40)}\n\n{notice}", None)
        for n in range(11)
    ]
    rows += [
        (20, f"{random_text(20, 19)}\n{make_banner(20)}", None),
        (21, f"{random_text(21, 30)}\n{notice}", None),
    ]
    rows += [
        (n, f"{make_banner(n)}\n{make_banner(n)}\n{random_text(n, 40)}", "ten")
        for n in range(30, 40)
    ]
    rows += [(n, random_text("copied", 40), "copies") for n in range(100, 300)]
    result_df = apply_quality_rules(make_documents(spark, rows))
    assert_no_python_nodes(result_df)
    result = collect_by_doc_id(result_df)

    assert result[3]["clean_text"] == random_text(3, 40) + "\n"
    assert (result[3]["n_removed_lines"], result[3]["n_removed_words"]) == (2, 105)
    assert {n for n, row in result.items() if row["n_removed_lines"]} == {
        *range(11),
        20,
        21,
    }
    assert {n for n, row in result.items() if not row["kept"]} == {20, 21}
    assert not any(row["base_failed"] for row in result.values())


def test_metrics_match_reference_for_edge_case_and_repetitive_rows(spark):
    rng = random.Random(5)
    fragments = ["a ", "a ", "a ", "a\n", "b| ", "\n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 70)), str(n)) for n in range(200)
    ] + edge_case_rows()
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "n_words", "KEPT", "_cut", "line", "doc"
    )
    result = collect_records(apply_quality_rules(docs_df))
    assert Counter(
        (r["doc_id"], r["clean_text"], r["source"]) for r in result
    ) == Counter(rows)
    for row in result:
        expected = reference_metrics(row["text"] or "")
        assert {name: row[name] for name in expected} == expected
        assert row["kept"] == (not row["base_failed"])
    assert_extra_columns_preserved(result)


def test_empty_input(spark):
    assert apply_quality_rules(make_documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(QUALITY_VERDICTS_SQL, sample_dir)
    assert_same_rows(collect_records(quality_verdicts(spark, sample_dir)), expected)
