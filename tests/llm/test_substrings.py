"""Passages repeated across documents are removed from all but the first document."""

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from risecast.llm import salting
from risecast.llm.chaining import (
    PrefixMaxTree,
    align_chain,
    build_collinear_chains,
    edit_distance,
)
from risecast.llm.corpus import read_corpus
from risecast.llm.queries import deduplicated_passages
from risecast.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    assert_extra_columns_preserved,
    collect_by_doc_id,
    make_documents,
    random_words,
    levenshtein,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_records

short_word_lists = st.lists(st.integers(0, 2), max_size=12)
hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(short_word_lists, short_word_lists, st.integers(0, 8))
def test_edit_distance(a, b, limit):
    assert edit_distance(a, b, limit) == min(levenshtein(a, b), limit + 1)


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 9), st.integers(1, 99))), st.integers(0, 10))
def test_prefix_maximum(entries, end):
    tree = PrefixMaxTree(10, least=(0,))
    for index, value in entries:
        tree.enter(index, (value,))
    assert tree.below(end) == (
        max((value for pos, value in entries if pos < end), default=0),
    )


@hypothesis_settings
@given(st.sets(st.tuples(st.integers(0, 60), st.integers(0, 60)), max_size=30))
def test_every_match_is_in_one_ordered_chain(matches):
    chains = build_collinear_chains(list(matches), max_gap=20)
    assert sorted(match for chain in chains for match in chain) == sorted(matches)
    gaps = [
        (c - a, d - b) for chain in chains for (a, b), (c, d) in zip(chain, chain[1:])
    ]
    assert all(0 < x <= 20 and 0 < y <= 20 for x, y in gaps)


def test_chain_excludes_crossing_and_distant_matches():
    diagonal = [(0, 100), (10, 110), (20, 121), (30, 131)]
    chains = build_collinear_chains([*diagonal, (15, 5), (900, 1000)], max_gap=50)
    assert chains[0] == diagonal and sorted(chains[1:]) == [[(15, 5)], [(900, 1000)]]


@hypothesis_settings
@given(
    st.sets(st.integers(0, 119), max_size=40), st.sets(st.integers(0, 119), max_size=10)
)
def test_aligned_passages_satisfy_edit_bound_and_min_similarity(replaced, deleted):
    source = list(range(120))
    words = [-1 if word in replaced else word for word in source if word not in deleted]
    chain = [
        (pos, word) for pos, word in enumerate(words) if word >= 0 and word % 7 == 0
    ]
    for passage in align_chain(words, source, chain, 5, reach=30, min_similarity=0.8):
        copy_words = words[passage.start : passage.end]
        source_words = source[passage.source_start : passage.source_end]
        assert (
            levenshtein(copy_words, source_words)
            <= passage.edits
            <= len(copy_words) / 5
        )


def test_off_diagonal_anchor_does_not_truncate_exact_match():
    words = [0, 0, 0, 0, 0, 0, 0, *range(1, 60)]
    source = [*words[:7], 0, 0, 0, 0, 0, 0, 0, *words[7:]]
    prefix = list(range(100, 160))
    chain = [(0, 0), (55, 55), (60, 67), (61, 68)]
    passages = align_chain(
        prefix + words, prefix + source, chain, 5, reach=66, min_similarity=0.8
    )
    assert max(passage.end for passage in passages) == len(prefix + words)
    chain = [(0, 0), (55, 55), (60, 68)]
    passages = align_chain(
        prefix + source, prefix + source, chain, 5, reach=66, min_similarity=0.8
    )
    assert max(passage.end for passage in passages) == 60 + 66


def test_salted_join_returns_each_duplicate_key_row_once(spark, monkeypatch):
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(salting, "MAX_SALTED_KEYS", 4)
    df = spark.range(100).selectExpr("id", "int(sqrt(id)) AS key")
    joined_df = salting.find_duplicate_key_rows(
        df, ["key"], ["id"], F.min("id").alias("least")
    )
    expected_df = df.filter("id > 0").selectExpr("*", "key * key AS least")
    assert_same_rows(collect_records(joined_df), collect_records(expected_df))


def test_removes_injected_duplicate_passages_among_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(salting, "MAX_SALTED_KEYS", 8)
    passage = random_words("passage", 120)
    second_passage = random_words("second", 60)
    # Deliberately corrupt the copy: replace every twelfth word, delete one and insert one.
    edited = ["typo" if pos % 12 == 6 else word for pos, word in enumerate(passage)]
    edited = edited[:25] + edited[26:85] + ["extra"] + edited[85:]

    def make_row(doc_id, *bodies):
        padding = [random_text(f"{doc_id} {pos}", 30) for pos in range(len(bodies) + 1)]
        segments = [
            f"{prefix} {' '.join(body)}\n" for prefix, body in zip(padding, bodies)
        ]
        return doc_id, "".join(segments) + padding[-1], "web"

    # The first document contains every 5-gram of the second passage as a separate fragment.
    shingles = [second_passage[pos : pos + 5] for pos in reversed(range(56))]
    rows = [
        make_row(0, *shingles),
        make_row(1, passage),
        make_row(2, passage),
        make_row(3, edited),
    ]
    rows += [
        make_row(4, passage[:49]),
        make_row(5, passage[10:60]),
        make_row(6, second_passage),
    ]
    rows += [
        make_row(7, second_passage, passage, second_passage),
        make_row(7, second_passage, passage, second_passage),
    ]
    rows += [
        make_row(8, *[random_words("own", 60)] * 2),
        (None, " ".join(passage), "web"),
    ]
    rows += [
        (doc_id, " ".join(passage), "web") for doc_id in range(100, 160)
    ] + edge_case_rows()
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "clean_text", "seed", "_found", "codes"
    )
    result = collect_records(remove_repeated_passages(docs_df))
    assert Counter((r["doc_id"], r["text"], r["source"]) for r in result) == Counter(
        rows
    )
    assert_extra_columns_preserved(result)

    modified = {r["doc_id"]: r for r in result if r["n_removed_words"]}
    assert {
        doc_id: [tuple(span.values()) for span in r["removed_spans"]]
        for doc_id, r in modified.items()
    } == {
        2: [(30, 150)],
        3: [(30, 150)],
        5: [(30, 80)],
        7: [(30, 90), (120, 240), (270, 330)],
        **{doc_id: [(0, 120)] for doc_id in range(100, 160)},
    }
    assert modified[2]["clean_text"] == make_row(2, passage)[1].replace(
        " ".join(passage) + "\n", ""
    )
    assert (modified[7]["source_ids"], modified[100]["clean_text"]) == ([1, 6], "")
    unchanged = [r for r in result if not r["n_removed_words"]]
    assert all(r["clean_text"] == r["text"] for r in unchanged)
    shared_word_counts = {
        r["doc_id"]: r["n_shared_words"] for r in unchanged if r["n_shared_words"]
    }
    assert shared_word_counts == {1: 120, 6: 60}


def assert_duplicate_windows_removed(docs_df, result):
    """Check against a brute-force search of 50-word windows; return the number of documents with a repeat."""
    seen, n_docs_with_repeats = set(), 0
    for doc_id, row in sorted(collect_by_doc_id(docs_df).items()):
        words = row["text"].encode().split()
        windows = [hash(tuple(words[pos : pos + 50])) for pos in range(len(words) - 49)]
        duplicate_positions = {
            pos + i
            for pos, window in enumerate(windows)
            if window in seen
            for i in range(50)
        }
        spans = result[doc_id]["removed_spans"]
        removed_positions = {
            pos for span in spans for pos in range(span["start"], span["end"])
        }
        assert duplicate_positions <= removed_positions, doc_id
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        assert result[doc_id]["clean_text"].encode().split() == remaining_words
        seen.update(windows)
        n_docs_with_repeats += bool(duplicate_positions)
    return n_docs_with_repeats


def test_detects_repeats_despite_earlier_fragments_and_periodic_text(spark):
    # Synthetic data: overlapping slices of a few passages and periodic phrases, most just too short to match.
    rng, passages, rows = random.Random(5), [], []
    for i in range(40):
        period = rng.choice([1, 1, 2, 3, 7, 75, 75])
        body = (random_words(f"body {i}", period) * 150)[: rng.choice([45, 75, 150])]
        passages.append(random_words(f"in {i}", 8) + body + random_words(f"out {i}", 8))
    for i in range(1200):
        passage = rng.choice(passages)
        length = rng.choice([40, 47, 49, 49, 50, 51, 54, 70, 120])
        start = rng.randint(0, max(0, len(passage) - length))
        prefix, suffix = (
            random_words(f"{side} {i}", rng.randrange(25)) for side in "ab"
        )
        rows.append((i, " ".join(prefix + passage[start : start + length] + suffix)))
    docs_df = make_documents(spark, rows)
    assert (
        assert_duplicate_windows_removed(
            docs_df, collect_by_doc_id(remove_repeated_passages(docs_df))
        )
        > 400
    )


def test_query_removes_every_previously_seen_fifty_word_window(spark, sample_dir):
    result = collect_by_doc_id(deduplicated_passages(spark, sample_dir))
    n_docs_with_repeats = assert_duplicate_windows_removed(
        read_corpus(spark, sample_dir), result
    )
    assert (
        0
        < n_docs_with_repeats
        <= sum(row["n_removed_words"] > 0 for row in result.values())
        < 1.5 * n_docs_with_repeats
    )


def test_empty_input(spark):
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()
