"""Tests that passage search prunes rows that cannot affect its result."""

import random

import numpy as np
import pyarrow as pa
import pytest

from risecast.llm import blocks, uncovered
from risecast.llm.substrings import WINDOW_DTYPE, PassageRules
from risecast.llm.words import WORD_CODE

RULES = PassageRules()
WIDTH = 2 * RULES.radius + RULES.seed_words


def make_single_cell_batch(windows):
    count = len(windows)
    columns = {
        "cell": np.zeros(count, np.int64),
        "is_open": np.ones(count, np.bool_),
        "is_source": np.ones(count, np.bool_),
        "doc_id": np.arange(count),
        "text_hash": np.arange(count),
        "position": np.full(count, RULES.radius, np.int32),
        "before": (windows[:, RULES.radius - 1] + 1).astype(np.int32),
        "codes": [window.astype(WORD_CODE).tobytes() for window in windows],
    }
    return pa.record_batch(columns)


def test_common_line_and_distant_phrase_yield_no_candidate_pair(monkeypatch):
    # Synthetic word codes: all windows share a line and a phrase, and the last is an edited copy.
    windows = np.random.default_rng(0).integers(0, 1 << 16, (200, WIDTH))
    for shared_span in (slice(RULES.radius, RULES.radius + 22), slice(-4, None)):
        windows[:, shared_span] = windows[0, shared_span]
    windows[199] = windows[198]
    windows[199, RULES.radius - 1] ^= 1
    comparison_counts = []
    original_prefilter = uncovered._may_be_alike

    def prefilter_spy(targets, *args):
        comparison_counts.append(len(targets))
        return original_prefilter(targets, *args)

    monkeypatch.setattr(uncovered, "_may_be_alike", prefilter_spy)
    [actual] = uncovered._align_cells([make_single_cell_batch(windows)], RULES)
    assert [tuple(row.values()) for row in actual.to_pylist()] == [
        (199, 199, 198, 198, 0, WIDTH, 0, WIDTH, 1)
    ]
    # Only the copy and its source share the trigrams in between, so only they scan earlier windows.
    assert sum(comparison_counts) == 198 + 199


@pytest.mark.parametrize("share_of_one_word", [0, 0.9])
def test_candidate_pruning_matches_exhaustive_search(share_of_one_word):
    # Synthetic word codes: truncated copies of one text, edited to near the similarity threshold.
    rng = np.random.default_rng(3)
    text = rng.integers(0, 1 << 16, WIDTH)
    noise = rng.integers(0, 1 << 16, (150, WIDTH))
    distances = abs(np.arange(WIDTH) - RULES.radius - 2)
    is_edited = rng.random(noise.shape) < 0.11
    is_edited |= distances > rng.integers(15, 80, (150, 1))
    windows = np.where(is_edited & (distances > 2), noise, text).astype(np.int32)
    has_common_word = rng.random(150) < share_of_one_word
    prev_words = windows[:, RULES.radius - 1] = np.where(
        has_common_word, 999, np.arange(150)
    )

    trigrams_by_row = [
        [(pos < RULES.radius, *window[pos : pos + 3]) for pos in range(WIDTH - 2)]
        for window in windows.tolist()
    ]
    trigram_index, searches = {}, []
    for row, trigrams in enumerate(trigrams_by_row):
        candidates = sum(
            1 << other for other in range(row) if prev_words[other] != prev_words[row]
        )
        postings = [
            (pos, trigram_index.get(trigram, 0)) for pos, trigram in enumerate(trigrams)
        ]
        searches.append(uncovered.SeedSearch(row, 0, candidates, postings))
        trigram_index |= {
            trigram: trigram_index.get(trigram, 0) | 1 << row for trigram in trigrams
        }
    expected = sorted(uncovered._find_passages(searches, windows, RULES))

    [actual] = uncovered._align_cells([make_single_cell_batch(windows)], RULES)
    actual = actual.drop_columns(["text_hash", "source_text_hash"]).to_pylist()
    assert (
        len(expected) > 5 and sorted(tuple(row.values()) for row in actual) == expected
    )


def test_mid_line_seeds_are_assigned_only_to_tiles_with_candidates(spark, monkeypatch):
    monkeypatch.setattr(uncovered, "TILE_ROWS", 10)
    # One seed in fifty documents, preceded by the same word in all but document 25.
    seeds = np.zeros(50, uncovered.SEED)
    seeds["doc_id"], seeds["key"] = (
        np.arange(50),
        np.where(np.arange(50) == 25, 9, 7) << 1 | 1,
    )
    matches = uncovered._match_seed_blocks(pa.table({"block": [seeds.tobytes()]}))
    assignments = uncovered._assign_seeds_to_cells(
        spark.createDataFrame(matches)
    ).collect()
    pairs = {
        (target.doc_id, source.doc_id)
        for target in assignments
        for source in assignments
        if target.cell == source.cell and target.is_open and source.is_source
    }
    assert {(max(25, doc_id), min(25, doc_id)) for doc_id in range(50)} <= pairs
    assert len(assignments) == 49 + 5


def test_duplicates_map_to_first_occurrence_when_hot_key_is_salted(spark, monkeypatch):
    monkeypatch.setattr(blocks, "RECORDS_PER_BUCKET", 100)
    monkeypatch.setattr(blocks, "RECORDS_PER_SALT", 200)
    rng = random.Random(2)
    records = [
        (rng.choice([-1, rng.randrange(600)]), n // 3 - 200, n % 3, n % 7)
        for n in rng.sample(range(2000), 2000)
    ]

    def extract_records(batches):
        for batch in batches:
            yield np.array([records[i] for i in batch["id"].to_pylist()], WINDOW_DTYPE)

    duplicates = blocks.find_duplicate_records(
        spark.range(2000, numPartitions=6), extract_records, WINDOW_DTYPE, 1000
    ).collect()
    first_by_key = {record[0]: record[1:] for record in sorted(records, reverse=True)}
    assert sorted((*row[:-1], tuple(row.first)) for row in duplicates) == sorted(
        (*record, first_by_key[record[0]])
        for record in records
        if record[1:] != first_by_key[record[0]]
    )
