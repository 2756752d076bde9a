"""Tests that passage search limits Python worker count and memory without changing its results."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa

from risecast.llm import substrings, uncovered
from risecast.llm.words import WORD_CODE
from tests.llm.support import collect_by_doc_id, make_documents, random_text
from tests.llm.test_passage_work import RULES, WIDTH, make_single_cell_batch


def to_sorted_rows(batches):
    return sorted(tuple(row.values()) for batch in batches for row in batch.to_pylist())


def max_python_nodes_per_stage(plan):
    stack, max_count = [(-1, 0)], 0
    for indent, node in re.findall(
        r"^([ :+-]*)(?:\*\(\d+\) )?(\w+)", plan, re.MULTILINE
    ):
        while stack[-1][0] >= len(indent):
            stack.pop()
        count = 0 if "Exchange" in node else stack[-1][1] + ("Arrow" in node)
        stack.append((len(indent), count))
        max_count = max(max_count, count)
    return max_count


def test_uses_one_python_worker_per_task(spark, written_plans):
    docs_df = make_documents(
        spark, [(doc_id, random_text("copied", 60)) for doc_id in range(2)]
    )
    assert (
        collect_by_doc_id(substrings.remove_repeated_passages(docs_df))[1][
            "n_removed_words"
        ]
        == 60
    )
    assert max(map(max_python_nodes_per_stage, written_plans.values())) == 1


def test_peak_memory_is_bounded_for_full_cell_of_common_phrases():
    # Synthetic word codes: recurring phrases around one seed. The last window is an edited copy.
    rng = np.random.default_rng(0)
    count = 2 * uncovered.TILE_ROWS
    phrases = rng.integers(0, 1 << 16, (40_000, 11))
    windows = phrases[rng.integers(0, len(phrases), (count, WIDTH // 11))].reshape(
        count, WIDTH
    )
    windows[:, RULES.radius : RULES.radius + RULES.seed_words] = np.arange(
        RULES.seed_words
    )
    windows[-1] = windows[-2]
    windows[-1, RULES.radius - 1] ^= 1
    cell = make_single_cell_batch(windows).drop_columns("is_open")
    cell = cell.append_column("is_open", pa.array(np.arange(count) >= count - 1000))

    tracemalloc.start()
    try:
        actual = to_sorted_rows(uncovered._align_cells([cell], RULES))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual == [
        (count - 1, count - 1, count - 2, count - 2, 0, WIDTH, 0, WIDTH, 1)
    ]
    assert peak_bytes < 100e6


def test_results_are_independent_of_chunk_size(monkeypatch):
    # Synthetic word codes: edited copies of one text.
    rng = np.random.default_rng(1)
    text = rng.integers(0, 1 << 16, WIDTH)
    noise = rng.integers(0, 1 << 16, (80, WIDTH))
    is_outside_seed = abs(np.arange(WIDTH) - RULES.radius - 2) > 2
    cell = make_single_cell_batch(
        np.where((rng.random(noise.shape) < 0.12) & is_outside_seed, noise, text)
    )
    expected = to_sorted_rows(uncovered._align_cells([cell], RULES))

    monkeypatch.setattr(uncovered, "RUNS_AT_ONCE", 40)
    monkeypatch.setattr(uncovered, "PARTNERS_AT_ONCE", 3)
    monkeypatch.setattr(uncovered, "ROW_SETS_KEPT", 2)
    assert (
        len(expected) > 5
        and to_sorted_rows(uncovered._align_cells([cell], RULES)) == expected
    )


def test_passes_cover_each_assignment_once_without_splitting_cells(spark, monkeypatch):
    monkeypatch.setattr(uncovered, "TILE_ROWS", 10)
    # One seed in fifty documents, preceded by a different word in each.
    seeds = np.zeros(50, uncovered.SEED)
    seeds["doc_id"], seeds["key"] = np.arange(50), np.arange(1, 51) << 1 | 1
    matches_df = spark.createDataFrame(
        uncovered._match_seed_blocks(pa.table({"block": [seeds.tobytes()]}))
    )
    splits = [
        uncovered._assign_seeds_to_cells(matches_df, i, 3).drop("last_tile").collect()
        for i in range(3)
    ]
    passes = [
        pass_df.collect() for pass_df in uncovered._iter_cell_passes(matches_df, 40)
    ]
    expected = sorted(
        uncovered._assign_seeds_to_cells(matches_df).drop("last_tile").collect()
    )

    assert len(expected) == 50 * 5
    for chunks in (splits, passes):
        assert (
            sorted(assignment for chunk in chunks for assignment in chunk) == expected
        )
        assert (
            sum(len({assignment.cell for assignment in chunk}) for chunk in chunks)
            == 15
        )
        assert max(map(len, chunks)) < 100


def test_exact_run_fast_path_matches_full_alignment():
    # Synthetic word codes: excerpts of one text, some repetitive, edited, shifted or truncated.
    rng, rows = np.random.default_rng(2), []
    for doc_id in range(400):
        vocab_size = rng.choice([1, 4, 1 << 16], p=[0.1, 0.1, 0.8])
        text = rng.integers(0, vocab_size, 240)
        seeds = np.sort(
            rng.choice(np.arange(90, 140), rng.integers(1, 4), replace=False)
        )
        row = {"doc_id": doc_id}
        for prefix in ("", "source_"):
            is_noise = abs(np.arange(240) - 118) > rng.integers(22, 120)
            is_noise |= rng.random(240) < rng.choice([0, 0, 0.02])
            words = np.where(is_noise, rng.integers(0, vocab_size, 240), text)
            offset = rng.integers(0, 91)
            words = words[offset : rng.integers(135, 241)].astype(WORD_CODE)
            positions = seeds - offset
            positions[-1] += rng.random() < 0.1
            start = positions[0] - RULES.reach
            end = positions[-1] + RULES.seed_words + RULES.reach
            row[f"{prefix}position"] = positions.astype(np.int32)
            row[f"{prefix}codes"] = words[max(start, 0) : end].tobytes()
        rows.append(row)
    batch = pa.RecordBatch.from_pylist(rows)

    is_exact, _ = substrings._find_exact_runs(batch, RULES)
    expected = sorted(
        substrings._align_inexact_chains(batch, np.arange(len(batch)), RULES)
    )
    assert 50 < is_exact.sum() < 350
    assert (
        to_sorted_rows(substrings._align_chains([batch], ["doc_id"], RULES)) == expected
    )
