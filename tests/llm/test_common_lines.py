"""Tests that pairs sharing only boilerplate lines are pruned cheaply, with no false negatives."""

import numpy as np

from risecast.llm import uncovered
from risecast.llm.chaining import extension_edits
from risecast.llm.substrings import PassageRules

RULES = PassageRules()
WIDTH = 2 * RULES.radius + RULES.seed_words


def test_skips_alignment_of_windows_sharing_only_two_lines(monkeypatch):
    # Synthetic word codes: every window has the same two lines, and the last is an edited copy.
    windows = np.random.default_rng(0).integers(0, 1 << 16, (100, WIDTH), np.int32)
    for start in (RULES.radius, RULES.radius + 45):
        windows[:, start : start + 12] = windows[0, start : start + 12]
    windows[99] = windows[98]
    windows[99, 100] += 1
    alignment_counts = []

    def extension_edits_spy(targets, sources, end_words):
        alignment_counts.append(targets.shape[1])
        return extension_edits(targets, sources, end_words)

    monkeypatch.setattr(uncovered, "extension_edits", extension_edits_spy)
    earlier_rows_mask = (1 << 99) - 1
    search = uncovered.SeedSearch(
        99, 0, earlier_rows_mask, [(RULES.radius, earlier_rows_mask)]
    )
    assert list(uncovered._find_passages([search], windows, RULES)) == [
        (99, 98, 0, WIDTH, 0, WIDTH, 1)
    ]
    assert alignment_counts == [1, 1]


def test_missing_word_prefilter_has_no_false_negatives():
    rng = np.random.default_rng(1)
    sources, noise = rng.integers(0, 1 << 16, (2, 2000, WIDTH), np.int32)
    shifts = rng.choice([-1, 0, 1], sources.shape, p=[0.02, 0.96, 0.02]).cumsum(axis=1)
    positions = np.clip(
        np.arange(WIDTH) + shifts - shifts[:, [RULES.radius]], 0, WIDTH - 1
    )
    shifted = np.take_along_axis(sources, positions, axis=1)
    targets = np.where(rng.random(sources.shape) < 0.25, noise, shifted)

    is_similar = uncovered._are_similar(targets, sources, RULES)
    bitmaps = [
        uncovered._word_bitmaps(sources[:, side])
        for side in uncovered._context_slices(RULES)
    ]
    is_candidate = uncovered._may_be_alike(
        targets, np.arange(len(targets)), bitmaps, RULES
    )
    assert (
        is_similar.any() and is_candidate[is_similar].all() and not is_candidate.all()
    )
