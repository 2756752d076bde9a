"""Tests that a near-duplicate passage is removed regardless of which seed remains intact."""

import random

import numpy as np

from risecast.llm.chaining import extension_edits
from risecast.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    collect_by_doc_id,
    make_documents,
    random_words,
    levenshtein,
    random_text,
)


def test_removes_passage_with_single_intact_seed(spark):
    rows = []
    for n in range(60):
        # Deliberately replace ten words so that only one five-word run stays intact.
        run_lengths = [4] * 10
        run_lengths.insert(random.Random(n).randrange(11), 5)
        keep_mask = [
            keep for length in run_lengths for keep in [True] * length + [False]
        ][:-1]
        passage = random_words(f"passage {n}", len(keep_mask))
        edited = [word if keep else "typo" for word, keep in zip(passage, keep_mask)]
        for doc_id, words in ((n, passage), (100 + n, edited)):
            text = [
                random_text(f"before {doc_id}", 30),
                *words,
                random_text(f"after {doc_id}", 30),
            ]
            rows.append((doc_id, " ".join(text)))
    result = collect_by_doc_id(remove_repeated_passages(make_documents(spark, rows)))
    for n in range(60):
        assert result[100 + n]["removed_spans"] == [{"start": 30, "end": 85}]
        assert (result[n]["n_removed_words"], result[n]["n_shared_words"]) == (0, 55)


def test_extension_edits_match_brute_force_search():
    a, b = np.random.default_rng(1).integers(0, 2, (2, 9, 200))
    for target, source, actual in zip(
        a.T.tolist(), b.T.tolist(), extension_edits(a, b, 3).T
    ):
        target, source = [7, 8, 9, *target], [7, 8, 9, *source]
        for i, edits in enumerate(actual):
            ends = [j for j in range(10) if target[i : i + 3] == source[j : j + 3]]
            distances = [levenshtein(target[: i + 3], source[: j + 3]) for j in ends]
            assert edits == min(distances, default=np.inf)
