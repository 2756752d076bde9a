"""Tests that similarity is measured over the whole passage, even when edits are clustered."""

import pytest

from risecast.llm.chaining import align_chain


@pytest.mark.parametrize(
    "head, put_in, left_out, tail",
    [(20, 10, 10, 45), (45, 21, 0, 45), (8, 12, 12, 40), (45, 0, 18, 45)],
)
@pytest.mark.parametrize("seeded", [slice(0, 2), slice(0, 1), slice(1, 2)])
def test_edited_sentence_does_not_split_passage(head, put_in, left_out, tail, seeded):
    source = list(range(head + left_out + tail))
    words = source[:head] + [-1] * put_in + source[-tail:]
    chain = [(head - 5, head - 5), (head + put_in, head + left_out)][seeded]
    alignments = align_chain(words, source, chain, 5, reach=66, min_similarity=0.8)
    assert list(alignments) == [(0, len(words), 0, len(source), max(put_in, left_out))]


def test_chain_below_similarity_threshold_yields_similar_segments():
    source = list(range(175))
    words = [-1 if 20 <= word < 30 or 75 <= word < 170 else word for word in source]
    chain = [(10, 10), (35, 35), (170, 170)]
    alignments = align_chain(words, source, chain, 5, reach=66, min_similarity=0.8)
    assert list(alignments) == [(0, 75, 0, 75, 10), (170, 175, 170, 175, 0)]
