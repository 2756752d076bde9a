"""Check token counts against the tokenizers library."""

import json
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from risecast.llm import memo
from risecast.llm.queries import TOKENIZER
from risecast.llm.tokens import TokenCounter, count_tokens, resolve_tokenizer_path
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import collect_records

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|startoftext|>",
    "'s",
    "'LL",
    "the",
    "Σ",
    "İ",
    "12",
]
SPACES = [*" \t\n\r\v\f\x1c\x85  ", "́"]


@cache
def load_tokenizers(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    return TokenCounter(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_token_count(name, text):
    return len(load_tokenizers(name)[1].encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS + SPACES) | st.text(max_size=6), max_size=12
    ).map("".join)
)
def test_token_count_matches_library_for_arbitrary_text(name, text):
    assert load_tokenizers(name)[0].count(text.encode()) == reference_token_count(
        name, text
    )


def test_whole_tokens_exclude_vocabulary_entries_unreachable_by_merges():
    vocabulary = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    counter = TokenCounter(tokenizer.to_str())
    assert counter.whole_tokens == {"a", "b", "c", "ab", "bc"}
    assert counter.count(b"abc bc") == 3


def test_rejects_tokenizer_with_bpe_dropout():
    with pytest.raises(ValueError, match="dropout"):
        TokenCounter(
            json.dumps({"added_tokens": [], "model": {"type": "BPE", "dropout": 0.1}})
        )


def test_word_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(memo, "MAX_WORDS", 3)
    length_cache = memo.WordCache(len)
    assert [length_cache["x" * size] for size in range(100)] == list(range(100))
    assert len(length_cache) <= 3


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*edge_case_rows(), (1, "a<|endoftext|>b", "a")]
    docs_df = with_conflicting_columns(make_documents(spark, rows), "n_tokens")
    result = collect_records(count_tokens(docs_df, resolve_tokenizer_path(TOKENIZER)))
    assert [row["n_tokens"] for row in result] == [
        reference_token_count(TOKENIZER, r[1]) for r in rows
    ]
    assert_extra_columns_preserved(result)
    assert count_tokens(docs_df.limit(0), resolve_tokenizer_path(TOKENIZER)).isEmpty()
