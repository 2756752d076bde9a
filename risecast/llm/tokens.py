"""Count BPE tokens exactly, skipping merges for pre-tokens known to be a single token.

A string in the vocabulary does not always encode to one token, as the merges may never produce it.
Each vocabulary string is therefore encoded once on its own, before any text is read. A pre-token
that matches a verified single-token string then counts as 1 without running any merges.
"""

import json
import os
import re
from functools import cached_property

from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from risecast.llm.memo import WordCache
from risecast.llm.tasks import map_texts

# Options that change how added tokens are matched. Only literal matching is supported.
MATCHING_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("name the folder of the tokenizers, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, matching the ``tokenizers`` library's count for the given JSON file.

    No tokens are added and no padding or truncation is applied, regardless of text length. A special
    token in the text counts as one token. Null and empty texts count as 0. Rows are processed
    independently, so there is no shuffle and duplicate rows are kept. The file only needs to exist
    on the driver; the broadcast size is bounded by the vocabulary.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        counter_bc = docs.sparkSession.sparkContext.broadcast(TokenCounter(file.read()))
    return map_texts(
        docs, lambda texts: zip(map(counter_bc.value.count, texts)), "n_tokens long"
    )


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode to a single token when used as a pre-token."""
    model = tokenizer.model
    suffix = model.end_of_word_suffix or ""
    vocab_strings = {token.removesuffix(suffix) for token in tokenizer.get_vocab(False)}
    return frozenset(
        string for string in vocab_strings if len(model.tokenize(string)) == 1
    )


class TokenCounter:
    """BPE token counter with a precomputed set of single-token strings."""

    def __init__(self, description: str) -> None:
        config = json.loads(description)
        added_tokens = config["added_tokens"]
        if config["model"]["type"] != "BPE" or config["model"].get("dropout"):
            raise ValueError("only BPE tokenizers without dropout can be counted")
        if any(token[option] for token in added_tokens for option in MATCHING_OPTIONS):
            raise ValueError(f"added tokens must not use {', '.join(MATCHING_OPTIONS)}")
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._tokenizer = Tokenizer.from_str(description)
        self.whole_tokens = find_single_token_strings(self._tokenizer)
        # If whitespace is only a delimiter, per-word counts can be cached and summed.
        probe = " a  b\t.\n.\r1\v1\f'"
        per_word_tokens = [
            token for word in probe.split() for token in self._pre_tokens(word)
        ]
        specials_lack_whitespace = not re.search(r"\s", "".join(special_tokens))
        self._by_word = (
            specials_lack_whitespace and self._pre_tokens(probe) == per_word_tokens
        )

    def count(self, text: bytes) -> int:
        if self._by_word:
            return sum(map(self._word_counts.__getitem__, text.split()))
        return self._count_afresh(text)

    @cached_property
    def _word_counts(self) -> WordCache:
        return WordCache(self._count_afresh)

    def _count_afresh(self, text: bytes) -> int:
        segments = self._special.split(text.decode(errors="replace"))
        tokenize = self._tokenizer.model.tokenize
        single_tokens = self.whole_tokens
        count = len(segments) - 1
        for segment in segments:
            for pre_token in self._pre_tokens(segment):
                count += 1 if pre_token in single_tokens else len(tokenize(pre_token))
        return count

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is None:
            return [text]
        return [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(text)]
