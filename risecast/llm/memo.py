"""Memoize expensive per-word computations in bounded memory."""

from collections.abc import Callable

MAX_WORDS = 500_000
MAX_WORD_LENGTH = 48


class WordCache(dict):
    """A dict that computes missing values and clears itself when full.

    Unlike ``lru_cache``, a cache hit is a plain dict lookup, and long keys are never cached.
    """

    def __init__(self, compute: Callable) -> None:
        super().__init__()
        self._compute = compute

    def __missing__(self, word):
        value = self._compute(word)
        if len(word) <= MAX_WORD_LENGTH:
            if len(self) >= MAX_WORDS:
                self.clear()
            self[word] = value
        return value
