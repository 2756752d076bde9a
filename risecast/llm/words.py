"""Vectorised hashing of words and word windows, without creating a Python object per word."""

import re
from functools import cache

import numpy as np
from xxhash import xxh64_intdigest

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finaliser constants.
BASE = 0x9E3779B97F4A7C15
FIRST_MIX = 0xBF58476D1CE4E5B9
SECOND_MIX = 0x94D049BB133111EB
LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
PADDING = b" " * 8
# Alignment compares 16-bit word codes, so collisions hide one edit in 65,536.
WORD_CODE = np.dtype("<u2")


class Words:
    """A batch of UTF-8 texts tokenised into words, indexed consecutively across texts.

    ``separators`` is the body of an ASCII regex character class and must include the space.
    """

    def __init__(self, texts: list[bytes], separators: str) -> None:
        self.data = b" ".join([PADDING, *texts, PADDING])
        in_word = np.frombuffer(
            self.data.translate(_word_byte_table(separators)), np.bool_
        )
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        text_starts = np.cumsum([len(PADDING) + 1, *(len(text) + 1 for text in texts)])
        # Text t spans the word indices [bounds[t], bounds[t + 1]).
        self.bounds = np.searchsorted(self.starts, text_starts)
        self.counts = np.diff(self.bounds)
        self.text_no = np.repeat(np.arange(len(texts)), self.counts)
        self.position = np.arange(len(self.starts)) - self.bounds[self.text_no]

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return self.counts[self.text_no] - self.position

    def joined(self, first: int, count: int) -> bytes:
        """Join ``count`` consecutive words from index ``first`` with single spaces."""
        starts = self.starts[first : first + count]
        ends = self.ends[first : first + count]
        return b" ".join(
            [self.data[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        )

    def hashes(self) -> np.ndarray:
        """Hash each word to 64 bits using two 8-byte loads, or individually if over 16 bytes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        head = uint64_view[self.starts] & LOW_BYTES[np.minimum(lengths, 8)]
        tail = uint64_view[self.ends - 8] * (lengths > 8)
        hashes = mixed(mixed(head + lengths.astype(np.uint64) * np.uint64(BASE)) ^ tail)
        long_idx = np.flatnonzero(lengths > 16)
        spans = zip(self.starts[long_idx].tolist(), self.ends[long_idx].tolist())
        hashes[long_idx] = np.fromiter(
            (xxh64_intdigest(self.data[a:b]) for a, b in spans), np.uint64
        )
        return hashes


class RollingHash:
    """Polynomial rolling hash for windows of any length, backed by precomputed prefix sums."""

    def __init__(self, word_hashes: np.ndarray) -> None:
        count = len(word_hashes)
        self._sums = np.zeros(count + 1, np.uint64)
        np.cumsum(
            word_hashes * np.full(count, BASE, np.uint64).cumprod(), out=self._sums[1:]
        )
        self._rewind = np.full(count, pow(BASE, -1, 1 << 64), np.uint64).cumprod()

    def of(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Return the hash of the ``length``-word window at each index in ``starts``."""
        return (self._sums[starts + length] - self._sums[starts]) * self._rewind[starts]


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(FIRST_MIX)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(SECOND_MIX)
    return values ^ (values >> np.uint64(31))


@cache
def _word_byte_table(separators: str) -> bytes:
    return bytes(not re.match(f"[{separators}]", chr(byte)) for byte in range(256))
