"""Detect benchmark passages in training documents and remove the matching spans or documents.

The hashes of the benchmark items' word windows (n-grams) are broadcast. Each task hashes its
documents' windows, looks them up, and verifies each hit word for word. Documents are never shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from risecast.llm import spans
from risecast.llm.corpus import unique_column_name
from risecast.llm.tasks import map_texts, text_bytes
from risecast.llm.words import RollingHash, Words
from risecast.sources.scratch import materialize

# All non-alphanumeric ASCII characters.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# A WindowSet is about six times the size of its source texts.
MAX_BROADCAST_TEXT_BYTES = 16 << 20
ITEM_OVERHEAD_BYTES = 32


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_broadcast_text_bytes: int = MAX_BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_spans``, ``item_ids``, ``n_hit``, ``contaminated`` and ``clean_text``.

    ``benchmark`` has ``item_id`` and ``text``. A-Z are lowercased, and words are split on
    non-alphanumeric ASCII characters. A window is ``window_words`` consecutive words of an item, or
    the whole item if it is shorter. Every word in a matching window counts as a hit and is removed
    from ``clean_text``. ``item_ids`` lists the matching items, sorted as strings.

    The benchmark size is computed first. If it exceeds ``max_broadcast_text_bytes``, the items are
    sharded and the documents are scanned once per shard, with the same result.

    Null and empty texts have no words in either input. Items with a null id produce hits but are
    not listed, and duplicate items are listed once. Each document is processed independently.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.length("text") + ITEM_OVERHEAD_BYTES)).first()[0] or 1
    )
    num_shards = math.ceil(total_bytes / max_broadcast_text_bytes)
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))

    result = _scan(docs, items.filter(shard_id == 0), window_words)
    for shard in range(1, num_shards):
        prev_col = unique_column_name(result, "earlier")
        result = materialize(
            result.withColumn(prev_col, F.struct("hit_spans", "item_ids")), "hits"
        )
        result = _scan(result, items.filter(shard_id == shard), window_words)
        merged = {
            "hit_spans": spans.merge_spans(
                F.concat("hit_spans", f"{prev_col}.hit_spans")
            ),
            "item_ids": F.sort_array(F.array_union("item_ids", f"{prev_col}.item_ids")),
        }
        result = result.withColumns(merged).drop(prev_col)

    hits = F.col("hit_spans")
    return result.withColumns(
        {
            "n_hit": spans.count_span_words(hits),
            "contaminated": F.size(hits) > 0,
            "clean_text": spans.without(F.col("text").cast("string"), hits, SEPARATORS),
        }
    )


class WindowSet:
    """Hash index of benchmark item windows, including the text needed to verify a hit."""

    def __init__(
        self, ids: list[str | None], texts: list[bytes], window_words: int
    ) -> None:
        raw = Words([text.lower() for text in texts], SEPARATORS)
        words = Words(list(map(raw.joined, raw.bounds, raw.counts)), SEPARATORS)
        starts = np.flatnonzero(
            (words.remaining() >= window_words) | (words.position == 0)
        )
        lengths = np.minimum(words.remaining()[starts], window_words)
        hashes = RollingHash(words.hashes()).of(starts, lengths)
        order = np.argsort(hashes)
        locations = [
            words.starts[starts],
            words.ends[starts + lengths - 1],
            words.text_no[starts],
        ]

        self._ids = ids
        self._text = words.data
        self._lengths = np.unique(lengths).tolist()
        self._hashes = hashes[order]
        self._places = np.stack(locations, 1)[order].astype(np.uint32)
        # Prefilter on the leading hash bits to reject nearly all windows with a single lookup.
        bits = max(20, len(hashes).bit_length() + 3)
        self._shift = np.uint64(64 - bits)
        self._occupied = np.zeros(1 << bits, np.bool_)
        self._occupied[hashes >> self._shift] = True

    def scan(self, texts: list[bytes]) -> list[tuple]:
        """Return the word count, disjoint hit spans and matching item ids for each text."""
        words = Words([text.lower() for text in texts], SEPARATORS)
        hit_spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        matched_ids: list[set] = [set() for _ in texts]
        verified: dict[bytes, set] = {}
        for word_index, length, window_hash in sorted(self._candidates(words)):
            window = words.joined(word_index, length)
            if window not in verified:
                verified[window] = self._items_with(window, np.uint64(window_hash))
            if verified[window]:
                text_index = words.text_no[word_index]
                start = int(words.position[word_index])
                matched_ids[text_index] |= verified[window]
                text_spans = hit_spans[text_index]
                end = start + length
                if text_spans and start <= text_spans[-1][1]:
                    text_spans[-1] = (text_spans[-1][0], max(text_spans[-1][1], end))
                else:
                    text_spans.append((start, end))
        ids = [sorted(items - {None}) for items in matched_ids]
        return list(zip(words.counts.tolist(), hit_spans, ids))

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield the start index, length and hash of each window whose hash is in the set."""
        rolling = RollingHash(words.hashes())
        remaining = words.remaining()
        for length in self._lengths:
            starts = np.flatnonzero(remaining >= length)
            hashes = rolling.of(starts, length)
            passes_prefilter = self._occupied[(hashes >> self._shift).astype(np.intp)]
            starts = starts[passes_prefilter]
            hashes = hashes[passes_prefilter]
            is_match = (
                self._hashes.take(self._hashes.searchsorted(hashes), mode="clip")
                == hashes
            )
            for start, window_hash in zip(
                starts[is_match].tolist(), hashes[is_match].tolist()
            ):
                yield start, length, window_hash

    def _items_with(self, window: bytes, window_hash: np.uint64) -> set:
        low, high = (
            self._hashes.searchsorted(window_hash, side) for side in ("left", "right")
        )
        locations = self._places[low:high].tolist()
        return {
            self._ids[i]
            for start, end, i in locations
            if self._text[start:end] == window
        }


def _scan(docs: DataFrame, benchmark_shard: DataFrame, window_words: int) -> DataFrame:
    items = benchmark_shard.collect()
    windows = WindowSet(
        [i.item_id for i in items], [bytes(i.text) for i in items], window_words
    )
    broadcast_windows = docs.sparkSession.sparkContext.broadcast(windows)
    schema = f"n_words long, hit_spans {spans.SPANS_TYPE}, item_ids array<string>"
    return map_texts(docs, lambda texts: broadcast_windows.value.scan(texts), schema)
