"""Find exact and near-duplicate passages across documents and keep only the first occurrence.

1. Seeding: select the minimizer (lowest hash) of every ``seed_spacing`` consecutive k-mers.
   Identical text produces identical seeds, regardless of its position.
2. Matching: join each shared seed to its first occurrence in the corpus rather than to all others,
   so a passage in n documents costs n matches. A common k-mer may first occur in unrelated text, so
   the seed is also joined to its first occurrence with the same context (the following words). If
   those two texts diverge within a passage's length, join each window around the seed separately.
3. Chaining: build collinear chains from the matches of each document pair, with gap penalties.
4. Alignment: align each chain against the words of both documents.
5. Fallback: the steps above cheaply cover all exact duplicates and most near-duplicates.
   ``find_uncovered_passages`` searches all earlier documents for the rest, using every k-mer.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import islice
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from risecast.llm import spans
from risecast.llm.blocks import (
    Records,
    shuffle_records,
    find_duplicate_records,
    unpack_records,
)
from risecast.llm.chaining import (
    EXTENSION_EDIT_COST,
    Match,
    Passage,
    align_chain,
    build_collinear_chains,
    exact_extensions,
)
from risecast.llm.corpus import WHITE_SPACE, unique_column_name, text_or_empty
from risecast.llm.salting import find_duplicate_key_rows
from risecast.llm.tasks import Batches, map_batches, map_texts, iter_chunks, text_bytes
from risecast.llm.uncovered import find_uncovered_passages
from risecast.llm.words import WORD_CODE, RollingHash, Words, mixed
from risecast.session import temporary_conf
from risecast.sources.scratch import materialize, materialize_step

LOCATION_COLUMNS = ("doc_id", "position")
LOCATION_FIELDS = [("doc_id", "<i8"), ("position", "<i4")]
SEED_DTYPE = np.dtype(
    [("seed", "<i8"), *LOCATION_FIELDS, ("context", "<i8"), ("surroundings", "<i4")]
)
WINDOW_DTYPE = np.dtype([("window", "<i8"), *LOCATION_FIELDS, ("lead", "<i4")])
MATCH_DTYPE = np.dtype(
    [*LOCATION_FIELDS, ("source_id", "<i8"), ("source_position", "<i4")]
)
# Sentinel for a seed too close to the end of its text to have a context (a 32-bit hash).
NO_CONTEXT = -(1 << 32)
# Each step is materialized, so its shuffle files can be deleted without waiting for GC.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A shuffled hash join avoids sorting when all partitions of one side fit the advisory size.
HASH_JOIN_THRESHOLD_CONF = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@dataclass(frozen=True)
class PassageRules:
    """Passage thresholds: at least ``min_words``, at most ``1 - min_similarity`` edits per word.

    An exact duplicate of ``min_words`` words is always found. A near-duplicate must contain
    ``seed_words`` consecutive unedited words, regardless of ``seed_spacing``.
    """

    min_words: int = 50
    min_similarity: float = 0.8
    seed_words: int = 5
    seed_spacing: int = 16

    def __post_init__(self) -> None:
        if not 1 <= self.seed_words <= self.context_words <= self.min_words:
            raise ValueError("a passage must have room for seed_spacing seeds")

    @property
    def context_words(self) -> int:
        """Minimum number of words from a passage's first seed to its end."""
        return self.min_words - self.seed_spacing + 1

    @property
    def reach(self) -> int:
        """Maximum number of words a passage is extended beyond its outermost seeds."""
        return self.min_words + self.seed_spacing

    @property
    def end_words(self) -> int:
        """Number of matching words required at each end of a passage."""
        return min(EXTENSION_EDIT_COST, self.seed_words)

    @property
    def radius(self) -> int:
        """Search radius around an isolated seed: a segment below ``min_words`` plus a gap."""
        max_edit_rate = 1 - self.min_similarity
        gap = round(
            2 * self.min_words * max_edit_rate / max(self.min_similarity, max_edit_rate)
        )
        return self.min_words + gap + self.seed_words


class ChainSides(NamedTuple):
    """One side (document or source) of a batch of chains, with flanking codes ordered outwards."""

    start: np.ndarray
    end: np.ndarray
    fits: np.ndarray
    before: np.ndarray
    inside: Iterator[bytes]
    after: np.ndarray


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove passages that also appear in a document with a lower ``doc_id``.

    Adds ``removed_spans`` (word positions), ``n_removed_words``, ``source_ids`` (the earlier
    documents), ``clean_text``, and ``n_shared_words``, which also counts words that are kept
    because they are the first occurrence.

    Duplicates within a document are kept. Null, empty and short texts are unchanged, as are rows
    with a null ``doc_id``, which cannot be ordered. Rows that share a ``doc_id`` are not compared
    with each other, and each is deduplicated based on its own text.
    """
    spark = docs.sparkSession
    with (
        temporary_conf(spark, SHUFFLE_CLEANUP_CONF, "true"),
        temporary_conf(
            spark, HASH_JOIN_THRESHOLD_CONF, spark.conf.get(PARTITION_SIZE_CONF)
        ),
    ):
        passages = materialize(find_repeated_passages(docs, rules), "passages")
    duplicate_spans = passages.select(
        _document_key("doc_id", "text_hash").alias("doc"), "start", "end", "source_id"
    )
    source_spans = passages.groupBy(
        _document_key("source_id", "source_text_hash").alias("doc"),
        F.col("source_start").alias("start"),
    ).agg(F.max("source_end").alias("end"))
    span = spans.span(F.col("start"), F.col("end"))
    summary_agg = F.struct(
        spans.merge_spans(
            F.collect_set(F.when(F.col("source_id").isNotNull(), span))
        ).alias("removed"),
        F.sort_array(F.collect_set("source_id")).alias("sources"),
        spans.count_span_words(spans.merge_spans(F.collect_set(span))).alias("shared"),
    )
    join_key = unique_column_name(docs, "key")
    summary_col = unique_column_name(docs, "found")
    all_spans = duplicate_spans.unionByName(source_spans, allowMissingColumns=True)
    doc_summaries = (
        all_spans.groupBy("doc").agg(summary_agg).toDF(join_key, summary_col)
    )

    summary = F.col(summary_col)
    removed = F.coalesce(summary["removed"], F.array())
    output_columns = {
        "removed_spans": removed,
        "n_removed_words": spans.count_span_words(removed),
        "source_ids": F.coalesce(summary["sources"], F.array()),
        "clean_text": spans.without(F.col("text").cast("string"), removed, WHITE_SPACE),
        "n_shared_words": F.coalesce(summary["shared"], F.lit(0)),
    }
    keyed_docs = docs.withColumn(
        join_key, _document_key("doc_id", F.xxhash64(text_or_empty()))
    )
    return (
        keyed_docs.join(doc_summaries, join_key, "left")
        .withColumns(output_columns)
        .drop(join_key, summary_col)
    )


def find_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return one row per alignment between a passage and an earlier (source) document.

    The columns are ``doc_id``, ``text_hash``, ``start`` and ``end`` (zero-based word offsets, end
    exclusive), ``source_id``, ``source_text_hash``, ``source_start``, ``source_end`` and ``edits``.
    """
    docs_with_id = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), "text"
    )
    coded = map_texts(docs_with_id, _encode_words, "codes binary")
    coded = coded.select(
        "doc_id", F.xxhash64(text_or_empty()).alias("text_hash"), "codes"
    )
    coded = materialize(coded, "word-codes")
    n_words = (
        coded.agg(F.sum(F.length("codes"))).first()[0] or 0
    ) // WORD_CODE.itemsize
    n_seeds = 2 * n_words // (rules.seed_spacing + 1)
    chained_passages = materialize_step(
        partial(_find_chained_passages, docs_with_id, coded, n_seeds, rules), "chained"
    )
    return chained_passages.union(
        find_uncovered_passages(coded, n_words, chained_passages, rules)
    ).distinct()


def _build_chains(
    docs: DataFrame, coded: DataFrame, n_seeds: int, rules: PassageRules
) -> DataFrame:
    """Match the sparse seeds (about ``n_seeds``) and chain them per document and source pair."""
    by_seed = _join_first_occurrences(docs, n_seeds, rules)
    # Two Python steps in one stage would double each executor's workers, which outlive the stage.
    by_window = materialize_step(
        partial(_join_first_windows, by_seed, coded, n_seeds, rules), "matches"
    )
    matches = (
        _places(by_seed)
        .union(by_window)
        .select(*LOCATION_COLUMNS, "first.*")
        .toDF(*MATCH_DTYPE.names)
        .filter("doc_id != source_id")
    )

    def chain_bucket(blocks: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _chain_pairs(
                [_group_by_document_pair(unpack_records(blocks, MATCH_DTYPE))], rules
            )
        )

    schema = (
        "doc_id long, source_id long, position array<int>, source_position array<int>"
    )
    return (
        shuffle_records(matches, _to_match_records, n_seeds)
        .groupBy("bucket")
        .applyInArrow(chain_bucket, schema)
    )


def _find_chained_passages(
    docs: DataFrame, coded: DataFrame, n_seeds: int, rules: PassageRules
) -> DataFrame:
    chains = materialize_step(
        partial(_build_chains, docs, coded, n_seeds, rules), "chains"
    )
    sources = coded.toDF("source_id", "source_text_hash", "source_codes")
    excerpts = (
        chains.join(coded, "doc_id")
        .withColumn("codes", _excerpt("codes", "position", rules))
        .join(sources, "source_id")
        .withColumn("source_codes", _excerpt("source_codes", "source_position", rules))
    )
    ids = ["doc_id", "text_hash", "source_id", "source_text_hash"]
    ddl_fields = [f"{name} long" for name in ids] + [
        f"{name} int" for name in Passage._fields
    ]
    align = partial(_align_chains, ids=ids, rules=rules)
    return map_batches(excerpts, align, ", ".join(ddl_fields))


def _join_first_occurrences(
    docs: DataFrame, n_seeds: int, rules: PassageRules
) -> DataFrame:
    """Join repeated seeds to their ``first`` occurrence, and again by context if that differs."""
    texts = docs.select("doc_id", text_bytes().alias("text"))
    find_seeds = partial(_find_seeds, rules=rules)
    by_seed = materialize_step(
        partial(find_duplicate_records, texts, find_seeds, SEED_DTYPE, n_seeds),
        "matches",
    )

    context_mismatches = by_seed.filter(
        f"context NOT IN ({NO_CONTEXT}, first.context)"
    ).drop("first")
    first = F.min(F.struct(*LOCATION_COLUMNS, "context", "surroundings")).alias("first")
    is_duplicate = F.struct(*LOCATION_COLUMNS) != F.struct(
        "first.doc_id", "first.position"
    )
    by_context = find_duplicate_key_rows(
        context_mismatches, ["seed", "context"], LOCATION_COLUMNS, first
    ).filter(is_duplicate)
    return by_seed.unionByName(materialize(by_context, "matches"))


def _join_first_windows(
    by_seed: DataFrame, coded: DataFrame, n_seeds: int, rules: PassageRules
) -> DataFrame:
    """Match on full windows for seeds whose first occurrence may be only a partial match.

    If a window is missing from the first occurrence of its seed and context, every document that
    contains it has different ``surroundings`` from that occurrence, so all are matched here. First
    occurrences are included so that a window they do contain is not assigned a second source.
    """
    same_context = by_seed.filter(
        f"context != {NO_CONTEXT} AND context = first.context"
    )
    diverging = same_context.filter("surroundings != first.surroundings")
    locations = _places(diverging).select(
        F.inline(F.array(F.struct(*LOCATION_COLUMNS), "first"))
    )
    seeds_by_doc = locations.groupBy("doc_id").agg(
        F.collect_set("position").alias("seeds")
    )
    texts = seeds_by_doc.join(coded.drop("text_hash"), "doc_id")
    windows = find_duplicate_records(
        texts, partial(_find_windows, rules=rules), WINDOW_DTYPE, n_seeds
    )
    return _places(windows, F.col("lead"))


def _places(matches: DataFrame, offset: Column | int = 0) -> DataFrame:
    """Select the locations of a match and its ``first`` occurrence, shifted by ``offset`` words."""
    position, first_position = (
        (F.col(name) + offset).alias("position")
        for name in ("position", "first.position")
    )
    return matches.select(
        "doc_id", position, F.struct("first.doc_id", first_position).alias("first")
    )


def _excerpt(codes: str, positions: str, rules: PassageRules) -> Column:
    """Slice the word codes around a chain to avoid shuffling a long document with every chain."""
    start = F.greatest(F.array_min(positions) - rules.reach, F.lit(0))
    end = F.array_max(positions) + rules.seed_words + rules.reach
    return F.col(codes).substr(
        start * WORD_CODE.itemsize + 1, (end - start) * WORD_CODE.itemsize
    )


def _document_key(doc_id: str, text_hash: Column | str) -> Column:
    return F.named_struct(
        F.lit("id"), F.col(doc_id).cast("long"), F.lit("content"), text_hash
    )


def _find_seeds(batches: Batches, rules: PassageRules) -> Records:
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            words = Words(batch["text"][chunk].to_pylist(), WHITE_SPACE)
            rolling_hash = RollingHash(words.hashes())
            remaining = words.remaining()
            positions = np.arange(len(remaining))
            kmers = mixed(
                rolling_hash.of(positions, np.minimum(remaining, rules.seed_words))
            )
            has_full_window = remaining >= rules.seed_spacing + rules.seed_words - 1
            seed_positions, first_windows, last_windows = _minimizers(
                kmers, positions[has_full_window], rules.seed_spacing
            )
            # The surroundings span all min_words windows whose leading k-mers select this seed.
            extent = np.minimum(
                remaining[first_windows], last_windows - first_windows + rules.min_words
            )
            surroundings = mixed(
                rolling_hash.of(first_windows, extent)
                + (seed_positions - first_windows).astype(np.uint64)
            )
            segment_starts = (
                seed_positions - words.position[seed_positions] % rules.seed_spacing
            )
            keep_mask = ~(
                _equals_both_neighbours(surroundings)
                & _equals_both_neighbours(segment_starts)
            )
            seed_positions = seed_positions[keep_mask]
            surroundings = surroundings[keep_mask]

            context = rolling_hash.of(
                seed_positions,
                np.minimum(remaining[seed_positions], rules.context_words),
            )
            lacks_context = remaining[seed_positions] < rules.context_words
            # A k-mer in a tandem repeat would match at every shift, so seed on its full context.
            seeds = np.where(
                _is_tandem_repeat(kmers, seed_positions, remaining, rules),
                context,
                kmers[seed_positions],
            )
            fields = [
                seeds.view(np.int64),
                batch["doc_id"][chunk].to_numpy()[words.text_no[seed_positions]],
                words.position[seed_positions],
                np.where(lacks_context, NO_CONTEXT, context.view(np.int64) >> 32),
                surroundings.astype(np.int32),
            ]
            yield np.rec.fromarrays(fields, SEED_DTYPE)


def _minimizers(
    hashes: np.ndarray, window_starts: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the distinct positions of the minimum hash in each window at ``window_starts``.

    Also returns the start of the first and last window that selected each position.
    """
    position_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    positions = (minima[window_starts] & position_mask).astype(np.int64)
    is_run_start = np.diff(positions, prepend=-1) != 0
    is_run_end = np.diff(positions, append=-1) != 0
    return (
        positions[is_run_start],
        window_starts[is_run_start],
        window_starts[is_run_end],
    )


def _equals_both_neighbours(values: np.ndarray) -> np.ndarray:
    """Return a mask of values equal to both neighbours, such as seeds in a long tandem repeat."""
    mask = np.zeros(len(values), np.bool_)
    mask[1:-1] = (values[1:-1] == values[:-2]) & (values[1:-1] == values[2:])
    return mask


def _is_tandem_repeat(
    kmers: np.ndarray,
    seed_positions: np.ndarray,
    remaining: np.ndarray,
    rules: PassageRules,
) -> np.ndarray:
    """Return a mask of the seed k-mers that recur shortly afterwards, within their context."""
    seed_kmers = kmers[seed_positions]
    is_repeat = np.zeros(len(seed_positions), np.bool_)
    max_shift = (
        np.minimum(remaining[seed_positions], rules.context_words) - rules.seed_words
    )
    for shift in range(1, rules.seed_spacing):
        is_repeat |= (kmers.take(seed_positions + shift, mode="clip") == seed_kmers) & (
            shift <= max_shift
        )
    return is_repeat


def _find_windows(batches: Batches, rules: PassageRules) -> Records:
    """Hash each ``min_words`` window that has a seed at offset ``lead`` from its start."""
    offsets = np.arange(rules.seed_spacing, dtype=np.int32)
    for batch in batches:
        for chunk in iter_chunks(batch["codes"]):
            texts = batch["codes"][chunk].to_pylist()
            seeds = batch["seeds"][chunk]
            bounds = np.cumsum([0, *map(len, texts)]) // WORD_CODE.itemsize
            doc_idx = np.repeat(np.arange(len(texts)), seeds.value_lengths().to_numpy())
            starts = seeds.flatten().to_numpy()[:, None] - offsets
            in_bounds = (starts >= 0) & (
                starts + rules.min_words <= np.diff(bounds)[doc_idx, None]
            )
            seed_idx, offset_idx = np.nonzero(in_bounds)
            unique_starts, unique_idx = np.unique(
                bounds[doc_idx[seed_idx]] + starts[in_bounds], return_index=True
            )
            codes = np.frombuffer(b"".join(texts), WORD_CODE).astype(np.uint64)
            fields = [
                RollingHash(mixed(codes))
                .of(unique_starts, rules.min_words)
                .view(np.int64),
                batch["doc_id"][chunk].to_numpy()[doc_idx[seed_idx[unique_idx]]],
                starts[in_bounds][unique_idx],
                offsets[offset_idx[unique_idx]],
            ]
            yield np.rec.fromarrays(fields, WINDOW_DTYPE)


def _encode_words(texts: list[bytes]) -> list[tuple[bytes]]:
    words = Words(texts, WHITE_SPACE)
    codes = words.hashes().astype(WORD_CODE)
    return [
        (codes[start:end].tobytes(),)
        for start, end in zip(words.bounds, words.bounds[1:])
    ]


def _to_match_records(batches: Batches) -> Records:
    for batch in batches:
        yield np.rec.fromarrays(
            [column.to_numpy() for column in batch.columns], MATCH_DTYPE
        )


def _group_by_document_pair(matches: np.ndarray) -> pa.RecordBatch:
    """Return one row per document and source pair, with its matches sorted and deduplicated."""
    ids = ["doc_id", "source_id"]
    position_cols = ["position", "source_position"]

    def is_group_start(names: list[str]) -> np.ndarray:
        return np.r_[
            True, np.any([np.diff(matches[name]) != 0 for name in names], axis=0)
        ]

    matches = matches.take(
        np.lexsort([matches[name] for name in reversed(ids + position_cols)])
    )
    matches = matches.compress(is_group_start(ids + position_cols))
    bounds = np.append(np.flatnonzero(is_group_start(ids)), len(matches)).astype(
        np.int32
    )
    position_lists = {
        name: pa.ListArray.from_arrays(bounds, matches[name].copy())
        for name in position_cols
    }
    return pa.record_batch(
        {name: matches[name][bounds[:-1]] for name in ids} | position_lists
    )


def _chain_pairs(batches: Batches, rules: PassageRules) -> Batches:
    for batch in batches:
        # Duplicate documents have identical matches, so cache their chains per batch.
        build_chains = cache(partial(build_collinear_chains, max_gap=2 * rules.reach))
        rows, offsets, chained_matches = [], [0], []
        for row, matches in enumerate(_matches_by_row(batch)):
            for chain in build_chains(matches):
                rows.append(row)
                chained_matches += chain
                offsets.append(len(chained_matches))
        if rows:
            position_lists = [
                pa.ListArray.from_arrays(offsets, side)
                for side in np.array(chained_matches, np.int32).T
            ]
            pairs = batch.select(["doc_id", "source_id"]).take(rows)
            yield pa.record_batch(
                [*pairs.columns, *position_lists], names=batch.schema.names
            )


def _align_chains(batches: Batches, ids: list[str], rules: PassageRules) -> Batches:
    for batch in filter(len, batches):
        is_exact, runs = _find_exact_runs(batch, rules)
        exact_rows = np.flatnonzero(
            is_exact & (runs[:, 1] - runs[:, 0] >= rules.min_words)
        )
        inexact_passages = _align_inexact_chains(
            batch, np.flatnonzero(~is_exact), rules
        )
        passages = np.vstack(
            [np.c_[exact_rows, runs[exact_rows]], *inexact_passages]
        ).astype(np.int32)
        if len(passages):
            columns = [*batch.select(ids).take(passages[:, 0]).columns, *passages.T[1:]]
            yield pa.record_batch(columns, names=[*ids, *Passage._fields])


def _find_exact_runs(
    batch: pa.RecordBatch, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of chains in an exact run that edits cannot extend, along with those runs.

    This is the fast path that covers most chains.
    """
    positions = [
        batch[name].flatten().to_numpy() for name in ("position", "source_position")
    ]
    bounds = np.r_[0, np.cumsum(batch["position"].value_lengths().to_numpy())]
    target = _extract_chain_sides(batch["codes"], positions[0], bounds, -1, rules)
    source = _extract_chain_sides(
        batch["source_codes"], positions[1], bounds, -2, rules
    )
    left_extension = exact_extensions(target.before, source.before)
    right_extension = exact_extensions(target.after, source.after)

    shifts = target.start - source.start
    is_on_diagonal = positions[0] - positions[1] == np.repeat(shifts, np.diff(bounds))
    is_exact = (
        np.logical_and.reduceat(is_on_diagonal, bounds[:-1])
        & (left_extension >= 0)
        & (right_extension >= 0)
    )
    is_exact &= target.fits & np.fromiter(
        map(eq, target.inside, source.inside), np.bool_
    )
    # Identical excerpts form one whole passage, even if a tandem repeat has shifted their seeds.
    has_same_offset = np.minimum(target.start, rules.reach) == np.minimum(
        source.start, rules.reach
    )
    is_exact &= has_same_offset | np.asarray(
        pc.not_equal(batch["codes"], batch["source_codes"])
    )
    endpoints = [
        end
        for side in (target, source)
        for end in (side.start - left_extension, side.end + right_extension)
    ]
    return is_exact, np.stack([*endpoints, np.zeros_like(left_extension)], axis=1)


def _extract_chain_sides(
    excerpts: pa.Array,
    positions: np.ndarray,
    bounds: np.ndarray,
    pad_value: int,
    rules: PassageRules,
) -> ChainSides:
    """Split excerpts at their chains' outermost seeds, using ``pad_value`` outside the text."""
    start = positions[bounds[:-1]]
    end = positions[bounds[1:] - 1] + rules.seed_words
    start_byte = np.minimum(start, rules.reach) * WORD_CODE.itemsize
    end_byte = start_byte + (end - start) * WORD_CODE.itemsize
    splits = list(zip(excerpts.to_pylist(), start_byte.tolist(), end_byte.tolist()))
    trailing_bytes = pc.binary_length(excerpts).to_numpy() - end_byte
    flank_bytes = rules.reach * WORD_CODE.itemsize

    def decode_flanks(flanks: list[bytes], step: int, sizes: np.ndarray) -> np.ndarray:
        codes = np.frombuffer(b"".join(flanks), WORD_CODE).reshape(-1, rules.reach)[
            :, ::step
        ]
        is_text = np.arange(0, flank_bytes, WORD_CODE.itemsize) < sizes[:, None]
        return np.where(is_text, codes, np.int32(pad_value))

    before = decode_flanks(
        [codes[:offset].rjust(flank_bytes) for codes, offset, _ in splits],
        -1,
        start_byte,
    )
    after = decode_flanks(
        [codes[offset:].ljust(flank_bytes) for codes, _, offset in splits],
        1,
        trailing_bytes,
    )
    return ChainSides(
        start,
        end,
        trailing_bytes >= 0,
        before,
        (codes[lo:hi] for codes, lo, hi in splits),
        after,
    )


def _align_inexact_chains(
    batch: pa.RecordBatch, rows: np.ndarray, rules: PassageRules
) -> Iterator[tuple[int, ...]]:
    """Align the chains at ``rows`` individually and yield each passage with its row index."""
    batch, align = batch.take(rows), cache(partial(_align_excerpts, rules=rules))
    excerpts = [batch[name].to_pylist() for name in ("codes", "source_codes")]
    for row, chain, codes, source_codes in zip(
        rows.tolist(), _matches_by_row(batch), *excerpts
    ):
        offset, source_offset = max(0, chain[0][0] - rules.reach), max(
            0, chain[0][1] - rules.reach
        )
        relative_chain = tuple(
            [(pos - offset, source_pos - source_offset) for pos, source_pos in chain]
        )
        for start, end, source_start, source_end, edits in align(
            codes, source_codes, relative_chain
        ):
            yield row, start + offset, end + offset, source_start + source_offset, source_end + source_offset, edits


def _align_excerpts(
    codes: bytes, source_codes: bytes, chain: tuple[Match, ...], rules: PassageRules
) -> list[Passage]:
    if codes == source_codes:
        length = len(codes) // WORD_CODE.itemsize
        passages = [Passage(0, length, 0, length, 0)]
    else:
        sequences = [
            np.frombuffer(side, WORD_CODE).tolist() for side in (codes, source_codes)
        ]
        passages = align_chain(
            *sequences, chain, rules.seed_words, rules.reach, rules.min_similarity
        )
    return [
        passage
        for passage in passages
        if passage.end - passage.start >= rules.min_words
    ]


def _matches_by_row(batch: pa.RecordBatch) -> list[tuple[Match, ...]]:
    positions = [
        batch[name].flatten().to_numpy().tolist()
        for name in ("position", "source_position")
    ]
    matches = zip(*positions)
    counts = batch["position"].value_lengths().to_numpy().tolist()
    return [tuple(islice(matches, count)) for count in counts]
