"""Find duplicate passages in uncovered text by matching every k-mer against all earlier documents.

1. Every k-mer is a seed. A seed is "open" if no known passage covers it.
2. An open seed is paired with all its earlier occurrences. Pairs with the same preceding word
   already matched one position earlier, so each shared run is checked once. The occurrences of a
   frequent seed are split into tiles, and each pair of tiles forms a cell.
3. A passage starts and ends with a shared word trigram, and those trigrams are far apart. A seed's
   candidates are therefore limited to rows containing a possible boundary trigram, rather than all
   rows that share a line with it. Pairs with enough word overlap are then aligned in batches.

The fraction of repeated k-mers grows with the corpus, and each one is shuffled with its context.
Cells are therefore processed in passes whose size depends only on the corpus size.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import compress, islice, product
from operator import or_
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from risecast.llm import spans
from risecast.llm.blocks import BLOCKS, pack_records, run_starts, unpack_records
from risecast.llm.chaining import Passage, align_chain, extension_edits
from risecast.llm.tasks import Batches, map_batches, iter_chunks
from risecast.llm.words import BASE, WORD_CODE, mixed
from risecast.sources.scratch import cached, materialize, materialize_step

if TYPE_CHECKING:
    from risecast.llm.substrings import PassageRules

# To bound disk usage, seeds are shuffled in packed blocks, over several waves for a large corpus.
WAVES, SEEDS_PER_BUCKET = 4, 500_000
WORDS_PER_PARTITION = 4_000_000
# Each pass shuffles excerpts totalling twice the corpus word count, subject to this minimum.
CORPORA_PER_PASS = 2
MIN_WORDS_PER_PASS = 50_000_000
TILE_ROWS = 8192
ROWS_AT_ONCE = 4096
PAIRS_AT_ONCE = 2048
# Memory limits: a full cell has millions of trigrams, and each row bitset takes one bit per row.
RUNS_AT_ONCE = 1 << 18
PARTNERS_AT_ONCE = 256
ROW_SETS_KEPT = 4096
# A seed's candidate tiles are stored as a 64-bit mask. Higher tile indices wrap and share bits.
TILE_MARKS = 64
# Each side of a window has a bitmap of its word codes' low bits. Collisions only add candidates.
WORD_MARKS = 1 << 10
# Word trigrams are hashed to 32 bits, and the top bits index a similar bitmap filter.
RUN_BASE = np.uint32(BASE >> 32)
RUN_MARK_BITS = 20
# Key layout, from high to low bits: seed hash, preceding word code plus one, open flag.
SEED = np.dtype([("key", "<u8"), ("doc_id", "<i8"), ("position", "<i4")])
BEFORE_BITS = 17
# Tolerance so that rounding errors do not reject a passage exactly at the similarity threshold.
ROUNDING = 1e-3
IDS = ("doc_id", "text_hash", "source_id", "source_text_hash")

# Row index, position and ID of each trigram occurrence, sorted by the zero-based ID.
Runs = tuple[np.ndarray, np.ndarray, np.ndarray]


class LazyIterable(partial):
    """An iterable that calls its function again on each iteration instead of storing the items."""

    def __iter__(self) -> Iterator:
        return self()


@dataclass(slots=True)
class SeedSearch:
    """Search state for an open seed: its row and a bitset of candidates, offset by ``first``."""

    row: int
    first: int
    partners: int
    # (position, candidate bitset) for each shared trigram. Evaluated lazily because most searches
    # never need it.
    shared: Iterable[tuple[int, int]]
    # Bitsets of the positions covered so far and of the candidates sharing an uncovered trigram.
    covered: int = 0
    wanted: int | None = None

    def take(self, count: int) -> Iterator[int]:
        """Remove and yield up to ``count`` candidate row indices, earliest first."""
        while count and self.partners:
            offsets = _bitset_indices(self.partners)[: min(count, PARTNERS_AT_ONCE)]
            self.partners, count = self.partners & -2 << offsets.item(-1), count - len(
                offsets
            )
            yield from (offsets + self.first).tolist()

    def useful(self) -> int:
        """Return the bitset of candidates that could extend the current coverage."""
        if self.wanted is None:
            uncovered = (
                bitset for pos, bitset in self.shared if not self.covered >> pos & 1
            )
            self.wanted = reduce(or_, uncovered, 0)
        return self.wanted

    def cover(self, start: int, end: int) -> None:
        self.covered, self.wanted = self.covered | (1 << end) - (1 << start), None
        self.partners &= self.useful()


def find_uncovered_passages(
    encoded_df: DataFrame, n_words: int, known_df: DataFrame, rules: "PassageRules"
) -> DataFrame:
    """Find passages missing from ``known_df``, given ``doc_id``, ``text_hash`` and ``codes``."""
    coverage_df = known_df.groupBy(*IDS[:2]).agg(
        spans.merge_spans(
            F.collect_set(spans.span(F.col("start"), F.col("end")))
        ).alias("covered")
    )
    n_buckets = n_words // SEEDS_PER_BUCKET + 1
    n_waves = min(WAVES, n_buckets)
    words_per_pass = max(CORPORA_PER_PASS * n_words, MIN_WORDS_PER_PASS)
    # Partition the texts once, so each pass shuffles only the seed side of the join.
    parallelism = encoded_df.sparkSession.sparkContext.defaultParallelism
    texts_df = (
        encoded_df.join(coverage_df, list(IDS[:2]), "left")
        .repartition(max(parallelism, n_words // WORDS_PER_PARTITION), "doc_id")
        .sortWithinPartitions("doc_id")
    )

    def process_wave(wave: int) -> DataFrame:
        seeds_df = _find_candidate_seeds(
            texts_df, range(wave, n_buckets, n_waves), rules
        )
        pass_dfs = _iter_cell_passes(
            seeds_df, words_per_pass / (2 * rules.radius + rules.seed_words)
        )
        results = [
            materialize(_find_passages_in_cells(df, texts_df, rules), "pass")
            for df in pass_dfs
        ]
        return reduce(DataFrame.union, results)

    with cached(texts_df):
        wave_dfs = [
            materialize_step(partial(process_wave, wave), "uncovered")
            for wave in range(n_waves)
        ]
    return reduce(DataFrame.union, wave_dfs)


def _find_candidate_seeds(
    texts_df: DataFrame, buckets: range, rules: "PassageRules"
) -> DataFrame:
    """Return open seeds that may start a cross-document match, plus their earlier occurrences."""
    seed_schema = "seed long, doc_id long, position int, before int, is_open boolean"
    tile_schema = "tile int, last_tile int, partner_tiles long"
    pack = partial(_pack_seeds, rules=rules, buckets=buckets)
    blocks = map_batches(texts_df, pack, BLOCKS).groupBy("bucket")
    return materialize(
        blocks.applyInArrow(_match_seed_blocks, f"{seed_schema}, {tile_schema}"),
        "open-seeds",
    )


def _iter_cell_passes(seeds_df: DataFrame, size: float) -> Iterator[DataFrame]:
    """Yield cell assignments in passes of about ``size`` rows, without splitting a cell."""
    n_assignments, last_tile = (
        _assign_seeds_to_cells(seeds_df).agg(F.count("*"), F.max("last_tile")).first()
    )
    n_passes = max(1, math.ceil(n_assignments / size))
    # More turns than tiles would cause skew, so cap the turns and split each one by cell instead.
    turns = min(n_passes, (last_tile or 0) + 1)
    n_splits = math.ceil(n_passes / turns)
    for turn, split in product(range(turns), range(n_splits)):
        assignments_df = _assign_seeds_to_cells(seeds_df, turn, turns).drop("last_tile")
        yield assignments_df.filter(F.pmod("cell", F.lit(n_splits)) == split)


def _assign_seeds_to_cells(
    seeds_df: DataFrame, turn: int = 0, turns: int = 1
) -> DataFrame:
    """Explode each seed occurrence into every ``cell`` (tile pair) that may contain a candidate.

    Tiles are in document order, so only open seeds are paired with earlier tiles. A cell's ``turn``
    is the sum of its seed and tiles modulo ``turns``, so each turn generates only its own rows.
    """
    tile, other_tile = F.col("tile"), F.col("other")
    min_tile = F.when(F.col("is_open"), 0).otherwise(tile)
    first_tile = min_tile + F.pmod(
        turn - F.col("seed") - tile - min_tile, F.lit(turns)
    ).cast("int")
    other_tiles = F.when(
        first_tile <= F.col("last_tile"),
        F.sequence(first_tile, "last_tile", F.lit(turns)),
    )
    return (
        seeds_df.withColumn("other", F.explode(other_tiles))
        .filter(F.bit_get("partner_tiles", other_tile % TILE_MARKS) == 1)
        .select(
            F.xxhash64(
                "seed", F.greatest(tile, other_tile), F.least(tile, other_tile)
            ).alias("cell"),
            (F.col("is_open") & (other_tile <= tile)).alias("is_open"),
            (other_tile >= tile).alias("is_source"),
            *("doc_id", "position", "before", "last_tile"),
        )
    )


def _find_passages_in_cells(
    assignments_df: DataFrame, texts_df: DataFrame, rules: "PassageRules"
) -> DataFrame:
    """Join each seed to its context, repartition by cell and align the pairs within each cell."""
    start = F.greatest(F.col("position") - rules.radius, F.lit(0))
    length = F.col("position") + rules.seed_words + rules.radius - start
    excerpt = F.col("codes").substr(
        start * WORD_CODE.itemsize + 1, length * WORD_CODE.itemsize
    )
    # A sort-merge join reads each text once for all its seeds.
    excerpts_df = (
        texts_df.drop("covered")
        .hint("merge")
        .join(assignments_df, "doc_id")
        .withColumn("codes", excerpt)
    )
    sorted_df = excerpts_df.repartition("cell").sortWithinPartitions(
        "cell", *IDS[:2], "position"
    )
    columns = [f"{name} long" for name in IDS] + [
        f"{name} int" for name in Passage._fields
    ]
    return map_batches(
        sorted_df, partial(_align_cells, rules=rules), ", ".join(columns)
    )


def _in_wave(codes: np.ndarray, width: int, wave: int, n_waves: int) -> np.ndarray:
    """Return a mask of the ``width``-word k-mers assigned to ``wave`` by the sum of their codes."""
    sums = codes.copy()
    for offset in range(1, width):
        sums[:-offset] += codes[offset:]
    low, high = (
        (np.iinfo(WORD_CODE).max + 1) * bound // n_waves for bound in (wave, wave + 1)
    )
    return (sums >= low) & (sums <= high - 1)


def _run_hashes(codes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-word k-mer at each index in ``starts``."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes += codes[offset:].take(starts)
        hashes *= np.uint64(BASE)
    return hashes


def _pack_seeds(batches: Batches, rules: "PassageRules", buckets: range) -> Batches:
    for batch in batches:
        for chunk in iter_chunks(batch["codes"]):
            texts, covered = batch["codes"][chunk].to_pylist(), batch["covered"][chunk]
            bounds = np.cumsum([0, *map(len, texts)]) // WORD_CODE.itemsize
            codes = np.frombuffer(b"".join(texts), WORD_CODE)
            is_seed = _in_wave(codes, rules.seed_words, buckets.start, buckets.step)
            tails = bounds[1:, None] - np.arange(1, rules.seed_words)
            is_seed[tails[tails >= 0]] = False
            seed_idx = np.flatnonzero(is_seed)
            if not len(seed_idx):
                continue
            is_open = np.ones(len(codes), np.bool_)
            offsets = np.repeat(
                bounds[:-1], covered.value_lengths().fill_null(0).to_numpy()
            )
            span_bounds = [
                (bound.to_numpy() + offsets).tolist()
                for bound in covered.flatten().flatten()
            ]
            for start, end in zip(*span_bounds):
                is_open[start : end - rules.seed_words + 1] = False
            seeds = _run_hashes(codes, seed_idx, rules.seed_words) >> (BEFORE_BITS + 1)
            counts = np.diff(seed_idx.searchsorted(bounds))
            positions = seed_idx - np.repeat(bounds[:-1], counts)
            # A seed at the start of a text or of an uncovered range has no preceding word.
            has_previous = (positions > 0) & (
                is_open[seed_idx - 1] | ~is_open[seed_idx]
            )
            before = (codes[seed_idx - 1].astype(np.uint64) + 1) * has_previous
            records = np.empty(len(seed_idx), SEED)
            records["key"] = (seeds << BEFORE_BITS | before) << 1 | is_open[seed_idx]
            records["doc_id"] = np.repeat(batch["doc_id"][chunk].to_numpy(), counts)
            records["position"] = positions
            yield pack_records(records, (seeds & 0xFFFFFFFF) * len(buckets) >> 32)


def _match_seed_blocks(blocks: pa.Table) -> pa.Table:
    rows = unpack_records(blocks, SEED)
    shared_idx, sizes = _find_shared_hashes(
        rows["key"] | (2 << BEFORE_BITS) - 1, rows["doc_id"]
    )
    # Most repeated seeds are open only in their first document, so drop them before sorting.
    rows = rows.take(shared_idx)
    starts = np.cumsum(sizes) - sizes
    is_later = rows["doc_id"] > np.repeat(
        np.minimum.reduceat(rows["doc_id"], starts), sizes
    )
    needs_search = np.logical_or.reduceat(is_later & (rows["key"] & 1 == 1), starts)
    rows = rows.compress(np.repeat(needs_search, sizes))
    rows = rows[
        np.lexsort((rows["position"], rows["doc_id"], rows["key"] >> (BEFORE_BITS + 1)))
    ]
    seeds = rows["key"] >> (BEFORE_BITS + 1)
    doc_ids = rows["doc_id"]
    row_idx = np.arange(len(rows))
    before = (rows["key"] >> 1 & (1 << BEFORE_BITS) - 1).astype(np.int32)
    starts = run_starts(seeds)
    sizes = np.diff(starts, append=len(rows))
    group_start = np.repeat(starts, sizes)
    changes = np.cumsum(before != before[group_start])
    starts_match = (before == 0) | (changes > changes[group_start])
    is_open = (rows["key"] & 1 == 1) & (doc_ids > doc_ids[group_start]) & starts_match
    last_open = np.repeat(
        np.maximum.reduceat(np.where(is_open, row_idx, -1), starts), sizes
    )
    # Within a frequent line, most seeds share a preceding word and can pair only with the rest.
    tile = (row_idx - group_start) // TILE_ROWS
    is_majority = _follows_majority_word(before, starts)
    minority_tiles = np.bitwise_or.reduceat(
        np.where(is_majority, 0, 1 << tile % TILE_MARKS), starts
    )
    columns = {
        "seed": seeds.view(np.int64),
        "doc_id": doc_ids,
        "position": rows["position"],
        "before": before,
        "is_open": is_open,
        "tile": tile.astype(np.int32),
        "last_tile": ((last_open - group_start) // TILE_ROWS).astype(np.int32),
        "partner_tiles": np.where(is_majority, np.repeat(minority_tiles, sizes), -1),
    }
    return pa.table(
        {name: column[row_idx <= last_open] for name, column in columns.items()}
    )


def _follows_majority_word(before: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return a mask of the seeds preceded by their group's estimated majority word.

    Any word gives correct results. The median of three samples is likely to prune the most work.
    """
    sizes = np.diff(starts, append=len(before))
    words = np.sort(
        [before[starts + sizes * quartile // 4] for quartile in (1, 2, 3)], axis=0
    )[1]
    return (before > 0) & (before == np.repeat(words, sizes))


def _find_shared_hashes(
    hashes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and group sizes of hashes that have more than one owner.

    Indices are grouped by hash and sorted. Only the top bits are compared, so a few may collide.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    keys = hashes & ~index_mask
    keys |= np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    is_duplicate = np.zeros(len(hashes) + 1, np.bool_)
    is_duplicate[1:-1] = keys[1:] ^ keys[:-1] <= index_mask
    keys = keys.compress(is_duplicate[1:] | is_duplicate[:-1])
    indices = (keys & index_mask).view(np.int64)
    starts = run_starts(keys & ~index_mask)
    sizes = np.diff(starts, append=len(keys))
    owners = owners[indices]
    is_shared = np.minimum.reduceat(owners, starts) < np.maximum.reduceat(
        owners, starts
    )
    return indices[np.repeat(is_shared, sizes)], sizes[is_shared]


def _rebatch_by_cell(batches: Batches) -> Batches:
    """Rebatch rows sorted by cell so that no cell is split across batches."""
    pending = []
    for batch in batches:
        for offset in range(0, len(batch), ROWS_AT_ONCE):
            rows = pa.concat_batches([*pending, batch[offset : offset + ROWS_AT_ONCE]])
            last_cell_start = run_starts(rows["cell"].to_numpy())[-1]
            pending = [rows[last_cell_start:]]
            if last_cell_start:
                yield rows[:last_cell_start]
    yield from pending


def _align_cells(batches: Batches, rules: "PassageRules") -> Batches:
    for rows, searches in _batch_searches(batches, rules):
        if matches := list(
            _find_passages(searches, _build_word_windows(rows, rules), rules)
        ):
            query, source, *passages = np.array(matches, np.int32).T
            offsets = rows["position"].to_numpy() - rules.radius
            ids = [
                rows[name].take(side) for side in (query, source) for name in IDS[:2]
            ]
            bounds = [
                bound + offsets[side]
                for bound, side in zip(passages, (query, query, source, source))
            ]
            yield pa.record_batch(
                [*ids, *bounds, passages[-1]], names=[*IDS, *Passage._fields]
            )


def _batch_searches(
    batches: Batches, rules: "PassageRules"
) -> Iterator[tuple[pa.RecordBatch, list[SeedSearch]]]:
    """Yield batches of rows that share enough trigrams for a passage, with their searches."""
    pending, searches, n_rows = [], [], 0
    for batch in _rebatch_by_cell(batches):
        rows, trigrams = _filter_candidates(
            batch, list(_find_shared_trigrams(batch, rules)), rules
        )
        if new_searches := list(_build_searches(rows, trigrams, rules)):
            for search in new_searches:
                search.row += n_rows
                search.first += n_rows
            pending = [*pending, rows]
            searches = searches + new_searches
            n_rows = n_rows + len(rows)
        if n_rows >= TILE_ROWS:
            yield pa.concat_batches(pending), searches
            pending, searches, n_rows = [], [], 0
    if pending:
        yield pa.concat_batches(pending), searches


def _build_word_windows(rows: pa.RecordBatch, rules: "PassageRules") -> np.ndarray:
    """Return each row's word codes with the seed at index ``radius``, padded with -1."""
    width = 2 * rules.radius + rules.seed_words
    padding = bytes(width * WORD_CODE.itemsize)
    [joined] = pc.binary_join(
        pa.ListArray.from_arrays([0, len(rows)], rows["codes"]), b""
    )
    codes = np.frombuffer(b"".join([padding, joined.as_buffer(), padding]), WORD_CODE)
    lengths = pc.binary_length(rows["codes"]).to_numpy() // WORD_CODE.itemsize
    left_pad = np.maximum(rules.radius - rows["position"].to_numpy(), 0)
    starts = width + np.cumsum(lengths) - lengths - left_pad
    windows = sliding_window_view(codes, width)[starts].astype(np.int32)
    prefix_masks = sliding_window_view(np.arange(2 * width) < width, width)[::-1]
    windows |= -(prefix_masks[left_pad] | ~prefix_masks[left_pad + lengths]).view(
        np.int8
    )
    return windows


def _start_of_run(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the start index of its run of equal values."""
    starts = run_starts(values)
    return np.repeat(starts, np.diff(starts, append=len(values)))


def _find_shared_trigrams(
    rows: pa.RecordBatch, rules: "PassageRules"
) -> Iterator[Runs]:
    """Yield trigrams shared with a candidate on the same side of the seed, partitioned by hash.

    Rows whose seeds have the same preceding word are not candidates for each other.
    """
    windows = _build_word_windows(rows, rules)
    n_positions = windows.shape[1] - rules.end_words + 1
    before = rows["before"].to_numpy()
    cells = rows["cell"].to_numpy()
    group_ids = np.where(before > 0, before, -np.arange(len(rows), dtype=np.int32))
    sides = (np.arange(n_positions) < rules.radius).astype(np.uint32)
    hashes = mixed(cells.view(np.uint64)).astype(np.uint32)[:, None] + sides
    for idx in range(rules.end_words):
        hashes *= RUN_BASE
        hashes += windows.view(np.uint32)[:, idx : idx + n_positions]
    hashes *= RUN_BASE
    is_candidate = (windows[:, :n_positions] >= 0) & (windows[:, -n_positions:] >= 0)

    # If most seeds share a preceding word, sort only the trigrams in the minority rows' bitmap.
    is_majority = _follows_majority_word(before, run_starts(cells))
    if 2 * is_majority.sum() > len(rows):
        bitmap = np.zeros(1 << RUN_MARK_BITS, np.bool_)
        bitmap[hashes[~is_majority] >> 32 - RUN_MARK_BITS] = True
        is_candidate &= bitmap.take(hashes >> 32 - RUN_MARK_BITS)

    n_partitions = int(np.count_nonzero(is_candidate)) // RUNS_AT_ONCE + 1
    partition_ids = (
        ((hashes >> 16) * n_partitions >> 16).astype(np.min_scalar_type(n_partitions))
        + 1
    ) * is_candidate
    for partition_id in range(1, n_partitions + 1):
        idx = np.flatnonzero(partition_ids == partition_id)
        row_idx = idx // n_positions
        keys = hashes.take(idx).astype(np.uint64) << 32
        keys |= (
            windows.view(np.uint32).take(idx + row_idx * (rules.end_words - 1))
            * RUN_BASE
        )
        shared_idx, sizes = _find_shared_hashes(keys, group_ids.take(row_idx))
        idx = idx.take(shared_idx).astype(np.int32)
        row_idx = idx // n_positions
        positions = (idx - row_idx * n_positions).astype(
            np.min_scalar_type(n_positions)
        )
        yield row_idx, positions, np.arange(len(sizes), dtype=np.int32).repeat(sizes)


def _filter_candidates(
    rows: pa.RecordBatch, partitions: list[Runs], rules: "PassageRules"
) -> tuple[pa.RecordBatch, Iterator[Runs]]:
    """Return rows with enough shared trigrams, and those trigrams. Consumes ``partitions``."""
    counts = sum(
        np.bincount(row_idx, minlength=len(rows)) for row_idx, _, _ in partitions
    )
    is_candidate = counts >= _min_shared_trigrams(rules)
    new_row_idx = np.cumsum(is_candidate, dtype=np.int32) - 1

    def iter_candidate_trigrams() -> Iterator[Runs]:
        while partitions:
            row_idx, positions, trigram_ids = partitions.pop()
            idx = np.flatnonzero(is_candidate.take(row_idx))
            yield new_row_idx.take(row_idx.take(idx)), positions.take(
                idx
            ), trigram_ids.take(idx)

    return rows.filter(is_candidate), iter_candidate_trigrams()


def _min_shared_trigrams(rules: "PassageRules") -> int:
    """Return a lower bound on a passage's shared trigrams. Each edit breaks at most three."""
    lengths = np.arange(rules.min_words, 2 * rules.radius + rules.seed_words + 1)
    edits = np.floor(lengths * (1 - rules.min_similarity) + ROUNDING)
    return max(1, int((lengths + 1 - rules.end_words * (edits + 1)).min()))


def _build_searches(
    rows: pa.RecordBatch, partitions: Iterable[Runs], rules: "PassageRules"
) -> Iterator[SeedSearch]:
    """Yield a search per open seed over its cell's earlier sources that share an anchor trigram."""
    doc_ids, before, is_open, is_source = (
        rows[name].to_numpy(zero_copy_only=False)
        for name in ("doc_id", "before", "is_open", "is_source")
    )
    # Positions without a shared trigram get the sentinel ID -1, which has no source rows.
    trigram_matrix = np.full(
        (len(rows), 2 * rules.radius + rules.seed_words), -1, np.int32
    )
    sources, counts = [], []
    for row_idx, positions, trigram_ids in partitions:
        trigram_matrix.put(
            row_idx * trigram_matrix.shape[1] + positions,
            trigram_ids + sum(map(len, counts)),
        )
        source_idx = np.flatnonzero(is_source.take(row_idx))
        sources.append(row_idx.take(source_idx))
        counts.append(
            np.bincount(
                trigram_ids.take(source_idx), minlength=trigram_ids.max(initial=0) + 1
            )
        )
    sources, counts = np.concatenate(sources), np.concatenate(
        [*counts, [0]], dtype=np.int32
    )
    bounds = np.r_[0, np.cumsum(counts)]
    cell_starts = _start_of_run(rows["cell"].to_numpy())
    earlier_counts = _start_of_run(doc_ids) - cell_starts

    @lru_cache(ROW_SETS_KEPT)
    def get_source_bitset(cell_start: int, trigram_id: int) -> int:
        postings = sources[bounds[trigram_id] : bounds[trigram_id + 1]]
        mask = np.zeros(postings[-1] + 1, np.bool_)
        mask[postings] = True
        return _to_bitset(mask[cell_start:])

    @lru_cache(ROW_SETS_KEPT)
    def get_preceded_by_bitset(cell_start: int, word: int) -> int:
        return word and _to_bitset(
            before[cell_start : cell_starts.searchsorted(cell_start, "right")] == word
        )

    def iter_shared_trigrams(row: int, cell_start: int) -> Iterator[tuple[int, int]]:
        idx = np.flatnonzero(counts[trigram_matrix[row]])
        return zip(
            idx.tolist(),
            map(
                partial(get_source_bitset, cell_start),
                trigram_matrix[row, idx].tolist(),
            ),
        )

    query_rows = np.flatnonzero(is_open & (earlier_counts > 0))
    for offset in range(0, len(query_rows), PAIRS_AT_ONCE):
        chunk = query_rows[offset : offset + PAIRS_AT_ONCE]
        is_anchor = _select_anchor_positions(
            counts.take(trigram_matrix[chunk].T), rules
        ).T
        anchors, sizes = iter(trigram_matrix[chunk][is_anchor].tolist()), is_anchor.sum(
            axis=1
        )
        columns = np.stack(
            [chunk, cell_starts[chunk], earlier_counts[chunk], before[chunk], sizes],
            axis=1,
        )
        for row, cell_start, n_earlier, word, size in columns[sizes > 0].tolist():
            candidates = reduce(
                or_,
                [
                    get_source_bitset(cell_start, anchor)
                    for anchor in islice(anchors, size)
                ],
            )
            candidates &= (1 << n_earlier) - 1
            if candidates and (
                candidates := candidates
                ^ candidates & get_preceded_by_bitset(cell_start, word)
            ):
                yield SeedSearch(
                    row,
                    cell_start,
                    candidates,
                    LazyIterable(iter_shared_trigrams, row, cell_start),
                )


def _select_anchor_positions(
    source_counts: np.ndarray, rules: "PassageRules"
) -> np.ndarray:
    """Select trigram positions such that every passage through the seed starts or ends at one.

    ``source_counts`` counts the sources containing each position's trigram, one column per window.
    A passage has shared trigrams at both ends and misses at most three per edit in between.
    """
    size = len(source_counts)
    min_distance = rules.min_words - rules.end_words
    positions = np.arange(size)[:, None]
    is_shared = source_counts > 0
    max_miss_rate = rules.end_words * (1 - rules.min_similarity)
    slack = (max_miss_rate * positions).astype(np.float32) - _accumulate_in_place(
        np.add, (~is_shared).astype(np.float32)
    )
    margin = max_miss_rate * rules.end_words + rules.end_words * ROUNDING
    start_slack = np.where(
        is_shared & (positions <= rules.radius), slack - margin, np.inf
    )
    end_slack = np.where(is_shared & (positions >= rules.radius), slack, -np.inf)
    start_slack = start_slack[: size - min_distance]
    end_slack = end_slack[min_distance:]
    is_start = (
        start_slack <= _accumulate_in_place(np.maximum, end_slack[::-1].copy())[::-1]
    )
    is_end = end_slack >= _accumulate_in_place(np.minimum, start_slack)

    # For any split point, a passage starts before it or ends at least min_distance after it.
    # Choosing the split with the fewest sources avoids anchoring on a frequent line.
    cost_delta = (
        source_counts[: size - min_distance] * is_start
        - source_counts[min_distance:] * is_end
    )
    split = _accumulate_in_place(np.add, np.pad(cost_delta, ((1, 0), (0, 0)))).argmin(
        axis=0
    )
    is_before_split = positions[: size - min_distance] < split
    is_anchor = np.zeros_like(is_shared)
    is_anchor[: size - min_distance] = is_start & is_before_split
    is_anchor[min_distance:] |= is_end & ~is_before_split
    return is_anchor


def _accumulate_in_place(ufunc: np.ufunc, rows: np.ndarray) -> np.ndarray:
    """Accumulate in place, a whole row at a time, which is faster than column by column."""
    for previous, row in zip(rows, rows[1:]):
        ufunc(previous, row, out=row)
    return rows


def _to_bitset(marks: np.ndarray) -> int:
    return int.from_bytes(np.packbits(marks, bitorder="little").tobytes(), "little")


def _bitset_indices(bitset: int) -> np.ndarray:
    packed = np.frombuffer(
        bitset.to_bytes(bitset.bit_length() // 8 + 1, "little"), np.uint8
    )
    return np.unpackbits(packed, bitorder="little").view(np.bool_).nonzero()[0]


def _find_passages(
    searches: list[SeedSearch], windows: np.ndarray, rules: "PassageRules"
) -> Iterator[tuple[int, ...]]:
    """Align candidates in growing batches until none is left that could extend the coverage."""
    seed, batch_size = [(rules.radius, rules.radius)], 16
    settings = rules.seed_words, rules.radius, rules.min_similarity
    sources = np.where(windows < 0, -2, windows)
    bitmaps = [_word_bitmaps(sources[:, side]) for side in _context_slices(rules)]
    while searches := [search for search in searches if search.partners]:
        pairs = (
            (search, source)
            for search in searches
            for source in search.take(batch_size)
        )
        pairs = _filter_pairs(
            pairs,
            lambda query_idx, source_idx: _may_be_alike(
                windows[query_idx], source_idx, bitmaps, rules
            ),
        )
        pairs = _filter_pairs(
            pairs,
            lambda query_idx, source_idx: _are_similar(
                windows[query_idx], sources[source_idx], rules
            ),
        )
        for search, source in pairs:
            if not search.useful() >> source - search.first & 1:
                continue
            window_pair = windows[search.row].tolist(), sources[source].tolist()
            # Short n-grams can match by chance, so use them as boundaries only as a fallback.
            for end_words in (rules.seed_words, rules.end_words):
                aligned = align_chain(*window_pair, seed, *settings, end_words)
                if passages := [
                    p for p in aligned if p.end - p.start >= rules.min_words
                ]:
                    break
            for passage in passages:
                search.cover(passage.start, passage.end - rules.end_words + 1)
                yield search.row, source, *passage
        batch_size *= 8


def _filter_pairs(
    pairs: Iterator[tuple[SeedSearch, int]],
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[tuple[SeedSearch, int]]:
    """Filter pairs in batches with a vectorised predicate on their query and source row indices."""
    while batch := list(islice(pairs, PAIRS_AT_ONCE)):
        query_idx = [search.row for search, _ in batch]
        source_idx = [source for _, source in batch]
        yield from compress(
            batch, predicate(np.array(query_idx), np.array(source_idx)).tolist()
        )


def _context_slices(rules: "PassageRules") -> tuple[slice, slice]:
    """Return slices for a window's left and right context, both ordered outwards from the seed."""
    return slice(rules.radius - 1, None, -1), slice(-rules.radius, None)


def _word_bitmaps(words: np.ndarray) -> np.ndarray:
    """Build a packed bitmap of ``WORD_MARKS`` bits for each row of words."""
    bitmaps = []
    for chunk in np.array_split(words, len(words) // PAIRS_AT_ONCE + 1):
        mask = np.zeros(len(chunk) * WORD_MARKS, np.bool_)
        mask[_bitmap_positions(chunk)] = True
        bitmaps.append(np.packbits(mask))
    return np.concatenate(bitmaps).reshape(-1, WORD_MARKS // 8)


def _bitmap_positions(words: np.ndarray) -> np.ndarray:
    return np.arange(len(words))[:, None] * WORD_MARKS + (words & WORD_MARKS - 1)


def _may_be_alike(
    own: np.ndarray, others: np.ndarray, marks: list[np.ndarray], rules: "PassageRules"
) -> np.ndarray:
    """Prefilter pairs by counting only the words missing from the candidate's bitmap as edits.

    No alignment has fewer edits or ends on a missing word, so there are no false negatives.
    """
    min_edits = np.zeros(
        (2, rules.radius + 1, len(own)), np.min_scalar_type(2 * own.shape[1])
    )
    suffix_starts = np.maximum(np.arange(rules.radius + 1) - rules.end_words, 0)
    for edits, side, bitmaps in zip(min_edits, _context_slices(rules), marks):
        edits[1:] = (
            np.unpackbits(~bitmaps[others]).take(_bitmap_positions(own[:, side])).T
        )
        _accumulate_in_place(np.add, edits)
        edits += (edits > edits[suffix_starts]) * edits.dtype.type(own.shape[1])
    return _within_edit_budget(min_edits, rules)


def _are_similar(
    own: np.ndarray, others: np.ndarray, rules: "PassageRules"
) -> np.ndarray:
    """Return a mask of the window pairs that share a passage through their seeds."""
    sides = (
        (own.T[side].copy(), others.T[side].copy()) for side in _context_slices(rules)
    )
    return _within_edit_budget(
        [extension_edits(*side, rules.end_words) for side in sides], rules
    )


def _within_edit_budget(
    edits: Iterable[np.ndarray], rules: "PassageRules"
) -> np.ndarray:
    """Return a mask of pairs with a passage, given edits per left and right extension length."""
    lengths = np.arange(rules.radius + 1)
    max_edit_rate = 1 - rules.min_similarity
    budget = (max_edit_rate * lengths[:, None]).astype(np.float32)
    left, right = (budget - side for side in edits)
    best_right = _accumulate_in_place(np.maximum, right[::-1])[::-1]
    slack = (
        left + best_right[np.maximum(rules.min_words - rules.seed_words - lengths, 0)]
    )
    return slack.max(axis=0) + max_edit_rate * rules.seed_words >= -ROUNDING
