"""Split a corpus into shards of nearly equal byte size using sample-based range partitioning.

A record's sort key is a hash of its text (the group) and a hash of its id (the tiebreaker), so key
order randomises the corpus while keeping identical texts together. Quantiles of a size-weighted key
sample split the key space into many more ranges than there are shards. Oversized ranges are
resampled and split again, then consecutive ranges are assigned to each shard. Tasks sort ranges,
never a whole shard.
"""

import json
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from risecast.functions.evaluation import pushdown_barrier
from risecast.llm.corpus import RANDOM_KEY_BITS, draw, unique_column_name, text_or_empty
from risecast.operators.long_windows import with_running_totals
from risecast.sources.scratch import materialize

RECORD_HEADER_BYTES = 8
RANGES_PER_SHARD = 64
RANGE_BYTES = 256 << 20
# Bounds the sample size. Collected boundaries and range sizes stay within a small multiple of this.
MAX_RANGES = 100_000
SAMPLES_PER_RANGE = 12
# A range is oversized if it exceeds this multiple of the target size.
OVERSIZE_FACTOR = 2
MAX_SUBDIVISIONS = 8
# Identical texts stay in one shard unless they exceed this fraction of its size.
MAX_GROUP_SHARE = 0.25
MAX_TIED_ROWS = 16

Key = tuple[int, int]


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 42) -> DataFrame:
    """Add ``size`` (UTF-8 text bytes plus 8), ``shard`` and ``slot`` (position in the shard).

    Shards and slots are zero-based, and slots are contiguous. A shard deviates from the mean size
    by at most 3%, or by one large document or group of identical texts. Null texts have size 8 and
    are grouped with empty texts. Rows with the same ``doc_id`` and text get adjacent slots; if any
    row occurs more than 16 times, tie-breaking depends on input order. Small inputs may leave some
    shards empty.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    text = text_or_empty()
    key_col = unique_column_name(docs, "key")
    range_col = unique_column_name(docs, "range")
    size = F.octet_length(text).cast("long") + RECORD_HEADER_BYTES
    group = draw(seed, text).alias("group")
    tiebreaker = draw(seed, "doc_id").alias("tie")
    keyed = docs.withColumns({"size": size, key_col: F.struct(group, tiebreaker)})
    key_sizes = _compute_key_sizes(keyed, key_col)
    if not key_sizes.filter(F.col("rows") > MAX_TIED_ROWS).isEmpty():
        # Generated row ids are nondeterministic, so materialize them before use.
        salted_key = F.col(key_col).withField(
            "tie", draw(seed, F.monotonically_increasing_id())
        )
        keyed = materialize(keyed.withColumn(key_col, salted_key), "salted")
        key_sizes = _compute_key_sizes(keyed, key_col)

    boundaries, ranges = _split_key_ranges(key_sizes, n_shards, seed)
    shard_ids, slot_offsets = _assign_ranges_to_shards(
        ranges, len(boundaries) + 1, n_shards
    )
    position_in_range = (
        F.row_number().over(Window.partitionBy(range_col).orderBy(key_col)) - 1
    )
    shard_cols = {
        "shard": _array_literal(shard_ids, "int")[F.col(range_col)],
        "slot": _array_literal(slot_offsets, "long")[F.col(range_col)]
        + position_in_range,
    }
    with_range = keyed.withColumn(
        range_col, pushdown_barrier(_range_index(F.col(key_col), boundaries))
    )
    return with_range.withColumns(shard_cols).drop(key_col, range_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with each file sorted by ``slot``."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_key_sizes(df: DataFrame, key_col: str) -> DataFrame:
    by_key = df.groupBy(F.col(key_col).alias("key"))
    return materialize(
        by_key.agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")), "keys"
    )


def _split_key_ranges(
    key_sizes: DataFrame, n_shards: int, seed: int
) -> tuple[list[Key], list[Row]]:
    """Starting from a single key range, repeatedly subdivide oversized ranges that can be split."""
    boundaries: list[Key] = []
    ranges = _compute_range_sizes(key_sizes, boundaries)
    total_bytes = sum(row.bytes for row in ranges)
    target_bytes = total_bytes / min(
        MAX_RANGES, max(n_shards * RANGES_PER_SHARD, total_bytes / RANGE_BYTES)
    )
    for attempt in range(MAX_SUBDIVISIONS):
        splittable = [row for row in ranges if not (row.one_group and row.one_tie)]
        oversized = [
            row for row in splittable if row.bytes > OVERSIZE_FACTOR * target_bytes
        ]
        if not oversized:
            break
        sampled = _sample_splitters(
            key_sizes, boundaries, oversized, target_bytes, seed + attempt
        )
        boundaries = sorted({*boundaries, *sampled})
        ranges = _compute_range_sizes(key_sizes, boundaries)
    return boundaries, ranges


def _compute_range_sizes(key_sizes: DataFrame, boundaries: list[Key]) -> list[Row]:
    """Return the exact size of each non-empty range, in key order."""
    ranges = key_sizes.groupBy(
        _range_index(F.col("key"), boundaries).alias("number")
    ).agg(
        F.sum("rows").alias("rows"),
        F.sum("bytes").alias("bytes"),
        F.min("key.group").alias("first_group"),
        (F.min("key.group") == F.max("key.group")).alias("one_group"),
        (F.min("key.tie") == F.max("key.tie")).alias("one_tie"),
    )
    return sorted(ranges.collect())


def _sample_splitters(
    key_sizes: DataFrame,
    boundaries: list[Key],
    oversized: list[Row],
    target_bytes: float,
    seed: int,
) -> list[Key]:
    """Return new boundaries at sampled quantiles of the oversized ranges, one per ``target_bytes``.

    A range with multiple groups is split only between groups. A heavy key is isolated by a boundary
    on each side.
    """
    single_group_by_range: list[bool | None] = [None] * (len(boundaries) + 1)
    for row in oversized:
        single_group_by_range[row.number] = row.one_group
    bytes_per_sample = target_bytes / SAMPLES_PER_RANGE
    is_single_group = F.col("inside")
    weight = F.col("weight")
    total = F.col("total")
    sample = (
        key_sizes.filter(
            draw(seed, "key") / 2**RANDOM_KEY_BITS * bytes_per_sample < F.col("bytes")
        )
        .withColumn("number", pushdown_barrier(_range_index(F.col("key"), boundaries)))
        .withColumn(
            "inside", _array_literal(single_group_by_range, "boolean")[F.col("number")]
        )
        .filter(is_single_group.isNotNull())
        .withColumn("tie", F.when(is_single_group, F.col("key.tie")).otherwise(0))
        .groupBy("number", is_single_group, F.col("key.group").alias("group"), "tie")
        .agg(F.sum(F.greatest("bytes", F.lit(round(bytes_per_sample)))).alias("weight"))
    )
    running = with_running_totals(
        sample, ["number"], F.struct("group", "tie"), {"total": "weight"}
    )
    crosses_quantile = F.floor(total / target_bytes) > F.floor(
        (total - weight) / target_bytes
    )
    new_boundaries = []
    for key in running.filter(crosses_quantile).collect():
        new_boundaries.append((key.group, key.tie))
        if key.weight >= target_bytes:
            new_boundaries.append(
                (key.group, key.tie + 1) if key.inside else (key.group + 1, 0)
            )
    return new_boundaries


def _assign_ranges_to_shards(
    ranges: list[Row], n_ranges: int, n_shards: int
) -> tuple[list[int], list[int]]:
    """Assign each range to the shard containing its midpoint, and compute its starting slot."""
    shard_bytes = sum(row.bytes for row in ranges) / n_shards
    chunks: list[list[Row]] = []
    for _, group_ranges in groupby(ranges, key=lambda row: row.first_group):
        chunk = list(group_ranges)
        keep_together = sum(row.bytes for row in chunk) <= MAX_GROUP_SHARE * shard_bytes
        chunks += [chunk] if keep_together else [[row] for row in chunk]

    shard_ids = [0] * n_ranges
    slot_offsets = [0] * n_ranges
    row_counts = [0] * n_shards
    byte_offset = 0
    for chunk in chunks:
        chunk_bytes = sum(row.bytes for row in chunk)
        shard = min(n_shards - 1, int((byte_offset + chunk_bytes / 2) / shard_bytes))
        byte_offset += chunk_bytes
        for row in chunk:
            shard_ids[row.number], slot_offsets[row.number] = shard, row_counts[shard]
            row_counts[shard] += row.rows
    return shard_ids, slot_offsets


def _range_index(key: Column, boundaries: list[Key]) -> Column:
    """Find the key's range index (the number of boundaries <= ``key``) by binary search."""
    records = [{"group": group, "tie": tiebreaker} for group, tiebreaker in boundaries]
    bounds = _array_literal(records, "struct<group: long, tie: long>")
    strides = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds, index + stride - 1) <= key, index + stride
        ).otherwise(index)

    return F.aggregate(_array_literal(strides, "int"), F.lit(0), advance)


def _array_literal(values: list, element_type: str) -> Column:
    """Build a large array from one JSON literal, which Spark constant-folds before execution."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
