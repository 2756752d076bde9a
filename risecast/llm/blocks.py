"""Shuffle small records as packed blocks, and join duplicates to their key's first occurrence.

A Spark shuffle has per-row overhead regardless of row size. To reduce it, each row holds a key
``bucket`` and a ``block`` (the bytes of a NumPy record array). Tasks unpack one bucket at a time.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from risecast.llm.tasks import Batches, map_batches
from risecast.llm.words import mixed
from risecast.sources.scratch import materialize

BLOCKS = "bucket long, block binary"
RECORDS_PER_BUCKET = 100_000
RECORDS_PER_SALT = 400_000
RECORDS_AT_ONCE = 250_000

Records = Iterator[np.ndarray]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[len(values) > 0, values[1:] != values[:-1]])


def pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack records into a batch with one binary block per bucket."""
    order = np.argsort(buckets.astype(np.min_scalar_type(buckets.max())), kind="stable")
    buckets = buckets.take(order).astype(np.int64)
    starts = run_starts(buckets)
    offsets = np.append(starts, len(records)) * records.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(records.take(order).view(np.uint8)),
    ]
    blocks = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return pa.record_batch(
        {"bucket": buckets[starts], "block": blocks.cast(pa.binary())}
    )


def unpack_records(blocks: pa.Table, record: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(blocks["block"].to_pylist()), record)


def shuffle_records(
    rows: DataFrame, find: Callable[[Batches], Records], expected: int
) -> DataFrame:
    """Extract records with ``find`` and pack them into blocks, hash-bucketed by their first field.

    ``expected`` is the estimated record count, which determines the number of buckets.
    """
    pack = partial(_pack_batches, find=find, buckets=expected // RECORDS_PER_BUCKET + 1)
    return map_batches(rows, pack, BLOCKS)


def find_duplicate_records(
    rows: DataFrame, find: Callable[[Batches], Records], record: np.dtype, expected: int
) -> DataFrame:
    """Extract records with ``find`` and return those whose key also occurs at an earlier location.

    A record starts with a 64-bit key, ``doc_id`` and ``position``. The added ``first`` column holds
    the minimum record for that key. Buckets skewed by a hot key are salted, and the first record of
    each key is replicated to every salt.
    """
    blocks = shuffle_records(rows, find, expected).withColumn("size", F.length("block"))
    blocks = materialize(blocks, "blocks")
    n_salts = F.ceil(F.sum("size") / (RECORDS_PER_SALT * record.itemsize)).alias(
        "salts"
    )
    skewed_buckets = F.broadcast(
        blocks.groupBy("bucket").agg(n_salts).where("salts > 1")
    )
    salt = F.coalesce(F.pmod(F.xxhash64("block"), "salts"), F.lit(0)).alias("salt")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt")

    def salt_blocks(how: str) -> DataFrame:
        return blocks.join(skewed_buckets, "bucket", how).select(
            "bucket", "block", salt
        )

    def keep_first_per_key(group: pa.Table) -> pa.Table:
        records = _sort_by_key(unpack_records(group, record))
        first_records = records.take(np.unique(_first_occurrence_indices(records)))
        return pa.table(
            {"bucket": group["bucket"][:1], "block": [first_records.tobytes()]}
        )

    def match_duplicates(group: pa.Table) -> pa.Table:
        return _match_first_occurrences(unpack_records(group, record))

    first_df = (
        salt_blocks("inner")
        .groupBy("bucket", "salt")
        .applyInArrow(keep_first_per_key, BLOCKS)
    )
    first_df = first_df.groupBy("bucket").applyInArrow(keep_first_per_key, BLOCKS)
    first_df = first_df.join(skewed_buckets, "bucket").select(
        "bucket", "block", all_salts
    )
    schema = from_arrow_schema(_match_first_occurrences(np.empty(0, record)).schema)
    return (
        salt_blocks("left")
        .union(first_df)
        .groupBy("bucket", "salt")
        .applyInArrow(match_duplicates, schema)
    )


def _pack_batches(
    batches: Batches, find: Callable[[Batches], Records], buckets: int
) -> Batches:
    def pack_chunks(chunks: list[np.ndarray]) -> pa.RecordBatch:
        records = np.frombuffer(b"".join(chunks), chunks[0].dtype)
        return pack_records(records, mixed(_keys(records).view(np.uint64)) % buckets)

    chunks, count = [], 0
    for records in find(batches):
        chunks.append(records)
        count += len(records)
        if count >= RECORDS_AT_ONCE:
            yield pack_chunks(chunks)
            chunks, count = [], 0
    if count:
        yield pack_chunks(chunks)


def _keys(records: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(records[records.dtype.names[0]])


def _sort_by_key(records: np.ndarray) -> np.ndarray:
    return records.take(np.argsort(_keys(records)))


def _first_occurrence_indices(records: np.ndarray) -> np.ndarray:
    """Map each record to the index of its key's minimum record. Input must be sorted by key."""
    starts = run_starts(_keys(records))
    key_ids = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(records)))
    candidates = np.arange(len(records))
    for name in records.dtype.names[1:]:
        values = records[name][candidates]
        offsets = run_starts(key_ids[candidates])
        candidates = candidates[
            values == np.minimum.reduceat(values, offsets)[key_ids[candidates]]
        ]
    return candidates[run_starts(key_ids[candidates])][key_ids]


def _match_first_occurrences(records: np.ndarray) -> pa.Table:
    records = _sort_by_key(records)
    matches_previous = np.zeros(len(records) + 1, np.bool_)
    matches_previous[1:-1] = np.diff(_keys(records)) == 0
    records = records.compress(matches_previous[1:] | matches_previous[:-1])
    first_records = records.take(_first_occurrence_indices(records))
    names = records.dtype.names
    is_duplicate = (records["doc_id"] != first_records["doc_id"]) | (
        records["position"] != first_records["position"]
    )
    first = pa.StructArray.from_arrays(
        [first_records[name][is_duplicate] for name in names[1:]], names[1:]
    )
    return pa.table(
        {**{name: records[name][is_duplicate] for name in names}, "first": first}
    )
