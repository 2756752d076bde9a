"""Skew-aware ranking, routing and joins for data where one key may hold a large share of rows."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 500_000
MAX_FILTER_VALUES = 1000
# Approximate row count (over a century of trading days) at which a key must be split across tasks.
HOT_KEY_ROWS = 30_000
MAX_HOT_KEYS = 1000
# Hot keys are detected by sampling. This is the expected sample count for a key with HOT_KEY_ROWS.
SIGHTINGS = 100
# Bloom filter size in 64-bit words. False positive rate is about 1% at 5M keys and 5% at 10M.
BLOOM_WORDS = 1 << 20

Transform = Callable[[DataFrame], DataFrame]


def identity(rows: DataFrame) -> DataFrame:
    return rows


def can_broadcast(narrow_rows: DataFrame) -> bool:
    """Check by row count whether a narrow table (keys and a few small values) can be broadcast."""
    return narrow_rows.count() <= MAX_BROADCAST_ROWS


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank: str,
) -> DataFrame:
    """Return the first ``count`` rows per key, numbered from 1 in the ``rank`` column.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles at most
    ``count`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank, row_number).filter(F.col(rank) <= count)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version."""
    newest_first = [F.desc(name) for name in version_cols]
    return top_n_per_key(rows, keys, newest_first, 1, "version_rank").drop(
        "version_rank"
    )


def route_hot_keys(
    rows: DataFrame, key: str, hot: Transform, cold: Transform = identity
) -> DataFrame:
    """Apply ``hot`` to rows with hot keys and ``cold`` to the rest, then union the results.

    Both transforms must be correct for any key. ``hot`` distributes a key across tasks at the cost
    of extra shuffles, and is applied to all rows if there are too many hot keys to list.
    """
    hot_keys = _find_hot_keys(rows, F.col(key), MAX_HOT_KEYS + 1)
    if not hot_keys:
        return cold(rows)
    if len(hot_keys) > MAX_HOT_KEYS or None in hot_keys:
        return hot(rows)
    is_hot = F.col(key).isin(hot_keys)
    return cold(rows.filter(~is_hot | F.col(key).isNull())).unionByName(
        hot(rows.filter(is_hot))
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed rows to a narrow lookup table that has unique keys and is cheap to recompute.

    A lookup with a small row count is broadcast to avoid shuffling the rows. Otherwise only its
    entries for the hottest keys are broadcast, and the remaining rows use a shuffle join.
    """
    keys = list(keys)
    if can_broadcast(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    key_hash = F.xxhash64(*keys)
    is_hot = key_hash.isin(_find_hot_keys(rows, key_hash, MAX_HOT_KEYS))
    hot = rows.filter(is_hot).join(F.broadcast(lookup.filter(is_hot)), keys, how)
    return rows.filter(~is_hot).join(lookup, keys, how).unionByName(hot)


def prefilter_by_keys(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose key is not in the batch, without a shuffle. False positives may remain.

    This avoids shuffling all of a large table when a small batch is outer-joined to it.
    """
    batch_keys = batch.select(*keys).distinct()
    if can_broadcast(batch_keys):
        return rows.join(F.broadcast(batch_keys), list(keys), "left_semi")
    return _apply_bloom_filter(rows, batch_keys, keys)


def semi_join_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return exactly the rows that match ``keys_df``. Unmatched rows are rarely shuffled."""
    if can_broadcast(keys_df):
        return rows.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
    candidates = _apply_bloom_filter(rows, keys_df, keys_df.columns)
    return candidates.join(keys_df, keys_df.columns, "left_semi")


def prefilter_by_periods(
    rows: DataFrame, batch: DataFrame, period_col: str
) -> DataFrame:
    """Filter rows to the days or hours present in the batch, if it has only a few.

    Unlike a join, the literal predicate is pushed down to the Parquet scan, so a small batch
    reads only the relevant part of a large table.
    """
    periods = batch.select(period_col).distinct().take(MAX_FILTER_VALUES + 1)
    if len(periods) > MAX_FILTER_VALUES:
        return rows
    data_type = batch.schema[period_col].dataType.simpleString()
    literals = ", ".join(f"CAST('{row[period_col]}' AS {data_type})" for row in periods)
    return rows.filter(f"{period_col} IN ({literals})" if periods else "false")


def _apply_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply a Bloom filter with four bits of one word per key.

    ``BLOOM_WORDS`` bounds the broadcast size.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(key_hash, F.lit(BLOOM_WORDS))
    bits = [
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, shift).cast("int"),
        )
        for shift in (40, 46, 52, 58)
    ]
    mask = reduce(Column.bitwiseOR, bits)
    bloom_filter = keys_df.groupBy(word_index.alias("bloom_word")).agg(
        F.bit_or(mask).alias("bloom_bits")
    )
    might_contain = (word_index == F.col("bloom_word")) & (
        mask.bitwiseAND(F.col("bloom_bits")) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _find_hot_keys(rows: DataFrame, key: Column, count: int) -> list:
    """Return up to ``count`` hot keys. Sampling affects only routing, never query results."""
    sampled = rows.select(key.alias("key")).sample(
        min(1.0, SIGHTINGS / HOT_KEY_ROWS), seed=0
    )
    hot = sampled.groupBy("key").count().filter(F.col("count") >= SIGHTINGS)
    return [row.key for row in hot.orderBy(F.desc("count")).take(count)]
