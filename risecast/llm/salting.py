"""Join rows to per-key aggregates, using salting to handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from risecast.sources.scratch import materialize

ROWS_PER_SALT = 2000
# Caps the broadcast size. Any key beyond the cap has under 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 100_000


def find_duplicate_key_rows(
    df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return rows whose key occurs more than once, with ``agg_exprs`` computed per key.

    Hot keys are salted by a hash of ``salt_cols``, with the number of salts derived from each
    key's exact row count. The input is scanned twice.
    """
    keys, row_count, n_salts = (
        list(keys),
        F.col("rows_of_key"),
        F.coalesce("salts", F.lit(1)),
    )
    key_stats = df.groupBy(*keys).agg(F.count("*").alias("rows_of_key"), *agg_exprs)
    duplicate_keys = materialize(key_stats.filter(row_count > 1), "shared-keys")
    hot_keys = (
        duplicate_keys.filter(row_count > ROWS_PER_SALT)
        .orderBy(row_count.desc(), *keys)
        .limit(MAX_SALTED_KEYS)
        .select(*keys, F.ceil(row_count / ROWS_PER_SALT).alias("salts"))
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(F.broadcast(hot_keys), keys, "left")
            .withColumn("salt", salt)
            .drop("salts")
        )

    left = add_salt(df, F.pmod(F.xxhash64(*salt_cols), n_salts))
    right = add_salt(duplicate_keys, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return left.join(right, [*keys, "salt"]).drop("salt", "rows_of_key")
