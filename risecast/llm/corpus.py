"""Corpus table reader and column expressions shared by all text operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from risecast.functions.evaluation import pushdown_barrier
from risecast.sources.tables import repartition_if_needed

# ASCII whitespace, for use inside a regex character class. A word is a run of any other characters.
WHITE_SPACE = r"\x20\x09-\x0D"
WORD = f"[^{WHITE_SPACE}]+"
RANDOM_KEY_BITS = 62


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return (
        repartition_if_needed(df, data_dir, name, "doc_id")
        if name == "documents"
        else df
    )


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def draw(seed: int, *values: Column | str) -> Column:
    """Return a uniform random key below ``2**RANDOM_KEY_BITS``.

    The key is a hash, so it is deterministic across task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 64 - RANDOM_KEY_BITS)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, record: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, replacing same-named ones."""
    name = unique_column_name(df, "record")
    df = df.withColumn(name, pushdown_barrier(record))
    fields = df.schema[name].dataType.names
    return df.withColumns({field: F.col(name)[field] for field in fields}).drop(name)


def apply_preserving_columns(
    docs: DataFrame,
    operator: Callable[[DataFrame], DataFrame],
    overrides: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Apply an operator and return its rows with the input's schema and values.

    Input columns are preserved even if the operator outputs columns of the same name, except for
    ``text``, which is read from its result. Use ``overrides`` to change a column's values.
    """
    backup = unique_column_name(docs, "own")
    overrides = overrides or {}
    others = [name for name in docs.columns if name != "text"]
    quoted = ["`" + name.replace("`", "``") + "`" for name in others]
    result = operator(docs.withColumn(backup, F.struct(*quoted)))
    values = {
        "text": F.col("text"),
        **{name: F.col(backup)[name] for name in others},
        **overrides,
    }
    return result.select(
        [values[f.name].cast(f.dataType).alias(f.name) for f in docs.schema]
    )
