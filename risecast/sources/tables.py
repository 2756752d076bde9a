"""Read Parquet input tables from a data directory, and write full-refresh output tables."""

from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from risecast.concurrency import side_by_side
from risecast.schemas import INPUT_SCHEMAS
from risecast.sources.files import Folder

# Unique keys for repartitioning JSON payload tables, which take far longer to parse than to read.
PAYLOAD_PARTITION_KEYS = {
    "listing_pages": "page_id",
    "history_responses": "fetch_id",
    "raw_files": "path",
}
BYTES_PER_BATCH = 256 << 30
ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    rows = spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return _repartition_payloads(rows, data_dir, name)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream that also picks up newly arriving files.

    A backlog is processed in micro-batches, so an interruption loses at most one batch of progress.
    """
    if not Folder(spark, data_dir).has(f"{name}.parquet"):
        raise FileNotFoundError(f"{data_dir}/{name}.parquet")
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    glob_pattern = f"{data_dir}/{{{name}.parquet}}"
    rows = reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(glob_pattern)
    return _repartition_payloads(rows, data_dir, name)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small or empty DataFrame that has known size stats and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    df = spark.createDataFrame(arrow_table, struct_type)
    return df if rows else df.limit(0)


def overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites the entire target, including all existing partitions."""
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    overwrite_writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_tables(tables: Mapping[str, DataFrame]) -> None:
    """Overwrite multiple tables concurrently, given a mapping of path to DataFrame."""
    spark = next(iter(tables.values())).sparkSession
    side_by_side(
        spark, [partial(overwrite_table, rows, path) for path, rows in tables.items()]
    )


def repartition_if_needed(
    rows: DataFrame, data_dir: str, name: str, key: str
) -> DataFrame:
    """Repartition a table by ``key`` if its scan has too few input splits to use all cores.

    Scans split on file and row group boundaries, so a few large files need no shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    folder = Folder(rows.sparkSession, data_dir)
    table_path = f"{name}.parquet"
    num_splits = max(
        folder.files_in(table_path), folder.size_of(table_path) // ROW_GROUP_BYTES
    )
    return rows.repartition(parallelism, key) if num_splits < parallelism else rows


def _repartition_payloads(rows: DataFrame, data_dir: str, name: str) -> DataFrame:
    return (
        repartition_if_needed(rows, data_dir, name, PAYLOAD_PARTITION_KEYS[name])
        if name in PAYLOAD_PARTITION_KEYS
        else rows
    )
