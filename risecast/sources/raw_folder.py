"""Read and write raw ``code=CODE/NAME`` files, whose first line is a JSON array of a code's bars.

All readers return one row per file: ``path``, ``code`` and ``content``. The code is null if the
path does not match this layout.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from risecast.functions.payloads import bar_to_json
from risecast.sources import plain_files
from risecast.sources.files import Folder
from risecast.sources.tables import read_table

RAW_ROOT = "raw_data"
RAW_PATH_PATTERN = rf"\A{RAW_ROOT}/code=([^/]+)/[^/]+\z"


def read_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``raw_files`` table if it exists, falling back to the ``raw_data`` directory."""
    folder = Folder(spark, data_dir)
    if folder.has("raw_files.parquet"):
        return read_raw_table(spark, data_dir)
    return read_raw_folder(spark, folder.child(RAW_ROOT))


def read_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``raw_files`` table, which stores a raw directory as one row per file."""
    files = read_table(spark, data_dir, "raw_files")
    return files.select("path", _extract_code(F.col("path")).alias("code"), "content")


def read_raw_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read every file under ``path``, replacing that prefix with ``raw_data`` in returned paths.

    The code is taken from the directory name, and unescaped if ``write_raw_folder`` escaped it.
    """
    raw_path = F.concat(F.lit(f"{RAW_ROOT}/"), "path")
    code = plain_files.unescape_name(spark, path, _extract_code(raw_path))
    files = plain_files.read_files(spark, path)
    return files.select(raw_path.alias("path"), code.alias("code"), "content")


def write_raw_folder(bars: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one single-line file per code. Expects one bar per code and time."""
    elements = bars.select(
        "code", F.col("time").alias("place"), bar_to_json().alias("text")
    )
    plain_files.replace_code_files(plain_files.to_json_array_fragments(elements), path)


def _extract_code(path: Column) -> Column:
    return F.nullif(F.regexp_extract(path, RAW_PATH_PATTERN, 1), F.lit(""))
