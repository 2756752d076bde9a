"""Parse and validate raw history files (path, code, content)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from risecast.functions.evaluation import pushdown_barrier
from risecast.functions.features import has_null_price
from risecast.functions.payloads import parse_file_bars
from risecast.operators.groups import join_lookup
from risecast.operators.histories import unpack_bars
from risecast.schemas import BAR_SLOTS


def scan_files(files: DataFrame) -> DataFrame:
    """Parse every readable file in a code directory into one row per bar, in file order."""
    files_with_code = files.filter(F.col("code").isNotNull())
    parsed = files_with_code.withColumn(
        "bars", pushdown_barrier(parse_file_bars(F.col("content")))
    )
    return unpack_bars(parsed, "path", "code")


def validate_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its ``bars`` and rejection ``reason`` (null if valid).

    Multiple files for the same code are ambiguous, so all are rejected without being parsed.
    """
    duplicate_codes = (
        files.filter(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.count("*").alias("files"))
        .filter(F.col("files") > 1)
    )
    null_price_flags = F.transform("bars", lambda bar: has_null_price(bar))
    reason = (
        F.when(F.col("code").isNull(), "stray")
        .when(F.col("files") > 1, "several_files")
        .when(F.col("bars").isNull(), "unreadable")
        .when(F.col("first_bad_pos") >= 0, "null_price")
        .when(F.size("bars") < len(BAR_SLOTS), "too_short")
    )
    has_unique_code = F.col("code").isNotNull() & F.col("files").isNull()
    return (
        join_lookup(files, duplicate_codes, ["code"], "left")
        .withColumn(
            "bars",
            pushdown_barrier(
                F.when(has_unique_code, parse_file_bars(F.col("content")))
            ),
        )
        .withColumn(
            "first_bad_pos", (F.array_position(null_price_flags, True) - 1).cast("int")
        )
        .select("path", "code", "bars", "first_bad_pos", reason.alias("reason"))
    )


def rejected_files(validated: DataFrame) -> DataFrame:
    """Return the files that failed validation, with the reason and any available bar details."""
    reason = F.col("reason")
    return validated.filter(reason.isNotNull()).select(
        "path",
        "code",
        "reason",
        F.when(reason.isin("null_price", "too_short"), F.size("bars"))
        .cast("long")
        .alias("bars"),
        F.when(reason == "null_price", F.col("first_bad_pos")).alias("first_bad_pos"),
    )


def accepted_histories(validated: DataFrame) -> DataFrame:
    """Return the ``code`` and ``bars`` of the files that passed validation."""
    return validated.filter(F.col("reason").isNull()).select("code", "bars")
