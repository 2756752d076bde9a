"""Queries over the raw folder of per-code history files."""

from pyspark.sql import DataFrame, SparkSession

from risecast.operators import raw_files
from risecast.plans.datasets import write_file_rejects
from risecast.plans.outputs import OutputPaths
from risecast.queries.bars import STORED_SERIES
from risecast.queries.histories import JSON_VALUE_LIST, VALUE_LIST
from risecast.queries.inputs import read_series
from risecast.sources.raw_folder import (
    read_raw_files,
    read_raw_folder,
    write_raw_folder,
)
from risecast.sources.scratch import create_scratch_dir

RAW_FILE_CTES = rf"""
    files AS (
        SELECT path, nullif(regexp_extract(path, '^raw_data/code=([^/]+)/[^/]+$', 1), '') AS code,
            try_cast(regexp_extract(content, '^[^\r\n]*') AS JSON) AS line,
            CASE WHEN json_type(line) = 'ARRAY'
                    AND len([kind FOR kind IN json_type(line, '$[*]') IF kind <> 'OBJECT']) = 0
                THEN json_extract(line, '$[*]') END AS bars
        FROM raw_files
    ),
    file_bars AS (
        SELECT path, code, n, (place - 1)::INT AS pos,
            CASE WHEN regexp_full_match(bar ->> '$.time', '\d\d\d\d-\d\d-\d\d')
                THEN try_cast(bar ->> '$.time' AS DATE) END AS time,
            {JSON_VALUE_LIST}
        FROM (
            SELECT path, code, len(bars) AS n, unnest(bars) AS bar,
                generate_subscripts(bars, 1) AS place
            FROM files WHERE code IS NOT NULL
        )
    )"""


def raw_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all raw files into one flat table, preserving each bar's position in its file."""
    return raw_files.scan_files(read_raw_files(spark, data_dir)).drop("volume")


RAW_FOLDER_SCAN_SQL = f"""
    WITH {RAW_FILE_CTES}
    SELECT path, code, pos, time, {VALUE_LIST} FROM file_bars
"""


def raw_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the rejection reason for each raw file that yields no dataset rows."""
    validated_df = raw_files.validate_files(read_raw_files(spark, data_dir))
    return write_file_rejects(
        validated_df, OutputPaths(create_scratch_dir(spark, "file-rejects"))
    )


RAW_FILE_REJECTS_SQL = f"""
    WITH {RAW_FILE_CTES},
    judged AS (
        SELECT path, code, len(bars) AS n, bad_pos,
            CASE WHEN code IS NULL THEN 'stray'
                WHEN count(*) OVER (PARTITION BY code) > 1 THEN 'several_files'
                WHEN bars IS NULL THEN 'unreadable'
                WHEN bad_pos IS NOT NULL THEN 'null_price'
                WHEN n < 3 THEN 'too_short' END AS reason
        FROM files LEFT JOIN (
            SELECT path, min(pos) AS bad_pos FROM file_bars
            WHERE open + high + low + close IS NULL GROUP BY path
        ) USING (path)
    )
    SELECT path, code, reason, CASE WHEN reason IN ('null_price', 'too_short') THEN n END AS bars,
        CASE WHEN reason = 'null_price' THEN bad_pos END AS first_bad_pos
    FROM judged WHERE reason IS NOT NULL
"""


def raw_folder_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the deduplicated bars as one raw history file per code and read them back."""
    export_dir = f"{create_scratch_dir(spark, 'export')}/raw_data"
    write_raw_folder(read_series(spark, data_dir), export_dir)
    return raw_files.scan_files(read_raw_folder(spark, export_dir)).drop("path")


RAW_FOLDER_EXPORT_SQL = f"""
    SELECT code, pos, time, {VALUE_LIST}, volume FROM ({STORED_SERIES}) WHERE code <> ''
"""
