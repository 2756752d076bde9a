"""Export all stage outputs to one persistent folder of plain JSON files for non-Spark consumers.

Each code has a ``code=CODE/CODE.json`` file in ``raw_data`` (bars), ``clean_data`` (training
rows) and, if it can be scored, ``test_data`` (scoring row). Each model run's signals are written
to ``result_data/MODEL_DATE.json``. Every file contains one single-line JSON document.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from risecast.concurrency import side_by_side
from risecast.functions.evaluation import pushdown_barrier
from risecast.functions.numbers import is_finite
from risecast.functions.payloads import JSON_OPTIONS, to_plain_json
from risecast.operators import datasets
from risecast.rules import TEN_PERCENT_RULE, RiseRule
from risecast.schemas import BAR_SLOTS
from risecast.sources import plain_files
from risecast.sources.raw_folder import RAW_ROOT, write_raw_folder
from risecast.sources.results import result_lines
from risecast.sources.scratch import cached, materialize

TRAINING_ROOT = "clean_data"
SCORING_ROOT = "test_data"
RESULT_ROOT = "result_data"
# Maps each folder to (sort key of a file's entries, field to sum in the summary).
SUMMARY_COLUMNS = {
    RAW_ROOT: ("time", "close"),
    TRAINING_ROOT: ("index", "label"),
    SCORING_ROOT: ("index", "bid"),
    RESULT_ROOT: (None, "bidPrice"),
}


def export_folder(
    series: DataFrame, scores: DataFrame, path: str, rule: RiseRule = TEN_PERCENT_RULE
) -> None:
    """Overwrite the bars, both datasets and the results of runs in ``scores`` under ``path``."""
    with cached(series) as bars:
        jobs = [
            partial(write_raw_folder, bars, f"{path}/{RAW_ROOT}"),
            partial(_export_training, bars, rule, f"{path}/{TRAINING_ROOT}"),
            partial(_export_scoring, bars, rule, f"{path}/{SCORING_ROOT}"),
            partial(_export_results, scores, f"{path}/{RESULT_ROOT}"),
        ]
        side_by_side(series.sparkSession, jobs)


def summarize_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export and return each file's entry count, total, and first and last keys."""
    jobs = [
        partial(_summarize_files, spark, path, folder) for folder in SUMMARY_COLUMNS
    ]
    return reduce(DataFrame.unionByName, side_by_side(spark, jobs))


def _export_training(bars: DataFrame, rule: RiseRule, path: str) -> None:
    rows = datasets.build_dated_training_rows(bars, rule)
    elements = rows.select("code", F.col("time").alias("place"), _row_json("label"))
    plain_files.replace_code_files(
        plain_files.to_json_array_fragments(elements), path, bars.select("code")
    )


def _export_scoring(bars: DataFrame, rule: RiseRule, path: str) -> None:
    rows = datasets.scoring_rows(bars, rule)
    json_objects = rows.select(
        "code", F.col("index").alias("place"), _row_json("bid", "target")
    )
    plain_files.replace_code_files(json_objects, path)


def _export_results(scores: DataFrame, path: str) -> None:
    runs = scores.withColumn("run", F.concat_ws("_", "model", "run_date"))
    elements = result_lines(runs, "run", "index").toDF("code", "place", "text")
    plain_files.write_named_files(
        _build_json_arrays(runs.select("run").toDF("code"), elements), path
    )


def _build_json_arrays(codes: DataFrame, elements: DataFrame) -> DataFrame:
    return plain_files.to_json_array_fragments(
        elements.unionByName(codes.distinct(), allowMissingColumns=True)
    )


def _row_json(*extra_columns: str) -> Column:
    return to_plain_json(F.struct("index", *BAR_SLOTS, *extra_columns)).alias("text")


def _summarize_files(spark: SparkSession, path: str, folder: str) -> DataFrame:
    key_field, sum_field = SUMMARY_COLUMNS[folder]
    fields_ddl = ", ".join(
        f"{field} string" for field in (key_field, sum_field) if field
    )
    entries = F.from_json("content", f"array<struct<{fields_ddl}>>", JSON_OPTIONS)
    files = plain_files.open_files(spark, f"{path}/{folder}")
    file_stem = F.regexp_extract("path", r"([^/]*)\.json\z", 1)
    finite_values = F.filter(
        F.col("entries")[sum_field].try_cast("array<double>"), is_finite
    )
    keys = (
        F.col("entries")[key_field] if key_field else F.lit(None).cast("array<string>")
    )
    summary = files.withColumn("entries", pushdown_barrier(entries)).select(
        F.lit(folder).alias("folder"),
        plain_files.unescape_name(spark, f"{path}/{folder}", file_stem).alias("name"),
        F.array_size("entries").cast("long").alias("entries"),
        F.aggregate(
            finite_values, F.lit(0.0), lambda total, value: total + value
        ).alias("total"),
        F.try_element_at(keys, F.lit(1)).alias("first_key"),
        F.try_element_at(keys, F.lit(-1)).alias("last_key"),
    )
    return materialize(summary, "listing")
