"""Build training shards from raw documents: clean, deduplicate, decontaminate, mix and shard.

Each stage is materialized as Parquet in the shared directory before the next one reads it, so
losing an executor recomputes at most part of one stage. To write the shards:

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA NEW_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risecast.llm import queries
from risecast.llm.corpus import read_corpus, apply_preserving_columns
from risecast.llm.decontamination import find_contamination
from risecast.llm.mixing import mix_sources, repeat_rows
from risecast.llm.quality_rules import apply_quality_rules
from risecast.llm.sharding import assign_shards, write_shards
from risecast.llm.simhash import drop_near_duplicates
from risecast.session import build_session
from risecast.sources.scratch import materialize


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and low-quality documents, and strip boilerplate from the rest."""

    def filter_by_quality(df: DataFrame) -> DataFrame:
        return apply_quality_rules(df).filter("kept")

    n_chars = F.when(F.col("n_removed_lines") > 0, F.length("clean_text"))
    updates = {
        "text": F.col("clean_text"),
        "n_chars": n_chars.otherwise(F.col("n_chars")),
    }
    return apply_preserving_columns(docs, filter_by_quality, updates)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id (nulls last) per group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.BIT_RADIUS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word n-gram with a benchmark item. Texts without words never match."""
    benchmark = read_corpus(spark, sf_dir, "benchmark")

    def drop_contaminated(df: DataFrame) -> DataFrame:
        flagged = find_contamination(df, benchmark, queries.BENCHMARK_WINDOW_WORDS)
        return flagged.filter(~F.col("contaminated"))

    return apply_preserving_columns(docs, drop_contaminated)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target weight."""

    def resample(df: DataFrame) -> DataFrame:
        return repeat_rows(
            mix_sources(df, queries.SOURCE_WEIGHTS, max_epochs=queries.MAX_EPOCHS)
        )

    return apply_preserving_columns(docs, resample)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size`` and a unique (``shard``, ``slot``) pair to every row, including duplicates."""
    return assign_shards(docs, queries.SHARDS)


# Every stage except the last preserves its input columns, regardless of their names, and returns
# an empty DataFrame for empty input.
STAGES = [
    ("quality_rules", clean),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.data), args.out)


if __name__ == "__main__":
    main()
