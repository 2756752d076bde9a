"""Tests for the accuracy of the toxicity and quality classifiers on held-out documents."""

import zlib

import pytest
from pyspark.sql import functions as F

from risecast.llm.corpus import read_corpus
from risecast.llm.labelled import is_held_out, sample_training_docs
from risecast.llm.queries import quality_scores, toxicity_scores
from tests.llm.support import collect_by_doc_id


@pytest.mark.parametrize(
    "query, label", [(toxicity_scores, "toxic"), (quality_scores, "quality")]
)
def test_held_out_accuracy_without_label_leakage(
    spark, sample_dir, tmp_path, query, label
):
    labels_df = read_corpus(spark, sample_dir, "labels")
    scores = collect_by_doc_id(query(spark, sample_dir))
    assert all(
        r["held_out"] == (zlib.crc32(str(n).encode()) % 3 == 1)
        for n, r in scores.items()
    )
    y_true = {
        n: row[label]
        for n, row in collect_by_doc_id(labels_df).items()
        if scores[n]["held_out"]
    }
    for class_id, min_recall in ((0, 0.9), (1, 0.7)):
        is_correct = [
            scores[n]["predicted"] == class_id for n in y_true if y_true[n] == class_id
        ]
        assert sum(is_correct) / len(is_correct) >= min_recall

    flipped_label = F.when(is_held_out(), 1 - F.col(label)).otherwise(F.col(label))
    labels_df.withColumn(label, flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df = read_corpus(spark, sample_dir).select("doc_id", "text").repartition(4)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    rescored = collect_by_doc_id(query(spark, str(tmp_path)))
    assert all(
        rescored[n]["score"] == pytest.approx(row["score"]) for n, row in scores.items()
    )


def test_training_sample_respects_max_examples(spark, tiny_dir):
    docs_df = read_corpus(spark, tiny_dir)
    labels_df = read_corpus(spark, tiny_dir, "labels")
    assert (
        sample_training_docs(
            docs_df.union(docs_df), labels_df, "toxic", max_examples=12, seed=1
        ).count()
        == 12
    )
