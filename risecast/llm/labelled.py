"""Holdout split and bounded sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from risecast.llm.corpus import RANDOM_KEY_BITS, draw, text_or_empty
from risecast.operators.groups import top_n_per_key
from risecast.sources.scratch import materialize


def is_held_out() -> Column:
    """Flag a deterministic third of all ids as the holdout set.

    Uses CRC32 so that other tools can reproduce the split. Null ids are never held out.
    """
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % 3).eqNullSafe(1)


def sample_training_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int, seed: int
) -> DataFrame:
    """Materialize up to ``max_examples`` rows of ``draw``, ``label`` and untruncated ``text``.

    Labels other than 0 and 1, and those with a null id or no matching document, are ignored.
    Duplicate ids resolve to the maximum label and the text with the smallest hash.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )
    # Downsample first so that the many tasks of a large table do not each send a full sample.
    rate = 2 * max_examples / max(1, doc_labels.count())
    keyed = doc_labels.withColumn("draw", draw(seed, "doc_id"))
    sample = (
        keyed.filter(F.col("draw") / 2**RANDOM_KEY_BITS < rate)
        .orderBy("draw")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    deduplicated = top_n_per_key(texts, ["draw"], [F.xxhash64("text")], 1, "version")
    return materialize(deduplicated.select("draw", "label", "text"), "examples")
