"""Mix sources to target weights by capped water-filling, then repeat documents to match.

All planning runs on one narrow row per document. The texts themselves are only scanned.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from risecast.llm.corpus import (
    RANDOM_KEY_BITS,
    draw,
    unique_column_name,
    text_or_empty,
    word_count,
)
from risecast.operators.groups import join_lookup
from risecast.operators.long_windows import with_running_totals
from risecast.sources.scratch import materialize

# Each source is aggregated into 1,024 buckets by random key, so only one bucket needs sorting.
BUCKET_SHIFT = RANDOM_KEY_BITS - 10

Weights = Mapping[str | None, float] | Sequence[float]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Add ``copies`` and the word counts ``size``, ``source_size``, ``target`` and ``taken``.

    A budget of ``budget_share`` of all words is allocated to the sources by weight. ``weights`` is
    either a mapping by source name (unlisted sources get 0) or a sequence cycled over the sources
    in code point order. Each source is capped at ``max_epochs`` times its size, and the excess is
    redistributed to the others. Each document gets one copy per full epoch of its source. The
    fractional epoch samples documents in seeded order, meeting ``target`` to within half a document.

    Null is treated as its own source and sorts last. Null and empty texts have size 0, and a source
    with no words gets no copies. Rows with the same ``doc_id`` and text are sampled together.
    """
    text = text_or_empty()
    source = F.struct(F.col("source").cast("string").alias("name"))
    size = word_count(text)
    random_key = draw(seed, "doc_id", text)
    sizes = docs.select(
        source.alias("source"), random_key.alias("draw"), size.alias("size")
    )
    plans = _build_sampling_plans(
        materialize(sizes, "sizes"), weights, budget_share, max_epochs
    )

    join_key = unique_column_name(docs, "source")
    plan_col = unique_column_name(docs, "plan")
    lookup = plans.select(
        F.col("source").alias(join_key), F.struct("*").alias(plan_col)
    )
    joined = join_lookup(docs.withColumn(join_key, source), lookup, [join_key])
    plan = F.col(plan_col)
    new_cols = {
        "size": size,
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": plan["epochs"] + (random_key < plan["draw_limit"]).cast("int"),
    }
    sampled_words = F.col("size") * F.col("copies")
    return (
        joined.withColumns(new_cols)
        .withColumn("taken", sampled_words)
        .drop(join_key, plan_col)
    )


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, numbering the copies from 0 in ``epoch``."""
    copies = F.col("copies")
    epochs = F.when(copies > 0, F.sequence(F.lit(0), copies - 1))
    return mixed.withColumn("epoch", F.explode(epochs))


def _build_sampling_plans(
    sizes: DataFrame, weights: Weights, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target, full epochs and random key threshold for one extra copy."""
    sizes = sizes.withColumn("bucket", F.shiftright("draw", BUCKET_SHIFT))
    bucket_totals = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
    buckets = materialize(bucket_totals, "buckets")
    sources = buckets.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(_with_weights(sources, weights), "sources")

    size = F.col("source_size")
    cap = size * float(max_epochs)
    target = F.least(
        F.col("weight") * _solve_words_per_weight(sources, cap, budget_share), cap
    )
    epochs = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0)).cast("int")
    plans = sources.select(
        "source", size, target.alias("target"), epochs.alias("epochs")
    )
    quotas = plans.select(
        "source", (F.col("target") - F.col("epochs") * size).alias("wanted")
    )
    thresholds = _compute_sampling_thresholds(sizes, buckets, quotas)
    return materialize(
        plans.join(thresholds, "source", "left").fillna({"draw_limit": 0}), "mix"
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("weights must be given, and none may be negative")
    if isinstance(weights, Mapping):
        name = F.col("source.name")
        cases = [
            F.when(name.eqNullSafe(key), float(weight))
            for key, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    rank_input = sources.withColumns({"name": F.col("source.name"), "one": F.lit(1)})
    ranked = with_running_totals(
        rank_input, [], F.asc_nulls_last("name"), {"rank": "one"}
    )
    weight_array = F.lit([float(weight) for weight in values])
    weight = weight_array[(F.col("rank") - 1) % len(values)]
    return ranked.select(*sources.columns, weight.alias("weight"))


def _solve_words_per_weight(
    sources: DataFrame, cap: Column, budget_share: float
) -> float:
    """Solve for the number of words per unit of weight.

    Each iteration clamps the sources that exceed their cap and redistributes the remaining budget.
    """
    level, prev_num_clamped = 0.0, None
    while True:
        exceeds_cap = F.col("weight") * level > cap
        total_words, num_clamped, clamped_words, unclamped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(exceeds_cap),
            F.sum(F.when(exceeds_cap, cap).otherwise(0.0)),
            F.sum(F.when(~exceeds_cap, F.col("weight"))),
        ).first()
        if num_clamped == prev_num_clamped or not unclamped_weight:
            return level
        level = max(
            level, (total_words * budget_share - clamped_words) / unclamped_weight
        )
        prev_num_clamped = num_clamped


def _compute_sampling_thresholds(
    sizes: DataFrame, buckets: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Find the random key threshold whose sample is closest to each source's word quota."""
    size, remaining = F.col("size"), F.col("missing")
    preceding_words = (
        F.sum(size).over(Window.partitionBy("source").orderBy("bucket")) - size
    )
    cutoff_buckets = (
        buckets.join(quotas, "source")
        .withColumn("missing", F.col("wanted") - preceding_words)
        .filter((remaining > 0) & (remaining <= size))
        .select("source", "bucket", remaining)
    )
    joined = join_lookup(
        sizes, materialize(cutoff_buckets, "last-buckets"), ["source", "bucket"]
    )
    key_sizes = joined.groupBy("source", "bucket", "missing", "draw").agg(
        F.sum(size).alias("size")
    )
    cumulative = with_running_totals(
        key_sizes, ["source"], F.col("draw"), {"so_far": "size"}
    )
    is_sampled = F.col("so_far") - size / 2 < remaining
    threshold = F.when(is_sampled, F.col("draw") + 1).otherwise(
        F.shiftleft("bucket", BUCKET_SHIFT)
    )
    return cumulative.groupBy("source").agg(F.max(threshold).alias("draw_limit"))
