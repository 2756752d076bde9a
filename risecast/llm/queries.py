"""Queries that run each text operator on a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risecast.llm.chat import format_conversations, extract_loss_text, parse_turns
from risecast.llm.corpus import read_corpus, text_or_empty
from risecast.llm.decontamination import find_contamination
from risecast.llm.labelled import is_held_out
from risecast.llm.mixing import mix_sources
from risecast.llm.quality_classifier import fit_quality, score_quality
from risecast.llm.quality_rules import apply_quality_rules
from risecast.llm.sharding import assign_shards
from risecast.llm.simhash import find_near_duplicate_groups
from risecast.llm.substrings import remove_repeated_passages
from risecast.llm.tokens import count_tokens, resolve_tokenizer_path
from risecast.llm.toxicity import fit_toxicity, score_toxicity

TOXIC_FROM, GOOD_FROM = 0.7, 0.5
TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SHARDS = 24
SHINGLE_WORDS = 3
BIT_RADIUS = 3
BENCHMARK_WINDOW_WORDS = 10


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the held-out labels."""
    docs = read_corpus(spark, data_dir)
    scored = score_toxicity(
        docs, fit_toxicity(docs, _read_training_labels(spark, data_dir))
    )
    return _select_predictions(scored, TOXIC_FROM, "n_terms", "n_excused")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained without the held-out labels."""
    docs = read_corpus(spark, data_dir)
    scored = score_quality(
        docs, fit_quality(docs, _read_training_labels(spark, data_dir))
    )
    return _select_predictions(scored, GOOD_FROM, "n_passages", "key_passage")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, then hash the transcript and loss text parsed from the output.

    SHA-256 digests of separate parts cannot be combined, so this is the only step that reassembles
    a full conversation.
    """
    formatted = F.col("formatted")
    parts = format_conversations(turns).withColumn("turns", parse_turns(formatted))
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], newline, t["text"], newline)
    )
    parsed_part = F.struct(
        "part",
        F.concat_ws("", lines).alias("transcript"),
        extract_loss_text(formatted, F.col("loss_spans")).alias("loss"),
    )
    conversations = parts.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sort_array(F.collect_list(parsed_part)).alias("parts"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
        F.every("round_trip").alias("round_trip"),
    )
    loss_text = F.concat_ws("", "parts.loss")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.concat_ws("", "parts.transcript"), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "round_trip",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    return count_tokens(
        read_corpus(spark, data_dir), resolve_tokenizer_path(TOKENIZER)
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's target."""
    mixed = mix_sources(
        read_corpus(spark, data_dir), SOURCE_WEIGHTS, max_epochs=MAX_EPOCHS
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in byte-balanced shards, with a checksum for verification.

    ``grown_shard`` is null because adding a shard moves every boundary.
    """
    docs = read_corpus(spark, data_dir)
    with_checksum = docs.withColumn(
        "text_crc32", F.crc32(text_or_empty().cast("binary"))
    )
    return assign_shards(with_checksum, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, boilerplate removal counts and quality flags."""
    return apply_quality_rules(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


QUALITY_VERDICTS_SQL = r"""
    WITH docs AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, doc_id, source, coalesce(text, '') AS body,
            regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ),
    lines AS (
        SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n,
            coalesce(nullif(lower(regexp_replace(line, '[^\pL\pM]+', '', 'g')), ''), line) AS plain
        FROM (
            SELECT row_no, source, md5(body) AS content, unnest(string_split(body, chr(10))) AS line
            FROM docs
        )
        WHERE n > 0
    ),
    line_counts AS (
        SELECT row_no, count(*) - count(DISTINCT line) AS dup_lines,
            count(*) FILTER (is_frequent) AS cut_lines, sum(n) FILTER (is_frequent) AS cut_words
        FROM (
            SELECT *, count(DISTINCT content) OVER (PARTITION BY source, plain) > greatest(10,
                least(1000, 0.005 * count(DISTINCT content) OVER (PARTITION BY source))
            ) AS is_frequent
            FROM lines
        )
        GROUP BY row_no
    ),
    windows AS (
        SELECT row_no, place, string_agg(word, ' ') OVER eight AS phrase
        FROM (
            SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
        )
        WINDOW eight AS (
            PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
        QUALIFY count(*) OVER eight = 8
    ),
    repeats AS (
        SELECT row_no, count(DISTINCT place + ahead) AS repeat_words
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1),
            range(8) t(ahead)
        GROUP BY row_no
    )
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        coalesce(dup_lines, 0) AS n_dup_lines, coalesce(repeat_words, 0) AS n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
        NOT base_failed AND n_words - coalesce(cut_words, 0) >= greatest(20, n_words / 4) AS kept,
        coalesce(cut_lines, 0) AS n_removed_lines, coalesce(cut_words, 0)::BIGINT AS n_removed_words
    FROM docs LEFT JOIN line_counts USING (row_no) LEFT JOIN repeats USING (row_no)
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest ``doc_id`` in its group."""
    groups = find_near_duplicate_groups(
        read_corpus(spark, data_dir), SHINGLE_WORDS, BIT_RADIUS
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and report what was removed."""
    return remove_repeated_passages(read_corpus(spark, data_dir)).select(
        "doc_id",
        (F.col("n_shared_words") > 0).alias("has_repeat"),
        "n_shared_words",
        "n_removed_words",
        "removed_spans",
        "source_ids",
        "clean_text",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarise the matched items."""
    docs = read_corpus(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark, BENCHMARK_WINDOW_WORDS).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, is_item, id, regexp_extract_all(
            translate(coalesce(text, ''),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM (
            SELECT false AS is_item, doc_id AS id, text FROM documents
            UNION ALL SELECT true, item_id, text FROM benchmark
        )
    ),
    placed AS MATERIALIZED (
        SELECT *, list(word) OVER (
            PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
        FROM (
            SELECT row_no, is_item, id, unnest(words) AS word,
                generate_subscripts(words, 1) AS place
            FROM texts
        )
    ),
    windows AS (
        SELECT id, ten AS phrase FROM placed WHERE is_item AND (len(ten) = 10 OR place = 1)
    ),
    candidates AS (
        SELECT row_no, place, n, ten[:n] AS phrase
        FROM placed, (SELECT DISTINCT len(phrase) AS n FROM windows)
        WHERE NOT is_item AND len(ten) >= n
    ),
    hits AS (
        SELECT row_no, count(DISTINCT hit) AS hit_words,
            list_sort(list_distinct(list(id::VARCHAR))) AS items
        FROM (
            SELECT row_no, id, unnest(range(place, place + n)) AS hit
            FROM candidates JOIN windows USING (phrase)
        )
        GROUP BY row_no
    )
    SELECT id AS doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit,
        coalesce(len(items), 0) AS n_items,
        sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
    FROM texts LEFT JOIN hits USING (row_no) WHERE NOT is_item
"""


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "labels").filter(~is_held_out())


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )
