"""Remove per-host boilerplate lines and flag documents that fail the quality rules.

Lines are shuffled as hashes with their word counts. The full text is shuffled only if the caller
selects the cleaned text, and then only once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from risecast.functions.evaluation import bind
from risecast.llm.corpus import (
    WORD,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
    word_count,
)
from risecast.operators.groups import join_lookup
from risecast.sources.scratch import materialize

SYMBOL = "[#*$%&|<>]"
# Each pass doubles the window size, so three passes produce eight-word windows.
DOUBLINGS = (1, 2, 4)
WINDOW_WORDS = 2 * DOUBLINGS[-1]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for boilerplate detection and document rejection.

    A line is boilerplate for a host if it appears in more than ``max_line_share`` of the host's
    documents. That threshold is clamped between ``min_line_limit`` and ``max_line_limit`` documents.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_line_share: float = 0.005
    min_line_limit: int = 10
    max_line_limit: int = 1000
    min_remaining_percent: int = 25


def apply_quality_rules(
    docs_df: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Add the ``compute_text_metrics`` columns, boilerplate removal results and quality flags.

    ``n_removed_lines``, ``n_removed_words`` and ``clean_text`` describe the removal.
    ``base_failed`` is true if the text has too few words, or too many in repeated windows.
    ``depleted`` is true if the removal leaves too few words, or too small a share of the original.
    ``kept`` is true if neither flag is set.

    Line matching ignores case, digits, punctuation and whitespace. Documents with identical text
    count once, so duplicate documents and rows do not inflate line frequencies. Null hosts are
    grouped as a single host. Null and empty texts have no words and fail the base rule.
    """
    text = text_or_empty()
    key_col = unique_column_name(docs_df, "key")
    boilerplate_col = unique_column_name(docs_df, "cut")
    doc_key = F.struct(
        "doc_id", F.xxhash64(host_col).alias("host"), F.xxhash64(text).alias("content")
    )
    lines_df = docs_df.select(doc_key.alias("doc"), text.alias("text")).select(
        "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    boilerplate_df = _boilerplate_by_document(lines_df, rules).toDF(
        key_col, boilerplate_col
    )
    metrics_df = with_struct_fields(docs_df, compute_text_metrics(text)).withColumn(
        key_col, doc_key
    )

    boilerplate = F.coalesce(boilerplate_col, F.array())
    n_words = F.col("n_words")
    n_removed = F.aggregate(
        boilerplate["words"], F.lit(0).cast("long"), lambda acc, count: acc + count
    )
    n_remaining = n_words - n_removed
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    too_few_remaining = (n_remaining < rules.min_words) | (
        100 * n_remaining < rules.min_remaining_percent * n_words
    )
    quality_columns = {
        "n_removed_lines": F.size(boilerplate).cast("long"),
        "n_removed_words": n_removed,
        "clean_text": _remove_lines(
            F.col("text").cast("string"), boilerplate["line_no"]
        ),
        "base_failed": (n_words < rules.min_words) | is_repetitive,
        "depleted": (n_removed > 0) & too_few_remaining,
    }
    flagged_df = (
        metrics_df.join(boilerplate_df, key_col, "left")
        .withColumns(quality_columns)
        .drop(key_col, boilerplate_col)
    )
    return flagged_df.withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of metrics computed from the text alone.

    - ``n_words``: number of words.
    - ``word_chars``: number of code points in words.
    - ``n_symbols``: number of characters matching ``SYMBOL``.
    - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: number of words inside eight-word windows that occur more than once.
    """
    lines_with_words = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    n_dup_lines = bind(
        lines_with_words, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": bind(
                _window_hashes(words), _count_words_in_repeated_windows
            ),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    return bind(F.regexp_extract_all(text, F.lit(WORD), 0), build_metrics)


def normalise_line(line: Column) -> Column:
    """Lowercase the line and strip non-letters. Lines without letters are returned unchanged."""
    letters = F.lower(F.regexp_replace(line, r"[^\p{L}\p{M}]+", ""))
    return bind(
        letters, lambda normalised: F.when(normalised == "", line).otherwise(normalised)
    )


def _boilerplate_by_document(lines_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the boilerplate line numbers and word counts for each document that has any."""
    line = F.col("line")
    hashed_df = lines_df.filter(line.rlike(WORD)).select(
        "doc",
        "doc.host",
        "line_no",
        word_count(line).alias("words"),
        F.xxhash64(normalise_line(line)).alias("line"),
    )
    hashed_df = materialize(hashed_df, "lines")

    doc_count = F.count_distinct("doc.content")
    host_limit = F.least(doc_count * rules.max_line_share, F.lit(rules.max_line_limit))
    limits_df = materialize(
        hashed_df.groupBy("host").agg(host_limit.alias("limit")), "line-limits"
    )
    counts_df = hashed_df.groupBy("host", "line").agg(doc_count.alias("holders"))
    candidates_df = join_lookup(
        counts_df.filter(F.col("holders") > rules.min_line_limit), limits_df, ["host"]
    )
    frequent_df = candidates_df.filter(F.col("holders") > F.col("limit")).select(
        "host", "line"
    )

    matched_df = join_lookup(
        hashed_df,
        materialize(frequent_df, "boilerplate"),
        ["host", "line"],
        "left_semi",
    )
    return matched_df.groupBy("doc").agg(F.collect_set(F.struct("line_no", "words")))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def concat_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.concat_ws("\n", F.transform(remaining_indices, lambda i: lines[i]))

    return F.when(
        F.size(line_numbers) > 0, bind(F.split(text, "\n"), concat_remaining_lines)
    ).otherwise(text)


def _window_hashes(words: Column) -> Column:
    """Return a 64-bit hash per sliding window. Pairwise hashing takes three passes instead of eight."""

    def hash_at_offset(items: Column, offset: int) -> Column:
        def hash_pairs(values: Column) -> Column:
            shifted = F.slice(values, offset + 1, F.size(values))
            return F.transform(shifted, lambda item, i: F.xxhash64(values[i], item))

        return bind(items, hash_pairs)

    for offset in DOUBLINGS:
        words = hash_at_offset(words, offset)
    return words


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Sorting makes duplicate windows adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_window = F.get(sorted_windows, i - 1)
            next_window = F.get(sorted_windows, i + 1)
            return (prev_window["hash"] == window["hash"]) | (
                next_window["hash"] == window["hash"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        non_overlapping_counts = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(
            non_overlapping_counts, F.lit(0), lambda acc, count: acc + count
        )

    indexed_windows = F.transform(
        windows, lambda window, i: F.struct(window.alias("hash"), i.alias("start"))
    )
    n_repeat_words = bind(
        bind(F.sort_array(indexed_windows), find_duplicate_starts), count_covered_words
    )
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        n_repeat_words
    )
