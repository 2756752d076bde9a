"""Column helpers for arrays of word spans: zero-based, half-open ``[start, end)`` intervals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from risecast.functions.evaluation import bind

SPANS_TYPE = "array<struct<start: int, end: int>>"


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint spans.

    Starts and ends are sorted independently. A new span begins wherever a start exceeds the
    previous end.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["start"], bounds["end"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    bounds = bind(
        spans, lambda arr: span(F.sort_array(arr["start"]), F.sort_array(arr["end"]))
    )
    return bind(bounds, merge_sorted_bounds)


def count_span_words(disjoint_spans: Column) -> Column:
    return F.aggregate(
        disjoint_spans,
        F.lit(0).cast("long"),
        lambda acc, x: acc + x["end"] - x["start"],
    )


def without(text: Column, disjoint_spans: Column, separators: str) -> Column:
    """Remove the words covered by the spans from the text, along with their trailing separators."""

    def rebuild_text(words: Column) -> Column:
        starts = F.array_prepend(disjoint_spans["end"], 0)
        ends = F.array_append(disjoint_spans["start"], F.size(words))
        gaps = F.zip_with(
            starts, ends, lambda a, b: F.when(a < b, F.sequence(a, b - 1))
        )
        return F.concat_ws(
            "", F.transform(F.flatten(F.array_compact(gaps)), lambda i: words[i])
        )

    prefix = F.regexp_extract(text, f"^[{separators}]*", 0)
    words = F.regexp_extract_all(text, F.lit(f"[^{separators}]+[{separators}]*"), 0)
    return F.when(
        F.size(disjoint_spans) > 0, F.concat(prefix, bind(words, rebuild_text))
    ).otherwise(text)
