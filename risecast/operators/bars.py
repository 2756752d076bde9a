"""Deduplicate, upsert and audit daily bar deliveries to build a time series per code.

Deliveries per code are unbounded and skewed: a code polled all day may account for a third of all
rows. These hot keys are first deduplicated per day with map-side aggregation, before partitioning
by code. That leaves at most one row per trading day, about 250 a year.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from risecast.functions.dates import utc_date
from risecast.operators.groups import join_lookup, latest_per_key, route_hot_keys
from risecast.rules import TEN_PERCENT_RULE, RiseRule
from risecast.schemas import BAR_KEY, BAR_SLOTS, BAR_VERSION


def deduplicate_bars(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per code and time, keeping the entire row including nulls."""
    # Deliveries are roughly in time order already, so sorting by time first is cheaper.
    return latest_per_key(deliveries, ["time", "code"], BAR_VERSION)


def deduplicate_series(
    deliveries: DataFrame, slot: Sequence[str] = ("time",)
) -> DataFrame:
    """Return the same rows as ``deduplicate_bars``, partitioned by code and sorted by time.

    ``series_window`` then needs no further shuffle or sort, so all but the hot codes are shuffled
    only once. Add columns to ``slot`` to deduplicate on a finer key than the day.
    """
    return keep_latest_versions(
        deduplicate_hot_codes(deliveries, slot), slot, BAR_VERSION
    )


def deduplicate_hot_codes(
    deliveries: DataFrame, slot: Sequence[str] = ("time",)
) -> DataFrame:
    """Keep the latest delivery per ``slot`` for hot codes, and pass other codes through."""
    return route_hot_keys(
        deliveries,
        "code",
        hot=lambda df: latest_per_key(df, [*slot, "code"], BAR_VERSION),
    )


def keep_latest_versions(
    df: DataFrame, slot: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Keep the latest version per code and ``slot``. Hot codes must already be deduplicated."""
    window = Window.partitionBy("code").orderBy(*slot, *map(F.desc, version_cols))
    previous_slot = F.struct(*[F.lag(name).over(window).alias(name) for name in slot])
    flagged_df = df.withColumn("is_newest", previous_slot != F.struct(*slot))
    return flagged_df.filter("is_newest").drop("is_newest")


def upsert_bars(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert incoming deliveries into the stored bars, marking each row's origin in ``is_stored``.

    ``stored_df`` wins version ties and must already be deduplicated, at least for hot codes.
    """
    combined_df = stored_df.withColumn("is_stored", F.lit(True)).unionByName(
        deduplicate_hot_codes(incoming_df).withColumn("is_stored", F.lit(False)),
        allowMissingColumns=True,
    )
    return keep_latest_versions(combined_df, ["time"], [*BAR_VERSION, "is_stored"])


def series_window(order_by: str = "time") -> WindowSpec:
    """Return a window partitioned by code and ordered by ``time``, or ``pos`` for vendor order."""
    return Window.partitionBy("code").orderBy(order_by)


def position(order_by: str = "time") -> Column:
    """Return each bar's zero-based index within its code. Non-trading days leave no gaps."""
    return F.row_number().over(series_window(order_by)) - 1


def full_series_window(order_by: str = "time") -> WindowSpec:
    """Return an unbounded window per code, evaluated in the same pass as ``series_window``."""
    return series_window(order_by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def recency() -> Column:
    """Return each bar's recency rank within its code, where 1 is the latest."""
    return (F.count("*").over(full_series_window()) - position()).cast("int")


def latest_with_mean_close(
    bars_df: DataFrame, n_bars: int = len(BAR_SLOTS)
) -> DataFrame:
    """Return each code's latest ``n_bars`` bars and their mean close (null if any is missing)."""
    latest_df = bars_df.withColumn("recency", recency()).filter(
        F.col("recency") <= n_bars
    )
    window = Window.partitionBy("code")
    mean_close = F.when(
        F.count("close").over(window) == n_bars, F.avg("close").over(window)
    )
    return latest_df.withColumn("mean_close", mean_close)


def compute_history_lengths(
    deliveries: DataFrame, rule: RiseRule = TEN_PERCENT_RULE
) -> DataFrame:
    """Return the bar count, training row count and staleness of each code.

    Distinct days are counted with one bitmap per 64 days, so each task shuffles a few rows per
    code instead of one per day.
    """
    epoch_day = F.unix_date("time")
    bitmaps_df = deliveries.groupBy("code", F.shiftright(epoch_day, 6)).agg(
        F.bit_or(F.expr("shiftleft(1L, unix_date(time) & 63)")).alias("days"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    lengths_df = bitmaps_df.groupBy("code").agg(
        F.sum(F.bit_count("days")).alias("bars"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
    latest_day = deliveries.agg(F.max("time")).scalar()
    n_unlabelled = len(BAR_SLOTS) + rule.skipped_bars
    return lengths_df.select(
        "*",
        F.greatest(F.col("bars") - n_unlabelled, F.lit(0)).alias("training_positions"),
        (F.col("bars") >= len(BAR_SLOTS)).alias("is_scorable"),
        F.datediff(latest_day, "last_time").alias("days_behind"),
    )


def audit_deliveries(deliveries: DataFrame) -> DataFrame:
    """Count the redelivered, restated and late bars of each code.

    This takes three aggregations, which share a single shuffle for codes that are not hot.
    """
    return route_hot_keys(
        deliveries,
        "code",
        hot=_aggregate_audit_counts,
        cold=lambda df: _aggregate_audit_counts(df.repartition("code")),
    )


def find_gaps(deliveries: DataFrame) -> DataFrame:
    """Find consecutive bars of a code that skip days on which other codes traded."""
    # One row per market day regardless of input size, so this is safe to collect and broadcast.
    market_days_df = (
        deliveries.select("time")
        .distinct()
        .agg(F.sort_array(F.collect_list("time")).alias("days"))
        .select(F.posexplode("days").alias("day_no", "time"))
    )
    # Duplicate days never produce a gap, so only hot codes need deduplicating.
    days_df = route_hot_keys(
        deliveries.select(*BAR_KEY), "code", hot=lambda df: df.distinct()
    )
    pairs_df = days_df.join(F.broadcast(market_days_df), "time").select(
        "code",
        F.lag("time").over(series_window()).alias("before_time"),
        F.col("time").alias("after_time"),
        (F.col("day_no") - F.lag("day_no").over(series_window()) - 1).alias(
            "missed_days"
        ),
    )
    return pairs_df.filter(F.col("missed_days") > 0).withColumn(
        "calendar_days", F.datediff("after_time", "before_time")
    )


def get_affected_ranges(deliveries: DataFrame) -> DataFrame:
    """Return each code's earliest delivered day as ``since``, the start of its affected range."""
    return deliveries.groupBy("code").agg(F.min("time").alias("since"))


def filter_to_affected_ranges(df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Keep the rows of affected codes, excluding those whose ``frame_end`` is before ``since``."""
    ends_before_range = F.coalesce(F.col("frame_end") < F.col("since"), F.lit(False))
    return join_lookup(df, ranges_df, ["code"]).filter(~ends_before_range).drop("since")


def _aggregate_audit_counts(deliveries: DataFrame) -> DataFrame:
    version = F.struct(*BAR_VERSION)
    per_delivery_df = deliveries.groupBy(*BAR_KEY, *BAR_VERSION, "close").agg(
        F.count("*").alias("n_rows")
    )
    per_bar_df = per_delivery_df.groupBy("time", "code").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("deliveries"),
        F.min_by("close", version)
        .eqNullSafe(F.max_by("close", version))
        .alias("kept_close"),
        F.datediff(utc_date(F.min("fetched_at")), "time").alias("delay"),
    )
    return per_bar_df.groupBy("code").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("bars"),
        F.count_if(F.col("deliveries") > 1).alias("redelivered"),
        F.count_if(~F.col("kept_close")).alias("restated"),
        F.count_if(F.col("delay") > 0).alias("late"),
        F.max("delay").alias("max_delay"),
    )
