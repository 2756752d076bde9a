"""Compute labels from streaming bar deliveries, revising them when bars are late or corrected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risecast.operators.bars import (
    upsert_bars,
    position,
    get_affected_ranges,
    series_window,
    filter_to_affected_ranges,
)
from risecast.operators.labels import BARS_BEFORE_BASE, at_first_hit
from risecast.rules import TEN_PERCENT_RULE, RiseRule
from risecast.schemas import BAR_KEY, BAR_VERSION
from risecast.sources.keyed_table import KeyedTable

# ``bars_before`` is capped at two, which is all the lookback a three-bar row needs.
LABELLED_CLOSES_SCHEMA = (
    "code string, time date, fetched_at timestamp, bar_id bigint, close double, "
    "bars_before int, frame_end date, hit_time date"
)
MAX_FILTER_CODES = 100


class LiveLabels:
    """Maintain each bar's latest close, with its forward window end and first hit where known.

    A delivery can only affect bars whose window had not ended before its bar date. Each batch
    rereads only that tail of each affected code's series, and writes only bars whose state changed.
    """

    def __init__(
        self, spark: SparkSession, path: str, rule: RiseRule = TEN_PERCENT_RULE
    ) -> None:
        self.path = path
        self.rule = rule
        self.table = KeyedTable(
            spark,
            f"{path}/closes",
            LABELLED_CLOSES_SCHEMA,
            BAR_KEY,
            sort_by=["frame_end", "code"],
        )

    def update(self, deliveries: DataFrame) -> None:
        """Upsert the deliveries and recompute labels for the affected bars."""
        incoming = deliveries.select(*BAR_KEY, *BAR_VERSION, "close")
        affected_bars = self.table.read(
            lambda stored: _filter_affected_bars(stored, incoming)
        )
        window = series_window()
        # Each affected range starts with either an unchanged stored bar or the code's first bar.
        start_offset = F.coalesce(F.first("bars_before").over(window), F.lit(0))
        state_exprs = {
            "bars_before": F.least(start_offset + position(), F.lit(BARS_BEFORE_BASE)),
            "frame_end": F.lead("time", self.rule.last_bar).over(window),
            "hit_time": at_first_hit(
                lambda offset: F.lead("time", offset).over(window), self.rule
            ),
        }
        self.table.commit(
            upsert_bars(affected_bars, incoming)
            .withColumn(
                "revised",
                F.struct(*[expr.alias(name) for name, expr in state_exprs.items()]),
            )
            .filter(~F.col("is_stored") | (F.col("revised") != F.struct(*state_exprs)))
            .select(*incoming.columns, "revised.*")
        )

    def read(self) -> DataFrame:
        """Return the settled labels for bars with at least two preceding bars.

        A label settles to 1.0 at the first hit, or to 0.0 when a full window ends without one.
        """
        labels = (
            self.table.read()
            .filter(F.col("bars_before") == BARS_BEFORE_BASE)
            .select(
                *BAR_KEY,
                F.col("hit_time").isNotNull().cast("double").alias("label"),
                F.coalesce("hit_time", "frame_end").alias("settled_time"),
            )
        )
        return labels.filter(F.col("settled_time").isNotNull())


def _filter_affected_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Prune the scan with a literal predicate, then filter by each code's earliest incoming date.

    The codes with the oldest incoming bars are listed explicitly in the predicate, so a few old
    corrections do not force a scan of every other code's history.
    """
    affected_ranges = get_affected_ranges(incoming)
    frame_end = F.col("frame_end")
    earliest_ranges = affected_ranges.orderBy("since").take(MAX_FILTER_CODES + 1)
    if not earliest_ranges:
        return stored.limit(0)
    cutoff_date = earliest_ranges[-1].since
    has_old_updates = F.col("code").isin(
        [row.code for row in earliest_ranges if row.since < cutoff_date]
    )
    is_recent = frame_end.isNull() | (frame_end >= cutoff_date)
    in_backfill_range = has_old_updates & (frame_end >= earliest_ranges[0].since)
    return filter_to_affected_ranges(
        stored.filter(is_recent | in_backfill_range), affected_ranges
    )
