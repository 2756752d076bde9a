"""Alerts for published signals that reach their target as bar deliveries stream in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risecast.functions.bar_lists import (
    VERSIONED_BAR_FIELDS,
    merge_bar_lists,
    versioned_bar,
)
from risecast.operators.bars import get_affected_ranges, filter_to_affected_ranges
from risecast.operators.outcomes import evaluate_outcomes, with_later_bars
from risecast.operators.signals import SCORE_KEY
from risecast.rules import TEN_PERCENT_RULE, RiseRule
from risecast.sources.keyed_table import DELETED, KeyedTable
from risecast.sources.scratch import cached, materialize

SIGNAL_COLUMNS = (*SCORE_KEY, "code", "target")
WATCHED_SIGNALS_SCHEMA = (
    "model string, run_date date, index string, code string, target double, "
    f"later_bars array<struct<{VERSIONED_BAR_FIELDS}, close double>>, "
    "hit_time date, hit_close double"
)


class TargetAlerts:
    """Track watched signals, the bars that determine their outcomes, and any resulting alerts.

    Each signal stores only the bars after its run date, up to the end of its forward window. Late
    bars can evict bars from the window but never bring any back, so the history is not reread.
    """

    def __init__(
        self, spark: SparkSession, path: str, rule: RiseRule = TEN_PERCENT_RULE
    ) -> None:
        self.path = path
        self.rule = rule
        self.table = KeyedTable(
            spark, f"{path}/signals", WATCHED_SIGNALS_SCHEMA, SCORE_KEY
        )

    def watch(
        self,
        signals: DataFrame,
        deliveries: DataFrame,
        backfill_updates: DataFrame | None = None,
    ) -> None:
        """Sync the watchlist to the signals that have no hit in the stored ``deliveries``.

        Missed signals are included, since a correction can still turn them into hits. Signals
        already watched are unchanged. New ones are first backfilled from ``backfill_updates``,
        which a restarted stream will not redeliver. Call only while the stream is stopped.
        """
        join_keys = [*SCORE_KEY, "target"]
        published = signals.select(*SIGNAL_COLUMNS)
        stored = self.table.read().select(*join_keys)
        new_signals = self._with_later_bars(
            published.join(stored, join_keys, "left_anti"), deliveries
        )
        watched = materialize(
            self._with_alerts(new_signals).filter(F.isnull("hit_time")), "watched"
        )
        deletes = (
            stored.join(published, join_keys, "left_anti")
            .join(watched, list(SCORE_KEY), "left_anti")
            .withColumn(DELETED, F.lit(True))
        )
        if backfill_updates is not None:
            watched = self._with_alerts(self._merged(watched, backfill_updates))
        upserts = watched.withColumn(DELETED, F.lit(False))
        self.table.commit(upserts.unionByName(deletes, allowMissingColumns=True))

    def update(self, deliveries: DataFrame) -> None:
        """Merge the deliveries into the signals whose forward window they can affect."""
        frame_end = F.get("later_bars", self.rule.last_bar - 1)["time"]

        def filter_affected(signals: DataFrame) -> DataFrame:
            return filter_to_affected_ranges(
                signals.withColumn("frame_end", frame_end),
                get_affected_ranges(deliveries),
            )

        with cached(self.table.read(filter_affected)) as watched:
            changed = self._merged(watched, deliveries).filter(
                F.col("later_bars") != F.col("known")
            )
            self.table.commit(self._with_alerts(changed))

    def read(self) -> DataFrame:
        """Return one alert per watched signal that hit its target, based on the current bars."""
        return (
            self.table.read().filter(F.col("hit_time").isNotNull()).drop("later_bars")
        )

    def _merged(self, watched: DataFrame, deliveries: DataFrame) -> DataFrame:
        """Merge the deliveries into ``later_bars``, keeping the previous value in ``known``."""
        previous = watched.select(*SIGNAL_COLUMNS, F.col("later_bars").alias("known"))
        merged_bars = merge_bar_lists(F.col("known"), F.col("later_bars"))
        with_new_bars = self._with_later_bars(previous, deliveries)
        return with_new_bars.withColumn(
            "later_bars", F.slice(merged_bars, 1, self.rule.last_bar)
        )

    def _with_later_bars(self, signals: DataFrame, deliveries: DataFrame) -> DataFrame:
        return with_later_bars(
            signals, deliveries, versioned_bar("close"), self.rule.last_bar
        )

    def _with_alerts(self, signals: DataFrame) -> DataFrame:
        hit_close = F.when(F.col("status") == "hit", F.col("exit_close")).alias(
            "hit_close"
        )
        outcomes = evaluate_outcomes(signals, self.rule)
        return outcomes.select(*SIGNAL_COLUMNS, "later_bars", "hit_time", hit_close)
