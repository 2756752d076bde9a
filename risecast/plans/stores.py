"""Incrementally update the bar store and the training set without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risecast.functions.features import has_null_price
from risecast.operators.bars import (
    deduplicate_bars,
    deduplicate_series,
    upsert_bars,
    get_affected_ranges,
    deduplicate_hot_codes,
    filter_to_affected_ranges,
)
from risecast.operators.datasets import build_dated_training_rows
from risecast.operators.groups import (
    join_lookup,
    prefilter_by_keys,
    prefilter_by_periods,
)
from risecast.rules import TEN_PERCENT_RULE, RiseRule
from risecast.schemas import (
    BAR_KEY,
    BAR_SLOTS,
    BAR_VERSION,
    DELIVERIES_SCHEMA,
    TRAINING_ROWS_SCHEMA,
)
from risecast.sources.files import Folder
from risecast.sources.keyed_table import DELETED, KeyedTable
from risecast.sources.scratch import materialize


class BarStore:
    """Stores the latest bar per code and day, with the commits that inserted and last updated it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        schema = f"{DELIVERIES_SCHEMA}, inserted_in int, updated_in int"
        self.table = KeyedTable(
            spark, f"{path}/bars", schema, BAR_KEY, sort_by=["time", "code"]
        )

    def update(self, deliveries: DataFrame) -> None:
        """Upsert bars, keeping the latest version of each. This operation is idempotent.

        Reads only the stored versions for the incoming dates, and writes only new or newer bars.
        """

        def prefilter_stored_bars(bars: DataFrame) -> DataFrame:
            return prefilter_by_keys(
                prefilter_by_periods(bars, deliveries, "time"), deliveries, BAR_KEY
            )

        commit_id = F.lit(self.table.last_commit() + 1)
        version = F.struct(*BAR_VERSION)
        stored = self.table.read(prefilter_stored_bars).select(
            *BAR_KEY, version.alias("stored_version"), "inserted_in"
        )
        self.table.commit(
            deduplicate_bars(deliveries)
            .join(stored, list(BAR_KEY), "left")
            .filter(
                F.col("stored_version").isNull() | (version > F.col("stored_version"))
            )
            .withColumns(
                {
                    "inserted_in": F.coalesce("inserted_in", commit_id),
                    "updated_in": commit_id,
                }
            )
            .drop("stored_version")
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def read_with_outcomes(self, since_commit: int) -> DataFrame:
        """Read the bars with their ``outcome`` since a commit: 'inserted', 'replaced' or 'kept'."""
        outcome = (
            F.when(F.col("inserted_in") > since_commit, "inserted")
            .when(F.col("updated_in") > since_commit, "replaced")
            .otherwise("kept")
        )
        return self.read().withColumn("outcome", outcome)


class TrainingStore:
    """A training set that supports row-level inserts, updates and deletes."""

    def __init__(
        self, spark: SparkSession, path: str, rule: RiseRule = TEN_PERCENT_RULE
    ) -> None:
        self.rule = rule
        self._folder = Folder(spark, path)
        schema = f"{TRAINING_ROWS_SCHEMA}, frame_end date"
        self.table = KeyedTable(
            spark, f"{path}/rows", schema, ["index"], sort_by=["code"]
        )

    def create(self, deliveries: DataFrame) -> None:
        """Initialize a new store from the full bar history."""
        if self.table.last_commit():
            raise ValueError("the training store exists already; refresh it instead")
        self._folder.write_text("rule", str(self.rule))
        self.table.commit(
            build_dated_training_rows(deduplicate_series(deliveries), self.rule).drop(
                "time"
            )
        )

    def refresh(self, deliveries: DataFrame, updates: DataFrame) -> DataFrame:
        """Apply ``updates`` on top of the existing ``deliveries``, and return the row changes.

        Only updated codes are rebuilt, only their rows in the affected date ranges are compared,
        and only changed rows are written.
        """
        if self._folder.read_text("rule") not in ("", str(self.rule)):
            raise ValueError(f"the training store was not built by {self.rule}")
        affected_ranges = materialize(
            _get_recompute_start_dates(deliveries, updates), "updated-codes"
        )
        affected_bars = deduplicate_hot_codes(
            join_lookup(deliveries, affected_ranges, ["code"], "left_semi")
        )
        rebuilt = filter_to_affected_ranges(
            build_dated_training_rows(upsert_bars(affected_bars, updates), self.rule),
            affected_ranges,
        )
        stored = self.table.read(
            lambda rows: filter_to_affected_ranges(rows, affected_ranges)
        )

        old, new = F.col("old"), F.col("new")
        change_kind = (
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .when(old.dropFields("frame_end") != new.dropFields("frame_end"), "changed")
        )
        changes = self.table.commit(
            _pack_for_comparison(rebuilt, "new")
            .join(_pack_for_comparison(stored, "old"), ["index", "code"], "full")
            .filter(~old.eqNullSafe(new))
            .withColumns(
                {
                    DELETED: new.isNull(),
                    "change_kind": change_kind,
                    "old_label": old["label"],
                }
            )
            .select("index", "code", "new.*", DELETED, "change_kind", "old_label")
        )
        return changes.filter(F.col("change_kind").isNotNull()).select(
            "index",
            "code",
            "change_kind",
            "old_label",
            F.col("label").alias("new_label"),
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("frame_end")


def _get_recompute_start_dates(deliveries: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``since``, the earliest date on which each updated code's bars may have changed.

    It is null (full recompute) for a code that was ever delivered with a null price: one such bar
    invalidates all of the code's rows, and correcting it restores them.
    """
    null_price_codes = (
        deliveries.unionByName(updates)
        .filter(has_null_price())
        .select("code", F.lit(True).alias("is_doubtful"))
        .distinct()
    )
    return (
        get_affected_ranges(updates)
        .join(null_price_codes, "code", "left")
        .select("code", F.when(F.isnull("is_doubtful"), F.col("since")).alias("since"))
    )


def _pack_for_comparison(rows: DataFrame, struct_name: str) -> DataFrame:
    return rows.select(
        "index", "code", F.struct(*BAR_SLOTS, "label", "frame_end").alias(struct_name)
    )
