"""Incrementally maintain each code's scoring row from a stream of bar deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risecast.functions.bar_lists import last_elements, merge_bar_lists
from risecast.operators.bars import deduplicate_series
from risecast.operators.datasets import (
    LATEST_BAR_TYPE,
    BARS_PER_ROW,
    collect_latest_versioned_bars,
    scoring_rows_from_latest,
)
from risecast.operators.groups import prefilter_by_keys
from risecast.rules import TEN_PERCENT_RULE, RiseRule
from risecast.sources.keyed_table import KeyedTable


class LiveScoringRows:
    """State table holding the latest three bars for each code.

    Bars are inserted and updated but never deleted, so a bar evicted from the latest three is
    never needed again. State is bounded at three bars per code, however long the stream runs.
    """

    def __init__(
        self, spark: SparkSession, path: str, rule: RiseRule = TEN_PERCENT_RULE
    ) -> None:
        self.path = path
        self.rule = rule
        schema = f"code string, latest array<{LATEST_BAR_TYPE}>"
        self.table = KeyedTable(spark, f"{path}/latest_bars", schema, ["code"])

    def update(self, deliveries_df: DataFrame) -> None:
        """Merge in the deliveries, upserting only the codes whose latest three bars changed."""
        stored_df = self.table.read(
            lambda df: prefilter_by_keys(df, deliveries_df, ["code"])
        )
        stored_bars = F.col("known")
        new_bars = F.col("latest")
        merged_bars = last_elements(
            merge_bar_lists(stored_bars, new_bars), BARS_PER_ROW
        )
        self.table.commit(
            collect_latest_versioned_bars(deduplicate_series(deliveries_df))
            .join(stored_df.withColumnRenamed("latest", "known"), "code", "left")
            .withColumn(
                "latest", F.when(stored_bars.isNull(), new_bars).otherwise(merged_bars)
            )
            .filter(~F.col("latest").eqNullSafe(stored_bars))
            .drop("known")
        )

    def read(self) -> DataFrame:
        """Return nested scoring rows, excluding a code while any of its three bars is invalid."""
        last_time = F.element_at("latest", -1)["time"].alias("last_time")
        return scoring_rows_from_latest(
            self.table.read(), "code", last_time, rule=self.rule
        )
