"""Incrementally update the raw store from a stream of history responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risecast.operators import histories
from risecast.operators.groups import prefilter_by_keys, semi_join_keys
from risecast.schemas import VENDOR_BAR_SCHEMA
from risecast.sources.keyed_table import KeyedTable
from risecast.sources.scratch import cached

HISTORIES_SCHEMA = f"code string, fetch_id bigint, fetched_at timestamp, bars array<struct<{VENDOR_BAR_SCHEMA}>>"
REJECTS_SCHEMA = "fetch_id bigint, symbol string, reason string"


class LiveHistories:
    """Maintain the latest valid history for each symbol.

    Each history is stored as received in a single row, so a newer one replaces it atomically even
    if it is shorter. Empty histories are also stored, so older responses cannot restore stale data.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self.table = KeyedTable(spark, f"{path}/histories", HISTORIES_SCHEMA, ["code"])
        self.rejects = KeyedTable(
            spark, f"{path}/rejects", REJECTS_SCHEMA, ["fetch_id"]
        )

    def update(self, responses: DataFrame) -> None:
        """Quarantine invalid responses and upsert valid ones newer than the stored history."""
        version = F.struct(*histories.RESPONSE_VERSION)
        incoming_codes = responses.select(F.col("symbol").alias("code"))
        stored_versions = self.table.read(
            lambda df: prefilter_by_keys(df, incoming_codes, ["code"])
        ).select(F.col("code").alias("symbol"), version.alias("stored_version"))
        with cached(histories.grade_responses(responses)) as validation_results:
            self.rejects.commit(histories.unusable_responses(validation_results))
            newer_responses = (
                histories.chosen_responses(validation_results)
                .join(stored_versions, "symbol", "left")
                .filter(
                    F.col("stored_version").isNull()
                    | (version > F.col("stored_version"))
                )
            )
            parsed = histories.parse_histories(
                semi_join_keys(responses, newer_responses.select("fetch_id"))
            )
            self.table.commit(parsed.withColumnRenamed("symbol", "code"))

    def read(self) -> DataFrame:
        """Return one row per stored bar, with the same schema as the batch raw store."""
        return histories.unpack_bars(self.table.read(), "code", "fetch_id")
