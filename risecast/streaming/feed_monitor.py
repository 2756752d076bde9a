"""Hourly metrics for a stream of bar deliveries: volume, late bars and missing prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risecast.functions.dates import HOURS_PER_DAY, unix_hour, utc_date
from risecast.functions.features import has_null_price
from risecast.operators.groups import prefilter_by_periods
from risecast.sources.keyed_table import KeyedTable

SEEN_DELIVERIES_SCHEMA = (
    "unix_hour bigint, bar_id bigint, code string, is_late boolean, lacks_price boolean"
)
HOURLY_COUNTS_SCHEMA = (
    "unix_hour bigint, deliveries bigint, codes bigint, late bigint, null_prices bigint"
)


class FeedMonitor:
    """Maintain exact delivery counts per UTC fetch hour.

    Duplicate deliveries can arrive at any time, and distinct code counts are not additive across
    batches. A narrow record of each delivery is therefore stored, and each batch recomputes the
    hours it affects.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self.seen = KeyedTable(
            spark, f"{path}/deliveries", SEEN_DELIVERIES_SCHEMA, ["unix_hour", "bar_id"]
        )
        self.counts = KeyedTable(
            spark, f"{path}/hours", HOURLY_COUNTS_SCHEMA, ["unix_hour"]
        )

    def update(self, deliveries: DataFrame) -> None:
        """Upsert the deliveries and recompute the counts for the affected hours."""
        fetched_at = F.col("fetched_at")
        records = deliveries.select(
            unix_hour(fetched_at).alias("unix_hour"),
            "bar_id",
            "code",
            (F.col("time") < utc_date(fetched_at)).alias("is_late"),
            has_null_price().alias("lacks_price"),
        )
        committed = self.seen.commit(records.distinct())
        self.counts.commit(
            prefilter_by_periods(self.seen.read(), committed, "unix_hour")
            .groupBy("unix_hour")
            .agg(
                F.count("*").alias("deliveries"),
                F.count_distinct("code").alias("codes"),
                F.count_if("is_late").alias("late"),
                F.count_if("lacks_price").alias("null_prices"),
            )
        )

    def read(self) -> DataFrame:
        """Return one row per hour with deliveries, keyed by ``fetch_day`` and ``fetch_hour``."""
        hour = F.col("unix_hour")
        return self.counts.read().select(
            F.date_from_unix_date(F.floor(hour / HOURS_PER_DAY).cast("int")).alias(
                "fetch_day"
            ),
            F.pmod(hour, F.lit(HOURS_PER_DAY)).cast("int").alias("fetch_hour"),
            "deliveries",
            "codes",
            "late",
            "null_prices",
        )
