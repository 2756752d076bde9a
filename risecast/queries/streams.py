"""Queries that run a streaming job over all available data in a table and return its output."""

from pyspark.sql import DataFrame, SparkSession

from risecast.learning.models import Boosted
from risecast.learning.packages import Package
from risecast.operators.datasets import flatten
from risecast.plans.outputs import OutputPaths
from risecast.plans.stores import BarStore
from risecast.plans.training import fit_and_save
from risecast.queries.bars import FEATURES_OF_BAR, STORED_SERIES, UPDATED_SERIES
from risecast.queries.datasets import ALL_FINITE, FLAT_FEATURE_LIST
from risecast.queries.histories import RESPONSE_CTES, VALUE_LIST
from risecast.queries.inputs import read_signals
from risecast.queries.labels import HITS_CTE
from risecast.queries.outcomes import OUTCOME_CTES
from risecast.schemas import BAR_KEY, BAR_VALUE_COLUMNS, BAR_VERSION, PRICE_COLUMNS
from risecast.sources.scratch import create_scratch_dir
from risecast.sources.tables import read_table, stream_table
from risecast.streaming.alerts import TargetAlerts
from risecast.streaming.feed_monitor import FeedMonitor
from risecast.streaming.histories import LiveHistories
from risecast.streaming.labels import LiveLabels
from risecast.streaming.runner import process_available
from risecast.streaming.scoring import score_available
from risecast.streaming.scoring_rows import LiveScoringRows


def stream_history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all responses into the raw store, keeping the latest history for each symbol."""
    store = LiveHistories(spark, create_scratch_dir(spark, "live-histories"))
    bars_df = process_available(
        stream_table(spark, data_dir, "history_responses"), store
    )
    return bars_df.select("code", "pos", "fetch_id", "time", *BAR_VALUE_COLUMNS)


STREAM_HISTORY_INGEST_SQL = f"""
    WITH {RESPONSE_CTES}
    SELECT symbol AS code, pos, fetch_id, time, {VALUE_LIST} FROM elements
    WHERE fetch_id IN (SELECT fetch_id FROM usable WHERE is_latest)
"""


def stream_bar_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed bars into the bar store, handling duplicate, late and corrected records."""
    store = BarStore(spark, create_scratch_dir(spark, "live-bars"))
    bars_df = process_available(stream_table(spark, data_dir, "daily_bars"), store)
    return bars_df.select(*BAR_KEY, "bar_id", *BAR_VALUE_COLUMNS, "volume")


STREAM_BAR_UPSERT_SQL = (
    f"SELECT code, time, bar_id, {VALUE_LIST}, volume FROM ({STORED_SERIES})"
)


def stream_scoring_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all bar records and return each code's flattened scoring row."""
    store = LiveScoringRows(spark, create_scratch_dir(spark, "live-scoring-rows"))
    return flatten(
        process_available(
            _deliveries(spark, data_dir, "daily_bars", *BAR_VALUE_COLUMNS), store
        )
    )


STREAM_SCORING_SET_SQL = f"""
    WITH latest AS (
        SELECT code, max(time) AS last_time, last(close ORDER BY time) AS bid,
            flatten(list({FEATURES_OF_BAR} ORDER BY time)) AS features
        FROM ({STORED_SERIES}) WHERE n - pos <= 3
        GROUP BY code HAVING count(open + high + low + close) = 3
    )
    SELECT code, last_time, {FLAT_FEATURE_LIST}, bid, 1.1::DOUBLE * bid AS target
    FROM latest WHERE {ALL_FINITE}
"""


def stream_settled_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all bars and return the settled labels with the date each became final."""
    store = LiveLabels(spark, create_scratch_dir(spark, "live-labels"))
    return process_available(_deliveries(spark, data_dir, "daily_bars", "close"), store)


STREAM_SETTLED_LABELS_SQL = f"""
    WITH series AS ({STORED_SERIES}), {HITS_CTE}
    SELECT h.code, h.time, rose::DOUBLE AS label,
        CASE WHEN rose THEN hit_time ELSE frame_end.time END AS settled_time
    FROM hits h LEFT JOIN series frame_end ON frame_end.code = h.code AND frame_end.pos = h.pos + 11
    WHERE h.pos >= 2 AND settled_time IS NOT NULL
"""


def stream_delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bar feed's records, late arrivals and records with null prices per hour."""
    monitor = FeedMonitor(spark, create_scratch_dir(spark, "feed-monitor"))
    return process_available(
        _deliveries(spark, data_dir, "daily_bars", *PRICE_COLUMNS), monitor
    )


STREAM_DELIVERY_COUNTS_SQL = """
    SELECT utc::DATE AS fetch_day, hour(utc)::INT AS fetch_hour,
        count(DISTINCT bar_id) AS deliveries, count(DISTINCT code) AS codes,
        count(DISTINCT bar_id) FILTER (time < utc::DATE) AS late,
        count(DISTINCT bar_id) FILTER (open + high + low + close IS NULL) AS null_prices
    FROM (SELECT *, make_timestamp(epoch_us(fetched_at)) AS utc FROM daily_bars)
    GROUP BY fetch_day, fetch_hour
"""


def stream_target_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bar updates and return the published signals that newly hit their target."""
    alerts = TargetAlerts(spark, create_scratch_dir(spark, "alerts"))
    alerts.watch(
        read_signals(spark, data_dir), read_table(spark, data_dir, "daily_bars")
    )
    return process_available(
        _deliveries(spark, data_dir, "bar_updates", "close"), alerts
    )


STREAM_TARGET_ALERTS_SQL = f"""
    WITH stored AS (WITH series AS ({STORED_SERIES}), {OUTCOME_CTES} FROM outcomes),
    updated AS (WITH series AS ({UPDATED_SERIES}), {OUTCOME_CTES} FROM outcomes)
    SELECT model, run_date, index, updated.code, updated.target, updated.hit_time, updated.hit_close
    FROM updated JOIN stored USING (model, run_date, index)
    WHERE updated.is_signal AND updated.status = 'hit' AND stored.status <> 'hit'
"""


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a GBT model, then apply it to a stream of scoring rows."""
    output_paths = OutputPaths(create_scratch_dir(spark, "live-scores"))
    fit_and_save(Boosted(), read_table(spark, data_dir, "training_rows"), output_paths)
    stream_df = stream_table(spark, data_dir, "scoring_rows")
    scores_df = score_available(
        stream_df, Package.load(output_paths.model), output_paths.scores
    )
    return scores_df.select("index", "bid", "target", "p_rise", "prediction")


def _deliveries(
    spark: SparkSession, data_dir: str, table: str, *values: str
) -> DataFrame:
    """Stream only the key, version and ``values`` columns, since streams lack column pruning."""
    return stream_table(spark, data_dir, table).select(*BAR_KEY, *BAR_VERSION, *values)
