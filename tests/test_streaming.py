"""Test that streams restarted after every micro-batch match the equivalent batch queries."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from risecast.operators.datasets import flatten
from risecast.plans.stores import BarStore
from risecast.queries.inputs import read_signals
from risecast.sources.tables import read_table, stream_table
from risecast.streaming.alerts import TargetAlerts
from risecast.streaming.feed_monitor import FeedMonitor
from risecast.streaming.histories import LiveHistories
from risecast.streaming.labels import LiveLabels
from risecast.streaming.runner import await_all, process_available, checkpointed_writer
from risecast.streaming.scoring_rows import LiveScoringRows
from tests.odd_market import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    collect_column,
    make_date,
    make_deliveries,
    make_delivery,
    make_timestamp,
    make_past_score,
    collect_records,
    make_response,
    run_sql,
    get_reference_sql,
    table,
    make_vendor_bar,
    write_tables,
)


def ingest_in_batches(spark, landing_dir, table_name, store_factory):
    """Ingest shuffled edge-case rows in three batches plus one replay, restarting after each."""
    rows = make_edge_case_tables()[table_name]
    random.Random(4).shuffle(rows)
    for batch in (rows[0::3], rows[1::3], rows[2::3], rows[0::3]):
        data_dir = write_tables(landing_dir, **{table_name: batch})
        result_df = process_available(
            stream_table(spark, data_dir, table_name), store_factory()
        )
    return result_df


def assert_matches_sql(result_df, query_name, data_dir):
    expected = run_sql(get_reference_sql(query_name), data_dir)
    flat_df = flatten(result_df) if "first" in result_df.columns else result_df
    assert_same_rows(collect_records(flat_df.select(*expected[0])), expected)


@pytest.mark.parametrize(
    "store_type, name, query",
    [
        (LiveHistories, "history_responses", "stream_history_ingest"),
        (BarStore, "daily_bars", "stream_bar_upsert"),
        (LiveScoringRows, "daily_bars", "stream_scoring_set"),
        (LiveLabels, "daily_bars", "stream_settled_labels"),
        (FeedMonitor, "daily_bars", "stream_delivery_counts"),
    ],
)
def test_results_are_independent_of_order_batching_and_replays(
    spark, odd_dir, tmp_path, store_type, name, query
):
    store_path = str(tmp_path / "store")
    result_df = ingest_in_batches(
        spark, tmp_path / "landed", name, lambda: store_type(spark, store_path)
    )
    assert_matches_sql(result_df, query, odd_dir)


def test_alerts_are_independent_of_batching(spark, odd_dir, tmp_path):
    def open_alert_store():
        return TargetAlerts(spark, str(tmp_path / "store"))

    open_alert_store().watch(
        read_signals(spark, odd_dir), read_table(spark, odd_dir, "daily_bars")
    )
    result_df = ingest_in_batches(
        spark, tmp_path / "landed", "bar_updates", open_alert_store
    )
    assert_matches_sql(result_df, "stream_target_alerts", odd_dir)


def test_batch_written_but_not_checkpointed_is_not_duplicated(spark, tmp_path):
    class FailingMonitor(FeedMonitor):
        def update(self, batch_df):
            super().update(batch_df)
            raise RuntimeError("stopped before the progress was saved")

    data_dir = write_tables(
        tmp_path / "landed", daily_bars=make_deliveries("A", [10.0])
    )
    stream = stream_table(spark, data_dir, "daily_bars")
    store_path = str(tmp_path / "store")
    with pytest.raises(StreamingQueryException, match="stopped before"):
        process_available(stream, FailingMonitor(spark, store_path))
    assert collect_column(
        process_available(stream, FeedMonitor(spark, store_path)), "deliveries"
    ) == [1]


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path):
    for i in range(3):
        data_dir = write_tables(
            tmp_path / "landed", daily_bars=[make_delivery(i, "A", i)]
        )
    store = BarStore(spark, str(tmp_path / "store"))
    stream = stream_table(spark, data_dir, "daily_bars", bytes_per_batch=1)
    assert process_available(stream, store).count() == 3
    assert store.table.last_commit() == 3


def test_query_failure_stops_concurrent_queries(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "landed", daily_bars=make_deliveries("A", [10.0])
    )
    stream = stream_table(spark, data_dir, "daily_bars")
    queries = [
        checkpointed_writer(stream.selectExpr(expr), str(tmp_path / name), "1 second")
        .format("noop")
        .start()
        for name, expr in [("sound", "code"), ("failing", "string(raise_error(code))")]
    ]
    with pytest.raises(StreamingQueryException):
        await_all(queries)
    assert not any(query.isActive for query in queries)


def test_stream_table_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "daily_bars")


def test_newer_history_replaces_older_even_when_empty(spark, tmp_path):
    store = LiveHistories(spark, str(tmp_path))

    def update_and_get_closes(fetch_id, bars, fetch_day):
        responses = [make_response(fetch_id, "A", bars, make_timestamp(fetch_day))]
        store.update(table(spark, "history_responses", responses))
        return collect_column(store.read(), "close")

    assert update_and_get_closes(
        1, [make_vendor_bar(0, 1.0), make_vendor_bar(1, 2.0)], 5
    ) == [1.0, 2.0]
    assert update_and_get_closes(2, None, 6) == [1.0, 2.0]
    assert update_and_get_closes(3, [], 8) == []
    assert update_and_get_closes(4, [make_vendor_bar(0, 3.0)], 7) == []
    assert collect_records(store.rejects.read()) == [
        {"fetch_id": 2, "symbol": "A", "reason": "unreadable"}
    ]


def test_correction_retracts_label_and_scoring_row(spark, tmp_path):
    label_store = LiveLabels(spark, str(tmp_path / "labels"))
    scoring_store = LiveScoringRows(spark, str(tmp_path / "latest"))

    def update_and_get_state(rows):
        for store in (label_store, scoring_store):
            store.update(table(spark, "daily_bars", rows))
        return collect_column(label_store.read(), "settled_time"), collect_column(
            scoring_store.read(), "bid"
        )

    assert update_and_get_state(
        make_deliveries("A", [10.0, 10.0, 10.0, 10.0, 11.0])
    ) == ([make_date(4)], [11.0])
    assert update_and_get_state([make_delivery(100, "A", 4, None)]) == ([], [])
    assert update_and_get_state([make_delivery(101, "A", 4, 10.5)]) == ([], [10.5])


def test_corrections_update_and_retract_alert(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "landed", past_scores=[make_past_score("7-A", 0.75)]
    )
    alert_store = TargetAlerts(spark, str(tmp_path / "store"))
    alert_store.watch(
        read_signals(spark, data_dir),
        table(spark, "daily_bars", make_deliveries("A", [10, 10])),
    )

    def update_and_get_hit_closes(bar_id, close):
        alert_store.update(
            table(spark, "bar_updates", [make_delivery(bar_id, "A", 2, close)])
        )
        return collect_column(alert_store.read(), "hit_close")

    assert update_and_get_hit_closes(100, 11.0) == [11.0]
    assert update_and_get_hit_closes(101, 12.0) == [12.0]
    assert update_and_get_hit_closes(102, 10.0) == []
