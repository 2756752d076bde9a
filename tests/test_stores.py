"""Test mutable tables: upserts, failed commits, compaction and incremental refreshes."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from risecast.operators.bars import deduplicate_bars, deduplicate_series
from risecast.operators.datasets import training_rows
from risecast.plans.stores import BarStore, TrainingStore
from risecast.session import temporary_conf
from risecast.sources import keyed_table
from risecast.sources.keyed_table import DELETED, KeyedTable
from risecast.sources.tables import read_table, create_small_df
from tests.support import (
    assert_same_rows,
    collect_column,
    make_deliveries,
    make_delivery,
    physical_plan,
    collect_records,
    plan_nodes_before_shuffle,
    table,
)

SCHEMA = "key string, value int"


@pytest.fixture
def store(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])


def make_changes(spark, **values):
    """Build a DataFrame of changes. A value of None marks its key for deletion."""
    return create_small_df(spark, list(values.items()), SCHEMA).withColumn(
        DELETED, F.isnull("value")
    )


def content(df):
    pairs = [(row["key"], row["value"]) for row in collect_records(df)]
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def test_read_applies_latest_change_per_key(spark, store):
    assert content(store.read()) == {}
    store.commit(make_changes(spark, a=1, b=1, c=1))
    snapshot_df = store.read()
    store.commit(make_changes(spark, a=2, b=None, d=2))
    store.commit(make_changes(spark, a=None, b=3))
    assert content(store.read()) == {"b": 3, "c": 1, "d": 2}
    assert content(snapshot_df) == {"a": 1, "b": 1, "c": 1}


@pytest.mark.usefixtures("as_if_large")
def test_filter_runs_before_shuffle_without_returning_stale_rows(spark, store):
    store.commit(make_changes(spark, a=1, b=1, c=2, d=2))
    store.commit(make_changes(spark, a=2, c=1))
    lookup_df = F.broadcast(create_small_df(spark, [(1,)], "value int"))
    filtered_df = store.read(lambda df: df.join(lookup_df, "value", "left_semi"))
    with temporary_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = physical_plan(filtered_df)
    stages = plan_nodes_before_shuffle(plan, "key#")
    assert len(stages) > 1 and all("LeftSemi" in stage for stage in stages)
    assert content(filtered_df) == {"b": 1, "c": 1}


def test_failed_commit_leaves_table_unchanged(spark, store):
    store.commit(make_changes(spark, a=1))
    failing_df = spark.range(1).select(
        F.lit("a").alias("key"), F.expr("int(1 div id) AS value")
    )
    with pytest.raises(PySparkException):
        store.commit(failing_df)
    assert (store.last_commit(), content(store.read())) == (1, {"a": 1})
    store.commit(make_changes(spark, a=2))
    assert content(store.read()) == {"a": 2}


def test_compaction_preserves_data_and_limits_parts_read(spark, store, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_LIVE_PARTS", 3)
    expected = {f"k{i}": i for i in range(3000)}
    store.commit(make_changes(spark, **expected))
    for i in range(6):
        store.commit(make_changes(spark, **{f"k{i}": None, f"new{i}": i}))
        expected[f"new{i}"] = expected.pop(f"k{i}")
    assert content(store.read()) == expected

    input_dirs = {path.rsplit("/", 1)[0] for path in store.read().inputFiles()}
    assert len(input_dirs) <= 3
    assert store.superseded_paths()
    assert not input_dirs & {f"file://{path}" for path in store.superseded_paths()}


def test_expire_deletes_only_parts_written_and_superseded_by_same_instance(
    spark, store, tmp_path
):
    KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"]).commit(
        make_changes(spark, a=1)
    )
    store.commit(make_changes(spark, b=2))
    store.compact()
    store.expire()
    assert len(store.superseded_paths()) == 2
    store.expire(retention_seconds=0)
    assert [path[-19:] for path in store.superseded_paths()] == ["000000001-000000001"]
    assert content(store.read()) == {"a": 1, "b": 2}


def test_bar_upsert_is_idempotent(spark, odd_dir, tmp_path):
    existing_df, updates_df = (
        read_table(spark, odd_dir, name) for name in ("daily_bars", "bar_updates")
    )
    bar_store = BarStore(spark, str(tmp_path))
    bar_store.update(existing_df)
    bar_store.update(updates_df)
    merged_rows = collect_records(bar_store.read())
    bar_store.update(updates_df)
    bar_store.update(existing_df)
    assert_same_rows(collect_records(bar_store.read()), merged_rows)
    rebuilt_df = deduplicate_bars(existing_df.unionByName(updates_df))
    assert_same_rows(
        collect_records(bar_store.read().select(*rebuilt_df.columns)),
        collect_records(rebuilt_df),
    )


def test_incremental_training_refresh_matches_full_rebuild(spark, odd_dir, tmp_path):
    existing_df, updates_df = (
        read_table(spark, odd_dir, name) for name in ("daily_bars", "bar_updates")
    )
    training_store = TrainingStore(spark, str(tmp_path))
    training_store.create(existing_df)
    for parity in (0, 1):
        batch_df = updates_df.filter(F.col("bar_id") % 2 == parity)
        assert not training_store.refresh(existing_df, batch_df).isEmpty()
        existing_df = existing_df.unionByName(batch_df)
        assert_same_rows(
            collect_records(training_store.read()),
            collect_records(training_rows(deduplicate_series(existing_df))),
        )
    assert training_store.refresh(existing_df, updates_df).isEmpty()
    with pytest.raises(ValueError):
        training_store.create(existing_df)


def test_null_price_removes_all_training_rows_for_code_until_corrected(spark, tmp_path):
    existing_df = table(spark, "daily_bars", make_deliveries("A", [10.0] * 30))
    training_store = TrainingStore(spark, str(tmp_path))
    training_store.create(existing_df)

    null_price_df = table(spark, "bar_updates", [make_delivery(100, "A", 29, low=None)])
    assert (
        collect_column(
            training_store.refresh(existing_df, null_price_df), "change_kind"
        )
        == ["removed"] * 26
    )
    corrected_df = table(spark, "bar_updates", [make_delivery(101, "A", 29)])
    training_store.refresh(existing_df.unionByName(null_price_df), corrected_df)
    assert training_store.read().count() == 26
