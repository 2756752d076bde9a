"""Hot keys use a separate code path with the same results, and other keys are shuffled only once."""

import itertools
import re

import pytest
from pyspark.sql import functions as F

from risecast.operators import bars, groups
from risecast.operators.long_windows import with_previous_value, with_running_totals
from risecast.sources.tables import create_small_df
from tests.support import (
    assert_same_rows,
    collect_column,
    make_delivery,
    collect_records,
    table,
)


def make_keyed_df(spark, rows_per_key):
    keys = [key for key, n_rows in rows_per_key.items() for _ in range(n_rows)]
    return create_small_df(spark, list(enumerate(keys)), "id bigint, key string")


def collect_routes(df):
    routed_df = groups.route_hot_keys(
        df,
        "key",
        hot=lambda hot_df: hot_df.withColumn("route", F.lit("hot")),
        cold=lambda cold_df: cold_df.withColumn("route", F.lit("cold")),
    )
    assert_same_rows(collect_records(routed_df.drop("route")), collect_records(df))
    return {(row["key"], row["route"]) for row in collect_records(routed_df)}


def test_detects_hot_key_with_one_third_of_rows(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 100).alias("key")
    df = spark.range(900_000).select(key)
    assert (
        groups.route_hot_keys(df, "key", lambda hot_df: hot_df.distinct()).count()
        == 600_001
    )


@pytest.mark.usefixtures("as_if_large")
def test_routes_each_row_exactly_once(spark):
    df = make_keyed_df(spark, {"big": 150, "small": 3, None: 2})
    assert collect_routes(df) == {("big", "hot"), ("small", "cold"), (None, "cold")}
    assert collect_routes(make_keyed_df(spark, {"small": 3})) == {("small", "cold")}
    assert (None, "hot") in collect_routes(
        make_keyed_df(spark, {None: 150, "small": 3})
    )


@pytest.mark.usefixtures("as_if_large")
def test_treats_all_keys_as_hot_when_hot_key_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(groups, "MAX_HOT_KEYS", 1)
    assert {
        route
        for _, route in collect_routes(
            make_keyed_df(spark, {"a": 150, "b": 150, "c": 1})
        )
    } == {"hot"}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_large_lookup_join_matches_plain_join(spark, how):
    df = make_keyed_df(spark, {"big": 150, None: 150, "small": 2, "unknown": 2})
    lookup_df = create_small_df(
        spark, [("big", 1), ("small", 2), ("unused", 3)], "key string, value int"
    )
    joined_df = groups.join_lookup(df, lookup_df, ["key"], how)
    assert_same_rows(
        collect_records(joined_df), collect_records(df.join(lookup_df, "key", how))
    )


@pytest.mark.usefixtures("as_if_large")
def test_deduplicates_hot_code_to_one_row_per_day(spark):
    hot_deliveries = [make_delivery(bar_id, "HOT", bar_id % 3) for bar_id in range(300)]
    df = table(
        spark,
        "daily_bars",
        [*hot_deliveries, make_delivery(900, "A", 0), make_delivery(901, "A", 0)],
    )
    assert sorted(collect_column(bars.deduplicate_hot_codes(df), "bar_id")) == [
        297,
        298,
        299,
        900,
        901,
    ]
    assert sorted(collect_column(bars.deduplicate_series(df), "bar_id")) == [
        297,
        298,
        299,
        901,
    ]


def test_prefilters_by_keys_regardless_of_batch_size(spark, monkeypatch):
    df = make_keyed_df(spark, {"a": 1, "b": 1, "c": 1})
    batch_df = make_keyed_df(spark, {"a": 1, "b": 1})

    def count_prefiltered_rows():
        key_filtered_df = groups.prefilter_by_keys(df, batch_df, ["key"])
        return (
            key_filtered_df.count(),
            groups.prefilter_by_periods(df, batch_df, "id").count(),
        )

    assert count_prefiltered_rows() == (2, 2)
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(groups, "MAX_FILTER_VALUES", 1)
    assert count_prefiltered_rows() == (2, 3)


@pytest.mark.usefixtures("as_if_large")
def test_undersized_bloom_filter_has_no_false_negatives_and_semi_join_is_exact(
    spark, monkeypatch
):
    monkeypatch.setattr(groups, "BLOOM_WORDS", 8)
    df = spark.range(2000)
    keys_df = spark.range(0, 2000, 10)
    prefiltered_ids = set(
        collect_column(groups.prefilter_by_keys(df, keys_df, ["id"]), "id")
    )
    assert set(range(0, 2000, 10)) < prefiltered_ids < set(range(2000))
    assert_same_rows(
        collect_records(groups.semi_join_keys(df, keys_df)), collect_records(keys_df)
    )


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_carry_across_hot_key_partitions(spark):
    df = make_keyed_df(spark, {"a": 3, "long": 500, "z": 1})
    totals_df = with_running_totals(df, ["key"], F.desc("id"), {"total": "id"})
    sorted_rows = collect_records(totals_df.orderBy(F.desc("id")))
    for _, group in itertools.groupby(sorted_rows, lambda row: row["key"]):
        ids, running_totals = zip(*[(row["id"], row["total"]) for row in group])
        assert list(running_totals) == list(itertools.accumulate(ids))
    assert totals_df.count() == 504
    assert len(totals_df.inputFiles()) > 1


@pytest.mark.usefixtures("as_if_large")
def test_previous_values_carry_across_hot_key_partitions(spark):
    df = make_keyed_df(spark, {"a": 3, "long": 500, "z": 1})
    lagged_df = with_previous_value(df, ["key"], ["id"], "id", "previous").orderBy("id")
    assert len(lagged_df.inputFiles()) > 1
    group_start_ids = (0, 3, 503)
    assert collect_column(lagged_df, "previous") == [
        None if n in group_start_ids else n - 1 for n in range(504)
    ]
