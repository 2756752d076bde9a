"""Shared pytest fixtures, including the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from risecast.operators import groups
from risecast.queries.catalog import QUERIES
from risecast.session import build_session, temporary_conf
from tests.odd_market import make_edge_case_tables
from tests.support import physical_plan, write_tables


def get_test_data_dir(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose date logic that depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Path to a market dataset large enough for model training."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Path to a small market dataset of edge cases and invalid records."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the hot-key and large-lookup code paths, and disable partition coalescing."""
    monkeypatch.setattr(groups, "HOT_KEY_ROWS", groups.SIGHTINGS)
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", 0)
    with temporary_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


@pytest.fixture
def no_automatic_broadcast(spark):
    with temporary_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each DataFrame written during the test, keyed by path."""
    plans = {}

    def with_plan_capture(write):
        def wrapper(writer, path, *args, **kwargs):
            plans[path] = physical_plan(writer._df)
            return write(writer, path, *args, **kwargs)

        return wrapper

    for name in ("parquet", "json", "text"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return plans


@pytest.fixture
def worked(spark, tmp_path):
    """Run a query on the given rows and return sorted tuples, rounding doubles to six decimals."""

    def run_query(query_name, *columns, **tables):
        df = QUERIES[query_name](spark, write_tables(tmp_path, **tables)).select(
            *columns or "*"
        )
        return sorted(
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in df.collect()
        )

    return run_query
