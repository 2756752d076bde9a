"""Test that each query matches its reference SQL, where one is defined."""

import pytest

from risecast.queries.catalog import QUERIES
from risecast.schemas import INPUT_SCHEMAS
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_records,
    run_sql,
    get_reference_sql,
    write_tables,
)

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(
    scope="module", params=[name for name in QUERIES if get_reference_sql(name)]
)
def name(request):
    """Return a query name. Module scope groups tests by query so Spark reuses its generated code."""
    return request.param


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in INPUT_SCHEMAS}
    )


def test_matches_sql_on_sample_data(spark, sample_dir, name, written_plans):
    result_df = QUERIES[name](spark, sample_dir)
    expected = run_sql(get_reference_sql(name), sample_dir)
    assert result_df.columns == list(expected[0])
    plan = "".join([physical_plan(result_df), *written_plans.values()])
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
    assert_same_rows(collect_records(result_df), expected)


@pytest.mark.usefixtures("as_if_large")
def test_matches_sql_on_edge_cases_with_skewed_keys(spark, odd_dir, name):
    expected = run_sql(get_reference_sql(name), odd_dir)
    assert expected
    assert_same_rows(collect_records(QUERIES[name](spark, odd_dir)), expected)


def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_same_rows(
        collect_records(QUERIES[name](spark, empty_dir)),
        run_sql(get_reference_sql(name), empty_dir),
    )
