"""Test helpers for building input rows and data directories, and for comparing results."""

import datetime
import inspect
import json
import math
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from risecast.queries.catalog import QUERIES
from risecast.schemas import BAR_FEATURES, BAR_SLOTS, BAR_VALUE_COLUMNS, INPUT_SCHEMAS

FIRST_DAY = datetime.date(2024, 1, 1)


def make_date(day_number):
    return FIRST_DAY + datetime.timedelta(days=day_number)


def make_timestamp(day_number, hours=8.0):
    midnight = datetime.datetime.combine(
        make_date(day_number), datetime.time(), datetime.timezone.utc
    )
    return midnight + datetime.timedelta(hours=hours)


def make_bar_values(close=10.0, **overrides):
    return {
        **dict(zip(BAR_VALUE_COLUMNS, (10.0, 12.0, 8.0, close, 0.1, 0.2, 0.3, 0.4))),
        **overrides,
    }


def make_delivery(bar_id, code, day_number, close=10.0, **overrides):
    keys = {"bar_id": bar_id, "code": code, "time": make_date(day_number)}
    return {
        **keys,
        "volume": 100,
        "fetched_at": make_timestamp(day_number),
        **make_bar_values(close, **overrides),
    }


def make_deliveries(code, closes, first_id=0):
    """Build one on-time delivery per closing price, on consecutive days."""
    return [
        make_delivery(first_id + pos, code, pos, close)
        for pos, close in enumerate(closes)
    ]


def make_vendor_bar(day_number, close=10.0, **overrides):
    vendor_time = make_date(day_number).strftime("%a %b %d 00:00:00 +0800 %Y")
    return {"time": vendor_time, **make_bar_values(close), **overrides}


def make_response(fetch_id, symbol, bars, fetched_at=None):
    """Build a raw response row. A list of bars becomes a JSON body; any other value is used as is."""
    body = (
        json.dumps({"success": "true", "chartlist": bars})
        if isinstance(bars, list)
        else bars
    )
    timestamp = fetched_at or make_timestamp(100, fetch_id / 1000)
    return {
        "fetch_id": fetch_id,
        "symbol": symbol,
        "fetched_at": timestamp,
        "body": body,
    }


def make_nested_row(pos, code, features, **overrides):
    features_per_bar = len(BAR_FEATURES)
    bars = {
        slot: dict(zip(BAR_FEATURES, features[slot_index * features_per_bar :]))
        for slot_index, slot in enumerate(BAR_SLOTS)
    }
    return {"index": f"{pos}-{code}", "code": code, **bars, **overrides}


def make_past_score(index, p_rise, model="forest", run_day=0, **overrides):
    run_fields = {
        "index": index,
        "model": model,
        "run_date": make_date(run_day),
        "attempt": 1,
    }
    prediction_fields = {
        "probability": [1 - p_rise, p_rise],
        "prediction": float(p_rise > 0.5),
    }
    return {**run_fields, "bid": 10.0, "target": 11.0, **prediction_fields, **overrides}


def table(spark, table_name, rows):
    """Create a DataFrame from the rows, using the schema of the input table ``table_name``."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_tables(data_dir, **tables):
    """Append one Parquet file to each named table in ``data_dir`` and return the directory path."""
    for table_name, rows in tables.items():
        path = Path(data_dir, f"{table_name}.parquet")
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(table_name, rows), path / f"{uuid.uuid4().hex}.parquet"
        )
    return str(data_dir)


def collect_records(df):
    return df.toArrow().to_pylist()


def collect_column(df, column_name):
    return [row[column_name] for row in collect_records(df)]


def get_reference_sql(query_name):
    """Return the reference SQL for a catalog query, or None if it has none."""
    return getattr(
        inspect.getmodule(QUERIES[query_name]), f"{query_name.upper()}_SQL", None
    )


def run_sql(sql, data_dir):
    """Run SQL in DuckDB. Load the tables first, as its Parquet scans rely on statistics that omit NaN."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in INPUT_SCHEMAS:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {path.stem} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, treating NaNs as equal and comparing doubles with a tolerance."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(got, wanted), f"\n   got {got}\nwanted {wanted}"


def pairwise_auc(rows):
    """Compute the ROC AUC of ``p_rise`` against ``label`` from all positive-negative pairs."""
    positive_scores = [row["p_rise"] for row in rows if row["label"] == 1]
    negative_scores = [row["p_rise"] for row in rows if row["label"] == 0]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    return u_statistic / (len(positive_scores) * len(negative_scores))


def assert_is_quantile(value, values, probability, tolerance):
    assert value in values
    assert (
        sum(other < value for other in values) / len(values) <= probability + tolerance
    )
    assert (
        sum(other <= value for other in values) / len(values) >= probability - tolerance
    )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def plan_nodes_before_shuffle(plan, scan_substring):
    """For each file scan containing ``scan_substring``, return the plan nodes up to the first exchange."""
    nodes = [(len(line) - len(line.lstrip(" :+-")), line) for line in plan.splitlines()]
    stages = []
    for node_index, (depth, line) in enumerate(nodes):
        if "FileScan" in line and scan_substring in line:
            stage = [line]
            for candidate_depth, candidate_line in reversed(nodes[:node_index]):
                if candidate_depth < depth and "Exchange " not in stage[-1]:
                    stage.append(candidate_line)
                    depth = candidate_depth
            stages.append("\n".join(stage))
    return stages


def _to_arrow_table(table_name, rows):
    bar_struct = pa.struct([(feature, pa.float64()) for feature in BAR_FEATURES])
    arrow_types = {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "double": pa.float64(),
        "string": pa.string(),
        "date": pa.date32(),
        "timestamp": pa.timestamp("us", "UTC"),
        "array<double>": pa.list_(pa.float64()),
        "bar": bar_struct,
    }
    bar_ddl = f"struct<{', '.join(f'{feature} double' for feature in BAR_FEATURES)}>"
    fields = [
        field.split()
        for field in INPUT_SCHEMAS[table_name].replace(bar_ddl, "bar").split(", ")
    ]
    return pa.Table.from_pylist(
        rows,
        pa.schema([(field, arrow_types[type_name]) for field, type_name in fields]),
    )


def _sort_key(row):
    exact_fields = {
        name: value
        for name, value in row.items()
        if not isinstance(value, float | list)
    }
    return repr(sorted(exact_fields.items())), repr(sorted(row.items()))


def _is_close(got, wanted):
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and all(
            _is_close(got[key], wanted[key]) for key in got
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
