"""Queries that build, write and export the training and scoring sets."""

from pyspark.sql import DataFrame, SparkSession

from risecast.operators.datasets import (
    flatten,
    build_month_end_scoring_rows,
    union_datasets,
)
from risecast.plans import datasets
from risecast.plans.outputs import OutputPaths
from risecast.plans.stores import TrainingStore
from risecast.queries.bars import FEATURES_OF_BAR, STORED_SERIES, UPDATED_SERIES
from risecast.queries.inputs import read_series
from risecast.queries.raw_files import RAW_FILE_CTES
from risecast.schemas import FEATURES, NESTED_FEATURES
from risecast.sources import dataset_json
from risecast.sources.raw_folder import read_raw_files
from risecast.sources.scratch import create_scratch_dir
from risecast.sources.tables import read_table

# SQL fragments that expect ``features``, a list of 24 doubles.
FLAT_FEATURE_LIST = ", ".join(
    f"features[{n}] AS {name}" for n, name in enumerate(FEATURES, 1)
)
ALL_FINITE = "len([value FOR value IN features IF isfinite(value)]) = 24"

NESTED_ROWS_CTE = f"""
    nested_rows AS (
        SELECT kind, index, code, [{", ".join(NESTED_FEATURES)}] AS features, label, bid, target
        FROM (
            SELECT 'training' AS kind, * FROM training_rows
            UNION ALL BY NAME SELECT 'scoring' AS kind, * FROM scoring_rows
        )
    )"""
# Builds training and scoring rows from a ``series`` table, including rows with invalid features.
CANDIDATE_CTES = f"""
    trusted AS (
        SELECT *, {FEATURES_OF_BAR} AS features FROM series
        WHERE code NOT IN (SELECT code FROM series WHERE open + high + low + close IS NULL)
    ),
    triples AS (
        SELECT a.code, a.pos, a.n, c.close, a.features || b.features || c.features AS features
        FROM trusted a JOIN trusted b ON b.code = a.code AND b.pos = a.pos + 1
        JOIN trusted c ON c.code = a.code AND c.pos = a.pos + 2
    ),
    candidates AS (
        SELECT 'training' AS kind, pos || '-' || code AS index, code, pos, features,
            EXISTS (
                FROM series later WHERE later.code = t.code AND later.pos - t.pos BETWEEN 4 AND 13
                    AND NOT isnan(later.close) AND later.close >= 1.1::DOUBLE * t.close
            )::DOUBLE AS label
        FROM triples t WHERE pos + 4 < n
        UNION ALL BY NAME
        SELECT 'scoring' AS kind, (n - 1) || '-' || code AS index, code, pos + 2 AS pos, features,
            close AS bid, 1.1::DOUBLE * close AS target
        FROM triples WHERE triples.pos + 3 = n
    )"""


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the labelled training set from the bar store, and return it flattened."""
    bars = read_series(spark, data_dir)
    return flatten(
        datasets.write_training_set(
            bars, OutputPaths(create_scratch_dir(spark, "datasets"))
        )
    )


TRAINING_SET_SQL = f"""
    WITH series AS ({STORED_SERIES}), {CANDIDATE_CTES}
    SELECT index, code, {FLAT_FEATURE_LIST}, label
    FROM candidates WHERE kind = 'training' AND {ALL_FINITE}
"""


def scoring_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write each code's scoring row from the bar store, and return it flattened."""
    bars = read_series(spark, data_dir)
    return flatten(
        datasets.write_scoring_set(
            bars, OutputPaths(create_scratch_dir(spark, "datasets"))
        )
    )


SCORING_SET_SQL = f"""
    WITH series AS ({STORED_SERIES}), {CANDIDATE_CTES}
    SELECT index, code, {FLAT_FEATURE_LIST}, bid, target
    FROM candidates WHERE kind = 'scoring' AND {ALL_FINITE}
"""


def dataset_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the codes and rows rejected from the datasets because of invalid bars."""
    bars = read_series(spark, data_dir)
    return datasets.write_bar_rejects(
        bars, OutputPaths(create_scratch_dir(spark, "datasets"))
    )


DATASET_REJECTS_SQL = f"""
    WITH series AS ({STORED_SERIES}), {CANDIDATE_CTES}
    SELECT code, 'code' AS kind, pos, 'null_price' AS reason
    FROM series WHERE open + high + low + close IS NULL
    UNION ALL SELECT code, 'code', pos, 'too_short' FROM trusted WHERE n < 3 AND pos = n - 1
    UNION ALL
    SELECT code, kind, pos,
        CASE WHEN list_count(features) < 24 THEN 'null_feature' ELSE 'non_finite_feature' END
    FROM candidates WHERE NOT {ALL_FINITE}
"""


def build_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage two: build and write both datasets from the raw files, and return them flattened."""
    outputs = OutputPaths(create_scratch_dir(spark, "datasets"))
    datasets.build_from_raw_files(read_raw_files(spark, data_dir), outputs)
    training = datasets.read_training_set(spark, outputs)
    scoring = datasets.read_scoring_set(spark, outputs)
    return flatten(union_datasets(training=training, scoring=scoring))


BUILD_DATASETS_SQL = f"""
    WITH {RAW_FILE_CTES},
    series AS (
        FROM file_bars WHERE code IN (SELECT code FROM files GROUP BY code HAVING count(*) = 1)
    ),
    {CANDIDATE_CTES}
    SELECT kind, index, code, {FLAT_FEATURE_LIST}, label, bid, target
    FROM candidates WHERE {ALL_FINITE}
"""


def scoring_set_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time scoring rows at each month end, to backtest without look-ahead bias."""
    return flatten(
        build_month_end_scoring_rows(read_table(spark, data_dir, "daily_bars"))
    )


SCORING_SET_BACKFILL_SQL = f"""
    WITH known AS (
        SELECT * FROM daily_bars
        JOIN (SELECT DISTINCT code, last_day(time) AS as_of FROM daily_bars) USING (code)
        WHERE time <= as_of AND make_timestamp(epoch_us(fetched_at))::DATE <= as_of
        QUALIFY row_number() OVER (
            PARTITION BY code, as_of, time ORDER BY fetched_at DESC, bar_id DESC) = 1
    ),
    latest AS (
        SELECT *, count(*) OVER (PARTITION BY code, as_of) AS n FROM known
        QUALIFY row_number() OVER (PARTITION BY code, as_of ORDER BY time DESC) <= 3
    ),
    month_ends AS (
        SELECT code, as_of, n, flatten(list({FEATURES_OF_BAR} ORDER BY time)) AS features,
            last(close ORDER BY time) AS bid
        FROM latest GROUP BY code, as_of, n
        HAVING count(open + high + low + close) = 3 AND last_day(max(time)) = as_of
    )
    SELECT code, as_of, (n - 1) || '-' || code AS index, {FLAT_FEATURE_LIST}, bid,
        1.1::DOUBLE * bid AS target
    FROM month_ends WHERE {ALL_FINITE}
"""


def training_set_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the training set, apply a week of bar updates to it, and return the changed rows."""
    deliveries = read_table(spark, data_dir, "daily_bars")
    store = TrainingStore(spark, create_scratch_dir(spark, "training-store"))
    store.create(deliveries)
    return store.refresh(deliveries, read_table(spark, data_dir, "bar_updates"))


TRAINING_SET_REFRESH_SQL = f"""
    WITH stored AS (
        WITH series AS ({STORED_SERIES}), {CANDIDATE_CTES}
        FROM candidates WHERE kind = 'training' AND {ALL_FINITE}
    ),
    rebuilt AS (
        WITH series AS ({UPDATED_SERIES}), {CANDIDATE_CTES}
        FROM candidates WHERE kind = 'training' AND {ALL_FINITE}
    )
    SELECT index, code,
        CASE WHEN stored.label IS NULL THEN 'added' WHEN rebuilt.label IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
        stored.label AS old_label, rebuilt.label AS new_label
    FROM stored FULL JOIN rebuilt USING (index, code)
    WHERE stored.label IS DISTINCT FROM rebuilt.label OR stored.features <> rebuilt.features
"""


def dataset_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both nested datasets as JSON folders, and load them back as flattened SQL views."""
    outputs = OutputPaths(create_scratch_dir(spark, "dataset-json"))
    training = read_table(spark, data_dir, "training_rows")
    scoring = read_table(spark, data_dir, "scoring_rows")
    dataset_json.write_training_json(training, outputs.training_set)
    dataset_json.write_scoring_json(scoring, outputs.scoring_set)
    dataset_json.register_views(
        dataset_json.read_training_json(spark, outputs.training_set),
        dataset_json.read_scoring_json(spark, outputs.scoring_set),
    )
    return union_datasets(
        training=spark.table(dataset_json.TRAINING_VIEW),
        scoring=spark.table(dataset_json.SCORING_VIEW),
    )


DATASET_JSON_LOAD_SQL = f"""
    WITH {NESTED_ROWS_CTE}
    SELECT kind, index, code, {FLAT_FEATURE_LIST}, label, bid, target FROM nested_rows
"""
