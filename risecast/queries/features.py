"""Queries that profile the models' input features and labels."""

from pyspark.sql import DataFrame, SparkSession

from risecast.operators import features
from risecast.operators.datasets import union_datasets
from risecast.plans.outputs import OutputPaths
from risecast.plans.training import write_row_rejects
from risecast.queries.datasets import ALL_FINITE, NESTED_ROWS_CTE
from risecast.queries.inputs import read_usable_training
from risecast.schemas import FEATURES
from risecast.sources.scratch import create_scratch_dir
from risecast.sources.tables import read_table

USABLE_ROW_CTES = f"""{NESTED_ROWS_CTE},
    usable_rows AS (
        FROM nested_rows WHERE {ALL_FINITE} AND (kind = 'scoring' OR label IN (0, 1))
    )"""
# SELECT-list fragment that unpivots ``features`` into one row per feature.
FEATURE_AND_VALUE = f"unnest({list(FEATURES)}) AS feature, unnest(features) AS value"


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each valid row's 24 ordered features, and write rejected rows with a reason."""
    training = read_table(spark, data_dir, "training_rows")
    scoring = read_table(spark, data_dir, "scoring_rows")
    outputs = OutputPaths(create_scratch_dir(spark, "row-rejects"))
    write_row_rejects(outputs, training=training, scoring=scoring)
    valid_rows = union_datasets(
        training=features.filter_valid_rows(training),
        scoring=features.filter_valid_rows(scoring),
    )
    return features.assemble_features(valid_rows).select(
        "kind", "index", "features", "label", "bid", "target"
    )


FEATURE_VECTORS_SQL = f"""
    WITH {USABLE_ROW_CTES}
    SELECT kind, index, features, label, bid, target FROM usable_rows
"""


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class balance and whether indexing labels by frequency would swap the classes."""
    return features.label_frequencies(read_usable_training(spark, data_dir))


LABEL_INDEX_SQL = f"""
    WITH {USABLE_ROW_CTES}
    SELECT label, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share,
        (row_number() OVER (ORDER BY count(*) DESC, label) - 1)::INT AS label_index,
        label_index <> label AS is_swapped
    FROM usable_rows WHERE kind = 'training' GROUP BY label
"""


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's missing values, range and spread per label and in the scoring set."""
    return features.profile_features(
        read_table(spark, data_dir, "training_rows"),
        read_table(spark, data_dir, "scoring_rows"),
    )


FEATURE_PROFILE_SQL = f"""
    WITH {NESTED_ROWS_CTE},
    cells AS (
        SELECT CASE WHEN kind = 'scoring' THEN kind ELSE 'label_' || label::INT END AS group_name,
            {FEATURE_AND_VALUE}
        FROM nested_rows WHERE kind = 'scoring' OR label IN (0, 1)
    )
    SELECT group_name, feature, count(*) - count(value) AS null_count,
        count(value) - count(finite) AS non_finite_count, count(finite) AS finite_count,
        min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value,
        stddev_samp(finite) AS std_value
    FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS finite FROM cells)
    GROUP BY group_name, feature
"""


def pattern_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each three-day pattern preceded a ten percent rise."""
    return features.pattern_rates(read_usable_training(spark, data_dir))


PATTERN_HIT_RATES_SQL = f"""
    WITH {USABLE_ROW_CTES}
    SELECT array_to_string(
            ['DFU'[sign(features[place]) + 2] FOR place IN [5, 13, 21]], '') AS moves,
        features[22] > 0 AS macd_positive, count(*) AS n_rows, count(DISTINCT code) AS codes,
        count(*) FILTER (label = 1) AS positives, avg(label) AS hit_rate,
        avg(label) / (SELECT nullif(avg(label), 0) FROM usable_rows) AS lift
    FROM usable_rows WHERE kind = 'training' GROUP BY moves, macd_positive
"""


def feature_split_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the boundaries of 32 equal-frequency bins per feature, as candidate tree splits."""
    return features.compute_bin_boundaries(read_usable_training(spark, data_dir))


def feature_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's cardinality and flag whether it is treated as categorical."""
    return features.estimate_cardinalities(read_usable_training(spark, data_dir))
