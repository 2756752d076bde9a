"""Ordered window functions over groups that are too large for a single task.

Rows are range-partitioned by (keys, order_by) into slices of roughly equal size. One window runs
within each slice, and a second, over one summary row per slice, propagates values between slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from risecast.sources.scratch import materialize

SLICE_COLUMN = "slice_no"


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Column, totals: Mapping[str, str]
) -> DataFrame:
    """Add inclusive running totals per key. ``totals`` maps output columns to input columns."""
    sliced = _assign_range_slices(df, keys, [order_by])
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(order_by)
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.groupBy(*keys, SLICE_COLUMN)
        .agg(*[F.sum(column).alias(total) for total, column in totals.items()])
        .select(
            *keys,
            SLICE_COLUMN,
            *[F.sum(total).over(offset_window).alias(total) for total in totals]
        )
    )
    running_totals = {
        total: F.coalesce(total, F.lit(0)) + F.sum(column).over(slice_window)
        for total, column in totals.items()
    }
    return (
        sliced.join(offsets, [*keys, SLICE_COLUMN])
        .withColumns(running_totals)
        .drop(SLICE_COLUMN)
    )


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    input_col: str,
    output_col: str,
) -> DataFrame:
    """Add the per-key lag of ``input_col`` as ``output_col``. The input must have no nulls."""
    sliced = _assign_range_slices(df, keys, order_by)
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    cross_slice_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    boundary_values = (
        sliced.groupBy(*keys, SLICE_COLUMN)
        .agg(F.max_by(input_col, F.struct(*order_by)).alias(output_col))
        .withColumn(output_col, F.lag(output_col).over(cross_slice_window))
    )
    return (
        sliced.join(boundary_values, [*keys, SLICE_COLUMN])
        .withColumn(
            output_col, F.coalesce(F.lag(input_col).over(slice_window), output_col)
        )
        .drop(SLICE_COLUMN)
    )


def _assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Assign slice IDs and materialize them, as sampled range bounds can differ between reads."""
    partitioned = df.repartitionByRange(*keys, *order_by)
    return materialize(
        partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id()), "slices"
    )
