"""Data quality checks for bars that pass dataset validation but have inconsistent values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from risecast.functions.numbers import is_finite
from risecast.operators.bars import series_window
from risecast.schemas import PRICE_COLUMNS

# The vendor rounds every value to a cent, so each term of an equation may be off by half a cent.
ROUNDING_TOLERANCE = 0.005


def audit_values(bars: DataFrame) -> DataFrame:
    """Count each code's current bars that are inconsistent internally or with the previous bar.

    A ``chg`` that differs from the close-to-close change indicates a missing bar, or the boundary
    between bars stored before and after a vendor adjustment. Null and non-finite values are not
    checked here; they are reported in the dataset rejects.
    """
    prices = [F.when(is_finite(F.col(name)), F.col(name)) for name in PRICE_COLUMNS]
    _, high, low, _ = prices
    expected_chg = F.col("close") - F.lag("close").over(series_window())
    expected_macd = 2 * (F.col("dif") - F.col("dea"))
    checks = {
        "non_positive": F.least(*prices) <= 0,
        "out_of_range": (high < F.greatest(*prices)) | (low > F.least(*prices)),
        "wrong_chg": _exceeds_tolerance(F.col("chg"), expected_chg, terms=3),
        "wrong_macd": _exceeds_tolerance(F.col("macd"), expected_macd, terms=5),
    }
    return (
        bars.withColumns(checks)
        .groupBy("code")
        .agg(
            F.count("*").alias("bars"),
            *[F.count_if(check).alias(check) for check in checks],
            F.max(F.when(F.greatest(*checks), F.col("time"))).alias("last_fault_time"),
        )
    )


def _exceeds_tolerance(actual: Column, expected: Column, terms: int) -> Column:
    abs_error = F.abs(actual - expected)
    return is_finite(abs_error) & (abs_error > terms * ROUNDING_TOLERANCE)
