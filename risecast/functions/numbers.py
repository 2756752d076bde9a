"""Arithmetic that is safe for dirty prices: zeros, nulls, NaN and infinities."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def is_valid_price(value: Column) -> Column:
    """Check whether a price is finite and positive."""
    return is_finite(value) & (value > 0)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since comparisons and ``max`` rank NaN above every number."""
    return F.nanvl(value, F.lit(None))


def normalize_negative_zero(value: Column) -> Column:
    """Convert -0.0 to 0.0, leaving all other values unchanged."""
    return value + 0.0


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the quotient, or 1.0 if the divisor is zero, regardless of the dividend."""
    return F.when(divisor == 0, 1.0).otherwise(F.try_divide(dividend, divisor))


def reaches_target(close: Column, target: Column) -> Column:
    """Check whether ``close >= target``, returning false if either is null or NaN."""
    return F.coalesce(nan_to_null(close) >= target, F.lit(False))
