"""Avoid repeated evaluation of expensive expressions, such as parsing a full history."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it repeatedly."""
    return F.transform(F.array(value), func)[0]


def pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so downstream filters reuse ``value`` instead of recomputing it.

    Spark pushes a filter below a plain projection by inlining the projected expression. It does
    not push one below a generator, so the value is exploded from a single-element array.
    """
    return F.explode(F.array(value))
