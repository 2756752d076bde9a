"""Build and parse the dataset row key ``index``: "<position>-<code>", e.g. "7-QA01"."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_index(position: Column, code: Column) -> Column:
    return F.concat_ws("-", position, code)


def full_code(index: Column) -> Column:
    """Extract the code used as the join key: everything after the first dash, or null if none."""
    return F.get(F.split(index, "-", 2), 1)


def published_code(index: Column) -> Column:
    """Extract the code shown in results, which is truncated at its own first dash.

    Returns an empty string if the index contains no dash.
    """
    return F.split_part(index, F.lit("-"), F.lit(2))
