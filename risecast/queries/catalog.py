"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from risecast.queries import (
    bars,
    datasets,
    features,
    histories,
    labels,
    listing,
    models,
    outcomes,
    raw_files,
    runs,
    signals,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

# Listed in pipeline order. Every public function in these modules is registered as a query.
QUERY_MODULES = (
    runs,
    listing,
    histories,
    raw_files,
    bars,
    labels,
    datasets,
    features,
    models,
    signals,
    outcomes,
    streams,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}
