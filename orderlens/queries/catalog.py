"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlens.queries import (
    cleaning,
    deliveries,
    entities,
    jobs,
    predictions,
    profiling,
    quality,
    reviews,
    sales,
    streams,
)

type Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    jobs,
    cleaning,
    quality,
    sales,
    profiling,
    entities,
    reviews,
    deliveries,
    streams,
    predictions,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
