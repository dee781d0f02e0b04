"""Helpers to avoid redundant construction and evaluation of expensive expressions."""

from collections.abc import Callable
from functools import cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def built_once[**Arguments, Built](
    build: Callable[Arguments, Built],
) -> Callable[Arguments, Built]:
    """Cache the expressions returned by ``build``, keyed by JVM gateway and arguments.

    Every Column call is a Py4J round trip, and the parsers make thousands of them. Expressions reference
    columns by name and hold no data, so they can be reused across DataFrames.
    """
    cached_build = cache(lambda gateway, *args, **kwargs: build(*args, **kwargs))
    return wraps(build)(
        lambda *args, **kwargs: cached_build(SparkContext._gateway, *args, **kwargs)
    )


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once regardless of how often ``func`` references it.

    Spark's subexpression elimination only applies outside conditional branches, which the parsers use heavily.
    """
    return F.get(F.transform(F.array(expr), lambda x: func(x)), 0)


def prevent_pushdown(expr: Column) -> Column:
    """Wrap ``expr`` so that filters are not pushed below the projection that defines it.

    Predicate pushdown inlines the projected expression at every reference in the filter, so filtering on
    the quality flags would parse each cell many times. Spark does not inline partition-dependent
    expressions, so this adds an always-true condition on the partition ID.
    """
    return F.when(F.spark_partition_id() >= 0, expr)
