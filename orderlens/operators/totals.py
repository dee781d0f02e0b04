"""Additive sales measures.

Totals are stored as whole cents, basis points and counts, so they can be re-aggregated exactly in any order and at
any grain. This lets a single scan of the orders feed many tables and lets streams apply additions and retractions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, LongType, StructType

from orderlens.functions.amounts import (
    FixedPointAmount,
    mean_ratio,
    to_basis_points,
    to_cents,
    to_dollars,
)
from orderlens.functions.evaluation import built_once
from orderlens.schema import published_schema

SALES_TOTALS = ("total_calculated_sales", "total_calculated_profit", "order_count")
SALES_MEASURES = (*SALES_TOTALS, "avg_profit_margin")

ADDITIVE_SALES_COLUMNS = (
    *FixedPointAmount.column_names("sales_cents"),
    *FixedPointAmount.column_names("profit_cents"),
    "order_count",
)
ADDITIVE_MARGIN_COLUMNS = (
    *FixedPointAmount.column_names("margin_points"),
    "margin_rows",
)
ADDITIVE_DELAY_COLUMNS = ("delay_days", "delay_rows")
ADDITIVE_COLUMNS = (
    *ADDITIVE_SALES_COLUMNS,
    *ADDITIVE_MARGIN_COLUMNS,
    *ADDITIVE_DELAY_COLUMNS,
)


@built_once
def _additive_measures() -> Mapping[str, Column]:
    margin = F.col("profit_margin")
    expressions = [
        *to_cents(F.col("calculated_sales")).named("sales_cents"),
        *to_cents(F.col("calculated_profit")).named("profit_cents"),
        F.isnotnull("order_id").cast("bigint"),
        *to_basis_points(margin).named("margin_points"),
        (margin.isNotNull() & ~F.isnan(margin)).cast("bigint"),
        F.col("shipping_delay_days"),
        F.isnotnull("shipping_delay_days").cast("bigint"),
    ]
    return dict(zip(ADDITIVE_COLUMNS, expressions, strict=True))


def with_additive_measures(
    cleaned: DataFrame, parts: Sequence[str] = ADDITIVE_COLUMNS
) -> DataFrame:
    """Add the additive measure columns named in ``parts`` to cleaned orders, at order grain."""
    return cleaned.withColumns({name: _additive_measures()[name] for name in parts})


def order_totals(
    cleaned: DataFrame, keys: Sequence[str], parts: Sequence[str] = ADDITIVE_COLUMNS
) -> DataFrame:
    """Aggregate cleaned orders into additive totals by ``keys``, including null keys."""
    return roll_up(with_additive_measures(cleaned, parts), keys)


def _sum_additive_columns(totals_df: DataFrame) -> list[Column]:
    return [
        F.sum(name).alias(name)
        for name in totals_df.columns
        if name in ADDITIVE_COLUMNS
    ]


def roll_up(totals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate additive totals to a coarser grain."""
    return totals_df.groupBy(*keys).agg(*_sum_additive_columns(totals_df))


def aggregate_sales_deltas(
    changes_df: DataFrame, keys: Sequence[str], withdrawn: Column
) -> DataFrame:
    """Sum cleaned orders into ``ADDITIVE_SALES_COLUMNS`` deltas per key, negating rows that match ``withdrawn``."""
    signed_cols = {
        name: F.when(withdrawn, -F.col(name)).otherwise(F.col(name))
        for name in ADDITIVE_SALES_COLUMNS
    }
    return roll_up(
        with_additive_measures(changes_df, ADDITIVE_SALES_COLUMNS).withColumns(
            signed_cols
        ),
        keys,
    )


def sales_totals_schema(keys: Sequence[str]) -> StructType:
    """Return the storage schema for ``ADDITIVE_SALES_COLUMNS``, keyed by the given published columns."""
    amount_types = (DecimalType(38, 0), DoubleType())
    return published_schema(
        keys,
        **dict(zip(ADDITIVE_SALES_COLUMNS, (*amount_types, *amount_types, LongType())))
    )


def subtotals(totals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cube additive totals over ``keys``. ``grouped_by`` names each grouping set, with ``all`` for the grand total.

    Keys outside a grouping set are null. Rows with a null key are excluded only from the sets containing that key.
    """
    grouped_by = F.concat_ws(",", *(F.when(F.grouping(key) == 0, key) for key in keys))
    non_null_keys = F.concat_ws(",", *(F.when(F.isnotnull(key), key) for key in keys))
    return (
        totals_df.cube(*keys)
        .agg(grouped_by.alias("grouped_by"), *_sum_additive_columns(totals_df))
        .filter(F.col("grouped_by") == non_null_keys)
        .replace("", "all", "grouped_by")
    )


@built_once
def _final_measures() -> Mapping[str, Column]:
    return {
        "total_calculated_sales": to_dollars(FixedPointAmount.stored("sales_cents")),
        "total_calculated_profit": to_dollars(FixedPointAmount.stored("profit_cents")),
        "order_count": F.col("order_count"),
        "avg_profit_margin": mean_ratio(
            FixedPointAmount.stored("margin_points"), F.col("margin_rows")
        ),
        "avg_shipping_delay_days": F.try_divide("delay_days", "delay_rows"),
    }


def measures(*names: str) -> list[Column]:
    """Return expressions that derive the named published measures from additive totals.

    ``order_count`` counts rows with a non-null id, not distinct ids. The averages are unweighted means over rows.
    """
    return [_final_measures()[name].alias(name) for name in names]
