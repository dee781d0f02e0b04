"""Additional analyses of completed sales: settled sales, flagged sales, subtotals, and top and bottom groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.amounts import (
    FixedPointAmount,
    money_sum,
    to_cents,
    to_dollars,
)
from orderlens.operators.extracts import completed_orders
from orderlens.operators.reshape import explode_rows, total
from orderlens.operators.rules import RULES, any_rule_violated
from orderlens.operators.totals import SALES_MEASURES, measures, order_totals, subtotals
from orderlens.reports.kpis import (
    ORDER_STATUS_BY_REGION_LONG,
    RANKED_SALES_TABLES,
    SALES_BY_SUBCATEGORY,
    stacked_totals,
)
from orderlens.schema import UNSETTLED_PAYMENT_STATUSES

SUBTOTAL_KEYS = ("region", "category", "segment", "order_year")

_TIE_PLACES = 9


def compute_settled_sales_by_region(cleaned: DataFrame) -> DataFrame:
    """Aggregate completed sales by region, excluding failed and refunded payments.

    The result also includes the excluded sales amount and the sales-weighted profit margin.
    """
    sales = F.col("calculated_sales")
    profit = F.col("calculated_profit")
    is_unsettled = F.coalesce(
        F.col("payment_status").isin(*UNSETTLED_PAYMENT_STATUSES), F.lit(False)
    )
    has_margin = ~is_unsettled & sales.isNotNull() & profit.isNotNull()
    profit_cents, sales_cents = (
        to_cents(amount).total(has_margin).as_double() for amount in (profit, sales)
    )
    return (
        completed_orders(cleaned)
        .groupBy("region")
        .agg(
            money_sum(F.when(~is_unsettled, sales)).alias("total_calculated_sales"),
            money_sum(F.when(~is_unsettled, profit)).alias("total_calculated_profit"),
            F.count_if(~is_unsettled & F.isnotnull("order_id")).alias("order_count"),
            money_sum(F.when(is_unsettled, sales)).alias("excluded_sales"),
            F.try_divide(profit_cents, sales_cents).alias("weighted_margin"),
        )
    )


def flagged_sales_exposure(deduplicated: DataFrame) -> DataFrame:
    """Compute the row count, amount and share of completed sales flagged by each rule and by ``any`` rule."""
    rules = [rule for rule in RULES if rule != "non_completed_order"]
    conditions = {rule: F.col(rule) for rule in rules} | {
        "any": any_rule_violated(*rules)
    }
    cents = FixedPointAmount.stored("cents")

    def compute_exposure(condition: Column) -> tuple[Column, ...]:
        flagged = cents.total(condition)
        return (
            total("rows", condition),
            to_dollars(flagged),
            F.try_divide(flagged.as_double(), cents.total().as_double()),
        )

    exposures = [
        (name, *compute_exposure(condition)) for name, condition in conditions.items()
    ]
    return (
        completed_orders(deduplicated)
        .groupBy(*rules)
        .agg(
            F.count("*").alias("rows"),
            *to_cents(F.col("calculated_sales")).total().named("cents"),
        )
        .agg(
            explode_rows(
                ("rule_name", "row_count", "flagged_sales", "sales_share"), exposures
            )
        )
    )


def compute_sales_subtotals(
    cleaned: DataFrame, keys: tuple[str, ...] = SUBTOTAL_KEYS
) -> DataFrame:
    """Compute a cube of the sales KPIs over ``keys``. ``grouped_by`` names the grouping set, or is ``all``."""
    totals = subtotals(order_totals(completed_orders(cleaned), keys), keys)
    return totals.select("grouped_by", *keys, *measures(*SALES_MEASURES))


def _build_kpi_ranking_input(cleaned: DataFrame) -> DataFrame:
    """Unpivot the four ranked sales tables and the order statuses by region to one row per group and measure."""
    table_name = F.col("table_name")
    is_status_table = table_name == ORDER_STATUS_BY_REGION_LONG.name
    parent = F.when(
        table_name == SALES_BY_SUBCATEGORY.name, F.col("category")
    ).otherwise(F.col("order_status"))
    return (
        stacked_totals(cleaned, (*RANKED_SALES_TABLES, ORDER_STATUS_BY_REGION_LONG))
        .select(
            "table_name",
            F.coalesce(parent, F.lit("")).alias("parent"),
            F.coalesce("sub_category", "category", "region", "segment").alias(
                "group_name"
            ),
            *measures(*SALES_MEASURES),
        )
        .select(
            "*",
            explode_rows(
                ("measure", "value"),
                [(name, F.col(name).cast("double")) for name in SALES_MEASURES],
            ),
        )
        .filter(
            ((F.col("measure") == "order_count") == is_status_table)
            & F.isnotnull("value")
        )
    )


def kpi_extremes(cleaned: DataFrame, top_n: int = 3) -> DataFrame:
    """Find the top and bottom groups for each KPI, with order counts to indicate sample size.

    Sub-categories are ranked within their category, and regions within each non-completed status. Ties share a rank.
    """
    value = F.round("value", _TIE_PLACES)
    partition_keys = ("table_name", "parent", "measure", "extreme")
    return (
        _build_kpi_ranking_input(cleaned)
        .select(
            "*",
            explode_rows(
                ("extreme", "distance"), [("highest", -value), ("lowest", value)]
            ),
        )
        .withColumn(
            "place",
            F.rank().over(Window.partitionBy(*partition_keys).orderBy("distance")),
        )
        .filter(F.col("place") <= top_n)
        .select(
            *partition_keys,
            "group_name",
            F.col("place").cast("bigint"),
            "value",
            "order_count",
        )
    )
