"""Filters for the order subsets that the reports are built on."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.reshape import explode_rows
from orderlens.operators.rules import NO_FLAG
from orderlens.schema import COMPLETED, PROBLEM_PAYMENT_STATUSES, ROW_ID


def is_completed() -> Column:
    """Return whether the order status is Completed, regardless of flags or payment status. Never null."""
    return F.col("order_status").eqNullSafe(COMPLETED)


def has_problem_payment() -> Column:
    """Return whether the payment failed, is pending or was refunded."""
    return F.col("payment_status").isin(*PROBLEM_PAYMENT_STATUSES)


def is_flagged() -> Column:
    """Return whether the row is flagged by at least one quality rule."""
    return F.col("data_quality_flag") != NO_FLAG


def completed_orders(orders: DataFrame) -> DataFrame:
    """Return the completed orders, which count towards sales."""
    return orders.filter(is_completed())


def non_completed_orders(orders: DataFrame) -> DataFrame:
    """Return the orders that are not completed, including those with a null status."""
    return orders.filter(~is_completed())


def problem_payments(orders: DataFrame) -> DataFrame:
    """Return the orders of any status whose payment failed, is pending or was refunded."""
    return orders.filter(has_problem_payment())


def flagged_orders(orders: DataFrame) -> DataFrame:
    """Return the rows flagged by at least one quality rule."""
    return orders.filter(is_flagged())


def order_extracts(audited: DataFrame) -> DataFrame:
    """Build all four extracts in one pass, emitting a row for each extract that an audited row belongs to.

    Only ``flagged`` includes removed duplicates, since it is used to trace issues back to the source.
    """
    is_kept = F.col("kept")
    predicates = {
        "completed": is_kept & is_completed(),
        "non_completed": is_kept & ~is_completed(),
        "problem_payment": is_kept & has_problem_payment(),
        "flagged": is_flagged(),
    }
    detail_cols = (
        ROW_ID,
        "order_id",
        "order_status",
        "payment_status",
        "calculated_sales",
        "data_quality_flag",
    )
    extracts = audited.select(
        explode_rows(("extract_name", "belongs"), predicates.items()), *detail_cols
    )
    return extracts.filter("belongs").drop("belongs")
