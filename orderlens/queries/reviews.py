"""Queries for the manual review of rows flagged by the audit."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.analysis import review
from orderlens.plans.reviewed import ReviewedOrders
from orderlens.queries import inputs
from orderlens.schema import ROW_ID
from orderlens.sources.workspace import new_scratch_path


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the conflicting versions and invalid discounts pending review, largest amounts first."""
    return review.build_review_queue(
        inputs.kept(spark, data_dir), inputs.decisions(spark, data_dir)
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic spot-check sample for each rule and for unflagged rows."""
    return review.review_sample(inputs.kept(spark, data_dir))


def apply_review_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply review decisions to a stored copy of the cleaned orders: drop or amend rows and recalculate amounts."""
    orders = ReviewedOrders(spark, new_scratch_path(spark, "reviewed"))
    orders.start_from(inputs.kept(spark, data_dir))
    orders.apply(inputs.decisions(spark, data_dir))
    amount_cols = (
        "cleaned_discount",
        "calculated_sales",
        "calculated_profit",
        "profit_margin",
    )
    return orders.read().select(
        ROW_ID,
        "order_id",
        "review_state",
        "review_id",
        *amount_cols,
        "data_quality_flag"
    )
