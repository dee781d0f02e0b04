"""Queries that train models and apply them to the orders in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.models import (
    forecast,
    margin_effects,
    order_risk,
    regions,
    review_outcome,
    unusual_orders,
)
from orderlens.operators.audit import audit_orders, get_deduplicated_rows
from orderlens.queries import inputs


def suggest_missing_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a region for each order whose region is unknown, without overwriting existing values."""
    return regions.suggest_missing_region(inputs.kept(spark, data_dir))


def non_completion_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each order's risk of being cancelled or returned."""
    return order_risk.predict_non_completion_risk(inputs.kept(spark, data_dir))


def margin_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression to estimate the effects of discount, region, segment and sub-category on margin."""
    return margin_effects.fit_margin_regression(
        inputs.load_cleaned_orders(spark, data_dir)
    )


def forecast_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a twelve-month forecast of completed sales per region, along with the monthly actuals."""
    return forecast.forecast_monthly_sales(inputs.load_cleaned_orders(spark, data_dir))


def predict_review_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which rows in the review queue are likely to be dropped, based on past decisions."""
    return review_outcome.predict_review_drop(
        inputs.kept(spark, data_dir), inputs.decisions(spark, data_dir)
    )


def unusual_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores from price, quantity, discount, cost and delay for orders that pass all rules."""
    return unusual_orders.score_order_anomalies(inputs.kept(spark, data_dir))


def unusual_branch_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for branch orders, whose totals reconcile even with a mistyped price, quantity or date."""
    audited_df = audit_orders(
        inputs.load_scanned_orders(spark, data_dir, "branch_orders")
    )
    return unusual_orders.score_order_anomalies(get_deduplicated_rows(audited_df))
