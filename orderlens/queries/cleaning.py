"""Queries for the full audit and its individual steps. Each returns one row per raw order unless noted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import extracts
from orderlens.operators.audit import AUDIT_TRAIL_COLUMNS
from orderlens.operators.rules import DATE_RULES, DISCOUNT_RULES, MISMATCH_RULES
from orderlens.queries import inputs
from orderlens.schema import DATE_COLUMNS, ID_COLUMNS, ROW_ID, TEXT_COLUMNS


def scan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw orders with their declared schema, converting missing-value markers to null."""
    return inputs.load_scanned_orders(spark, data_dir)


def standardize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace and case in text columns, and fill and flag missing regions and ship modes."""
    flag_cols = ("missing_region", "missing_ship_mode")
    return inputs.load_checked_orders(spark, data_dir).select(
        ROW_ID, *ID_COLUMNS, *TEXT_COLUMNS, *flag_cols
    )


def clean_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse discounts given as fractions or percentages, fill missing values where safe, and flag invalid ones."""
    flag_cols = (
        "missing_discount_filled_as_zero",
        "missing_discount_unresolved",
        *DISCOUNT_RULES,
    )
    return inputs.load_checked_orders(spark, data_dir).select(
        ROW_ID, "cleaned_discount", "is_percent_string", *flag_cols
    )


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both dates, derive delay, month and year, and flag unreadable dates and impossible sequences."""
    derived_cols = ("shipping_delay_days", "order_month", "order_year")
    return inputs.load_checked_orders(spark, data_dir).select(
        ROW_ID, *DATE_COLUMNS, *derived_cols, *DATE_RULES
    )


def reconcile_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalculate sales, profit and margin, and flag mismatches with the reported values."""
    amount_cols = (
        "sales",
        "profit",
        "calculated_sales",
        "calculated_profit",
        "profit_margin",
    )
    return inputs.load_checked_orders(spark, data_dir).select(
        ROW_ID, *amount_cols, *MISMATCH_RULES
    )


def mark_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rows that are identical after cleaning and link each to the first occurrence, which is retained."""
    first_row_id = F.col("first_position").alias("first_row_id")
    return inputs.load_audited_orders(spark, data_dir).select(
        ROW_ID, "order_id", "copies", first_row_id, "kept", "exact_duplicate_row"
    )


def audit_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full audit trail: cleaned values, derived fields and all fourteen rule flags."""
    return inputs.load_audited_orders(spark, data_dir).select(*AUDIT_TRAIL_COLUMNS)


def order_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows in each of the four extracts: completed, not completed, problem payments and flagged."""
    return extracts.order_extracts(inputs.load_audited_orders(spark, data_dir))
