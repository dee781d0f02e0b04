"""Loaders for the input tables and intermediate audit stages used by queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlens import schema
from orderlens.operators.audit import (
    audit_orders,
    cleaned_orders,
    get_deduplicated_rows,
)
from orderlens.operators.cleaning import clean_rows
from orderlens.sources import filesystem
from orderlens.sources.orders import read_orders
from orderlens.sources.tables import read_table


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a Parquet table in the data directory."""
    return filesystem.join(data_dir, f"{table_name}.parquet")


def _read_input(
    spark: SparkSession, data_dir: str, table_name: str, table_schema: StructType
) -> DataFrame:
    return read_table(spark, table_path(data_dir, table_name), table_schema)


def load_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw orders exactly as stored."""
    return _read_input(spark, data_dir, "raw_orders", schema.RAW_ORDERS_SCHEMA)


def load_scanned_orders(
    spark: SparkSession, data_dir: str, table_name: str = "raw_orders"
) -> DataFrame:
    """Load an orders table, converting all missing-value markers to null."""
    return read_orders(spark, table_path(data_dir, table_name)).select(
        schema.RAW_ORDERS_SCHEMA.names
    )


def load_checked_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders and apply row-level cleaning and validation, without duplicate detection."""
    return clean_rows(load_scanned_orders(spark, data_dir))


def load_audited_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders and run the full audit."""
    return audit_orders(load_scanned_orders(spark, data_dir))


def kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the audited orders with exact duplicates removed."""
    return get_deduplicated_rows(load_audited_orders(spark, data_dir))


def load_cleaned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned orders table from the audited orders."""
    return cleaned_orders(load_audited_orders(spark, data_dir))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order feed messages received so far."""
    return _read_input(spark, data_dir, "order_feed", schema.FEED_SCHEMA)


def load_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw lines of the CSV exports."""
    return _read_input(spark, data_dir, "order_file_lines", schema.FILE_LINES_SCHEMA)


def decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review decisions."""
    return _read_input(spark, data_dir, "review_decisions", schema.DECISIONS_SCHEMA)


def load_rule_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually maintained business rules."""
    return _read_input(spark, data_dir, "business_rules", schema.RULE_SHEET_SCHEMA)
