"""Duplicate detection, entity resolution and consistency checks for orders, customers and products."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.analysis import customers, misfiled, order_ids, products
from orderlens.queries import inputs


def repeated_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate order ids, distinguishing exact duplicates from conflicting versions."""
    return order_ids.find_duplicate_order_ids(
        inputs.load_audited_orders(spark, data_dir)
    )


def conflicting_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order ids whose rows have conflicting values."""
    return order_ids.find_conflicting_order_ids(
        inputs.load_audited_orders(spark, data_dir)
    )


def conflict_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the input fields that differ between the versions of each conflicting order id."""
    return order_ids.conflict_fields(inputs.load_audited_orders(spark, data_dir))


def conflict_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions of each conflicting order id along with the fields that differ."""
    return order_ids.conflict_evidence(inputs.load_audited_orders(spark, data_dir))


def duplicate_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order ids that have only exact duplicates, only conflicts, or both."""
    return order_ids.duplicate_overlap(inputs.load_audited_orders(spark, data_dir))


def order_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order ids that differ only in case or whitespace, causing the audit to miss duplicates."""
    return order_ids.order_id_variants(inputs.load_scanned_orders(spark, data_dir))


def customer_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer ids associated with more than one name."""
    return customers.find_customer_name_conflicts(
        inputs.load_cleaned_orders(spark, data_dir)
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that likely belong to the same person, including transitive matches."""
    return customers.customer_identity_groups(
        inputs.load_checked_orders(spark, data_dir)
    )


def product_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelled product names to their canonical spelling."""
    return products.product_name_groups(inputs.kept(spark, data_dir))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unit price outliers for each product."""
    return products.unit_price_outliers(inputs.kept(spark, data_dir))


def misfiled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose region does not match their state, or whose category does not match their product."""
    return misfiled.find_misclassified_orders(inputs.kept(spark, data_dir))
