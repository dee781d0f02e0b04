"""Queries for the quality report tables and additional data quality metrics."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.analysis import issues, mismatches, rule_sheet, sensitivity
from orderlens.queries import inputs
from orderlens.reports import quality


def _build_summary(orders_df: DataFrame, name: str) -> DataFrame:
    return quality.summary_table(quality.quality_metrics(orders_df, [name]), name)


def missing_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing regions, ship modes and discounts, and report how missing discounts were handled."""
    return _build_summary(
        inputs.load_checked_orders(spark, data_dir), "missing_value_summary"
    )


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows, exact duplicates removed, rows remaining and conflicting order ids."""
    return _build_summary(
        inputs.load_audited_orders(spark, data_dir), "duplicate_summary"
    )


def invalid_discount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count discounts that are negative, unusually high or formatted as percentages."""
    return _build_summary(
        inputs.load_checked_orders(spark, data_dir), "invalid_discount_summary"
    )


def date_issue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unreadable dates and shipments dated before their order."""
    return _build_summary(
        inputs.load_checked_orders(spark, data_dir), "date_issue_summary"
    )


def order_status_issue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status, and those excluded from the completed-sales KPIs."""
    return _build_summary(
        inputs.load_checked_orders(spark, data_dir), "order_status_issue_summary"
    )


def sales_profit_mismatch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows whose reported sales or profit do not match the recalculated value."""
    return _build_summary(
        inputs.load_checked_orders(spark, data_dir), "sales_profit_mismatch_summary"
    )


def final_clean_vs_flagged_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned table's row count and the number of flagged and unflagged raw rows."""
    return _build_summary(
        inputs.load_audited_orders(spark, data_dir), "final_clean_vs_flagged_count"
    )


def flagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every flagged order id with its flag reasons."""
    return quality.flagged_rows(inputs.load_audited_orders(spark, data_dir))


def combined_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined issue summary reported at the end of each run."""
    return quality.combined_summary(
        quality.quality_metrics(
            inputs.load_audited_orders(spark, data_dir), quality.ISSUE_SUMMARIES
        )
    )


def issue_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of rows flagged by each rule, before and after deduplication."""
    return issues.issue_rates(inputs.load_audited_orders(spark, data_dir))


def flag_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pair of rules flags the same row."""
    return issues.compute_flag_overlap(inputs.load_audited_orders(spark, data_dir))


def monthly_issue_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's monthly issue rate and compare it with the preceding three months."""
    return issues.compute_monthly_issue_rates(
        inputs.load_audited_orders(spark, data_dir)
    )


def issue_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, locations, products and ship modes where each issue is concentrated."""
    return issues.find_issue_hotspots(inputs.load_audited_orders(spark, data_dir))


def unexplained_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows whose reported sales do not reconcile although their discount is present and in range."""
    return mismatches.unexplained_mismatches(
        inputs.load_checked_orders(spark, data_dir)
    )


def mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales and profit mismatches by likely cause, with their monetary impact."""
    return mismatches.mismatch_causes(inputs.load_checked_orders(spark, data_dir))


def implied_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the likely value of each imputed or invalid discount from the reported sales."""
    return mismatches.implied_discounts(inputs.load_checked_orders(spark, data_dir))


def business_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the business rules in the rule sheet against the cleaned orders."""
    return rule_sheet.evaluate_business_rules(
        inputs.load_cleaned_orders(spark, data_dir),
        inputs.load_rule_sheet(spark, data_dir),
    )


def audit_settings_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows whose outcome changes under alternative audit settings."""
    return sensitivity.compare_audit_settings(
        inputs.load_scanned_orders(spark, data_dir)
    )


def discount_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and completed sales that would be flagged at each high-discount threshold."""
    return sensitivity.sweep_discount_thresholds(
        inputs.load_audited_orders(spark, data_dir)
    )
