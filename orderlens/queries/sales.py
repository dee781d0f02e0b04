"""Queries for the KPI report tables and additional sales and margin analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.analysis import estimates, margins, mismatches, sales
from orderlens.plans.publish import PublishTarget
from orderlens.queries import inputs
from orderlens.reports import display, kpis
from orderlens.schema import LOST_ORDER_STATUSES, PROBLEM_PAYMENT_STATUSES
from orderlens.sources.workspace import materialize, new_scratch_path


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completed sales, profit, order count and average margin by region."""
    return kpis.SALES_BY_REGION.of_scanned(inputs.load_scanned_orders(spark, data_dir))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completed sales, profit, order count and average margin by category."""
    return kpis.SALES_BY_CATEGORY.of_scanned(
        inputs.load_scanned_orders(spark, data_dir)
    )


def sales_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completed sales, profit, order count and average margin by category and sub-category."""
    return kpis.SALES_BY_SUBCATEGORY.of_scanned(
        inputs.load_scanned_orders(spark, data_dir)
    )


def profit_margin_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average margin, completed sales, profit and order count by customer segment."""
    return kpis.PROFIT_MARGIN_BY_SEGMENT.of_scanned(
        inputs.load_scanned_orders(spark, data_dir)
    )


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completed sales, profit and order count by calendar month of the order date."""
    return kpis.SALES_BY_MONTH.of_scanned(inputs.load_scanned_orders(spark, data_dir))


def shipping_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average shipping delay in days and order count by ship mode."""
    return kpis.SHIPPING_BY_MODE.of_scanned(inputs.load_scanned_orders(spark, data_dir))


def order_status_by_region_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancelled, returned and other non-completed orders by region and status."""
    return kpis.ORDER_STATUS_BY_REGION_LONG.of_scanned(
        inputs.load_scanned_orders(spark, data_dir)
    )


def order_status_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a pivot table of all non-completed statuses by region and select the cancelled and returned counts."""
    target = PublishTarget(spark, new_scratch_path(spark, "published"))
    long_df = materialize(order_status_by_region_long(spark, data_dir))
    target.write("order_status_by_region", kpis.pivot_statuses(long_df))
    pivoted_df = target.read("order_status_by_region")
    missing_cols = {
        status: F.lit(0).cast("bigint")
        for status in LOST_ORDER_STATUSES
        if status not in pivoted_df.columns
    }
    return (
        pivoted_df.withColumns(missing_cols)
        .select("region", *LOST_ORDER_STATUSES)
        .orderBy("region")
    )


def payment_status_by_region_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count refunded, failed and pending payments by region."""
    return kpis.PAYMENT_STATUS_BY_REGION_LONG.of_scanned(
        inputs.load_scanned_orders(spark, data_dir)
    )


def payment_status_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot failed, pending and refunded payment counts to one row per region and one column per status."""
    return kpis.pivot_statuses(
        payment_status_by_region_long(spark, data_dir), PROBLEM_PAYMENT_STATUSES
    )


def formatted_kpi_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five sales tables with monetary amounts and margins formatted for display."""
    return display.formatted_kpi_tables(inputs.load_cleaned_orders(spark, data_dir))


def kpi_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three and bottom three groups for each KPI."""
    return sales.kpi_extremes(inputs.load_cleaned_orders(spark, data_dir))


def settled_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completed sales and profit-to-sales ratio by region, excluding failed and refunded payments."""
    return sales.compute_settled_sales_by_region(
        inputs.load_cleaned_orders(spark, data_dir)
    )


def flagged_sales_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the portion of completed sales that comes from rows flagged by each rule."""
    return sales.flagged_sales_exposure(inputs.kept(spark, data_dir))


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of sales KPIs over region, category, segment and year, including all subtotals."""
    return sales.compute_sales_subtotals(inputs.load_cleaned_orders(spark, data_dir))


def reported_to_kpi_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each region's reported sales total to the published KPI."""
    return mismatches.reconcile_reported_sales_to_kpi(
        inputs.load_audited_orders(spark, data_dir)
    )


def subcategory_margin_drag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each sub-category lowers or raises its category's average margin."""
    return margins.compute_subcategory_margin_drag(
        inputs.load_cleaned_orders(spark, data_dir)
    )


def region_margin_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each region's gap to the overall margin into product mix and profitability effects."""
    return margins.decompose_region_margin_gap(
        inputs.load_cleaned_orders(spark, data_dir)
    )


def margin_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for the average margin of each region, category and segment."""
    return margins.margin_confidence(inputs.load_cleaned_orders(spark, data_dir))


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order and customer counts for completed sales, by region and month."""
    return estimates.approx_distinct_orders(inputs.load_checked_orders(spark, data_dir))


def approx_measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of shipping delay, sales, discount and margin."""
    return estimates.approx_measure_percentiles(
        inputs.load_cleaned_orders(spark, data_dir)
    )
