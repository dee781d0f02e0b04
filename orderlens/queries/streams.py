"""Streaming jobs. Each runs until it has processed all available feed messages."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.queries import inputs
from orderlens.sources.workspace import new_scratch_path
from orderlens.streaming.duplicates import ConflictAlerts, NewOrders
from orderlens.streaming.feed import read_feed
from orderlens.streaming.quality import AuditedFeed, DailyQuality
from orderlens.streaming.sales import NetDailySales, RegionalSales


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, inputs.table_path(data_dir, "order_feed"))


def stream_audit_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and flag each message as it arrives, and append it to a table exactly once."""
    return AuditedFeed(spark, new_scratch_path(spark, "audited-feed")).catch_up(
        _read_feed_stream(spark, data_dir)
    )


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts of quality issues and late messages per day and source system."""
    return DailyQuality(spark, new_scratch_path(spark, "daily-quality")).catch_up(
        _read_feed_stream(spark, data_dir)
    )


def stream_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain regional sales KPIs over the deduplicated feed."""
    return RegionalSales(spark, new_scratch_path(spark, "regional-sales")).catch_up(
        _read_feed_stream(spark, data_dir)
    )


def stream_net_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily sales from each order's latest version, net of returns and corrections."""
    return NetDailySales(spark, new_scratch_path(spark, "net-daily-sales")).catch_up(
        _read_feed_stream(spark, data_dir)
    )


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by order content against earlier messages and historical orders."""
    job = NewOrders(
        spark,
        new_scratch_path(spark, "new-orders"),
        inputs.load_scanned_orders(spark, data_dir),
    )
    return job.catch_up(_read_feed_stream(spark, data_dir))


def stream_conflict_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track order ids whose messages conflict with each other or with historical orders."""
    job = ConflictAlerts(
        spark,
        new_scratch_path(spark, "conflict-alerts"),
        inputs.load_scanned_orders(spark, data_dir),
    )
    return job.catch_up(_read_feed_stream(spark, data_dir))
