"""Quality checks and incremental table updates for order feed deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.analysis import drift
from orderlens.operators.versions import audit_messages
from orderlens.plans.current import CurrentOrders
from orderlens.plans.gate import DeliveryQualityGate
from orderlens.plans.merge import MergedOrders
from orderlens.plans.restate import MonthlySales
from orderlens.plans.version_history import VersionHistory
from orderlens.queries import inputs
from orderlens.sources.workspace import new_scratch_path


def _split_into_deliveries(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into two deliveries at the midpoint of its ``received_at`` range."""
    received_seconds = F.unix_seconds("received_at")
    midpoint = (
        feed.agg((F.min(received_seconds) + F.max(received_seconds)) / 2).first()[0]
        or 0
    )
    is_first_half = F.col("received_at") <= F.timestamp_seconds(F.lit(int(midpoint)))
    return feed.filter(is_first_half), feed.filter(~is_first_half)


def _merged_history(spark: SparkSession, data_dir: str) -> MergedOrders:
    orders = MergedOrders(spark, new_scratch_path(spark, "merged"))
    orders.start_from(inputs.load_scanned_orders(spark, data_dir))
    return orders


def merge_feed_into_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the feed into the cleaned table, producing the same result as a full refresh."""
    orders = _merged_history(spark, data_dir)
    for delivery_df in _split_into_deliveries(inputs.feed(spark, data_dir)):
        orders.merge(delivery_df)
    return orders.read()


def restate_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored monthly sales from the feed and report which months were restated."""
    monthly_sales = MonthlySales(
        spark, new_scratch_path(spark, "monthly"), _merged_history(spark, data_dir)
    )
    monthly_sales.start()
    monthly_sales.apply(inputs.feed(spark, data_dir))
    return monthly_sales.restatements()


def upsert_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest message for each order into the current orders table."""
    orders = CurrentOrders(spark, new_scratch_path(spark, "current"))
    orders.start_from(inputs.load_scanned_orders(spark, data_dir))
    for delivery_df in _split_into_deliveries(inputs.feed(spark, data_dir)):
        orders.upsert(delivery_df)
    return orders.read()


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each order with validity periods (SCD Type 2)."""
    version_history = VersionHistory(spark, new_scratch_path(spark, "version-history"))
    version_history.start_from(inputs.load_scanned_orders(spark, data_dir))
    for delivery_df in _split_into_deliveries(inputs.feed(spark, data_dir)):
        version_history.apply(delivery_df)
    return version_history.read()


def gate_feed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release each source's daily delivery, or hold it if its issue rate far exceeds the historical baseline."""
    quality_gate = DeliveryQualityGate(spark, new_scratch_path(spark, "gate"))
    quality_gate.run(
        inputs.load_scanned_orders(spark, data_dir), inputs.feed(spark, data_dir)
    )
    return quality_gate.deliveries()


def feed_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each source's data drift from the historical baseline to detect shifts that violate no rule."""
    return drift.compute_feed_drift(
        inputs.kept(spark, data_dir), audit_messages(inputs.feed(spark, data_dir))
    )
