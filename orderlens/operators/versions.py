"""Select the latest version of each order from a message feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.cleaning import clean_rows
from orderlens.operators.skew import broadcast_or_salted_join
from orderlens.settings import DEFAULTS, Settings
from orderlens.sources.keyed_table import DELETED, KeyedTable
from orderlens.sources.orders import scan_orders

HISTORY, FEED = "raw_orders", "order_feed"
ORIGIN_KEY = ("origin", "origin_id")


def with_origin(rows: DataFrame, origin: str, id_column: str) -> DataFrame:
    """Add the storage key columns: the row's source and its id in that source."""
    return rows.withColumns({"origin": F.lit(origin), "origin_id": F.col(id_column)})


def change_time() -> Column:
    """Return the source's update timestamp, falling back to the message's arrival time."""
    return F.coalesce("updated_at", "received_at")


def has_usable_order_id(settings: Settings) -> Column:
    """True when ``order_id`` identifies a single order: it is neither null nor a placeholder. Never returns null."""
    return F.isnotnull("order_id") & ~F.col("order_id").isin(
        *settings.placeholder_order_ids
    )


def audit_messages(batch_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Deduplicate and clean raw messages, apply the row-level rules and fill nulls in ``source_system``."""
    return clean_rows(scan_orders(batch_df.distinct(), settings), settings).fillna(
        settings.fill_value, "source_system"
    )


def latest_messages(messages_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the latest message per order id by change time, breaking ties by highest feed id.

    Returns ``order_id``, ``changed_at``, the origin key and the other ``columns``.
    """
    value_cols = [name for name in columns if name != "order_id"]
    message = F.struct(change_time().alias("changed_at"), "feed_id", *value_cols)
    latest_df = (
        messages_df.groupBy("order_id")
        .agg(F.max(message).alias("winner"))
        .select("order_id", "winner.*")
    )
    return with_origin(latest_df, FEED, "feed_id").drop("feed_id")


def build_upsert_changes(
    target: KeyedTable, updates_df: DataFrame, before: int | None = None
) -> DataFrame:
    """Build the upsert change set: new or newer records, plus tombstones for the rows they replace.

    Any message replaces rows from the order history, which have no ``changed_at``. An update that is already
    stored, or is older than the stored version, is a no-op. ``updates_df`` is scanned multiple times, and
    ``target`` must support lookups by ``order_id``.
    """
    version = F.struct("changed_at", "origin_id")
    incoming_versions_df = updates_df.select("order_id", version.alias("offered"))
    matched_df = broadcast_or_salted_join(
        target.find(updates_df, before),
        incoming_versions_df,
        ["order_id"],
        spread_by=ORIGIN_KEY,
    )
    is_outdated = version < F.col("offered")
    accepted_df = updates_df.join(
        matched_df.filter(~is_outdated).select("order_id"), "order_id", "left_anti"
    )
    replaced_df = matched_df.filter(is_outdated).drop("offered")
    return accepted_df.withColumn(DELETED, F.lit(False)).unionByName(
        replaced_df.withColumn(DELETED, F.lit(True))
    )
