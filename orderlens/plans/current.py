"""A current-state orders table that keeps only the latest version of each order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from orderlens.operators.audit import audit_orders, get_deduplicated_rows
from orderlens.operators.cleaning import clean_rows
from orderlens.operators.versions import (
    HISTORY,
    ORIGIN_KEY,
    has_usable_order_id,
    latest_messages,
    build_upsert_changes,
    with_origin,
)
from orderlens.schema import (
    FEED_SCHEMA,
    ORDER_COLUMNS,
    ROW_ID,
    VALUE_COLUMNS,
    published_schema,
)
from orderlens.settings import DEFAULTS, Settings
from orderlens.sources import filesystem
from orderlens.sources.keyed_table import KeyedTable, bucket_count
from orderlens.sources.orders import scan_orders
from orderlens.sources.workspace import stored_as_table

_STORED_SCHEMA = published_schema(
    (*ORIGIN_KEY, *VALUE_COLUMNS), changed_at=TimestampType()
)


class CurrentOrders:
    """The order history, with each order in the feed fully overwritten by its latest message (SCD Type 1).

    Batches may overlap, be replayed or arrive out of order: an older version never overwrites a newer one.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULTS
    ) -> None:
        self._settings = settings
        # Rows without a usable id are never looked up, so they are distributed across all buckets.
        bucket_keys = [
            "order_id",
            F.when(~has_usable_order_id(settings), F.col("origin_id")),
        ]
        self._orders = KeyedTable(
            spark,
            filesystem.join(path, "orders"),
            _STORED_SCHEMA,
            ORIGIN_KEY,
            bucket_keys,
        )
        self._quarantine = KeyedTable(
            spark, filesystem.join(path, "quarantine"), FEED_SCHEMA, ["feed_id"]
        )

    def start_from(self, history_df: DataFrame) -> None:
        """Clean the scanned orders and write them as the initial load. No-op if the table already exists."""
        if not self._orders.exists():
            num_buckets = bucket_count(history_df.count())
            deduplicated_df = with_origin(
                get_deduplicated_rows(
                    audit_orders(history_df, self._settings, buckets=num_buckets)
                ),
                HISTORY,
                ROW_ID,
            )
            initial_df = deduplicated_df.withColumn(
                "changed_at", F.lit(None).cast("timestamp")
            )
            self._orders.commit(
                initial_df,
                buckets=num_buckets,
                in_place=has_usable_order_id(self._settings),
            )

    def read(self) -> DataFrame:
        """Return the current orders, each with the ``origin`` and ``origin_id`` of its version."""
        return self._orders.read().drop("changed_at")

    def quarantined(self) -> DataFrame:
        """Return the messages quarantined because their order id is missing or a placeholder."""
        return self._quarantine.read()

    def upsert(self, batch_df: DataFrame) -> None:
        """Upsert a batch of raw messages by order id."""
        self._orders.require_exists()
        scanned_df = scan_orders(batch_df, self._settings)
        has_usable_id = has_usable_order_id(self._settings)
        self._quarantine.commit(scanned_df.filter(~has_usable_id).distinct())
        latest_df = clean_rows(
            latest_messages(scanned_df.filter(has_usable_id), ORDER_COLUMNS),
            self._settings,
        )
        updates_df = stored_as_table(latest_df.select(*_STORED_SCHEMA.names), "winners")
        self._orders.commit(
            build_upsert_changes(self._orders, updates_df),
            buckets=bucket_count(updates_df.count()),
        )
