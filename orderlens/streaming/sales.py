"""Streaming sales aggregations over the order feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import TimestampType

from orderlens.operators.cleaning import clean_rows, recalculate_amounts
from orderlens.operators.extracts import completed_orders
from orderlens.operators.totals import (
    ADDITIVE_MARGIN_COLUMNS,
    SALES_MEASURES,
    ADDITIVE_SALES_COLUMNS,
    SALES_TOTALS,
    measures,
    aggregate_sales_deltas,
    order_totals,
    roll_up,
    sales_totals_schema,
)
from orderlens.operators.versions import (
    ORIGIN_KEY,
    has_usable_order_id,
    latest_messages,
    build_upsert_changes,
)
from orderlens.schema import CONTENT_COLUMNS, published_schema
from orderlens.sources.keyed_table import DELETED, KeyedTable
from orderlens.sources.workspace import cached
from orderlens.streaming.feed import FeedJob, drop_repeats

_DAY_KEYS = ("order_date", "region")
_COUNTED_COLUMNS = (
    "order_id",
    *_DAY_KEYS,
    "order_status",
    "calculated_sales",
    "calculated_profit",
)
_LATEST_VERSIONS_SCHEMA = published_schema(
    (*ORIGIN_KEY, *_COUNTED_COLUMNS), changed_at=TimestampType()
)
_DAILY_SCHEMA = sales_totals_schema(_DAY_KEYS)


class RegionalSales(FeedJob):
    """Maintains ``sales_by_region`` for the feed. Exact duplicates are dropped; every distinct version is counted."""

    @property
    def _kpis(self) -> KeyedTable:
        schema = published_schema(("region", *SALES_MEASURES))
        return KeyedTable(self.spark, self.path("sales_by_region"), schema, ["region"])

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        kpis_df = (
            completed_orders(clean_rows(messages, self.settings))
            .select(*CONTENT_COLUMNS)
            .transform(drop_repeats, CONTENT_COLUMNS)
            .transform(recalculate_amounts)
            .transform(
                order_totals,
                ["region"],
                (*ADDITIVE_SALES_COLUMNS, *ADDITIVE_MARGIN_COLUMNS),
            )
            .select("region", *measures(*SALES_MEASURES))
        )
        return kpis_df.writeStream.outputMode("update").foreachBatch(self._kpis.commit)

    def read(self) -> DataFrame:
        return self._kpis.read()


class NetDailySales(FeedJob):
    """Maintains completed sales per order date and region, counting only the latest version of each order.

    A newer version retracts the previous version's contribution. Messages without a usable order id are dropped.
    Both tables are read as of the previous batch, so a replay after a failure between the two commits is idempotent.
    """

    @property
    def _winners(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            self.path("latest_versions"),
            _LATEST_VERSIONS_SCHEMA,
            ORIGIN_KEY,
            ["order_id"],
        )

    @property
    def _totals(self) -> KeyedTable:
        return KeyedTable(
            self.spark, self.path("daily_totals"), _DAILY_SCHEMA, _DAY_KEYS
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        cleaned_df = clean_rows(
            messages.filter(has_usable_order_id(self.settings)), self.settings
        )
        projected_df = cleaned_df.select(
            "feed_id", "updated_at", "received_at", *_COUNTED_COLUMNS
        )
        return projected_df.writeStream.foreachBatch(self._apply)

    def read(self) -> DataFrame:
        return self._totals.read().select(*_DAY_KEYS, *measures(*SALES_TOTALS))

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(latest_messages(batch_df, _COUNTED_COLUMNS)) as latest_df,
            cached(
                build_upsert_changes(self._winners, latest_df, before=batch_id)
            ) as changes_df,
        ):
            self._winners.commit(changes_df, batch_id)
            self._totals.commit(self._new_totals(changes_df, batch_id), batch_id)

    def _new_totals(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Return updated totals for the affected groups, marking groups with no remaining orders as deleted."""
        deltas_df = aggregate_sales_deltas(
            completed_orders(changes_df).dropna(subset="order_date"),
            _DAY_KEYS,
            withdrawn=F.col(DELETED),
        )
        prior_df = self._totals.find(deltas_df, before=batch_id)
        return roll_up(deltas_df.unionByName(prior_df), _DAY_KEYS).withColumn(
            DELETED, F.col("order_count") == 0
        )
