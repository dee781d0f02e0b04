"""An incrementally updated monthly sales table that reports which published months were restated by late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.extracts import is_completed
from orderlens.operators.totals import (
    SALES_TOTALS,
    measures,
    aggregate_sales_deltas,
    roll_up,
    sales_totals_schema,
)
from orderlens.plans.merge import MergedOrders
from orderlens.schema import MONTH_COLUMNS
from orderlens.sources.keyed_table import DELETED, KeyedTable
from orderlens.sources.workspace import materialize

_PREVIOUS_TOTALS = ("previous_sales", "previous_profit", "previous_order_count")


class MonthlySales:
    """``sales_by_month`` over merged orders. Late-arriving orders always count toward the month of their order date.

    Each table version corresponds to the orders version with the same number and applies only that version's
    changes, so replaying or resuming a batch never double counts.
    """

    def __init__(self, spark: SparkSession, path: str, orders: MergedOrders) -> None:
        self._orders = orders
        self._table = KeyedTable(
            spark, path, sales_totals_schema(MONTH_COLUMNS), MONTH_COLUMNS
        )
        self._is_counted = is_completed() & F.isnotnull("order_date")

    def start(self) -> None:
        """Initialize the table from the current orders snapshot, unless it already exists."""
        orders_table = self._orders.table
        orders_table.require_exists()
        if not self._table.exists():
            totals_df = aggregate_sales_deltas(
                orders_table.read().filter(self._is_counted),
                MONTH_COLUMNS,
                withdrawn=F.lit(False),
            )
            self._table.commit(totals_df, orders_table.versions()[-1])

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest snapshot, or the snapshot preceding version ``before``."""
        return self._table.read(before).select(*MONTH_COLUMNS, *measures(*SALES_TOTALS))

    def apply(self, batch_df: DataFrame) -> None:
        """Merge raw messages into the orders and update the totals of the affected months."""
        self._table.require_exists()
        self._orders.merge(batch_df)
        for version in range(
            self._table.versions().stop, self._orders.table.versions().stop
        ):
            changes_df = self._orders.table.difference(version, only=self._is_counted)
            deltas_df = materialize(
                aggregate_sales_deltas(
                    changes_df, MONTH_COLUMNS, withdrawn=F.col(DELETED)
                )
            )
            self._table.commit(
                roll_up(
                    deltas_df.unionByName(self._table.find(deltas_df)), MONTH_COLUMNS
                ),
                version,
            )

    def restatements(self) -> DataFrame:
        """Compare each month's totals with the initial snapshot; ``change_kind`` is new, restated or unchanged."""
        initial_df = self.read(before=self._table.versions().start + 1)
        previous_df = initial_df.withColumnsRenamed(
            dict(zip(SALES_TOTALS, _PREVIOUS_TOTALS))
        )
        change_kind = (
            F.when(F.isnull("previous_order_count"), "new")
            .when(F.struct(*SALES_TOTALS) != F.struct(*_PREVIOUS_TOTALS), "restated")
            .otherwise("unchanged")
        )
        return (
            self.read()
            .join(previous_df, list(MONTH_COLUMNS), "left")
            .withColumn("change_kind", change_kind)
        )
