"""An incrementally merged cleaned table that always matches a full recompute over all data received."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from orderlens.operators.audit import (
    audit_orders,
    flag_duplicates,
    get_deduplicated_rows,
)
from orderlens.operators.cleaning import clean_rows
from orderlens.operators.duplicates import is_conflict, mark_duplicates
from orderlens.operators.rules import ROW_RULES, RULES, flag_text
from orderlens.operators.sieve import deduplicate_by_key
from orderlens.operators.versions import (
    FEED,
    HISTORY,
    ORIGIN_KEY,
    has_usable_order_id,
    with_origin,
)
from orderlens.schema import (
    CLEANED_COLUMNS,
    CONTENT_COLUMNS,
    ORDER_COLUMNS,
    ROW_ID,
    VALUE_COLUMNS,
    published_schema,
)
from orderlens.settings import DEFAULTS, Settings
from orderlens.sources import filesystem
from orderlens.sources.keyed_table import DELETED, KeyedTable, bucket_count
from orderlens.sources.orders import scan_orders
from orderlens.sources.workspace import stored_as_table

_CONFLICT_RULE = "conflicting_duplicate_order_id"
_COUNT_COLUMNS = ("version_count", "lone_rows")
_STORED_SCHEMA = published_schema(
    (*ORIGIN_KEY, *CLEANED_COLUMNS), **dict.fromkeys(RULES, BooleanType())
)
_COUNTS_SCHEMA = published_schema(("order_id", *_COUNT_COLUMNS))


class MergedOrders:
    """Cleaned orders built from the history followed by all messages in ``feed_id`` order.

    An exact duplicate only flags the retained row, while a changed order is stored alongside its earlier versions.
    Batches may overlap, be replayed or arrive out of order. Each is one commit, so an interrupted merge can be rerun.

    A message is compared only with stored rows that share its order id. Rows with a missing or placeholder id are
    too numerous for that, so they are looked up by content. The conflict flag for placeholder ids is derived at
    read time from two counts in an auxiliary table.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULTS
    ) -> None:
        self.settings = settings
        bucket_keys = [
            "order_id",
            F.when(~has_usable_order_id(settings), F.struct(*CONTENT_COLUMNS)),
        ]
        self.table = KeyedTable(spark, path, _STORED_SCHEMA, ORIGIN_KEY, bucket_keys)
        self._counts = KeyedTable(
            spark, filesystem.join(path, "placeholders"), _COUNTS_SCHEMA, ["order_id"]
        )

    def start_from(self, history_df: DataFrame) -> None:
        """Clean the scanned orders and write them as the initial load, unless the table already exists."""
        if not self.table.exists():
            num_buckets = bucket_count(history_df.count())
            deduplicated_df = with_origin(
                get_deduplicated_rows(
                    audit_orders(history_df, self.settings, buckets=num_buckets)
                ),
                HISTORY,
                ROW_ID,
            )
            self.table.commit(
                deduplicated_df,
                buckets=num_buckets,
                in_place=has_usable_order_id(self.settings),
            )
        self._store_placeholder_counts()

    def read(self) -> DataFrame:
        """Return the cleaned table, each row with the ``origin`` and ``origin_id`` of its first occurrence."""
        conflicting_rows = (
            self._placeholder_counts()
            .filter(is_conflict(self.settings.conflict_rule))
            .collect()
        )
        placeholder_conflict = F.when(
            self._is_placeholder(),
            F.col("order_id").isin([row.order_id for row in conflicting_rows]),
        )
        flagged_df = self.table.read().withColumn(
            _CONFLICT_RULE, placeholder_conflict.otherwise(F.col(_CONFLICT_RULE))
        )
        return flagged_df.withColumn("data_quality_flag", flag_text()).select(
            *ORIGIN_KEY, *CLEANED_COLUMNS
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Audit raw messages together with the matching stored rows and commit the changes."""
        self.table.require_exists()
        messages_df = (
            batch_df.select("feed_id", *ORDER_COLUMNS)
            .transform(scan_orders, self.settings)
            .transform(clean_rows, self.settings)
            .transform(with_origin, FEED, "feed_id")
            .select(*ORIGIN_KEY, *VALUE_COLUMNS, *ROW_RULES)
            .transform(stored_as_table, "messages")
        )
        matched_df = stored_as_table(self.table.find(messages_df), "touched")
        combined_df = matched_df.unionByName(messages_df, allowMissingColumns=True)
        # Deduplicate repeated and already stored messages, preferring the stored row, which has a non-null flag.
        combined_df = deduplicate_by_key(
            combined_df, ORIGIN_KEY, F.asc_nulls_last("data_quality_flag")
        )
        num_buckets = bucket_count(combined_df.count())
        self.table.commit(
            self._changes(combined_df, num_buckets),
            buckets=num_buckets,
            in_place=has_usable_order_id(self.settings),
        )
        self._store_placeholder_counts()

    def _is_placeholder(self) -> Column:
        return F.col("order_id").isin(*self.settings.placeholder_order_ids)

    def _placeholder_counts(self) -> DataFrame:
        """Return the stored placeholder counts plus the deltas from any commits not yet applied to them."""
        counts_df = self._counts.read()
        sign = F.when(F.col(DELETED), -1).otherwise(1)
        for version in range(self._counts.versions().stop, self.table.versions().stop):
            changes_df = self.table.difference(version, only=self._is_placeholder())
            unique_row_delta = F.when(F.col("exact_duplicate_row"), 0).otherwise(sign)
            counts_df = counts_df.union(
                changes_df.select("order_id", sign, unique_row_delta)
            )
        return counts_df.groupBy("order_id").agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )

    def _store_placeholder_counts(self) -> None:
        self._counts.commit(self._placeholder_counts(), self.table.versions()[-1])

    def _changes(self, combined_df: DataFrame, num_buckets: int) -> DataFrame:
        """Return inserts, flag updates, and tombstones for stored rows superseded by an earlier duplicate.

        The rules only check whether a row has duplicates, not how many. A stored row with duplicates therefore
        gets a weight of 2, and replaying a duplicate is a no-op.
        """
        combined_df = combined_df.withColumns(
            {
                "source_order": F.struct(F.col("origin") == FEED, "origin_id"),
                "stands_for": F.when(F.col("exact_duplicate_row"), 2).otherwise(1),
                "stored_flag": F.col("data_quality_flag"),
            }
        )
        content = F.struct(*CONTENT_COLUMNS)
        weight = F.col("stands_for")
        marked_df = mark_duplicates(
            combined_df,
            "order_id",
            content,
            "source_order",
            CONTENT_COLUMNS,
            weight,
            num_buckets,
        )
        is_retained = F.col("kept")
        is_changed = F.when(
            is_retained, ~F.equal_null("stored_flag", "data_quality_flag")
        ).otherwise(F.isnotnull("stored_flag"))
        return (
            flag_duplicates(marked_df, self.settings)
            .filter(is_changed)
            .withColumn(DELETED, ~is_retained)
        )
