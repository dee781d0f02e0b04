"""Detect duplicates and conflicts between incoming messages and the order history.

The history is cleaned and indexed once, when a job first starts. After that, each micro-batch reads only the index
buckets that its messages map to.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BinaryType

from orderlens.operators.cleaning import clean_rows
from orderlens.operators.duplicates import is_conflict, row_digest
from orderlens.schema import CONTENT_COLUMNS, ORDER_COLUMNS, published_schema
from orderlens.settings import DEFAULTS, Settings
from orderlens.sources.keyed_table import DELETED, KeyedTable, bucket_count
from orderlens.sources.workspace import cached
from orderlens.streaming.feed import BatchFolders, FeedJob, drop_repeats

_ALERT_COUNTS = ("history_rows", "feed_rows", "version_count")
_ID_COUNTS = (*_ALERT_COUNTS, "lone_rows")
_VERSIONS_SCHEMA = published_schema(("order_id", "copies"), digest=BinaryType())


class _HistoryIndexedJob(FeedJob):
    """Base class for jobs that index the scanned history, storing ``digest`` and ``copies`` per cleaned version."""

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        history: DataFrame,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, job_dir, settings)
        self._history = history
        self._versions = KeyedTable(
            spark, self.path("versions"), _VERSIONS_SCHEMA, ["digest"]
        )

    def _count_versions(self, scanned_df: DataFrame) -> DataFrame:
        cleaned_df = clean_rows(scanned_df, self.settings)
        digest = row_digest(cleaned_df, CONTENT_COLUMNS).alias("digest")
        return cleaned_df.groupBy("order_id", digest).agg(F.count("*").alias("copies"))

    def _index_history(self) -> None:
        if not self._versions.exists():
            self._versions.commit(
                self._count_versions(self._history),
                buckets=bucket_count(self._history.count()),
            )


class NewOrders(_HistoryIndexedJob):
    """Appends cleaned orders, deduplicated by content against both the feed and the scanned history."""

    @property
    def _orders(self) -> BatchFolders:
        return BatchFolders(
            self.spark, self.path("new_orders"), published_schema(CONTENT_COLUMNS)
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        self._index_history()
        orders_df = clean_rows(messages, self.settings).select(*CONTENT_COLUMNS)
        return drop_repeats(orders_df, CONTENT_COLUMNS).writeStream.foreachBatch(
            self._append_unknown
        )

    def read(self) -> DataFrame:
        return self._orders.read()

    def _append_unknown(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.withColumn("digest", row_digest(batch_df, CONTENT_COLUMNS))
        ) as hashed_df:
            existing_df = self._versions.find(hashed_df).select("digest")
            self._orders.append(
                hashed_df.join(existing_df, "digest", "left_anti"), batch_id
            )


class ConflictAlerts(_HistoryIndexedJob):
    """Maintains alerts for order ids whose messages conflict with each other or with the scanned history.

    An alert is deleted when its id no longer conflicts. Per-id counts are updated incrementally from the versions
    in each batch, so an id's other versions are never read, even for a placeholder id. The history is committed as
    version 0 of both indexes and batch n as version n + 1. Each batch reads the snapshots preceding its own
    version, which makes replays idempotent.
    """

    @property
    def _ids(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            self.path("order_ids"),
            published_schema(("order_id", *_ID_COUNTS)),
            ["order_id"],
        )

    @property
    def _alerts(self) -> KeyedTable:
        schema = published_schema(("order_id", *_ALERT_COUNTS))
        return KeyedTable(self.spark, self.path("open_alerts"), schema, ["order_id"])

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        self._index_history()
        if not self._ids.exists():
            versions = (
                self._versions.read()
                .dropna(subset="order_id")
                .withColumn("earlier", F.lit(0))
            )
            self._ids.commit(
                _sum_by_order_id(_moves(versions, "history_rows")),
                buckets=bucket_count(versions.count()),
            )
        keyed_df = messages.dropna(subset="order_id").select("feed_id", *ORDER_COLUMNS)
        return drop_repeats(keyed_df, ["feed_id"]).writeStream.foreachBatch(self._apply)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        with cached(self._count_versions(batch_df)) as counts_df:
            prior_df = self._versions.find(counts_df, before=version).select(
                "digest", F.col("copies").alias("earlier")
            )
            with cached(
                counts_df.join(prior_df, "digest", "left").fillna(0, "earlier")
            ) as versions:
                self._store(versions, batch_id)

    def _store(self, versions: DataFrame, batch_id: int) -> None:
        """Upsert both indexes and the alerts from each version's batch (``copies``) and prior (``earlier``) counts."""
        version = batch_id + 1
        buckets = bucket_count(versions.count())
        self._versions.commit(
            versions.withColumn("copies", F.col("copies") + F.col("earlier")),
            version,
            buckets,
        )
        counts_df = _sum_by_order_id(
            _moves(versions, "feed_rows").unionByName(
                self._ids.find(versions, before=version)
            )
        )
        with cached(counts_df.filter(F.col("feed_rows") > 0)) as updates_df:
            self._ids.commit(updates_df, version, buckets)
            self._alerts.commit(
                updates_df.withColumn(
                    DELETED, ~is_conflict(self.settings.conflict_rule)
                ),
                batch_id,
                buckets,
            )


def _moves(versions: DataFrame, count_column: str) -> DataFrame:
    """Compute the deltas to an order id's counts from adding ``copies`` rows to a version with ``earlier`` rows."""
    added_count = F.col("copies")
    prior_count = F.col("earlier")
    deltas = dict.fromkeys(_ID_COUNTS, F.lit(0)) | {
        count_column: added_count,
        "version_count": (prior_count == 0).cast("long"),
        "lone_rows": (prior_count + added_count == 1).cast("long")
        - (prior_count == 1).cast("long"),
    }
    return versions.withColumns(deltas).select("order_id", *_ID_COUNTS)


def _sum_by_order_id(deltas_df: DataFrame) -> DataFrame:
    return deltas_df.groupBy("order_id").agg(
        *(F.sum(name).alias(name) for name in _ID_COUNTS)
    )
