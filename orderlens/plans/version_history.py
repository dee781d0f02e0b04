"""Order version history with validity periods (SCD Type 2)."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, TimestampType

from orderlens.operators.audit import audit_orders, get_deduplicated_rows
from orderlens.operators.duplicates import row_digest
from orderlens.operators.ranking import with_row_number
from orderlens.operators.sieve import bloom_anti_join
from orderlens.operators.skew import (
    repartition_by_bucket,
    find_skewed_groups,
    salted_join,
)
from orderlens.operators.versions import (
    FEED,
    HISTORY,
    ORIGIN_KEY,
    change_time,
    audit_messages,
    has_usable_order_id,
    with_origin,
)
from orderlens.schema import CONTENT_COLUMNS, ROW_ID, VALUE_COLUMNS, published_schema
from orderlens.settings import DEFAULTS, Settings
from orderlens.sources import filesystem
from orderlens.sources.keyed_table import KeyedTable, bucket_count
from orderlens.sources.workspace import materialize, stored_as_table

_RECEIVED_SCHEMA = published_schema(
    (*ORIGIN_KEY, *VALUE_COLUMNS), valid_from=TimestampType()
)
_STORED_SCHEMA = published_schema(
    (*ORIGIN_KEY, *VALUE_COLUMNS),
    valid_from=TimestampType(),
    valid_to=TimestampType(),
    opens=BooleanType(),
)
_MIN_TIMESTAMP_MICROS = -(2**63)
_SHUFFLE_KEY = "_lane"


class VersionHistory:
    """SCD Type 2 table of historical orders and their subsequent changes.

    Each version is valid from ``valid_from`` (null: no lower bound) until ``valid_to`` (null: current).

    Timestamp ties within an order are broken by the highest feed id. A message does not open a new version if
    exactly one version was valid before it and the content is unchanged. These messages are still stored, because
    late-arriving data can turn them into changes. Deliveries may therefore overlap, be replayed or arrive out of
    order, and each updates only the orders it references.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        self._settings = settings
        self._table = KeyedTable(
            spark,
            filesystem.join(base_dir, "versions"),
            _STORED_SCHEMA,
            ORIGIN_KEY,
            ["order_id"],
        )
        self._quarantine = KeyedTable(
            spark, filesystem.join(base_dir, "quarantine"), _RECEIVED_SCHEMA, ORIGIN_KEY
        )

    def start_from(self, history_df: DataFrame) -> None:
        """Deduplicate scanned orders and store them as the initial versions. No-op if the table exists."""
        if not self._table.exists():
            has_usable_id = has_usable_order_id(self._settings)
            num_buckets = bucket_count(history_df.count())
            # Duplicates share an order id, so the two subsets can be audited independently.
            self._quarantine.commit(
                self._first_versions(history_df.filter(~has_usable_id))
            )
            versions_df = self._first_versions(
                history_df.filter(has_usable_id), num_buckets
            )
            self._table.commit(versions_df, buckets=num_buckets, in_place=F.lit(True))

    def read(self) -> DataFrame:
        """Return all versions, each with the ``origin`` and ``origin_id`` of its source row."""
        columns = dict.fromkeys(
            (*ORIGIN_KEY, "order_id", "valid_from", "valid_to", *VALUE_COLUMNS)
        )
        return self._table.read().filter("opens").select(*columns)

    def quarantined(self) -> DataFrame:
        """Return the rows and messages whose order id is missing or a placeholder."""
        return self._quarantine.read()

    def apply(self, delivery_df: DataFrame) -> None:
        """Merge a delivery of raw messages and recompute the validity periods of the affected orders."""
        self._table.require_exists()
        audited_df = with_origin(
            audit_messages(delivery_df, self._settings), FEED, "feed_id"
        )
        messages_df = self._without_unusable(
            audited_df.withColumn("valid_from", change_time())
        )
        period = F.struct("opens", "valid_to")
        existing_df = stored_as_table(
            self._table.find(messages_df), "versions"
        ).withColumn("stored_period", period)
        new_df = bloom_anti_join(messages_df, existing_df, ORIGIN_KEY)
        combined_df = existing_df.drop("opens", "valid_to").unionByName(
            new_df, allowMissingColumns=True
        )
        num_buckets = bucket_count(messages_df.count() + existing_df.count())
        versions_df = _with_validity_periods(
            combined_df.withColumn("moment", _valid_from_micros()), num_buckets
        )
        self._table.commit(
            versions_df.filter(~F.equal_null("stored_period", period)),
            buckets=num_buckets,
            in_place=F.lit(True),
        )

    def _first_versions(self, history_df: DataFrame, num_buckets: int = 1) -> DataFrame:
        null_timestamp = F.lit(None).cast("timestamp")
        deduplicated_df = with_origin(
            get_deduplicated_rows(
                audit_orders(history_df, self._settings, buckets=num_buckets)
            ),
            HISTORY,
            ROW_ID,
        )
        return deduplicated_df.withColumns(
            {
                "valid_from": null_timestamp,
                "valid_to": null_timestamp,
                "opens": F.lit(True),
            }
        )

    def _without_unusable(self, df: DataFrame) -> DataFrame:
        df = stored_as_table(df.select(*_RECEIVED_SCHEMA.names), "versions")
        has_usable_id = has_usable_order_id(self._settings)
        self._quarantine.commit(df.filter(~has_usable_id))
        return df.filter(has_usable_id)


def _valid_from_micros() -> Column:
    return F.coalesce(F.unix_micros("valid_from"), F.lit(_MIN_TIMESTAMP_MICROS))


def _with_validity_periods(df: DataFrame, num_buckets: int) -> DataFrame:
    """Add ``opens`` and ``valid_to``, and partition the non-skewed orders by bucket.

    The input must include all rows for each order id it contains.
    """
    _, (is_skewed,) = find_skewed_groups(df, [["order_id"]])
    if is_skewed is None:
        return _validity_periods_by_window(df, num_buckets)
    non_skewed_df = _validity_periods_by_window(df.filter(~is_skewed), num_buckets)
    return non_skewed_df.union(
        _validity_periods_by_joins(materialize(df.filter(is_skewed))).select(
            *non_skewed_df.columns
        )
    )


def _validity_periods_by_window(df: DataFrame, num_buckets: int) -> DataFrame:
    """Compute validity periods with a single shuffle. Each order's rows must fit in one task."""
    keyed_df = df.withColumn(_SHUFFLE_KEY, F.xxhash64("order_id"))
    order_window = Window.partitionBy(_SHUFFLE_KEY, "order_id")
    time_window = order_window.orderBy("moment", "origin_id")
    preceding_window = time_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = order_window.orderBy(
        F.desc("moment"), F.desc("origin_id")
    ).rowsBetween(Window.unboundedPreceding, -1)

    is_historical = F.col("moment") == _MIN_TIMESTAMP_MICROS
    has_single_version = ~is_historical | (F.row_number().over(time_window) == 1)
    previous = F.last(
        F.when(F.col("wins"), F.struct("content")), ignorenulls=True
    ).over(preceding_window)
    is_change = F.col("wins") & F.coalesce(
        F.col("content") != previous["content"], F.lit(True)
    )
    next_valid_from = F.min(F.when(F.col("opens"), F.col("valid_from"))).over(
        following_window
    )
    return (
        (
            repartition_by_bucket(keyed_df, _SHUFFLE_KEY, num_buckets)
            if num_buckets > 1
            else keyed_df.repartition(_SHUFFLE_KEY)
        )
        .withColumn("wins", ~F.equal_null("moment", F.lead("moment").over(time_window)))
        .withColumn(
            "content", F.when(has_single_version, row_digest(df, CONTENT_COLUMNS))
        )
        .withColumn("opens", is_historical | is_change)
        .withColumn("valid_to", F.when(F.col("opens"), next_valid_from))
        .drop(_SHUFFLE_KEY, "wins", "content")
    )


def _validity_periods_by_joins(df: DataFrame) -> DataFrame:
    """Compute validity periods using joins, which scale to skewed orders with any number of rows."""
    is_historical = F.col("moment") == _MIN_TIMESTAMP_MICROS
    has_single_version = ~is_historical | (F.count("*") == 1)
    per_timestamp_df = df.groupBy("order_id", "moment").agg(
        F.max("origin_id").alias("winner"),
        F.when(
            has_single_version, F.max_by(row_digest(df, CONTENT_COLUMNS), "origin_id")
        ).alias("content"),
    )
    is_change = F.coalesce(F.col("content") != F.col("neighbour"), F.lit(True))
    changes_df = (
        _with_lead_or_lag(per_timestamp_df, "content", -1)
        .filter(is_change)
        .select("order_id", "moment", "winner")
    )
    joined_df = salted_join(
        df,
        _with_lead_or_lag(changes_df, "moment", 1),
        ["order_id", "moment"],
        ORIGIN_KEY,
        "left",
    )
    opens_version = is_historical | F.equal_null("origin_id", "winner")
    return joined_df.withColumns(
        {
            "opens": opens_version,
            "valid_to": F.when(opens_version, F.timestamp_micros("neighbour")),
        }
    )


def _with_lead_or_lag(df: DataFrame, col_name: str, offset: int) -> DataFrame:
    """Add a column's lead (positive ``offset``) or lag (negative ``offset``) within each order as ``neighbour``.

    Rows are ordered by ``moment``. A self-join avoids sending all rows of an order to a single task.
    """
    numbered_df = with_row_number(df, ["moment"], within=["order_id"])
    shifted_df = numbered_df.select(
        "order_id",
        (F.col("position") - offset).alias("position"),
        F.col(col_name).alias("neighbour"),
    )
    return numbered_df.join(shifted_df, ["order_id", "position"], "left").drop(
        "position"
    )
