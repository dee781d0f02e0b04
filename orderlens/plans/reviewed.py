"""A stored copy of the cleaned orders with review decisions merged in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from orderlens.analysis.review import AMEND, DROP, get_latest_binding_decisions
from orderlens.functions.amounts import RATIO_PLACES
from orderlens.functions.numbers import round_scaled
from orderlens.operators.cleaning import recalculate_amounts
from orderlens.schema import CLEANED_COLUMNS, ROW_ID, published_schema
from orderlens.sources import filesystem
from orderlens.sources.keyed_table import DELETED, KeyedTable
from orderlens.sources.workspace import materialize

DROPPED_TABLE = "dropped_orders"

_DECISION_TYPES = {
    "review_id": LongType(),
    "reviewed_at": TimestampType(),
    "reviewer": StringType(),
}
_STORED_SCHEMA = published_schema(
    (ROW_ID, *CLEANED_COLUMNS),
    audited_discount=DoubleType(),
    review_state=StringType(),
    **_DECISION_TYPES
)


class ReviewedOrders:
    """Cleaned orders with their ``review_state``: unreviewed, kept, amended or dropped.

    Rows retain their flags and audited discount, so the audit finding stays visible and a later decision can revert
    an earlier one. Merges are idempotent and order-independent, so decisions can be applied in any number of batches.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._table = KeyedTable(
            spark, filesystem.join(base_dir, "orders"), _STORED_SCHEMA, [ROW_ID]
        )
        self._dropped = KeyedTable(
            spark, filesystem.join(base_dir, DROPPED_TABLE), _STORED_SCHEMA, [ROW_ID]
        )

    def start_from(self, deduplicated_df: DataFrame) -> None:
        """Initialize the table with the deduplicated audit rows, marked unreviewed. No-op if the table exists."""
        if not self._table.exists():
            null_decision_cols = {
                name: F.lit(None).cast(data_type)
                for name, data_type in _DECISION_TYPES.items()
            }
            state_cols = {
                "audited_discount": F.col("cleaned_discount"),
                "review_state": F.lit("unreviewed"),
            }
            self._table.commit(
                deduplicated_df.withColumns(null_decision_cols | state_cols)
            )

    def read(self) -> DataFrame:
        """Return the orders that have not been dropped."""
        return self._table.read().filter(F.col("review_state") != "dropped")

    def dropped(self) -> DataFrame:
        """Return the dropped orders and their review decisions, as of the last ``apply``."""
        return self._dropped.read()

    def apply(self, decisions_df: DataFrame) -> None:
        """Merge review decisions into the table.

        Decisions are ignored if they refer to removed duplicates or unknown rows, or are older than the stored one.
        """
        self._table.require_exists()
        precedence = F.struct("reviewed_at", "review_id")
        verdict = F.col("verdict")
        amended_discount = round_scaled(F.col("amended_discount"), RATIO_PLACES)
        update_cols = {
            "review_state": F.when(verdict == AMEND, "amended")
            .when(verdict == DROP, "dropped")
            .otherwise("kept"),
            "cleaned_discount": F.when(verdict == AMEND, amended_discount).otherwise(
                F.col("audited_discount")
            ),
        }
        latest_df = materialize(get_latest_binding_decisions(decisions_df))
        self._table.commit(
            self._table.find(latest_df)
            .withColumn("stored_precedence", precedence)
            .drop(*_DECISION_TYPES)
            .join(latest_df, ROW_ID)
            .filter(precedence > F.col("stored_precedence"))
            .withColumns(update_cols)
            .transform(recalculate_amounts)
        )
        self._dropped.commit(
            self._table.find(latest_df).withColumn(
                DELETED, F.col("review_state") != "dropped"
            )
        )
