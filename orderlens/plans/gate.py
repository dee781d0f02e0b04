"""A data quality gate that holds a source's daily delivery if its violation rate far exceeds the historical rate."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import utc_date
from orderlens.operators.cleaning import clean_rows
from orderlens.operators.rules import FLAG_SEPARATOR, ROW_RULES, flag_text
from orderlens.operators.skew import broadcast_or_salted_join
from orderlens.operators.versions import audit_messages
from orderlens.schema import CLEANED_COLUMNS
from orderlens.settings import DEFAULTS, Settings
from orderlens.sources.sinks import read_published, write_tables
from orderlens.sources.workspace import materialize, stored_as_table

RELEASED_TABLE = "released_messages"
HELD_TABLE = "held_messages"

_DELIVERY_KEYS = ("source_system", "received_day")


@dataclass(frozen=True)
class DeliveryQualityGate:
    """Releases or holds an entire delivery: all messages received from one source system on one UTC day.

    A delivery is held if any row-level rule has at least ``min_hits`` violations and a violation rate strictly above
    ``rate_factor`` times that rule's historical baseline. Rates are compared as exact fractions.
    """

    spark: SparkSession
    folder: str
    min_hits: int = 5
    rate_factor: float = 3.0
    settings: Settings = DEFAULTS

    def run(self, history_df: DataFrame, feed_df: DataFrame) -> None:
        """Validate raw messages against the scanned order history. Overwrites both tables, so reruns are idempotent."""
        output_cols = ("feed_id", *_DELIVERY_KEYS, *CLEANED_COLUMNS)
        derived_cols = {
            "received_day": utc_date(F.col("received_at")),
            "data_quality_flag": flag_text(ROW_RULES),
        }
        audited_df = audit_messages(feed_df, self.settings).withColumns(derived_cols)
        messages_df = stored_as_table(
            audited_df.select(*output_cols, *ROW_RULES), "gate"
        )
        breaches_df = materialize(
            messages_df.groupBy(*_DELIVERY_KEYS).agg(self._breached_rules(history_df))
        )
        evaluated_df = broadcast_or_salted_join(
            messages_df, breaches_df, _DELIVERY_KEYS, spread_by=["feed_id"]
        ).select(*output_cols, "breached_rules")
        is_held = F.col("breached_rules") != ""
        tables = {
            RELEASED_TABLE: evaluated_df.filter(~is_held),
            HELD_TABLE: evaluated_df.filter(is_held),
        }
        write_tables(self.spark, tables, self.folder)

    def deliveries(self) -> DataFrame:
        """Return each delivery's ``breached_rules`` and its total, released and held message counts."""
        released_df, held_df = (
            read_published(self.spark, self.folder, name).withColumn(
                "is_held", F.lit(name == HELD_TABLE)
            )
            for name in (RELEASED_TABLE, HELD_TABLE)
        )
        return (
            released_df.unionByName(held_df)
            .groupBy(*_DELIVERY_KEYS)
            .agg(
                F.count("*").alias("message_count"),
                F.max("breached_rules").alias("breached_rules"),
                F.count_if(~F.col("is_held")).alias("released_count"),
                F.count_if("is_held").alias("held_count"),
            )
        )

    def _breached_rules(self, history_df: DataFrame) -> Column:
        """Return an aggregate expression listing the rules whose thresholds a delivery breaches."""
        history_count, *baseline_counts = (
            clean_rows(history_df, self.settings)
            .agg(F.count("*"), *map(F.count_if, ROW_RULES))
            .first()
        )

        def exceeds_threshold(rule: str, baseline_count: int) -> Column:
            max_rate = Fraction(str(self.rate_factor)) * Fraction(
                baseline_count, max(history_count, 1)
            )
            violation_count, message_count = (
                count.cast("decimal(18,0)")
                for count in (F.count_if(rule), F.count("*"))
            )
            return (violation_count >= self.min_hits) & (
                violation_count * max_rate.denominator
                > message_count * max_rate.numerator
            )

        rule_names = [
            F.when(exceeds_threshold(rule, count), rule)
            for rule, count in zip(ROW_RULES, baseline_counts)
        ]
        return F.concat_ws(FLAG_SEPARATOR, *rule_names).alias("breached_rules")
