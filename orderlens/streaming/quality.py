"""Row-level data quality checks on the feed. Messages are deduplicated by ``feed_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderlens.functions.dates import utc_date
from orderlens.operators.cleaning import clean_rows
from orderlens.operators.rules import (
    DATE_RULES,
    DISCOUNT_RULES,
    MISMATCH_RULES,
    MISSING_VALUE_RULES,
    ROW_RULES,
    any_rule_violated,
    flag_text,
)
from orderlens.operators.versions import change_time
from orderlens.schema import CLEANED_COLUMNS, published_schema
from orderlens.sources import filesystem
from orderlens.sources.keyed_table import KeyedTable, empty_table
from orderlens.streaming.feed import FeedJob, drop_repeats

LATE_AFTER_HOURS = 24

_AUDITED_SCHEMA = published_schema(("feed_id", "source_system", *CLEANED_COLUMNS))

# Maps each daily count column to its rules. A message is counted if it violates any of them.
_ISSUE_COUNTS = {
    "flagged_count": ROW_RULES,
    "missing_value_count": MISSING_VALUE_RULES,
    "invalid_discount_count": DISCOUNT_RULES,
    "date_issue_count": DATE_RULES,
    "mismatch_count": MISMATCH_RULES,
}
_DAY_KEYS = ("event_day", "source_system")
_DAILY_SCHEMA = published_schema(
    (*_DAY_KEYS, "message_count", *_ISSUE_COUNTS, "late_count")
)


class AuditedFeed(FeedJob):
    """Cleans each message, flags violations of the twelve row rules and appends it to a table exactly once."""

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        cleaned_df = clean_rows(drop_repeats(messages, ["feed_id"]), self.settings)
        audited_df = cleaned_df.withColumn(
            "data_quality_flag", flag_text(ROW_RULES)
        ).select(*_AUDITED_SCHEMA.names)
        return audited_df.writeStream.format("parquet").option(
            "path", self.path("audited_messages")
        )

    def read(self) -> DataFrame:
        path = self.path("audited_messages")
        if not filesystem.list_names(self.spark, path):
            return empty_table(self.spark, _AUDITED_SCHEMA)
        return self.spark.read.schema(_AUDITED_SCHEMA).parquet(path)


class DailyQuality(FeedJob):
    """Maintains counts of quality issues and late messages per source system and UTC change date."""

    @property
    def _counts(self) -> KeyedTable:
        return KeyedTable(
            self.spark, self.path("daily_quality"), _DAILY_SCHEMA, _DAY_KEYS
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        delay_micros = F.unix_micros("received_at") - F.unix_micros("updated_at")
        conditions = {
            name: any_rule_violated(*rules) for name, rules in _ISSUE_COUNTS.items()
        }
        conditions["late_count"] = delay_micros > LATE_AFTER_HOURS * 3600 * 10**6
        counts_df = (
            clean_rows(messages, self.settings)
            .withColumns({"event_day": utc_date(change_time()), **conditions})
            .fillna(self.settings.fill_value, "source_system")
            .select("feed_id", *_DAY_KEYS, *conditions)
            .transform(drop_repeats, ["feed_id"])
            .groupBy(*_DAY_KEYS)
            .agg(
                F.count("*").alias("message_count"),
                *(F.count_if(name).alias(name) for name in conditions)
            )
        )
        return counts_df.writeStream.outputMode("update").foreachBatch(
            self._counts.commit
        )

    def read(self) -> DataFrame:
        return self._counts.read()
