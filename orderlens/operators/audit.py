"""Build the audit table: every raw row with its cleaned values and all fourteen rule flags. Feeds most reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.cleaning import clean_rows, cleaned_content
from orderlens.operators.duplicates import is_conflict, mark_duplicates
from orderlens.operators.rules import RULES, apply_rules, flag_text
from orderlens.schema import CLEANED_COLUMNS, ROW_ID, UNCLEANED_COLUMNS
from orderlens.settings import DEFAULTS, Settings

AUDIT_TRAIL_COLUMNS = (ROW_ID, *CLEANED_COLUMNS, *RULES, "kept")


def audit_orders(
    scanned: DataFrame,
    settings: Settings = DEFAULTS,
    also_compare: Sequence[str] = (),
    buckets: int = 1,
) -> DataFrame:
    """Clean raw orders and apply the quality rules without dropping any rows.

    The result has ``AUDIT_TRAIL_COLUMNS``, the parsed discount, and the columns added by ``mark_duplicates``.
    Cleaning runs after the shuffle, so only the columns that the caller selects are computed. The call eagerly scans
    the order ids once to detect skewed keys.

    Args:
        scanned: Orders from ``read_orders``, with a unique ``row_id`` that gives their source order.
        settings: Thresholds, date formats and the conflict rule.
        also_compare: Additional columns that must match for two rows to be duplicates.
        buckets: Number of buckets, if the result will be bucketed by order id; see ``mark_duplicates``.
    """
    version = cleaned_content(settings, tuple(also_compare))
    return (
        mark_duplicates(
            scanned,
            "order_id",
            version,
            ROW_ID,
            block_by=UNCLEANED_COLUMNS,
            buckets=buckets,
        )
        .transform(clean_rows, settings)
        .transform(flag_duplicates, settings)
    )


def flag_duplicates(marked: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the two duplicate rules to ``mark_duplicates`` output and summarize all rules in ``data_quality_flag``."""
    rules = {
        "exact_duplicate_row": F.col("copies") > 1,
        "conflicting_duplicate_order_id": is_conflict(settings.conflict_rule),
    }
    return apply_rules(marked, rules).withColumn("data_quality_flag", flag_text())


def get_deduplicated_rows(audited: DataFrame) -> DataFrame:
    """Return the first row of each group of exact duplicates, with all audit columns."""
    return audited.filter("kept")


def cleaned_orders(audited: DataFrame) -> DataFrame:
    """Return the cleaned table. Conflicting versions, invalid values and non-completed orders are kept and flagged."""
    return get_deduplicated_rows(audited).select(*CLEANED_COLUMNS)
