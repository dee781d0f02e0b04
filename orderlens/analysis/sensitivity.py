"""Sensitivity analysis of the audit settings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.amounts import FixedPointAmount, to_cents, to_dollars
from orderlens.operators.audit import audit_orders
from orderlens.operators.cleaning import filled_discount
from orderlens.operators.extracts import is_completed
from orderlens.operators.reshape import total, pad_expected_keys
from orderlens.schema import ROW_ID
from orderlens.settings import DEFAULTS, ConflictRule, Settings

# Alternatives to the default assumptions: a lower discount threshold, day-first parsing of slash-separated dates,
# and treating any difference between duplicates as a conflict.
ALTERNATIVE_SETTINGS = Settings(
    high_discount=0.25,
    date_layouts=("D Mon YYYY", "D/M/YYYY", "D-M-YYYY", "YYYY-M-D"),
    conflict_rule=ConflictRule.ANY_DIFFERENCE,
)

_OUTCOME_COLUMNS = ("order_date", "ship_date", "kept", "data_quality_flag")


def compare_audit_settings(
    scanned: DataFrame, old: Settings = DEFAULTS, new: Settings = ALTERNATIVE_SETTINGS
) -> DataFrame:
    """Return rows whose dates, ``kept`` status or flags differ between two audits, with both outcomes side by side."""
    before = audit_orders(scanned, old).select(
        ROW_ID, "order_id", F.struct(*_OUTCOME_COLUMNS).alias("old")
    )
    after = audit_orders(scanned, new).select(
        ROW_ID, F.struct(*_OUTCOME_COLUMNS).alias("new")
    )
    outcomes = [
        F.col(f"{run}.{name}").alias(f"{run}_{name}")
        for name in _OUTCOME_COLUMNS
        for run in ("old", "new")
    ]
    return (
        before.join(after, ROW_ID)
        .filter(F.col("old") != F.col("new"))
        .select(ROW_ID, "order_id", *outcomes)
    )


def sweep_discount_thresholds(
    audited: DataFrame, percents: Sequence[int] = range(5, 101, 5)
) -> DataFrame:
    """Compute the row counts and the completed sales and profit that each high-discount threshold would flag."""
    is_reportable = F.col("kept") & is_completed()
    by_discount = audited.groupBy(
        filled_discount(F.col("parsed_discount")).alias("fraction")
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(is_reportable).alias("completed_rows"),
        *to_cents(F.col("calculated_sales")).total(is_reportable).named("sales_cents"),
        *to_cents(F.col("calculated_profit"))
        .total(is_reportable)
        .named("profit_cents"),
    )
    exceeded_thresholds = F.filter(
        F.lit(list(percents)), lambda percent: F.col("fraction") > percent / 100.0
    )
    above_threshold = by_discount.withColumn("percent", F.explode(exceeded_thresholds))
    return (
        pad_expected_keys(
            above_threshold, ["percent"], [(percent,) for percent in percents]
        )
        .groupBy(F.col("percent").cast("bigint").alias("threshold_percent"))
        .agg(
            total("rows").alias("rows_above"),
            total("completed_rows").alias("completed_rows_above"),
            to_dollars(FixedPointAmount.stored("sales_cents").total()).alias(
                "completed_sales_above"
            ),
            to_dollars(FixedPointAmount.stored("profit_cents").total()).alias(
                "completed_profit_above"
            ),
        )
    )
