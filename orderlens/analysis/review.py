"""Manual review: the review queue, decision resolution and stratified sampling for spot checks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numbers import finite_or_null
from orderlens.operators.cleaning import standardize_text
from orderlens.operators.ranking import with_row_number
from orderlens.operators.rules import DISCOUNT_RULES, FLAG_SEPARATOR, any_rule_violated
from orderlens.schema import ROW_ID
from orderlens.sources.workspace import materialize

KEEP, DROP, AMEND = "Keep", "Drop", "Amend"


def needs_review() -> Column:
    """Return true for rows that require manual review: conflicting duplicates and invalid discounts."""
    return any_rule_violated("conflicting_duplicate_order_id", *DISCOUNT_RULES)


def get_latest_binding_decisions(decisions: DataFrame) -> DataFrame:
    """Return the latest binding decision for each ``row_id``, breaking ties by the highest ``review_id``.

    Keep and drop are always binding; an amendment is binding if it provides a finite discount. Decisions with a
    null timestamp are treated as the earliest.
    """
    verdict = F.col("verdict")
    is_binding = verdict.isin(KEEP, DROP) | (
        (verdict == AMEND) & finite_or_null(F.col("amended_discount")).isNotNull()
    )
    return (
        standardize_text(decisions, ["verdict"])
        .filter(is_binding)
        .groupBy(ROW_ID)
        .agg(
            F.max(
                F.struct(
                    "reviewed_at",
                    "review_id",
                    "verdict",
                    "amended_discount",
                    "reviewer",
                )
            ).alias("winner")
        )
        .select(ROW_ID, "winner.*")
    )


def build_review_queue(deduplicated: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return rows that need review and have no binding decision, numbered by descending amount at stake."""
    amount_at_stake = F.greatest(F.abs("sales"), F.abs("calculated_sales"), F.lit(0.0))
    pending = (
        deduplicated.filter(needs_review())
        .select(
            ROW_ID,
            "order_id",
            "data_quality_flag",
            amount_at_stake.alias("amount_at_stake"),
        )
        .join(get_latest_binding_decisions(decisions), ROW_ID, "left_anti")
    )
    return with_row_number(
        materialize(pending), [F.desc("amount_at_stake"), ROW_ID], name="queue_position"
    )


def review_sample(deduplicated: DataFrame, rows_per_stratum: int = 50) -> DataFrame:
    """Draw a deterministic stratified sample, with one stratum per rule and one for unflagged rows.

    Each stratum contributes the rows with the lowest SHA-256 digest of ``<stratum>:<row_id>``, so an auditor can
    reproduce the sample with any tool. Spark applies the limit in each task before the shuffle, so a full stratum
    is never shuffled to a single partition.
    """
    rows = materialize(deduplicated.select(ROW_ID, "order_id", "data_quality_flag"))
    stratified = rows.withColumn(
        "stratum", F.explode(F.split("data_quality_flag", FLAG_SEPARATOR))
    )
    # Small enough to broadcast: one row for each of the fifteen strata.
    stratum_sizes = stratified.groupBy("stratum").agg(
        F.count("*").alias("stratum_rows")
    )
    sample_window = Window.partitionBy("stratum").orderBy(
        F.sha2(F.concat_ws(":", "stratum", ROW_ID), 256)
    )
    return (
        stratified.withColumn("draw", F.row_number().over(sample_window))
        .filter(F.col("draw") <= rows_per_stratum)
        .drop("draw")
        .join(F.broadcast(stratum_sizes), "stratum")
        .withColumn(
            "sample_weight",
            F.col("stratum_rows") / F.least("stratum_rows", F.lit(rows_per_stratum)),
        )
    )
