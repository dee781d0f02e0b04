"""The data quality report: seven summaries by topic, and the list of flagged orders.

Issues are counted before deduplication, so the counts include duplicate rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.evaluation import built_once
from orderlens.operators.extracts import flagged_orders
from orderlens.operators.reshape import explode_rows
from orderlens.operators.rules import RULES, any_rule_violated
from orderlens.settings import DEFAULTS, Settings

SUMMARIES = (
    "missing_value_summary",
    "duplicate_summary",
    "invalid_discount_summary",
    "date_issue_summary",
    "order_status_issue_summary",
    "sales_profit_mismatch_summary",
    "final_clean_vs_flagged_count",
)
QUALITY_TABLES = (*SUMMARIES, "flagged_rows")
QUALITY_INPUT_COLUMNS = (
    "order_id",
    "order_status",
    "data_quality_flag",
    *RULES,
    "kept",
    "is_percent_string",
)

# The summaries that count issues, as opposed to statuses and totals.
ISSUE_SUMMARIES = tuple(
    name
    for name in SUMMARIES
    if name not in ("order_status_issue_summary", "final_clean_vs_flagged_count")
)


@built_once
def _metric_aggregates(settings: Settings) -> Mapping[str, Mapping[str, Column]]:
    """Return aggregate expressions by summary and metric label. Downstream consumers match on these labels."""
    count_if = F.count_if
    status = F.col("order_status")
    is_flagged = any_rule_violated(*RULES)
    conflicting_id = F.when(F.col("conflicting_duplicate_order_id"), F.col("order_id"))
    return {
        "missing_value_summary": {
            f"Missing region (filled as {settings.fill_value})": count_if(
                "missing_region"
            ),
            f"Missing ship_mode (filled as {settings.fill_value})": count_if(
                "missing_ship_mode"
            ),
            "Missing discount filled as 0": count_if("missing_discount_filled_as_zero"),
            "Missing discount unresolved (other fields also invalid)": count_if(
                "missing_discount_unresolved"
            ),
        },
        "duplicate_summary": {
            "Total raw rows": F.count("*"),
            "Exact duplicate rows removed": count_if(~F.col("kept")),
            "Rows remaining after dedup": count_if("kept"),
            "Conflicting duplicate order_ids (same ID, different data)": F.count_distinct(
                conflicting_id
            ),
        },
        "invalid_discount_summary": {
            "Negative discount values flagged": count_if("negative_discount"),
            f"Unusually high discount (>{settings.high_discount * 100:g}%) flagged": count_if(
                "unusually_high_discount"
            ),
            "Discount stored as percent-string (e.g. '70%') normalized": count_if(
                "is_percent_string"
            ),
        },
        "date_issue_summary": {
            "Unparseable order_date": count_if("unparseable_order_date"),
            "Unparseable ship_date": count_if("unparseable_ship_date"),
            "Ship date earlier than order date (flagged)": count_if(
                "ship_before_order"
            ),
        },
        "order_status_issue_summary": {
            "Completed orders": count_if(status == "Completed"),
            "Cancelled orders": count_if(status == "Cancelled"),
            "Returned orders": count_if(status == "Returned"),
            "Non-completed orders excluded from completed-sales KPIs": count_if(
                "non_completed_order"
            ),
        },
        "sales_profit_mismatch_summary": {
            "Rows where reported sales != calculated_sales": count_if(
                "sales_mismatch_vs_reported"
            ),
            "Rows where reported profit != calculated_profit": count_if(
                "profit_mismatch_vs_reported"
            ),
        },
        "final_clean_vs_flagged_count": {
            "Total rows in cleaned_orders.xlsx": count_if("kept"),
            "Rows with no quality flag (OK)": count_if(~is_flagged),
            "Rows with at least one quality flag": count_if(is_flagged),
        },
    }


def quality_metrics(
    audited_df: DataFrame,
    summaries: Sequence[str] = SUMMARIES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the given summaries in a single pass: ``table_name``, ``position``, ``Metric`` and ``Count``.

    Summaries that use no duplicate rule also work on the output of ``clean_rows``, which needs no shuffle.
    """
    metric_rows = [
        (name, position, label, agg_expr)
        for name in summaries
        for position, (label, agg_expr) in enumerate(
            _metric_aggregates(settings)[name].items(), start=1
        )
    ]
    metrics_df = audited_df.agg(
        explode_rows(("table_name", "position", "Metric", "Count"), metric_rows)
    )
    return metrics_df.withColumn("position", F.col("position").cast("bigint"))


def summary_table(metrics_df: DataFrame, name: str) -> DataFrame:
    """Select one summary from the output of ``quality_metrics``, with its published columns."""
    return metrics_df.filter(F.col("table_name") == name).select("Metric", "Count")


def combined_summary(metrics_df: DataFrame) -> DataFrame:
    """Combine the issue summaries from ``quality_metrics`` into one consecutively numbered table."""
    row_offset, offsets = 0, []
    for name in ISSUE_SUMMARIES:
        offsets += [F.lit(name), F.lit(row_offset)]
        row_offset += len(_metric_aggregates(DEFAULTS)[name])
    position = F.create_map(offsets)[F.col("table_name")] + F.col("position")
    issues_df = metrics_df.filter(F.col("table_name").isin(*ISSUE_SUMMARIES))
    return issues_df.select(position.alias("position"), "Metric", "Count")


def flagged_rows(audited_df: DataFrame) -> DataFrame:
    """Return the distinct (order id, flag) pairs of flagged rows, including rows removed by deduplication."""
    return flagged_orders(audited_df).select("order_id", "data_quality_flag").distinct()
