"""Data quality rule violation rates: overall, by rule pair, over time and by customer, location or product.

All metrics count audited rows before deduplication, unless the column name indicates otherwise.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import month_index
from orderlens.operators.reshape import explode_rows, total, pad_expected_keys
from orderlens.operators.rules import RULES
from orderlens.schema import MONTH_COLUMNS
from orderlens.sources.workspace import materialize

HOTSPOT_COLUMNS = (
    "customer_id",
    "segment",
    "state",
    "city",
    "sub_category",
    "product_name",
    "ship_mode",
)


def _count_rule_hits(audited_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's ``row_count`` and one column per rule with its violation count."""
    hit_counts = (F.count_if(rule).alias(rule) for rule in RULES)
    return audited_df.groupBy(*keys).agg(F.count("*").alias("row_count"), *hit_counts)


def _unpivot_rule_hits(hits_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return hits_df.unpivot([*keys, "row_count"], list(RULES), "rule_name", "hits")


def issue_rates(audited_df: DataFrame) -> DataFrame:
    """Compute each rule's violation rate before and after deduplication."""
    counts_df = _unpivot_rule_hits(_count_rule_hits(audited_df, ["kept"]), ["kept"])
    is_kept = F.col("kept")
    return (
        pad_expected_keys(counts_df, ["rule_name"], [(rule,) for rule in RULES])
        .groupBy("rule_name")
        .agg(
            total("hits").alias("raw_hits"),
            F.try_divide(total("hits"), total("row_count")).alias("raw_rate"),
            total("hits", is_kept).alias("kept_hits"),
            F.try_divide(total("hits", is_kept), total("row_count", is_kept)).alias(
                "kept_rate"
            ),
        )
    )


def compute_flag_overlap(audited_df: DataFrame) -> DataFrame:
    """For each pair of rules, count the rows violating both and their share of rows violating either (Jaccard index).

    Rows are pre-aggregated by flag combination, of which there are at most 2^14.
    """
    bitmask = F.conv(
        F.concat(*(F.col(rule).cast("int").cast("string") for rule in reversed(RULES))),
        2,
        10,
    )
    counts_df = (
        audited_df.groupBy(*RULES)
        .count()
        .select(bitmask.cast("int").alias("combination"), "count")
    )
    rule_pairs = explode_rows(("a", "b"), combinations(range(len(RULES)), 2))
    violates_a, violates_b = (
        F.bit_get("combination", rule) == 1 for rule in ("a", "b")
    )
    rule_names = F.lit(list(RULES))
    return (
        pad_expected_keys(counts_df, ["combination"], [(0,)])
        .select("combination", "count", rule_pairs)
        .groupBy(
            F.get(rule_names, "a").alias("rule_a"),
            F.get(rule_names, "b").alias("rule_b"),
        )
        .agg(
            total("count", violates_a).alias("a_count"),
            total("count", violates_b).alias("b_count"),
            total("count", violates_a & violates_b).alias("both_count"),
            F.try_divide(
                total("count", violates_a & violates_b),
                total("count", violates_a | violates_b),
            ).alias("overlap_share"),
        )
    )


def compute_monthly_issue_rates(
    audited_df: DataFrame, prior_months: int = 3
) -> DataFrame:
    """Compute each rule's violation rate by order month, alongside its rate over the preceding calendar months.

    Rows without a parseable order date form a separate group with no prior rate.
    """
    # Each window partition holds one row per calendar month.
    month = month_index(F.col("order_year"), F.col("order_month"))
    prior_window = (
        Window.partitionBy("rule_name").orderBy(month).rangeBetween(-prior_months, -1)
    )
    prior_rate = F.try_divide(
        F.sum("hits").over(prior_window), F.sum("row_count").over(prior_window)
    )
    return _unpivot_rule_hits(
        _count_rule_hits(audited_df, MONTH_COLUMNS), MONTH_COLUMNS
    ).select(
        *MONTH_COLUMNS,
        "rule_name",
        "row_count",
        "hits",
        F.try_divide("hits", "row_count").alias("rate"),
        F.when(month.isNotNull(), prior_rate).alias("prior_rate"),
    )


def find_issue_hotspots(
    audited_df: DataFrame,
    columns: Sequence[str] = HOTSPOT_COLUMNS,
    min_hits: int = 10,
    min_lift: int = 2,
) -> DataFrame:
    """Find values whose violation rate is at least ``min_lift`` times the overall rate, to trace issues upstream."""
    keys = ("column_name", "column_value")
    hits_df = materialize(
        _count_rule_hits(audited_df.unpivot(list(RULES), list(columns), *keys), keys)
    )
    # The groups of any single column, including its null group, cover every row exactly once.
    overall = hits_df.filter(F.col("column_name") == columns[0])
    overall = overall.agg(
        *(total(name).alias(name) for name in ("row_count", *RULES))
    ).first()

    def to_decimal(count: Column) -> Column:
        return count.cast("decimal(18,0)")

    rule_hits = F.map_from_arrays(
        F.lit(list(RULES)), F.lit([overall[rule] for rule in RULES])
    )[F.col("rule_name")]
    observed = to_decimal(F.col("hits")) * to_decimal(F.lit(overall["row_count"]))
    expected = to_decimal(rule_hits) * to_decimal(F.col("row_count"))
    return (
        _unpivot_rule_hits(
            hits_df.dropna(subset="column_value").filter(
                F.col("row_count") >= min_hits
            ),
            keys,
        )
        .filter((F.col("hits") >= min_hits) & (observed >= expected * min_lift))
        .select(
            "rule_name",
            *keys,
            "row_count",
            "hits",
            F.try_divide("hits", "row_count").alias("rate"),
            F.try_divide(observed.cast("double"), expected.cast("double")).alias(
                "lift"
            ),
        )
    )
