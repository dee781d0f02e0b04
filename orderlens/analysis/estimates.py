"""Approximate aggregations using mergeable sketches, whose size is independent of the row count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.extracts import completed_orders
from orderlens.operators.reshape import explode_rows
from orderlens.schema import MONTH_COLUMNS

PERCENTILES = (1, 25, 50, 75, 95, 99)

# Maps each measure to the column its percentiles are grouped by.
PERCENTILE_MEASURES = {
    "shipping_delay_days": "ship_mode",
    "calculated_sales": "category",
    "cleaned_discount": "category",
    "profit_margin": "category",
}
FREQUENT_KEY_COLUMNS = ("order_id", "customer_id", "customer_name", "product_name")

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error is about 1 / accuracy.
_PERCENTILE_ACCURACY = 2500
# Keeps the count error below 0.1% of the total row count.
_MAX_ITEMS_TRACKED = 3000
_MERGE_GROUPS = 256


def approx_distinct_orders(checked_df: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers for dated, completed sales by region and month, by each, and overall.

    Duplicates do not affect distinct counts, so this takes the output of ``clean_rows`` and shuffles only sketches.
    """
    id_col_by_metric = {"approx_orders": "order_id", "approx_customers": "customer_id"}
    keys = ["region", *MONTH_COLUMNS]
    by_region = F.isnotnull("region")
    by_month = F.isnotnull("order_year")
    grouping_level = (
        F.when(by_region & by_month, "region_month")
        .when(by_region, "region")
        .when(by_month, "month")
    )
    return (
        completed_orders(checked_df)
        .dropna(subset="order_date")
        .groupBy(*keys)
        .agg(
            *(
                F.hll_sketch_agg(id_col, _HLL_LG_CONFIG_K).alias(name)
                for name, id_col in id_col_by_metric.items()
            )
        )
        .groupingSets([keys, ["region"], list(MONTH_COLUMNS), []], *keys)
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_col_by_metric
            )
        )
        .select(
            grouping_level.otherwise("all").alias("grouping_level"),
            *keys,
            *id_col_by_metric
        )
    )


def approx_measure_percentiles(
    cleaned_df: DataFrame,
    measures: Mapping[str, str] = PERCENTILE_MEASURES,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of each measure by group for completed orders. Every estimate is an observed value."""
    values = [
        (measure, F.col(group_col), F.col(measure).cast("double"))
        for measure, group_col in measures.items()
    ]
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _PERCENTILE_ACCURACY
    )
    percentile_map = F.map_from_arrays(
        F.lit(list(percentiles)).cast("array<bigint>"), estimates
    )
    return (
        completed_orders(cleaned_df)
        .select(explode_rows(("measure", "group_name", "value"), values))
        .dropna()
        .groupBy("measure", "group_name")
        .agg(
            F.count("*").alias("value_count"),
            F.explode(percentile_map).alias("percentile", "estimate"),
        )
        .select("measure", "group_name", "percentile", "value_count", "estimate")
    )


def approx_frequent_keys(
    standardized_df: DataFrame,
    columns: Sequence[str] = FREQUENT_KEY_COLUMNS,
    min_share: float = 0.01,
) -> DataFrame:
    """Find heavy hitters: values in at least ``min_share`` of all rows, such as placeholders and house accounts.

    There are no false negatives, but values up to 0.2 percentage points below the threshold may be included.
    Per-task sketches are merged in groups first, so no single task has to merge them all.
    """
    if not 0.002 <= min_share <= 1:
        raise ValueError("min_share must lie between 0.002 and 1")
    cutoff = min_share - 0.001
    max_tracked = F.lit(_MAX_ITEMS_TRACKED)
    top_k = F.lit(int(1 / cutoff) + 1)
    sketches = [
        F.call_function("approx_top_k_accumulate", F.col(name), max_tracked).alias(name)
        for name in columns
    ]
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    return (
        standardized_df.withColumn(
            "merge_group", F.pmod(F.spark_partition_id(), _MERGE_GROUPS)
        )
        .groupBy("merge_group")
        .agg(F.count("*").alias("rows"), *sketches)
        .unpivot("rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("rows"),
            F.call_function("approx_top_k_estimate", merged_sketch, top_k).alias("top"),
        )
        .select(
            "rows", "column_name", F.inline("top").alias("column_value", "approx_rows")
        )
        .filter(
            F.isnotnull("column_value")
            & (F.col("approx_rows") >= F.col("rows") * cutoff)
        )
        .drop("rows")
    )
