"""Distribution drift between each source system's feed and the order history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import finite_or_null
from orderlens.operators.ranking import with_running_total
from orderlens.operators.reshape import explode_rows, total
from orderlens.sources.workspace import materialize

DRIFT_CATEGORICAL_COLUMNS = (
    "segment",
    "region",
    "category",
    "sub_category",
    "ship_mode",
    "payment_status",
    "order_status",
)
DRIFT_NUMERIC_COLUMNS = (
    "quantity",
    "unit_price",
    "cleaned_discount",
    "calculated_sales",
    "profit_margin",
    "shipping_delay_days",
)

_GROUP_KEYS = ["source_system", "column_name"]


def compute_feed_drift(deduped_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Compute the exact ``distance`` (0 to 1) between the feed and history distributions per source and column.

    Uses total variation distance for categorical columns and Kolmogorov-Smirnov distance for numeric columns. Nulls
    and non-finite numbers are excluded; the distance is null if that leaves either side empty. Proportions are
    compared as integers over a common denominator, and each input is scanned once to build its value counts.

    Args:
        deduped_df: Audited history rows that remain after deduplication.
        messages_df: Output of ``audit_messages``.
    """
    history_df = _value_counts(deduped_df)
    feed_df = _value_counts(messages_df, "source_system")
    non_null_count = total("cells", F.isnotnull("text") | F.isnotnull("number"))
    history_sizes_df = history_df.groupBy("column_name").agg(
        non_null_count.alias("history_count")
    )
    feed_sizes_df = feed_df.groupBy(*_GROUP_KEYS).agg(
        non_null_count.alias("feed_count")
    )
    sizes_df = materialize(
        feed_sizes_df.join(F.broadcast(history_sizes_df), "column_name", "left").fillna(
            0, "history_count"
        )
    )
    gaps_df = _total_variation_distances(history_df, feed_df, sizes_df).unionByName(
        _ks_distances(history_df, feed_df)
    )
    distance = F.try_divide(
        F.col("gap").cast("double"),
        _multiply_as_decimal("history_count", "feed_count").cast("double"),
    )
    return sizes_df.join(gaps_df, _GROUP_KEYS, "left").select(
        *_GROUP_KEYS, "history_count", "feed_count", distance.alias("distance")
    )


def _multiply_as_decimal(left: Column | str, right: str) -> Column:
    return (F.col(left) if isinstance(left, str) else left).cast(
        "decimal(18,0)"
    ) * F.col(right).cast("decimal(18,0)")


def _value_counts(df: DataFrame, *keys: str) -> DataFrame:
    categorical_values = [
        (name, F.col(name), None) for name in DRIFT_CATEGORICAL_COLUMNS
    ]
    numeric_values = [
        (name, None, finite_or_null(F.col(name) + 0.0))
        for name in DRIFT_NUMERIC_COLUMNS
    ]
    unpivoted_df = df.select(
        *keys,
        explode_rows(
            ("column_name", "text", "number"), categorical_values + numeric_values
        )
    )
    return materialize(
        unpivoted_df.groupBy(*unpivoted_df.columns).agg(F.count("*").alias("cells"))
    )


def _total_variation_distances(
    history_df: DataFrame, feed_df: DataFrame, sizes_df: DataFrame
) -> DataFrame:
    """Compute total variation distances, scaled by the product of the sample sizes.

    Only the feed's excess proportions are summed: they equal its shortfall, so they are half the L1 distance.
    """
    baseline_df = history_df.dropna(subset="text").select(
        "column_name", "text", F.col("cells").alias("known")
    )
    joined_df = (
        feed_df.dropna(subset="text")
        .join(baseline_df, ["column_name", "text"], "left")
        .fillna(0, "known")
    )
    excess = F.greatest(
        _multiply_as_decimal("cells", "history_count")
        - _multiply_as_decimal("known", "feed_count"),
        F.lit(0),
    )
    return (
        joined_df.join(sizes_df, _GROUP_KEYS)
        .groupBy(*_GROUP_KEYS)
        .agg(F.sum(excess).alias("gap"))
    )


def _ks_distances(history_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Compute Kolmogorov-Smirnov distances, scaled by the product of the sample sizes.

    The maximum gap between the empirical CDFs occurs at or just below one of the feed's values.
    """
    join_keys = ["column_name", "number"]
    numeric_feed_df = feed_df.dropna(subset="number")
    combined_df = history_df.dropna(subset="number").unionByName(
        numeric_feed_df.select(*join_keys), allowMissingColumns=True
    )
    baseline_df = combined_df.groupBy(*join_keys).agg(total("cells").alias("known"))
    baseline_df = with_running_total(
        baseline_df, F.col("known"), ["number"], ["column_name"]
    )
    baseline_df = baseline_df.withColumnsRenamed(
        {"running_total": "known_so_far", "overall_total": "history_count"}
    )
    joined_df = with_running_total(
        numeric_feed_df, F.col("cells"), ["number"], _GROUP_KEYS
    ).join(baseline_df, join_keys)

    def cdf_gap(feed_count: Column, history_count: Column) -> Column:
        return F.abs(
            _multiply_as_decimal(feed_count, "history_count")
            - _multiply_as_decimal(history_count, "overall_total")
        )

    feed_cumsum = F.col("running_total")
    history_cumsum = F.col("known_so_far")
    max_gap = F.greatest(
        cdf_gap(feed_cumsum, history_cumsum),
        cdf_gap(feed_cumsum - F.col("cells"), history_cumsum - F.col("known")),
    )
    return joined_df.groupBy(*_GROUP_KEYS).agg(F.max(max_gap).alias("gap"))
