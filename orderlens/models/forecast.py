"""Forecast completed sales per region and month.

Monthly sales are sensitive to a few large orders, while order counts are stable. Trend and seasonality are
therefore fitted to the total order count, which is then multiplied by each region's median sales per order of
that total.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.amounts import money_sum
from orderlens.functions.dates import month_index
from orderlens.functions.numbers import finite_or_null
from orderlens.models import HOLDOUT_FROM
from orderlens.operators.extracts import completed_orders
from orderlens.operators.reshape import explode_rows
from orderlens.sources.workspace import materialize

# Expected magnitudes, on a log scale, of monthly growth and of each calendar month's seasonal effect.
_GROWTH_PRIOR_SCALE = 0.01
_SEASONALITY_PRIOR_SCALE = 0.3

# A month keeps most of its weight within this many median absolute deviations, plus a year, of the median order month.
_ROBUST_WEIGHT_SCALE = 6


def forecast_order_counts(history: dict[int, int], horizon: range) -> list[float]:
    """Forecast order counts by month index, using a log-linear trend and monthly seasonality.

    Every month in the history is weighted by its order count. Weights decay smoothly with distance from the median
    order month, so outlier dates such as 1 January 1900 cannot distort the trend. Growth is not extrapolated
    across a long gap between the bulk of the history and the forecast horizon.
    """
    if not history:
        return [0.0] * len(horizon)
    months = np.array(list(history))
    counts = np.array(list(history.values()), dtype=float)

    def weighted_median(values: np.ndarray) -> float:
        return np.quantile(values, 0.5, weights=counts, method="inverted_cdf")

    def build_design_matrix(index: np.ndarray, origin: float) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(index)), index - origin, np.eye(12)[index % 12]]
        )

    median_month = weighted_median(months)
    bandwidth = 12 + _ROBUST_WEIGHT_SCALE * weighted_median(
        np.abs(months - median_month)
    )
    design_matrix = build_design_matrix(
        months, min(horizon.start, median_month + bandwidth)
    )
    weighted_design = (
        design_matrix.T * counts / (1 + ((months - median_month) / bandwidth) ** 4)
    )
    ridge_penalty = np.diag(
        [0.0, _GROWTH_PRIOR_SCALE**-2, *[_SEASONALITY_PRIOR_SCALE**-2] * 12]
    )
    coefficients = np.linalg.solve(
        weighted_design @ design_matrix + ridge_penalty,
        weighted_design @ np.log(counts),
    )
    return np.exp(
        build_design_matrix(np.array(horizon), horizon.start) @ coefficients
    ).tolist()


def _median_sales_per_order(train_df: DataFrame, total_orders: int) -> DataFrame:
    """Return each region's median ratio of monthly sales to the month's order count across all regions.

    Months are weighted by their order count, including months in which the region has no orders.
    """
    monthly_orders = train_df.groupBy("month").agg(F.sum("orders").alias("weight"))
    # Safe to broadcast: years have four digits, so there are fewer than 120,000 months.
    active = train_df.join(F.broadcast(monthly_orders), "month").withColumn(
        "rate", F.col("sales") / F.col("weight")
    )
    inactive = active.groupBy("region").agg(
        F.lit(0.0).alias("rate"), (total_orders - F.sum("weight")).alias("weight")
    )
    median_rate = F.percentile(finite_or_null(F.col("rate")), 0.5, F.col("weight"))
    rates = inactive.unionByName(active.select(*inactive.columns))
    return rates.groupBy("region").agg(
        F.coalesce(median_rate, F.lit(0.0)).alias("dollars_per_order")
    )


def forecast_monthly_sales(
    cleaned: DataFrame,
    start: date = HOLDOUT_FROM,
    horizon_months: int = 12,
    months_with_actuals: int = 6,
) -> DataFrame:
    """Return each region's ``forecast_sales`` from the month of ``start`` onwards, trained only on earlier months.

    The first ``months_with_actuals`` months also include ``actual_sales``. Regions without earlier orders are excluded.
    """
    start_month = start.year * 12 + start.month - 1
    horizon = range(start_month, start_month + horizon_months)
    month = F.col("month")
    monthly = materialize(
        completed_orders(cleaned)
        .dropna(subset="order_date")
        .groupBy(
            "region",
            month_index(F.col("order_year"), F.col("order_month")).alias("month"),
        )
        .agg(
            F.count("*").alias("orders"),
            money_sum(F.col("calculated_sales")).alias("sales"),
        )
    )
    train_df = monthly.filter(month < start_month)
    history = dict(sorted(train_df.groupBy("month").sum("orders").collect()))
    expected_orders = zip(horizon, forecast_order_counts(history, horizon))
    return (
        _median_sales_per_order(train_df, sum(history.values()))
        .select("*", explode_rows(("month", "expected_orders"), expected_orders))
        .join(
            monthly.filter(month.between(start_month, horizon.stop)),
            ["region", "month"],
            "left",
        )
        .select(
            "region",
            F.floor(month / 12).alias("order_year"),
            (month % 12 + 1).cast("bigint").alias("order_month"),
            (F.col("expected_orders") * F.col("dollars_per_order")).alias(
                "forecast_sales"
            ),
            F.when(
                month < start_month + months_with_actuals,
                F.coalesce("sales", F.lit(0.0)),
            ).alias("actual_sales"),
        )
    )
