"""Breakdowns of average profit margin for completed orders. All averages are unweighted means of row-level margins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.amounts import FixedPointAmount, mean_ratio
from orderlens.operators.extracts import completed_orders
from orderlens.operators.totals import (
    ADDITIVE_MARGIN_COLUMNS,
    measures,
    order_totals,
    roll_up,
)
from orderlens.sources.workspace import materialize

_PRODUCT_LINE_COLUMNS = ("category", "sub_category")
_EFFECT_PLACES = 8
_Z_SCORE_95 = 1.96


def _margin_totals(cleaned_df: DataFrame, *keys: str) -> DataFrame:
    return order_totals(
        completed_orders(cleaned_df), keys, ADDITIVE_MARGIN_COLUMNS
    ).filter(F.col("margin_rows") > 0)


def compute_subcategory_margin_drag(cleaned_df: DataFrame) -> DataFrame:
    """Compute how much excluding each sub-category would raise its category's margin.

    A positive ``drag`` means the sub-category lowers the average. Rows with a null sub-category count toward their
    category but are omitted from the output.
    """
    category_window = Window.partitionBy("category")
    margin_points = FixedPointAmount.stored("margin_points")
    margin_rows = F.col("margin_rows")
    category_points = margin_points.total(over=category_window)
    category_rows = F.sum(margin_rows).over(category_window)
    return (
        _margin_totals(cleaned_df, *_PRODUCT_LINE_COLUMNS)
        .select(
            *_PRODUCT_LINE_COLUMNS,
            "margin_rows",
            *measures("avg_profit_margin"),
            mean_ratio(category_points, category_rows).alias("category_margin"),
            mean_ratio(
                category_points - margin_points, category_rows - margin_rows
            ).alias("margin_without"),
        )
        .dropna(subset=_PRODUCT_LINE_COLUMNS)
        .withColumn(
            "drag",
            F.round(F.col("margin_without") - F.col("category_margin"), _EFFECT_PLACES),
        )
    )


def decompose_region_margin_gap(cleaned_df: DataFrame) -> DataFrame:
    """Decompose the gap between each region's margin and the overall margin into product mix and rate effects.

    ``expected_margin`` weights each product line's margin across all regions by the region's product mix. Its
    difference from the overall margin is the ``mix_effect``; the rest of the gap is the ``rate_effect``.
    """
    totals_df = materialize(
        _margin_totals(cleaned_df, "region", *_PRODUCT_LINE_COLUMNS)
    )
    overall_margin = (
        roll_up(totals_df, []).select(*measures("avg_profit_margin")).scalar()
    )
    line_window = Window.partitionBy(*_PRODUCT_LINE_COLUMNS)
    line_margin = mean_ratio(
        FixedPointAmount.stored("margin_points").total(over=line_window),
        F.sum("margin_rows").over(line_window),
    )
    return (
        totals_df.withColumn("expected_total", line_margin * F.col("margin_rows"))
        .groupBy("region")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (*ADDITIVE_MARGIN_COLUMNS, "expected_total")
            )
        )
        .select(
            "region",
            "margin_rows",
            *measures("avg_profit_margin"),
            (F.col("expected_total") / F.col("margin_rows")).alias("expected_margin"),
            overall_margin.alias("overall_margin"),
        )
        .withColumns(
            {
                "mix_effect": F.round(
                    F.col("expected_margin") - F.col("overall_margin"), _EFFECT_PLACES
                ),
                "rate_effect": F.round(
                    F.col("avg_profit_margin") - F.col("expected_margin"),
                    _EFFECT_PLACES,
                ),
            }
        )
    )


def margin_confidence(
    cleaned_df: DataFrame, columns: Sequence[str] = ("region", "category", "segment")
) -> DataFrame:
    """Compute each group's average margin, standard error and 95% confidence interval.

    The interval helps distinguish real differences from small-sample noise. It uses the normal approximation and is
    null for single-row groups.
    """
    mean = F.avg("profit_margin")
    std_error = F.stddev("profit_margin") / F.sqrt(F.count("*"))
    return (
        completed_orders(cleaned_df)
        .unpivot("profit_margin", list(columns), "column_name", "group_name")
        .dropna()
        .groupBy("column_name", "group_name")
        .agg(
            F.count("*").alias("margin_rows"),
            mean.alias("avg_profit_margin"),
            std_error.alias("standard_error"),
            (mean - std_error * _Z_SCORE_95).alias("margin_low"),
            (mean + std_error * _Z_SCORE_95).alias("margin_high"),
        )
    )
