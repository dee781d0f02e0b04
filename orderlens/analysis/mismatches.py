"""Causes and financial impact of mismatches between reported and recalculated amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.amounts import (
    RATIO_PLACES,
    calculated_sales,
    money_sum,
    reporting_gap,
    to_cents,
    to_dollars,
)
from orderlens.functions.numbers import round_scaled
from orderlens.operators.rules import MISMATCH_RULES, any_rule_violated
from orderlens.schema import ROW_ID
from orderlens.settings import DEFAULTS, Settings

# Rules that explain a sales mismatch, in order of precedence.
_DISCOUNT_CAUSES = {
    "missing_discount_filled_as_zero": "filled_discount",
    "negative_discount": "negative_discount",
    "unusually_high_discount": "high_discount",
}


def _gap(amount_col: str) -> Column:
    return reporting_gap(F.col(amount_col), F.col(f"calculated_{amount_col}"))


def unexplained_mismatches(checked_df: DataFrame) -> DataFrame:
    """Return rows from ``clean_rows`` whose reported sales do not reconcile despite a non-null, in-range discount."""
    detail_cols = (
        ROW_ID,
        "order_id",
        "quantity",
        "unit_price",
        "cleaned_discount",
        "sales",
        "calculated_sales",
    )
    is_unexplained = F.col("sales_mismatch_vs_reported") & ~any_rule_violated(
        *_DISCOUNT_CAUSES
    )
    return checked_df.filter(is_unexplained).select(
        *detail_cols, _gap("sales").alias("sales_gap")
    )


def mismatch_causes(checked_df: DataFrame) -> DataFrame:
    """Count mismatches in the output of ``clean_rows`` and sum their gaps, grouped by the first likely cause."""
    cause = F.when(~F.col("sales_mismatch_vs_reported"), "profit_only")
    for rule, label in _DISCOUNT_CAUSES.items():
        cause = cause.when(F.col(rule), label)
    cause = cause.when(F.abs(_gap("sales")) == 0.01, "one_cent").otherwise(
        "unexplained"
    )
    return (
        checked_df.filter(any_rule_violated(*MISMATCH_RULES))
        .groupBy(cause.alias("cause"))
        .agg(
            F.count("*").alias("row_count"),
            money_sum(_gap("sales")).alias("sales_gap"),
            money_sum(F.abs(_gap("sales"))).alias("absolute_sales_gap"),
            money_sum(_gap("profit")).alias("profit_gap"),
        )
    )


def implied_discounts(
    checked_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer discounts from reported sales where ``clean_rows`` flagged one as imputed, negative or unusually high.

    ``finding`` is ``undecidable`` if reported sales are missing or the undiscounted amount is missing or zero.
    Otherwise it names the first candidate discount that reconciles with reported sales; the only candidate for an
    imputed discount is ``no_discount``. If none reconciles, it is ``other_discount`` when the implied discount is in
    the normal range and ``unexplained`` when it is not. No values are corrected.
    """
    quantity, price, sales = map(F.col, ("quantity", "unit_price", "sales"))
    recorded_discount = F.when(
        ~F.col("missing_discount_filled_as_zero"), F.col("cleaned_discount")
    )
    candidates = {
        "as_recorded": recorded_discount,
        "sign_error": -recorded_discount,
        "percent_as_number": recorded_discount / 100,
        "no_discount": F.lit(0.0),
    }
    gaps = {
        name: reporting_gap(sales, calculated_sales(quantity, price, rate))
        for name, rate in candidates.items()
    }
    matches = [
        F.when(F.abs(gap) <= settings.mismatch_tolerance, name)
        for name, gap in gaps.items()
    ]
    implied_discount = round_scaled(
        1 - F.try_divide(sales, quantity * price), RATIO_PLACES
    )
    fallback = F.when(
        implied_discount.between(0, settings.high_discount), "other_discount"
    ).otherwise("unexplained")
    return checked_df.filter(any_rule_violated(*_DISCOUNT_CAUSES)).select(
        ROW_ID,
        "order_id",
        "cleaned_discount",
        implied_discount.alias("implied_discount"),
        F.coalesce(
            F.when(implied_discount.isNull(), "undecidable"), *matches, fallback
        ).alias("finding"),
    )


def reconcile_reported_sales_to_kpi(audited_df: DataFrame) -> DataFrame:
    """Reconcile each region's reported sales to the published KPI, with one adjustment per cleaning step.

    Exact to the cent: reported_sales - duplicate_sales - non_completed_sales + recalculation = kpi_sales.
    """
    reported_cents = to_cents(F.col("sales"))
    calculated_cents = to_cents(F.col("calculated_sales"))
    is_kept = F.col("kept")
    not_completed = F.col("non_completed_order")
    in_kpi = is_kept & ~not_completed
    steps = {
        "reported_sales": reported_cents.total(),
        "duplicate_sales": reported_cents.total(~is_kept),
        "non_completed_sales": reported_cents.total(is_kept & not_completed),
        "recalculation": calculated_cents.total(in_kpi) - reported_cents.total(in_kpi),
        "kpi_sales": calculated_cents.total(in_kpi),
    }
    return audited_df.groupBy("region").agg(
        *(to_dollars(cents).alias(name) for name, cents in steps.items())
    )
