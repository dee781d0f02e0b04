"""The fourteen data quality rules. Their names and order are part of the published output."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.evaluation import built_once
from orderlens.schema import AMOUNT_COLUMNS, COMPLETED
from orderlens.settings import Settings

MISSING_VALUE_RULES = (
    "missing_region",
    "missing_ship_mode",
    "missing_discount_filled_as_zero",
    "missing_discount_unresolved",
)
DISCOUNT_RULES = ("negative_discount", "unusually_high_discount")
DATE_RULES = ("unparseable_order_date", "unparseable_ship_date", "ship_before_order")
MISMATCH_RULES = ("sales_mismatch_vs_reported", "profit_mismatch_vs_reported")

# Row-level rules evaluate each row independently; duplicate rules compare across rows.
ROW_RULES = (
    *MISSING_VALUE_RULES,
    *DISCOUNT_RULES,
    *DATE_RULES,
    *MISMATCH_RULES,
    "non_completed_order",
)
DUPLICATE_RULES = ("exact_duplicate_row", "conflicting_duplicate_order_id")
RULES = (*ROW_RULES, *DUPLICATE_RULES)

NO_FLAG = "OK"
FLAG_SEPARATOR = "; "


@built_once
def all_amounts_present() -> Column:
    """True when quantity, price, sales, cost and profit are all non-null, so a missing discount can default to 0."""
    return reduce(and_, (F.isnotnull(name) for name in AMOUNT_COLUMNS))


def any_rule_violated(*rules: str) -> Column:
    """True when at least one of the given rule columns is true."""
    return F.greatest(F.lit(False), *rules)


@built_once
def row_rules(settings: Settings) -> Mapping[str, Column]:
    """Return the predicate for each rule in ``ROW_RULES``, to be evaluated on parsed values before filling nulls."""
    discount = F.col("parsed_discount")

    def is_mismatch(amount_col: str) -> Column:
        return (
            F.abs(F.col(f"calculated_{amount_col}") - F.col(amount_col))
            > settings.mismatch_tolerance
        )

    return {
        "missing_region": F.isnull("region"),
        "missing_ship_mode": F.isnull("ship_mode"),
        "missing_discount_filled_as_zero": discount.isNull() & all_amounts_present(),
        "missing_discount_unresolved": discount.isNull() & ~all_amounts_present(),
        "negative_discount": discount < 0,
        "unusually_high_discount": discount > settings.high_discount,
        "unparseable_order_date": F.isnull("order_date"),
        "unparseable_ship_date": F.isnull("ship_date"),
        "ship_before_order": F.col("shipping_delay_days") < 0,
        "sales_mismatch_vs_reported": is_mismatch("sales"),
        "profit_mismatch_vs_reported": is_mismatch("profit"),
        "non_completed_order": ~F.col("order_status").eqNullSafe(COMPLETED),
    }


def apply_rules(rows: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add one non-null boolean column per rule. A condition that evaluates to null is treated as false."""
    default = F.lit(False)
    return rows.withColumns(
        {name: F.coalesce(condition, default) for name, condition in rules.items()}
    )


@built_once
def flag_text(rules: tuple[str, ...] = RULES) -> Column:
    """Return the names of the violated rules joined by ``"; "``, or ``OK`` if there are none."""
    violated_rules = F.concat_ws(
        FLAG_SEPARATOR, *(F.when(F.col(name), name) for name in rules)
    )
    return F.when(any_rule_violated(*rules), violated_rules).otherwise(NO_FLAG)
