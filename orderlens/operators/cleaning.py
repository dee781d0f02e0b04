"""Row-level cleaning. Uses only projections, so it works on both batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import amounts, dates
from orderlens.functions.evaluation import built_once, prevent_pushdown
from orderlens.functions.names import column
from orderlens.functions.numbers import is_percent_string, parse_fraction, round_scaled
from orderlens.functions.text import tidy_text
from orderlens.operators.rules import all_amounts_present, apply_rules, row_rules
from orderlens.schema import CONTENT_COLUMNS, DATE_COLUMNS, TEXT_COLUMNS
from orderlens.settings import DEFAULTS, Settings

FILLED_COLUMNS = ("region", "ship_mode")


@built_once
def _normalize_text_column(name: str) -> Column:
    return prevent_pushdown(tidy_text(F.col(name)))


@built_once
def _build_parsed_columns(settings: Settings) -> Mapping[str, Column]:
    return {
        **{name: _normalize_text_column(name) for name in TEXT_COLUMNS},
        **{
            name: prevent_pushdown(dates.parse_date(F.col(name), settings.date_layouts))
            for name in DATE_COLUMNS
        },
        "parsed_discount": prevent_pushdown(parse_fraction(F.col("discount"))),
        "is_percent_string": is_percent_string(F.col("discount")),
    }


def filled_discount(parsed: Column) -> Column:
    """Return the unrounded discount, imputing 0 for a missing value only if all five amounts are present."""
    return F.coalesce(parsed, F.when(all_amounts_present(), 0.0))


def _cleaned_discount(parsed: Column) -> Column:
    return round_scaled(filled_discount(parsed), amounts.RATIO_PLACES)


@built_once
def _derived_columns() -> Mapping[str, Column]:
    order_date = F.col("order_date")
    return {
        "cleaned_discount": _cleaned_discount(F.col("parsed_discount")),
        "shipping_delay_days": dates.shipping_delay_days(
            F.col("ship_date"), order_date
        ),
        "order_month": dates.order_month(order_date),
        "order_year": dates.order_year(order_date),
    }


@built_once
def _calculated_amounts() -> Mapping[str, Column]:
    sales = amounts.calculated_sales(
        F.col("quantity"), F.col("unit_price"), F.col("cleaned_discount")
    )
    profit = amounts.calculated_profit(sales, F.col("cost"))
    margin = amounts.profit_margin(profit, sales)
    return {
        "calculated_sales": sales,
        "calculated_profit": profit,
        "profit_margin": margin,
    }


def standardize_text(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Normalize whitespace and case in the given text columns, so that ``NORTH`` and `` north`` group together."""
    return df.withColumns({name: _normalize_text_column(name) for name in columns})


def parse_cells(scanned: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Normalize the text columns, parse the date strings and add the parsed discount. Ids are left unchanged."""
    return scanned.withColumns(_build_parsed_columns(settings))


def derive_fields(parsed: DataFrame) -> DataFrame:
    """Add the filled and rounded discount, the shipping delay, and the order's month and year."""
    return parsed.withColumns(_derived_columns())


def recalculate_amounts(orders: DataFrame) -> DataFrame:
    """Derive sales, profit and margin from quantity, price, discount and cost; reported amounts are left unchanged."""
    return orders.withColumns(_calculated_amounts())


def clean_rows(scanned: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Clean raw orders and add the derived columns and one boolean column per rule in ``ROW_RULES``.

    Missing regions and ship modes are filled last, so the rules still see the nulls. Other columns pass through.
    Spark prunes any columns that the caller does not select, down to the scan.
    """
    return (
        scanned.transform(parse_cells, settings)
        .transform(derive_fields)
        .transform(recalculate_amounts)
        .transform(apply_rules, row_rules(settings))
        .fillna(settings.fill_value, FILLED_COLUMNS)
    )


@built_once
def cleaned_content(settings: Settings, extra_columns: tuple[str, ...] = ()) -> Column:
    """Return a struct of a raw row's content columns as ``clean_rows`` would clean them, for duplicate comparison.

    Because it is a single expression, it can be evaluated for only the rows that need comparing.
    """
    cleaned = dict(_build_parsed_columns(settings))
    cleaned |= {
        name: F.coalesce(cleaned[name], F.lit(settings.fill_value))
        for name in FILLED_COLUMNS
    }
    cleaned["cleaned_discount"] = _cleaned_discount(cleaned["parsed_discount"])
    fields = [
        cleaned[name].alias(name) if name in cleaned else name
        for name in CONTENT_COLUMNS
    ]
    return F.struct(*fields, *map(column, extra_columns))
