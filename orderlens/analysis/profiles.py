"""Data profiling of raw orders and of the changes made by cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.display import format_date, plain_decimal
from orderlens.functions.numbers import finite_or_null
from orderlens.functions.text import is_blank, tidy_text
from orderlens.operators.cleaning import clean_rows
from orderlens.operators.reshape import explode_rows, total, pad_expected_keys
from orderlens.operators.skew import with_group_totals
from orderlens.schema import (
    AMOUNT_COLUMNS,
    DATE_COLUMNS,
    ORDER_COLUMNS,
    ROW_ID,
    TEXT_COLUMNS,
)
from orderlens.settings import DEFAULTS, Settings
from orderlens.sources.orders import null_if_marker, scan_orders
from orderlens.sources.workspace import materialize

# Maps each column to the rule that is flagged when cleaning fills a missing value in it.
_FILL_RULES = {
    "region": "missing_region",
    "ship_mode": "missing_ship_mode",
    "discount": "missing_discount_filled_as_zero",
}


def profile_raw_columns(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Profile each raw order column: missing values by type, exact distinct count, maximum length and range.

    Cells are grouped by value first, so each distinct value is inspected once.
    """
    null_string = F.lit(None).cast("string")
    null_double = F.lit(None).cast("double")
    cells = [
        (
            (name, null_string, F.col(name))
            if name in AMOUNT_COLUMNS
            else (name, F.col(name), null_double)
        )
        for name in ORDER_COLUMNS
    ]
    cell_columns = ("column_name", "text", "number")
    value_counts = (
        raw.select(explode_rows(cell_columns, cells)).groupBy(*cell_columns).count()
    )

    text = null_if_marker(F.col("text"), settings)
    number = finite_or_null(F.col("number"))
    is_raw_null = F.isnull("text") & F.isnull("number")
    has_value = text.isNotNull() | number.isNotNull()
    return (
        pad_expected_keys(
            value_counts, ["column_name"], [(name,) for name in ORDER_COLUMNS]
        )
        .groupBy("column_name")
        .agg(
            total("count").alias("row_count"),
            total("count", is_raw_null).alias("null_count"),
            total("count", ~is_raw_null & ~has_value).alias("marker_count"),
            total("count", is_blank(text)).alias("blank_count"),
            F.count_if(has_value).alias("distinct_count"),
            F.max(F.length(text)).cast("bigint").alias("max_length"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
        )
    )


def find_text_variants(scanned: DataFrame) -> DataFrame:
    """Find distinct raw spellings that normalize to the same value within a column."""
    variants = materialize(
        scanned.unpivot([], list(TEXT_COLUMNS), "column_name", "raw_value")
        .dropna()
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
        .withColumn("cleaned_value", tidy_text(F.col("raw_value")))
    )
    spelling_count = F.count("*").alias("spelling_count")
    return (
        with_group_totals(
            variants, ["column_name", "cleaned_value"], ["raw_value"], spelling_count
        )
        .filter(F.col("spelling_count") > 1)
        .select(
            "column_name", "raw_value", "cleaned_value", "row_count", "spelling_count"
        )
    )


def build_cell_change_log(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the raw value, cleaned value and change type of each text, date or discount cell changed by cleaning."""
    cleaned_text = {
        **{name: F.col(name) for name in TEXT_COLUMNS},
        **{name: format_date(F.col(name)) for name in DATE_COLUMNS},
        "discount": F.col("discount_text"),
    }
    cells = [
        (
            name,
            F.col(f"stored_{name}"),
            text,
            F.col(_FILL_RULES[name]) if name in _FILL_RULES else False,
        )
        for name, text in cleaned_text.items()
    ]
    change_kind = (
        F.when(F.col("filled"), "filled")
        .when(F.isnull("cleaned_value"), "nulled")
        .otherwise("rewritten")
    )
    return (
        raw.withColumns({f"stored_{name}": F.col(name) for name in cleaned_text})
        .transform(scan_orders, settings)
        .transform(clean_rows, settings)
        .withColumn("discount_text", plain_decimal(F.col("cleaned_discount")))
        .select(
            ROW_ID,
            explode_rows(
                ("column_name", "raw_value", "cleaned_value", "filled"), cells
            ),
        )
        .filter(~F.equal_null("raw_value", "cleaned_value"))
        .select(
            ROW_ID,
            "column_name",
            "raw_value",
            "cleaned_value",
            change_kind.alias("change_kind"),
        )
    )
