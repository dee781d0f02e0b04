"""Display formatting and column widths for published tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.display import (
    format_currency,
    format_date,
    format_percent,
    plain_text_length,
)
from orderlens.functions.names import column
from orderlens.operators.ranking import with_row_number
from orderlens.operators.reshape import explode_rows
from orderlens.operators.totals import SALES_MEASURES, measures
from orderlens.reports.kpis import (
    RANKED_SALES_TABLES,
    SALES_BY_MONTH,
    distinct_key_columns,
    keys_as_string_struct,
    stacked_totals,
)
from orderlens.schema import DATE_COLUMNS, MONEY_COLUMNS, RATIO_COLUMNS

WIDTH_PADDING = 3
MAX_WIDTH = 40

_FORMATS = {
    **dict.fromkeys(MONEY_COLUMNS, format_currency),
    **dict.fromkeys(RATIO_COLUMNS, format_percent),
    **dict.fromkeys(DATE_COLUMNS, format_date),
}


def format_for_display(table: DataFrame) -> DataFrame:
    """Format currency, ratio and date columns, matched by name, as display strings."""
    return table.withColumns(
        {
            name: _FORMATS[name](F.col(name))
            for name in table.columns
            if name in _FORMATS
        }
    )


def column_width_profile(table: DataFrame) -> DataFrame:
    """Return each column's maximum unformatted length, header included (``max_len``), and its display ``width``."""
    max_lengths = [
        (field.name, F.max(plain_text_length(column(field.name), field.dataType)))
        for field in table.schema
    ]
    return (
        table.agg(explode_rows(("column_name", "max_len"), max_lengths))
        .withColumn(
            "max_len", F.greatest("max_len", F.length("column_name")).cast("bigint")
        )
        .withColumn(
            "width", F.least(F.col("max_len") + WIDTH_PADDING, F.lit(MAX_WIDTH))
        )
    )


def formatted_kpi_tables(cleaned_df: DataFrame) -> DataFrame:
    """Build the five sales tables in a single pass, stacked, numbered in display order and formatted."""
    tables = (*RANKED_SALES_TABLES, SALES_BY_MONTH)
    table_name = F.col("table_name")
    table_keys = F.coalesce(
        *(
            F.when(table_name == table.name, keys_as_string_struct(table.keys))
            for table in tables
        )
    )
    kpi_df = stacked_totals(cleaned_df, tables).select(
        "table_name",
        *distinct_key_columns(tables),
        table_keys.alias("keys"),
        *measures(*SALES_MEASURES)
    )
    is_ranked = table_name != SALES_BY_MONTH.name
    sort_order = [
        F.when(is_ranked, F.col("total_calculated_sales")).desc(),
        *distinct_key_columns(tables),
    ]
    return (
        with_row_number(kpi_df, sort_order, within=["table_name"])
        .withColumn("avg_profit_margin", F.when(is_ranked, F.col("avg_profit_margin")))
        .select("table_name", "position", "keys.*", *SALES_MEASURES)
        .transform(format_for_display)
    )
