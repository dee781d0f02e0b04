"""KPI report on sales, margin, shipping and problem orders, built from the cleaned table.

Sales include every completed order regardless of quality flags or payment status, including conflicting duplicates.
Rows with a null in one of a table's grouping keys are excluded from that table.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.names import column
from orderlens.operators.audit import audit_orders, cleaned_orders
from orderlens.operators.cleaning import standardize_text
from orderlens.operators.extracts import has_problem_payment, is_completed
from orderlens.operators.ranking import with_row_number
from orderlens.operators.reshape import explode_rows, cross_tab, get_pivot_value
from orderlens.operators.totals import (
    ADDITIVE_COLUMNS,
    SALES_MEASURES,
    SALES_TOTALS,
    with_additive_measures,
    measures,
    order_totals,
    roll_up,
)
from orderlens.schema import MONTH_COLUMNS, STATUS_COLUMNS
from orderlens.settings import DEFAULTS, Settings
from orderlens.sources.workspace import materialize


@dataclass(frozen=True)
class KpiTable:
    """Definition of a KPI table: a status filter (``includes``), grouping keys and measures.

    Rows are sorted by the ``ranked_by`` measure descending, if set, and then by key.
    """

    name: str
    includes: Callable[[], Column]
    keys: tuple[str, ...]
    measures: tuple[str, ...]
    ranked_by: str | None = None

    def of(self, cleaned_df: DataFrame) -> DataFrame:
        """Build the table from cleaned orders, sorted in display order."""
        return self.from_totals(
            order_totals(cleaned_df.filter(self.includes()), self.keys)
        )

    def of_scanned(
        self, scanned_df: DataFrame, settings: Settings = DEFAULTS
    ) -> DataFrame:
        """Build the table from scanned orders, applying the status filter before the audit's shuffle.

        This is safe because exact duplicates share both statuses and no measure depends on a conflict flag.
        """
        status_df = scanned_df.select(*STATUS_COLUMNS, F.struct("*").alias("row"))
        filtered_df = (
            standardize_text(status_df, STATUS_COLUMNS)
            .filter(self.includes())
            .select("row.*")
        )
        return self.of(cleaned_orders(audit_orders(filtered_df, settings)))

    def from_totals(self, totals_df: DataFrame) -> DataFrame:
        """Build the table from additive totals already filtered by ``includes`` and grouped by ``keys``."""
        ranking = [F.desc(self.ranked_by)] if self.ranked_by else []
        kpi_df = totals_df.dropna(subset=self.keys).select(
            *self.keys, *measures(*self.measures)
        )
        return kpi_df.orderBy(*ranking, *self.keys)


def _sales_by(name: str, *keys: str) -> KpiTable:
    return KpiTable(
        name, is_completed, keys, SALES_MEASURES, ranked_by="total_calculated_sales"
    )


SALES_BY_REGION = _sales_by("sales_by_region", "region")
SALES_BY_CATEGORY = _sales_by("sales_by_category", "category")
SALES_BY_SUBCATEGORY = _sales_by("sales_by_subcategory", "category", "sub_category")
PROFIT_MARGIN_BY_SEGMENT = _sales_by("profit_margin_by_segment", "segment")
SALES_BY_MONTH = KpiTable("sales_by_month", is_completed, MONTH_COLUMNS, SALES_TOTALS)
SHIPPING_BY_MODE = KpiTable(
    "shipping_by_mode",
    is_completed,
    ("ship_mode",),
    ("avg_shipping_delay_days", "order_count"),
    "order_count",
)
ORDER_STATUS_BY_REGION_LONG = KpiTable(
    "order_status_by_region_long",
    lambda: ~is_completed(),
    ("region", "order_status"),
    ("order_count",),
)
PAYMENT_STATUS_BY_REGION_LONG = KpiTable(
    "payment_status_by_region_long",
    has_problem_payment,
    ("region", "payment_status"),
    ("order_count",),
)

RANKED_SALES_TABLES = (
    SALES_BY_REGION,
    SALES_BY_CATEGORY,
    SALES_BY_SUBCATEGORY,
    PROFIT_MARGIN_BY_SEGMENT,
)
_LONG_TABLES = (
    *RANKED_SALES_TABLES,
    SALES_BY_MONTH,
    SHIPPING_BY_MODE,
    ORDER_STATUS_BY_REGION_LONG,
)
_CROSS_TABS = {
    "order_status_by_region": ORDER_STATUS_BY_REGION_LONG,
    "payment_status_by_region": PAYMENT_STATUS_BY_REGION_LONG,
}

# The key columns of each published table.
KPI_TABLES = {table.name: table.keys for table in _LONG_TABLES} | dict.fromkeys(
    _CROSS_TABS, ("region",)
)


def pivot_statuses(
    long_df: DataFrame, statuses: Sequence[str] | None = None
) -> DataFrame:
    """Pivot (region, status, order count) rows to one row per region and one column per status.

    ``statuses`` defaults to the statuses present in the data.
    """
    region_col, status_col, count_col = long_df.columns
    return cross_tab(long_df, region_col, status_col, count_col, statuses)


def distinct_key_columns(tables: Sequence[KpiTable]) -> list[str]:
    """Return the distinct key columns across all given tables."""
    return list(dict.fromkeys(key for table in tables for key in table.keys))


def stacked_totals(cleaned_df: DataFrame, tables: Sequence[KpiTable]) -> DataFrame:
    """Compute additive totals per ``table_name`` in a single pass. Keys that a table does not use are null."""
    keys = distinct_key_columns(tables)
    grouping_sets = [
        (
            F.when(table.includes(), table.name),
            len(table.keys),
            *(F.col(k) if k in table.keys else None for k in keys),
        )
        for table in tables
    ]
    exploded_df = with_additive_measures(cleaned_df).select(
        explode_rows(("table_name", "key_count", *keys), grouping_sets),
        *ADDITIVE_COLUMNS
    )
    totals_df = roll_up(
        exploded_df.dropna(subset="table_name"), ("table_name", "key_count", *keys)
    )
    return totals_df.filter(
        F.col("key_count") == sum(F.isnotnull(key).cast("int") for key in keys)
    ).drop("key_count")


def kpi_totals(cleaned_df: DataFrame) -> DataFrame:
    """Eagerly materialize the totals for all nine published tables, scanning the orders once."""
    return materialize(
        stacked_totals(cleaned_df, (*_LONG_TABLES, PAYMENT_STATUS_BY_REGION_LONG))
    )


def kpi_table(totals_df: DataFrame, name: str) -> DataFrame:
    """Build one of the ``KPI_TABLES`` from the output of ``kpi_totals``."""
    table = _CROSS_TABS.get(name) or next(
        table for table in _LONG_TABLES if table.name == name
    )
    long_df = table.from_totals(totals_df.filter(F.col("table_name") == table.name))
    return pivot_statuses(long_df) if name in _CROSS_TABS else long_df


def keys_as_string_struct(keys: Sequence[str]) -> Column:
    """Pack one or two keys into a struct of strings (``key_1``, ``key_2``) so different tables can be unioned."""
    first_key, second_key = (*map(F.col, keys), F.lit(None))[:2]
    return F.struct(
        first_key.cast("string").alias("key_1"),
        second_key.cast("string").alias("key_2"),
    )


def unpivot_kpi_tables(kpi_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot published KPI tables, as read from Parquet, to one row per measure value.

    ``position`` numbers each table's rows in storage order.
    """

    def to_common_schema(name: str, df: DataFrame) -> DataFrame:
        fields = [field for field in df.schema if field.name not in KPI_TABLES[name]]
        map_args = [
            arg
            for field in fields
            for arg in (
                F.lit(get_pivot_value(field)),
                column(field.name).cast("double"),
            )
        ]
        return df.select(
            F.lit(name).alias("table_name"),
            "_metadata.file_name",
            "_metadata.row_index",
            keys_as_string_struct(KPI_TABLES[name]).alias("keys"),
            F.create_map(map_args).cast("map<string,double>").alias("cells"),
        )

    unioned_df = reduce(
        DataFrame.unionByName,
        (to_common_schema(name, df) for name, df in kpi_dfs.items()),
    )
    numbered_df = with_row_number(
        unioned_df, ["file_name", "row_index"], within=["table_name"]
    )
    return numbered_df.select(
        "table_name", "position", "keys.*", F.explode("cells").alias("measure", "value")
    )
