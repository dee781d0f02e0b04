"""Detect misclassified orders, which pass the quality rules but are attributed to the wrong KPI group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.reshape import explode_rows
from orderlens.operators.skew import broadcast_or_salted_join
from orderlens.schema import ROW_ID
from orderlens.settings import DEFAULTS, Settings
from orderlens.sources.workspace import materialize

# Expected functional dependencies: maps each checked column to the basis column that should determine it.
BASIS_BY_COLUMN = {
    "region": "state",
    "category": "product_name",
    "sub_category": "product_name",
}

_BASIS_KEYS = ("column_name", "basis_value")


def find_misclassified_orders(
    deduped_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per order and column whose value differs from the majority among orders with the same basis.

    Null, empty and imputed values are ignored. Basis values without a strict majority produce no rows.
    """

    def is_known(name: str) -> Column:
        return ~F.col(name).isin("", settings.fill_value)

    detail_cols = (ROW_ID, "order_id", "calculated_sales")
    orders_df = materialize(
        deduped_df.select(
            *detail_cols, *BASIS_BY_COLUMN, *set(BASIS_BY_COLUMN.values())
        )
    )
    dependencies = [
        (name, F.col(basis), F.col(name)) for name, basis in BASIS_BY_COLUMN.items()
    ]
    unpivot_expr = explode_rows((*_BASIS_KEYS, "recorded_value"), dependencies)
    unpivoted_df = orders_df.select(*detail_cols, unpivot_expr).filter(
        is_known("basis_value") & is_known("recorded_value")
    )
    majority_df = materialize(
        unpivoted_df.groupBy(*_BASIS_KEYS, "recorded_value")
        .count()
        .groupBy(*_BASIS_KEYS)
        .agg(
            F.max_by("recorded_value", "count").alias("usual_value"),
            F.max("count").alias("usual_rows"),
            F.sum("count").alias("basis_rows"),
        )
        .filter(2 * F.col("usual_rows") > F.col("basis_rows"))
    )
    evidence_cols = (
        "basis_value",
        "recorded_value",
        "usual_value",
        "usual_rows",
        "basis_rows",
    )
    return (
        broadcast_or_salted_join(
            unpivoted_df, majority_df, _BASIS_KEYS, spread_by=[ROW_ID]
        )
        .filter(F.col("recorded_value") != F.col("usual_value"))
        .select(ROW_ID, "column_name", "order_id", *evidence_cols, "calculated_sales")
    )
