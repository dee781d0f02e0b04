"""Pivot and unpivot helpers."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from orderlens.functions.names import column

_PIVOT_VALUE = "pivot_value"

# Table readers reserve these names for a row's source file and row index.
_RESERVED_NAMES = ("_metadata", "_file", "_row")


def explode_rows(columns: Sequence[str], rows: Iterable[Sequence]) -> Column:
    """Return a generator expression with one row per entry of ``rows``. Cells are columns, aggregates or literals.

    Inside ``agg``, it unpivots aggregates computed in a single pass and emits every row even if the input is empty.
    """
    rows = list(rows)
    cells = [
        cell if isinstance(cell, Column) else F.lit(cell)
        for row in rows
        for cell in row
    ]
    return F.stack(F.lit(len(rows)), *cells).alias(*columns)


def pad_expected_keys(
    counts_df: DataFrame, keys: Sequence[str], expected_keys: Iterable[Sequence]
) -> DataFrame:
    """Append one null-padded row per expected key, so that a downstream aggregation includes every key."""
    padding_df = counts_df.sparkSession.range(1, numPartitions=1).select(
        explode_rows(keys, expected_keys)
    )
    return counts_df.unionByName(padding_df, allowMissingColumns=True)


def total(count_col: Column | str, condition: Column | None = None) -> Column:
    """Sum a count column, optionally filtered by ``condition``. Returns 0 instead of null if no rows match."""
    count_col = F.col(count_col) if isinstance(count_col, str) else count_col
    return F.coalesce(
        F.sum(count_col if condition is None else F.when(condition, count_col)),
        F.lit(0),
    )


def cross_tab(
    counts_df: DataFrame,
    row_key: str,
    pivot_key: str,
    count_col: str,
    values: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot counts (one per key pair) into sorted rows with one column per ``pivot_key`` value, filling gaps with 0.

    If ``values`` is omitted, the distinct values are used in code point order and ``counts_df`` is scanned twice.
    Empty values and values whose column name would collide are aliased. ``get_pivot_value`` returns the original.
    """
    if values is None:
        values = sorted(
            row[0] for row in counts_df.select(pivot_key).dropna().distinct().collect()
        )
    names = _pivot_column_names(values, [row_key, *_RESERVED_NAMES])
    counts_by_value = F.map_from_entries(
        F.collect_list(F.when(F.isnotnull(pivot_key), F.struct(pivot_key, count_col)))
    )
    pivot_values = F.from_json(F.lit(json.dumps(list(values))), "array<string>")
    cells = F.transform(
        pivot_values, lambda value: F.coalesce(F.col("_by_value")[value], F.lit(0))
    )
    # Sort before expanding the array, because query planning is slow with thousands of columns.
    narrow_df = (
        counts_df.groupBy(row_key)
        .agg(counts_by_value.alias("_by_value"))
        .select(row_key, cells.alias("_cells"))
        .orderBy(row_key)
    )
    wide_df = narrow_df.selectExpr(
        row_key, *(f"_cells[{index}]" for index in range(len(names)))
    ).toDF(row_key, *names)
    for value, name in zip(values, names):
        if name != value:
            wide_df = wide_df.withColumn(
                name, column(name).alias(name, metadata={_PIVOT_VALUE: value})
            )
    return wide_df


def get_pivot_value(field: StructField) -> str:
    """Return the original pivot value of a ``cross_tab`` column, or the field name for any other column."""
    return field.metadata.get(_PIVOT_VALUE, field.name)


def _pivot_column_names(
    values: Sequence[str], reserved_names: Sequence[str]
) -> list[str]:
    used_names = {name.casefold() for name in reserved_names}
    names = []
    for value in values:
        name = value or "(blank)"
        while name.casefold() in used_names:
            name += "_"
        used_names.add(name.casefold())
        names.append(name)
    return names
