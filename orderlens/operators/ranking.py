"""Running totals and row numbers that scale to groups of any size.

A plain window would sort each group in a single task. Instead, rows are range-partitioned, each partition is summed
independently, and only one subtotal per partition goes through the group-wide window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.workspace import materialize

_RANGE_PARTITION = "_range"


def with_running_total(
    df: DataFrame,
    weight: Column,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``weight`` through each row, and its group's ``overall_total``.

    ``order_by`` must be unique within a group, and the ``within`` columns must not be null.
    """
    # Range bounds can differ between evaluations, so materialize the partitions before reading them twice.
    partitioned = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            _RANGE_PARTITION, F.spark_partition_id()
        )
    )
    partition_cols = [*within, _RANGE_PARTITION]
    group_window = Window.partitionBy(*within)
    offsets = (
        partitioned.groupBy(*partition_cols)
        .agg(F.sum(weight).alias("_subtotal"))
        .select(
            *partition_cols,
            (
                F.sum("_subtotal").over(group_window.orderBy(_RANGE_PARTITION))
                - F.col("_subtotal")
            ).alias("_offset"),
            F.sum("_subtotal").over(group_window).alias("overall_total"),
        )
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.join(offsets, partition_cols)
        .withColumn(
            "running_total", F.col("_offset") + F.sum(weight).over(running_window)
        )
        .drop(_RANGE_PARTITION, "_offset")
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1."""
    numbered = with_running_total(df, F.lit(1), order_by, within)
    return numbered.withColumnRenamed("running_total", name).drop("overall_total")
