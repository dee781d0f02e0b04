"""Assign rows to contiguous shards of nearly equal size using a global prefix sum. Only built-in functions are used.

Rows are range-partitioned. Each partition is summed independently, and a cumulative sum over those few totals gives
the partition offsets. A row's global position is its partition's offset plus its position within the partition. No
task processes more than one range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.documents import text_or_empty
from orderlens.sources.workspace import materialize


def stored_size(overhead: int = 16) -> Column:
    """Return the text size in UTF-8 bytes (0 for null) plus a fixed ``overhead`` per record."""
    return F.octet_length(text_or_empty()).cast("long") + overhead


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``shard`` (zero-based) and ``slot``, the row's consecutive position within its shard.

    The cumulative size of the sorted rows is split into equal intervals, and each row goes to the shard containing
    its midpoint. A shard therefore deviates from the mean size by at most the largest row, and can be empty if one
    very large row spans it. Rows with equal sort keys, including duplicates, get consecutive positions by size and
    content, so the result does not depend on input order; null keys sort last. A null or non-positive size counts as
    1. All other columns are passed through, ``shard`` and ``slot`` are overwritten if present, and empty input yields
    no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    keyed = df.select(
        F.struct("*").alias("row"),
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
        F.xxhash64(F.struct("*").cast("string")).alias("content"),
    )
    value_keys = [
        *(F.col("row")[name].asc_nulls_last() for name in order_by),
        "size",
        "content",
    ]
    # Unique ids let heavily duplicated rows span partitions. Sorting first keeps the ids stable across task retries.
    numbered = keyed.sortWithinPartitions(*value_keys).withColumn(
        "tie_break", F.monotonically_increasing_id()
    )
    sort_keys = [*value_keys, "tie_break"]
    # Range bounds are sampled, so materialize the partitions to keep them consistent across multiple reads.
    partitioned = materialize(
        numbered.repartitionByRange(*sort_keys).withColumn(
            "range", F.spark_partition_id()
        )
    )

    range_window = (
        Window.partitionBy("range")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    end_offset = F.col("bytes_before") + F.sum("size").over(range_window)
    doubled_midpoint = (2 * end_offset - F.col("size")).cast("decimal(20, 0)")
    sharded = partitioned.join(_range_offsets(partitioned), "range").select(
        "row",
        F.call_function("div", doubled_midpoint * num_shards, 2 * F.col("all_bytes"))
        .cast("int")
        .alias("shard"),
        (F.col("rows_before") + F.row_number().over(range_window)).alias("position"),
    )
    first_positions = sharded.groupBy("shard").agg(
        F.min("position").alias("first_position")
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("position") - F.col("first_position"))
    )
    return (
        sharded.join(F.broadcast(first_positions), "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def _range_offsets(partitioned: DataFrame) -> DataFrame:
    """Return each range partition's byte and row offsets. One row per partition is small enough to broadcast."""
    totals = partitioned.groupBy("range").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    cumulative_window = Window.orderBy("range")
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = totals.select(
        "range",
        (F.sum("bytes").over(cumulative_window) - F.col("bytes")).alias("bytes_before"),
        (F.sum("rows").over(cumulative_window) - F.col("rows")).alias("rows_before"),
        F.sum("bytes").over(unbounded_window).alias("all_bytes"),
    )
    return F.broadcast(offsets)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard in slot order as Parquet under ``path/shard=N``. The path must not exist yet."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
