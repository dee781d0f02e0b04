"""Assign stable row numbers to source files so that keep-first deduplication is deterministic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.ranking import with_running_total
from orderlens.operators.skew import broadcast_or_salted_join
from orderlens.sources.workspace import materialize, stored_as_table

SOURCE_FILE = "_source_file"
ROW_IN_FILE = "_row_in_file"
ROW_IN_SOURCE = "_row_in_source"


def with_source_order(scan_df: DataFrame) -> DataFrame:
    """Add 1-based row numbers to a file scan, both per file and across all files in path order.

    The rows are first staged as Parquet with their source file and position. This keeps the numbering stable
    and avoids reparsing text files in later passes.
    """
    indexed_df = scan_df.select(
        "*",
        F.col("_metadata.file_path").alias(SOURCE_FILE),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_sequence"),
    )
    indexed_df = stored_as_table(indexed_df, "source-order")

    split_keys = [SOURCE_FILE, "_split"]
    sizes_df = indexed_df.groupBy(*split_keys).agg(
        F.count("*").alias("_rows"), F.max("_sequence").alias("_last")
    )
    file_running_total = F.sum("_rows").over(
        Window.partitionBy(SOURCE_FILE).orderBy("_split")
    )
    offsets_df = with_running_total(sizes_df, F.col("_rows"), split_keys).select(
        *split_keys,
        (file_running_total - F.col("_last")).alias(ROW_IN_FILE),
        (F.col("running_total") - F.col("_last")).alias(ROW_IN_SOURCE),
    )
    return (
        broadcast_or_salted_join(
            indexed_df, materialize(offsets_df), split_keys, spread_by=["_sequence"]
        )
        .withColumns(
            {
                name: F.col(name) + F.col("_sequence")
                for name in (ROW_IN_FILE, ROW_IN_SOURCE)
            }
        )
        .drop("_split", "_sequence")
    )
