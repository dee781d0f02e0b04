"""Column expressions and joins shared by all corpus operators."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.names import column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_DOC_ID = 2**63 - 1
DOC_KEY_COLUMNS = ("id_order", "text_hash")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_key() -> list[Column]:
    """Build the ``DOC_KEY_COLUMNS``, which are never null and distinguish different texts that share an id."""
    return [
        F.coalesce(doc_id(), F.lit(MAX_DOC_ID)).alias("id_order"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"


def with_struct_fields(docs: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once and add each of its fields as a column."""
    temp_col = temp_column_name("result")
    struct_df = docs.withColumn(temp_col, struct_expr)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def select_documents_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per document key in ``keys_df``, deduplicating before the texts' only shuffle."""
    key_col = temp_column_name("key")
    deduplicated_df = docs.withColumn(
        key_col, F.struct(*document_key())
    ).dropDuplicates([key_col])
    matched_df = deduplicated_df.join(
        keys_df.select(F.struct(*DOC_KEY_COLUMNS).alias(key_col)), key_col, "left_semi"
    )
    return matched_df.select(*map(column, docs.columns))
