"""Duplicate order id analysis. Ids are compared exactly, and placeholders are treated like any other id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.evaluation import prevent_pushdown
from orderlens.functions.text import squish_whitespace
from orderlens.operators.reshape import explode_rows, total
from orderlens.operators.skew import broadcast_or_salted_join, with_group_totals
from orderlens.schema import AMOUNT_COLUMNS, CONTENT_COLUMNS, ORDER_COLUMNS, ROW_ID
from orderlens.sources.workspace import materialize


def _summarize_duplicate_ids(audited_df: DataFrame) -> DataFrame:
    """Return one row per duplicate order id with its audit results."""
    audit_cols = ("version_count", "lone_rows", "conflicting_duplicate_order_id")
    duplicates_df = audited_df.filter(F.col("key_rows") > 1)
    return duplicates_df.select(
        "order_id", F.col("key_rows").alias("row_count"), *audit_cols
    ).distinct()


def find_duplicate_order_ids(audited_df: DataFrame) -> DataFrame:
    """Return ids with multiple rows, flagging whether the rows are exact duplicates or differing versions."""
    versions_differ = (F.col("version_count") > 1).alias("versions_differ")
    return _summarize_duplicate_ids(audited_df).select(
        "order_id", "row_count", "version_count", versions_differ
    )


def find_conflicting_order_ids(audited_df: DataFrame) -> DataFrame:
    """Return conflicting ids with the number of rows that have no exact duplicate. No version takes precedence."""
    return (
        _summarize_duplicate_ids(audited_df)
        .filter("conflicting_duplicate_order_id")
        .select("order_id", "row_count", "lone_rows")
    )


def duplicate_overlap(audited_df: DataFrame) -> DataFrame:
    """Count ids and their rows by duplicate type: exact duplicates only, conflicts only, or both."""
    has_exact_dups = F.col("lone_rows") < F.col("row_count")
    has_conflict = F.col("conflicting_duplicate_order_id")
    conditions = {
        "exact_only": has_exact_dups & ~has_conflict,
        "conflict_only": has_conflict & ~has_exact_dups,
        "both": has_exact_dups & has_conflict,
    }
    counts = [
        (kind, F.count_if(condition), total("row_count", condition))
        for kind, condition in conditions.items()
    ]
    return _summarize_duplicate_ids(audited_df).agg(
        explode_rows(("overlap_kind", "id_count", "row_count"), counts)
    )


def conflict_fields(audited_df: DataFrame) -> DataFrame:
    """Return the input fields that differ across each conflicting id's cleaned versions. Null counts as a value."""
    # Adding 0.0 normalizes -0.0 so both cast to the same string.
    values = [
        (
            field,
            (F.col(name) + 0.0 if name in AMOUNT_COLUMNS else F.col(name)).cast(
                "string"
            ),
        )
        for field, name in zip(ORDER_COLUMNS, CONTENT_COLUMNS)
        if field != "order_id"
    ]
    return (
        audited_df.filter("kept AND conflicting_duplicate_order_id")
        .select("order_id", explode_rows(("field", "value"), values))
        .distinct()
        .groupBy("order_id", "field")
        .agg(F.count("*").alias("value_count"))
        .filter(F.col("value_count") > 1)
    )


def conflict_evidence(audited_df: DataFrame) -> DataFrame:
    """Return every version of each conflicting id, listing the input fields that differ from its first version."""
    detail_cols = (
        "order_id",
        ROW_ID,
        "copies",
        "sales",
        "order_status",
        "data_quality_flag",
    )
    conflicting_df = audited_df.filter("kept AND conflicting_duplicate_order_id")
    versions_df = materialize(
        conflicting_df.select(*detail_cols, F.struct(*CONTENT_COLUMNS).alias("own"))
    )
    first_version_aggs = (
        F.min(ROW_ID).alias("first_row_id"),
        F.min_by("own", ROW_ID).alias("first"),
    )
    changed_fields = [
        F.when(~F.equal_null(f"own.{name}", f"first.{name}"), field)
        for field, name in zip(ORDER_COLUMNS, CONTENT_COLUMNS)
    ]
    return with_group_totals(
        versions_df, ["order_id"], [ROW_ID], *first_version_aggs
    ).select(
        *detail_cols,
        "first_row_id",
        F.concat_ws(",", *changed_fields).alias("differs_in"),
    )


def order_id_variants(raw_df: DataFrame) -> DataFrame:
    """Find ids that differ only in case or whitespace, which the audit treats as separate orders."""
    normalized_id = prevent_pushdown(
        F.upper(F.replace(squish_whitespace(F.col("order_id")), F.lit(" ")))
    )
    ids_df = raw_df.dropna(subset="order_id").select(
        ROW_ID, "order_id", normalized_id.alias("standard_id")
    )
    # Prefilter on non-normalized ids: they are rare, and any pair of variants includes at least one.
    candidate_ids_df = materialize(
        ids_df.filter(F.col("order_id") != F.col("standard_id"))
        .select("standard_id")
        .distinct()
    )
    variants_df = materialize(
        broadcast_or_salted_join(
            ids_df, candidate_ids_df, ["standard_id"], spread_by=[ROW_ID]
        )
        .groupBy("standard_id", "order_id")
        .agg(F.count("*").alias("row_count"))
    )
    variant_counts_df = with_group_totals(
        variants_df, ["standard_id"], ["order_id"], F.count("*").alias("spelling_count")
    )
    return variant_counts_df.filter(F.col("spelling_count") > 1)
