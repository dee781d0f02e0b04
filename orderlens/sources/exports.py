"""Parsing of CSV exports with varying headers and possibly malformed records.

Exports are processed as a DataFrame of lines, so one large file gets the same parallelism as many small ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.delimited import split_fields
from orderlens.functions.evaluation import prevent_pushdown
from orderlens.operators.skew import broadcast_or_salted_join
from orderlens.schema import ORDER_COLUMNS
from orderlens.settings import DEFAULTS, Settings
from orderlens.sources.orders import null_if_marker, scan_orders
from orderlens.sources.source_order import (
    ROW_IN_FILE,
    ROW_IN_SOURCE,
    SOURCE_FILE,
    with_source_order,
)
from orderlens.sources.workspace import materialize

LINE_COLUMNS = ("line_id", "file_name", "line_no")
EXTRA_VALUES = "extra_values"


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of exports as lines: ``line_id``, ``file_name``, ``line_no`` and ``line_text``."""
    renames = {
        ROW_IN_SOURCE: "line_id",
        SOURCE_FILE: "file_name",
        ROW_IN_FILE: "line_no",
        "value": "line_text",
    }
    return (
        with_source_order(spark.read.text(path))
        .withColumnsRenamed(renames)
        .select(*renames.values())
    )


def export_headers(lines_df: DataFrame) -> DataFrame:
    """Parse each file's header and validate it against the order columns, returning one row per file.

    A file is accepted if it has every order column and no duplicate names. A malformed header yields no names.
    """
    first_line = F.min(F.struct("line_no", "line_id", "line_text"))
    header = F.regexp_replace("first.line_text", r"\A\ufeff", "")
    names = F.col("names")
    required = F.lit(list(ORDER_COLUMNS))
    missing = F.array_sort(F.array_except(required, names))
    return (
        lines_df.groupBy("file_name")
        .agg(first_line.alias("first"))
        .withColumn(
            "names", F.coalesce(split_fields(header), F.array().cast("array<string>"))
        )
        .select(
            "file_name",
            F.col("first.line_id").alias("header_line_id"),
            "names",
            missing.alias("missing_names"),
            F.array_sort(F.array_except(names, required)).alias("extra_names"),
            (
                (F.size(missing) == 0)
                & (F.size(F.array_distinct(names)) == F.size(names))
            ).alias("accepted"),
        )
    )


class Exports:
    """CSV exports, each parsed with its own header. Every non-empty data line is either loaded or rejected."""

    def __init__(self, lines_df: DataFrame) -> None:
        self._headers = materialize(export_headers(lines_df))
        output_names = F.concat(F.lit(list(ORDER_COLUMNS)), "extra_names")
        layouts_df = self._headers.select(
            "file_name",
            "header_line_id",
            "accepted",
            "extra_names",
            F.size("names").alias("field_count"),
            F.transform(
                output_names,
                lambda name: F.array_position("names", name).cast("int") - 1,
            ).alias("slots"),
        )
        rejection_reason = (
            F.when(~F.col("accepted"), "header_not_accepted")
            .when(F.isnull("fields"), "malformed_quotes")
            .when(F.size("fields") < F.col("field_count"), "too_few_fields")
            .when(F.size("fields") > F.col("field_count"), "too_many_fields")
        )
        self._records = (
            broadcast_or_salted_join(
                lines_df.filter(F.col("line_text") != ""),
                layouts_df,
                ["file_name"],
                spread_by=["line_id"],
            )
            .filter(F.col("line_id") != F.col("header_line_id"))
            .withColumn("fields", prevent_pushdown(split_fields(F.col("line_text"))))
            .withColumn("reason", rejection_reason)
        )

    def file_report(self) -> DataFrame:
        """Return one row per file with its missing and extra columns and its loaded and rejected record counts."""
        counts_df = self._records.groupBy("file_name").agg(
            F.count("*").alias("record_count"),
            F.count_if(F.isnull("reason")).alias("loaded_count"),
            F.count("reason").alias("rejected_count"),
        )
        header_checks_df = self._headers.select(
            "file_name",
            "accepted",
            F.array_join("missing_names", ",").alias("missing_columns"),
            F.array_join("extra_names", ",").alias("extra_columns"),
        )
        return header_checks_df.join(counts_df, "file_name", "left").fillna(0)

    def loaded(self, settings: Settings = DEFAULTS) -> DataFrame:
        """Return the valid records as scanned orders. An unparseable amount becomes null and the record still loads.

        ``EXTRA_VALUES`` holds the non-null values of the record's extra columns, sorted by column name.
        """
        fields = F.col("fields")
        field_indices = F.col("slots")
        extra_values = F.transform(
            "extra_names",
            lambda name, index: F.struct(
                name.alias("name"),
                null_if_marker(
                    fields[field_indices[index + len(ORDER_COLUMNS)]], settings
                ).alias("value"),
            ),
        )
        valid_df = self._records.filter(F.isnull("reason")).select(
            *LINE_COLUMNS,
            *(
                F.get(fields, F.get(field_indices, index)).alias(name)
                for index, name in enumerate(ORDER_COLUMNS)
            ),
            F.filter(extra_values, lambda entry: entry["value"].isNotNull()).alias(
                EXTRA_VALUES
            ),
        )
        return scan_orders(valid_df, settings)

    def rejected(self) -> DataFrame:
        """Return the rejected records with their source location, raw text and rejection reason."""
        return self._records.filter(F.isnotnull("reason")).select(
            *LINE_COLUMNS, "line_text", "reason"
        )
