"""Order ingestion: validate required columns, cast to the declared types and convert missing-value markers to null."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampNTZType, TimestampType

from orderlens.functions.evaluation import built_once
from orderlens.functions.names import column
from orderlens.functions.numbers import finite_or_null, parse_number
from orderlens.schema import AMOUNT_COLUMNS, DATE_COLUMNS, ORDER_COLUMNS, ROW_ID
from orderlens.settings import DEFAULTS, Settings
from orderlens.sources.source_order import (
    ROW_IN_FILE,
    ROW_IN_SOURCE,
    SOURCE_FILE,
    with_source_order,
)

# Fail fast on a header or field count mismatch instead of shifting values into the wrong columns;
# ``orderlens.sources.exports`` loads such files and quarantines malformed lines.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "enforceSchema": False,
    "mode": "FAILFAST",
}


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns. ``missing`` lists all of them."""

    def __init__(self, source: str, missing: list[str]) -> None:
        super().__init__(f"{source} lacks the columns: {', '.join(missing)}")
        self.missing = missing


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> None:
    """Raise ``MissingColumnsError`` if any required column is missing, without reading any rows."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(source, missing)


@built_once
def _marker_literals(markers: tuple[str, ...]) -> list[Column]:
    return [F.lit(marker) for marker in markers]


def null_if_marker(text: Column, settings: Settings = DEFAULTS) -> Column:
    """Replace exact matches of a missing-value marker with null. Padded markers and whitespace are preserved."""
    return F.when(~text.isin(_marker_literals(settings.missing_markers)), text)


@built_once
def scanned_value(
    name: str, stored_as: DataType, settings: Settings = DEFAULTS
) -> Column:
    """Cast an order column to its declared type, normalizing all missing values to null."""
    value = F.col(name)
    if name in AMOUNT_COLUMNS:
        return (
            parse_number(value)
            if isinstance(stored_as, StringType)
            else finite_or_null(value.cast("double"))
        )
    if name in DATE_COLUMNS and isinstance(
        stored_as, (TimestampType, TimestampNTZType)
    ):
        value = value.cast("date")
    return null_if_marker(value.cast("string"), settings)


def scan_orders(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Normalize types and nulls in the 21 order columns of a batch or streaming DataFrame; others pass through."""
    require_columns(raw, ORDER_COLUMNS, "The order table")
    schema = raw.schema
    return raw.withColumns(
        {
            name: scanned_value(name, schema[name].dataType, settings)
            for name in ORDER_COLUMNS
        }
    )


def with_row_id(scan_df: DataFrame) -> DataFrame:
    """Use a file scan's existing ``row_id``, which must be unique, or generate one in source order."""
    if ROW_ID in scan_df.columns:
        return scan_df.withColumn(ROW_ID, F.col(ROW_ID).cast("bigint"))
    return (
        with_source_order(scan_df)
        .withColumnRenamed(ROW_IN_SOURCE, ROW_ID)
        .drop(SOURCE_FILE, ROW_IN_FILE)
    )


def extra_columns(orders_df: DataFrame) -> list[str]:
    """Return the names of all columns other than ``row_id`` and the order columns."""
    return [name for name in orders_df.columns if name not in (ROW_ID, *ORDER_COLUMNS)]


def read_orders(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    settings: Settings = DEFAULTS,
    multi_line: bool = False,
) -> DataFrame:
    """Read raw orders for the audit: ``row_id``, the normalized order columns and any extra columns.

    ``multi_line`` allows line breaks in quoted CSV fields, but makes files unsplittable (one task per file).

    Raises:
        MissingColumnsError: The source is missing required order columns.
    """
    options = {**_CSV_OPTIONS, "multiLine": multi_line} if file_format == "csv" else {}
    raw_df = spark.read.load(path, file_format, **options)
    require_columns(raw_df, ORDER_COLUMNS, path)
    extra_exprs = [
        (
            null_if_marker(column(name), settings).alias(name)
            if isinstance(raw_df.schema[name].dataType, StringType)
            else column(name)
        )
        for name in extra_columns(raw_df)
    ]
    return scan_orders(with_row_id(raw_df), settings).select(
        ROW_ID, *ORDER_COLUMNS, *extra_exprs
    )
