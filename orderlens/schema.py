"""Declared input schemas, output column lists and the status values that reports rely on."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ROW_ID = "row_id"

# Columns required in every order source.
ORDER_COLUMNS = (
    "order_id",
    "order_date",
    "ship_date",
    "customer_id",
    "customer_name",
    "segment",
    "region",
    "state",
    "city",
    "category",
    "sub_category",
    "product_name",
    "ship_mode",
    "quantity",
    "unit_price",
    "discount",
    "sales",
    "cost",
    "profit",
    "payment_status",
    "order_status",
)
ID_COLUMNS = ("order_id", "customer_id")
DATE_COLUMNS = ("order_date", "ship_date")
STATUS_COLUMNS = ("payment_status", "order_status")
AMOUNT_COLUMNS = ("quantity", "unit_price", "sales", "cost", "profit")
TEXT_COLUMNS = tuple(
    name
    for name in ORDER_COLUMNS
    if name not in (*ID_COLUMNS, *DATE_COLUMNS, *AMOUNT_COLUMNS, "discount")
)

# Cleaning does not modify these columns, so rows that differ in any of them are known to be distinct before cleaning.
UNCLEANED_COLUMNS = (*ID_COLUMNS, *AMOUNT_COLUMNS)

# The order columns after cleaning. Rows that match on all of them are exact duplicates.
CONTENT_COLUMNS = tuple(
    "cleaned_discount" if name == "discount" else name for name in ORDER_COLUMNS
)

# Cleaned and derived columns, in output order.
VALUE_COLUMNS = (
    "order_id",
    "order_date",
    "ship_date",
    "shipping_delay_days",
    "order_month",
    "order_year",
    "customer_id",
    "customer_name",
    "segment",
    "region",
    "state",
    "city",
    "category",
    "sub_category",
    "product_name",
    "ship_mode",
    "quantity",
    "unit_price",
    "cleaned_discount",
    "sales",
    "cost",
    "profit",
    "calculated_sales",
    "calculated_profit",
    "profit_margin",
    "payment_status",
    "order_status",
)
CLEANED_COLUMNS = (*VALUE_COLUMNS, "data_quality_flag")
MONTH_COLUMNS = ("order_year", "order_month")

# Published columns that hold dollar amounts, and those that hold ratios.
MONEY_COLUMNS = (
    "unit_price",
    "sales",
    "cost",
    "profit",
    "calculated_sales",
    "calculated_profit",
    "total_calculated_sales",
    "total_calculated_profit",
)
RATIO_COLUMNS = ("cleaned_discount", "profit_margin", "avg_profit_margin")

# Standardized status values, as produced by cleaning.
COMPLETED = "Completed"
LOST_ORDER_STATUSES = ("Cancelled", "Returned")
PROBLEM_PAYMENT_STATUSES = ("Failed", "Pending", "Refunded")
UNSETTLED_PAYMENT_STATUSES = ("Failed", "Refunded")


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_ORDER_TYPES = {
    name: DoubleType() if name in AMOUNT_COLUMNS else StringType()
    for name in ORDER_COLUMNS
}

RAW_ORDERS_SCHEMA = _schema(row_id=LongType(), **_ORDER_TYPES)
FEED_SCHEMA = _schema(
    feed_id=LongType(),
    source_system=StringType(),
    updated_at=TimestampType(),
    received_at=TimestampType(),
    **_ORDER_TYPES,
)
FILE_LINES_SCHEMA = _schema(
    line_id=LongType(),
    file_name=StringType(),
    line_no=LongType(),
    line_text=StringType(),
)
DECISIONS_SCHEMA = _schema(
    review_id=LongType(),
    row_id=LongType(),
    verdict=StringType(),
    amended_discount=DoubleType(),
    reviewer=StringType(),
    reviewed_at=TimestampType(),
)
RULE_SHEET_SCHEMA = _schema(
    rule_id=LongType(),
    rule_name=StringType(),
    column_name=StringType(),
    check_kind=StringType(),
    threshold=DoubleType(),
    allowed_values=ArrayType(StringType()),
    enabled=BooleanType(),
)

# Types of published columns. Counts and other integer columns are omitted and default to LongType.
_PUBLISHED_TYPES = {
    **dict.fromkeys((*ID_COLUMNS, *TEXT_COLUMNS), StringType()),
    **dict.fromkeys(
        ("data_quality_flag", "Metric", "origin", "source_system"), StringType()
    ),
    **dict.fromkeys((*DATE_COLUMNS, "event_day"), DateType()),
    **dict.fromkeys(
        ("quantity", "avg_shipping_delay_days", *MONEY_COLUMNS, *RATIO_COLUMNS),
        DoubleType(),
    ),
}


def published_schema(columns: Iterable[str], **extra_fields: DataType) -> StructType:
    """Build a schema from the given published columns, followed by any extra fields."""
    return _schema(
        **{name: _PUBLISHED_TYPES.get(name, LongType()) for name in columns},
        **extra_fields,
    )
