"""Date format profiling and validation of the assumed day/month order."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import (
    DateLayout,
    parse_date_with_layout,
    shipping_delay_days,
    swap_day_and_month,
)
from orderlens.functions.evaluation import prevent_pushdown
from orderlens.functions.text import squish_whitespace
from orderlens.operators.reshape import total, pad_expected_keys
from orderlens.schema import DATE_COLUMNS, ROW_ID
from orderlens.settings import DEFAULTS, Settings

_SEPARATORS = ("/", "-")


def profile_date_layouts(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the row count and date range per date column and layout, plus missing and unparseable counts."""
    layout = F.when(F.isnull("text"), "missing").otherwise(
        F.coalesce("reading.layout", F.lit("unreadable"))
    )
    parsed_df = (
        raw_df.unpivot([], list(DATE_COLUMNS), "column_name", "text")
        .groupBy("column_name", "text")
        .count()
        .withColumn(
            "reading", parse_date_with_layout(F.col("text"), settings.date_layouts)
        )
        .select("column_name", layout.alias("layout"), "reading.date", "count")
    )
    keys = ["column_name", "layout"]
    return (
        pad_expected_keys(
            parsed_df,
            keys,
            product(DATE_COLUMNS, (*settings.date_layouts, "missing", "unreadable")),
        )
        .groupBy(*keys)
        .agg(
            total("count").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def find_ambiguous_dates(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return rows with a date that would parse to a different date if its day and month were swapped.

    ``shortest_delay_days`` is the smallest non-negative delay over all interpretations of the two dates.
    ``swap_explains`` flags rows where the ship date precedes the order date and a swap would resolve it.
    """
    ambiguous_layouts = [
        name
        for name in settings.date_layouts
        if set(DateLayout.named(name).parts[:2]) == {"D", "M"}
    ]
    parse_results = {
        name: prevent_pushdown(
            parse_date_with_layout(F.col(name), settings.date_layouts)
        )
        for name in DATE_COLUMNS
    }
    dates = {name: F.col(name)["date"] for name in DATE_COLUMNS}
    swapped_dates = {
        f"swapped_{name}": F.when(
            F.col(name)["layout"].isin(ambiguous_layouts), swap_day_and_month(date)
        )
        for name, date in dates.items()
    }
    delays = [
        shipping_delay_days(F.col(ship_col), F.col(order_col))
        for ship_col, order_col in product(
            ("ship_date", "swapped_ship_date"), ("order_date", "swapped_order_date")
        )
    ]
    original_delay = delays[0]
    shortest_delay = F.least(*(F.when(delay >= 0, delay) for delay in delays))
    return (
        raw_df.withColumns(parse_results)
        .withColumns(dates | swapped_dates)
        .dropna(how="all", subset=list(swapped_dates))
        .select(
            ROW_ID,
            *DATE_COLUMNS,
            original_delay.alias("shipping_delay_days"),
            *swapped_dates,
            shortest_delay.alias("shortest_delay_days"),
            (shortest_delay.isNotNull() & (original_delay < 0)).alias("swap_explains"),
        )
    )


def check_date_conventions(
    feed_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check, per source system, that slash-separated dates are month-first and hyphen-separated dates day-first.

    Only values that are valid in exactly one of the two orders count as evidence. ``contrary_share`` is the fraction
    of those values that contradict the assumption. Duplicate messages are counted once.
    """
    text = F.col("text")

    def build_layouts(*parts: str) -> list[DateLayout]:
        return [DateLayout(parts, separator) for separator in _SEPARATORS]

    def is_valid_date(*parts: str) -> Column:
        return F.coalesce(
            *(layout.read(text) for layout in build_layouts(*parts))
        ).isNotNull()

    separator = F.coalesce(
        *(
            F.when(layout.fits(text), layout.separator)
            for layout in build_layouts("M", "D", "YYYY")
        )
    )
    date_counts_df = (
        feed_df.select("feed_id", "source_system", *DATE_COLUMNS)
        .distinct()
        .fillna(settings.fill_value, "source_system")
        .unpivot("source_system", list(DATE_COLUMNS), "column_name", "text")
        .groupBy("source_system", "text")
        .count()
        .withColumn("text", prevent_pushdown(squish_whitespace(text)))
        .withColumns(
            {
                "separator": separator,
                "month_first": is_valid_date("M", "D", "YYYY"),
                "day_first": is_valid_date("D", "M", "YYYY"),
            }
        )
        .dropna(subset="separator")
    )
    month_first = F.col("month_first")
    day_first = F.col("day_first")
    violation_count = F.when(
        F.col("separator") == "/", F.col("day_first_only")
    ).otherwise(F.col("month_first_only"))
    return (
        date_counts_df.groupBy("source_system", "separator")
        .agg(
            total("count", month_first & ~day_first).alias("month_first_only"),
            total("count", day_first & ~month_first).alias("day_first_only"),
            total("count", month_first & day_first).alias("either_way"),
            total("count", ~month_first & ~day_first).alias("neither_way"),
        )
        .withColumn(
            "contrary_share",
            F.try_divide(
                violation_count, F.col("month_first_only") + F.col("day_first_only")
            ),
        )
    )
