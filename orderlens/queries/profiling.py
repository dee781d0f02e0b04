"""Queries that profile the source data and the changes made by cleaning."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.analysis import dates, estimates, profiles
from orderlens.queries import inputs
from orderlens.reports import display


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: missing values by type, distinct values, lengths and ranges."""
    return profiles.profile_raw_columns(inputs.load_raw_orders(spark, data_dir))


def text_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw variants that map to each standardized text value."""
    return profiles.find_text_variants(inputs.load_scanned_orders(spark, data_dir))


def cell_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every cell changed by cleaning, with its before and after values."""
    return profiles.build_cell_change_log(inputs.load_raw_orders(spark, data_dir))


def column_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum value length and display width of each column in the cleaned table."""
    return display.column_width_profile(inputs.load_cleaned_orders(spark, data_dir))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: ids and names that account for a disproportionate share of rows."""
    return estimates.approx_frequent_keys(inputs.load_checked_orders(spark, data_dir))


def date_layout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order and ship dates by format, with the date range for each format."""
    return dates.profile_date_layouts(inputs.load_scanned_orders(spark, data_dir))


def ambiguous_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose dates would parse differently with day and month swapped."""
    return dates.find_ambiguous_dates(inputs.load_scanned_orders(spark, data_dir))


def date_convention_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per source system, that slash-separated dates are month-first and hyphenated dates are day-first."""
    return dates.check_date_conventions(inputs.feed(spark, data_dir))
