"""Quoting for column names that come from input data."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    escaped = name.replace("`", "``")
    return F.col(f"`{escaped}`")
