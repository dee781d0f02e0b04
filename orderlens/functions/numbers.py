"""Column expressions for parsing and rounding numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.evaluation import evaluate_once
from orderlens.functions.text import WHITE_SPACE

# Stricter than Spark's cast, which also accepts "1d", "0x1p3" and "inf".
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_PADDING_PATTERN = f"{WHITE_SPACE}*+"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def _parse_leading_number(text: Column, suffix: str) -> Column:
    number_text = F.regexp_extract(
        text, rf"\A{_PADDING_PATTERN}({_NUMBER_PATTERN}){_PADDING_PATTERN}{suffix}\z", 1
    )
    number = evaluate_once(number_text, lambda x: F.when(x != "", x.cast("double")))
    return evaluate_once(number, finite_or_null)


def parse_number(text: Column) -> Column:
    """Parse a decimal number, ignoring surrounding whitespace. Return null for anything else, such as ``3 pcs``."""
    return _parse_leading_number(text, suffix="")


def parse_fraction(text: Column) -> Column:
    """Parse ``0.2`` as 0.2 and ``70%`` as 0.7, without clamping. Return null for unparseable text."""
    number = _parse_leading_number(text, suffix=f"%*+{_PADDING_PATTERN}")
    return number / F.when(text.contains("%"), 100.0).otherwise(1.0)


def is_percent_string(text: Column) -> Column:
    """Check whether the trimmed text ends in a percent sign, even if it is unparseable. Never returns null."""
    return text.isNotNull() & text.contains("%") & text.rlike(rf"%{_PADDING_PATTERN}\z")


def round_scaled(number: Column, decimals: int) -> Column:
    """Scale by a power of ten, round half to even and scale back, all in double precision.

    This rounds the binary floating-point value, so 1.015 gives 1.01 where ``round`` and ``bround`` give 1.02.
    Adding zero normalizes negative zero.
    """
    scale = float(10**decimals)
    return F.rint(number * scale) / scale + 0.0
