"""Locale-independent formatting of values for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

from orderlens.functions.evaluation import evaluate_once

# Most amounts and ratios have at most four decimal places and can be formatted with integer arithmetic, which is far
# cheaper than casting a double to string. Below the limit they have at most 15 digits, so this yields their shortest
# decimal representation.
_FAST_PATH_PLACES = 4
_FAST_PATH_SCALE = 10**_FAST_PATH_PLACES
_FAST_PATH_LIMIT = 1e11


def _fits_fast_path(number: Column, limit: float = _FAST_PATH_LIMIT) -> Column:
    return (F.abs(number) < limit) & (
        F.rint(number * float(_FAST_PATH_SCALE)) / _FAST_PATH_SCALE == number
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _to_scaled_magnitude(number: Column, places: int) -> Column:
    """Return ``abs(number) * 10**places`` rounded half up to an integer. The number must fit the fast path."""
    step = 10 ** (_FAST_PATH_PLACES - places)
    return _integer_divide(
        F.floor(F.abs(number) * float(_FAST_PATH_SCALE) + 0.5) + step // 2, step
    )


def _last_digits(integer: Column, count: int) -> Column:
    return F.lpad((integer % 10**count).cast("string"), count, "0")


def _format_grouped_dollars(cents: Column) -> Column:
    """Format cents as ``1,234.50``. The amount must be under a million dollars."""
    dollars = _integer_divide(cents, 100)
    with_separator = F.concat(
        _integer_divide(dollars, 1000).cast("string"),
        F.lit(","),
        _last_digits(dollars, 3),
    )
    integer_part = F.when(dollars < 1000, dollars.cast("string")).otherwise(
        with_separator
    )
    return F.concat(integer_part, F.lit("."), _last_digits(cents, 2))


def format_currency(dollars: Column) -> Column:
    """Format dollars as ``$1,234.50`` when positive, ``($1,234.50)`` when negative and ``-`` when exactly zero.

    The cast to decimal uses the number's shortest decimal representation and rounds half away from zero,
    so 1.005 gives $1.01.
    """
    magnitude = F.abs(dollars)
    digits = F.coalesce(
        F.when(
            _fits_fast_path(magnitude, limit=999_999),
            _format_grouped_dollars(_to_scaled_magnitude(magnitude, 2)),
        ),
        F.format_number(magnitude.try_cast("decimal(38,2)"), 2),
        F.format_number(magnitude, 2),
    )
    return (
        F.when(dollars > 0, F.concat(F.lit("$"), digits))
        .when(dollars < 0, F.concat(F.lit("($"), digits, F.lit(")")))
        .when(dollars.isNotNull(), "-")
    )


def format_percent(ratio: Column) -> Column:
    """Format a ratio as ``12.3%``, with one decimal place and no thousands separator, rounding half away from zero."""
    tenths = _to_scaled_magnitude(ratio, 3)
    sign = F.when((ratio < 0) & (tenths > 0), "-").otherwise("")
    fast_path_text = F.concat(
        sign,
        _integer_divide(tenths, 10).cast("string"),
        F.lit("."),
        _last_digits(tenths, 1),
    )
    decimal_text = (
        (ratio.try_cast("decimal(34,3)") * 100).cast("decimal(34,1)").cast("string")
    )
    overflow_text = F.concat(plain_decimal(ratio * 100), F.lit(".0"))
    return F.concat(
        F.coalesce(
            F.when(_fits_fast_path(ratio), fast_path_text), decimal_text, overflow_text
        ),
        F.lit("%"),
    )


def format_date(date: Column) -> Column:
    """Format a date as ``yyyy-mm-dd``."""
    return date.cast("string")


def _expand_scientific_notation(scientific: Column) -> Column:
    """Convert a string such as ``1.25E+07`` or ``1E-04`` to plain decimal notation."""
    exponent = F.substring_index(scientific, "E", -1).cast("int")
    digits = F.regexp_replace(scientific, r"\.|0*E.*", "")
    integer_part = F.rpad(digits, exponent + 1, "0")
    fractional_part = F.substr(digits, exponent + 2)
    return (
        F.when(
            exponent < 0,
            F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits),
        )
        .when(fractional_part == "", integer_part)
        .otherwise(F.concat_ws(".", integer_part, fractional_part))
    )


def _shortest_scientific(size: Column) -> Column:
    """Return the shortest scientific notation that round-trips to the same double.

    Java's own string conversion can produce extra digits, as it does for 1e23.
    """
    patterns = F.transform(
        F.sequence(F.lit(0), F.lit(16)),
        lambda places: F.format_string("%%.%dE", places),
    )
    candidates = F.transform(patterns, lambda pattern: F.printf(pattern, size))
    return F.get(F.filter(candidates, lambda text: text.cast("double") == size), 0)


def plain_decimal(number: Column) -> Column:
    """Format a double in its shortest decimal form, with no exponent, thousands separator or trailing ``.0``."""
    unsigned_text = evaluate_once(
        F.abs(number).cast("string"),
        lambda text: F.when(
            text.contains("E"),
            evaluate_once(
                _shortest_scientific(text.cast("double")), _expand_scientific_notation
            ),
        )
        .when(text.endswith(".0"), F.substring_index(text, ".", 1))
        .otherwise(text),
    )
    return F.concat(F.when(number < 0, "-").otherwise(""), unsigned_text)


def to_plain_text(value: Column, data_type: DataType) -> Column:
    """Convert a value of any type to an unformatted string."""
    return (
        plain_decimal(value)
        if isinstance(data_type, DoubleType)
        else value.cast("string")
    )


def plain_text_length(value: Column, data_type: DataType) -> Column:
    """Return the length of the ``to_plain_text`` result, skipping the string conversion for most doubles."""
    text_length = F.length(to_plain_text(value, data_type))
    if not isinstance(data_type, DoubleType):
        return text_length
    units = _to_scaled_magnitude(value, _FAST_PATH_PLACES)
    fraction_length = F.when(units % _FAST_PATH_SCALE == 0, 0)
    for places in range(1, _FAST_PATH_PLACES + 1):
        fraction_length = fraction_length.when(
            units % 10 ** (_FAST_PATH_PLACES - places) == 0, places + 1
        )
    int_length = F.octet_length(_integer_divide(units, _FAST_PATH_SCALE).cast("string"))
    return F.when(
        _fits_fast_path(value), (value < 0).cast("int") + int_length + fraction_length
    ).otherwise(text_length)
