"""Tests comparing the column functions with Python reference implementations. Malformed inputs are synthetic."""

import csv
import random
import string
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from orderlens.functions import display
from orderlens.functions.amounts import money_sum
from orderlens.functions.dates import (
    DateLayout,
    parse_date,
    swap_day_and_month,
    utc_date,
)
from orderlens.functions.delimited import split_fields
from orderlens.functions.display import (
    format_currency,
    format_percent,
    plain_decimal,
    plain_text_length,
)
from orderlens.functions.numbers import (
    is_percent_string,
    parse_fraction,
    parse_number,
    round_scaled,
)
from orderlens.functions.text import is_blank, tidy_text
from orderlens.reports.display import column_width_profile
from orderlens.settings import DEFAULTS
from tests.compare import evaluate, collect_rows
from tests.samples import csv_line

batch_test_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def assert_column_results(spark, function, expected: dict, arrow_type=None) -> None:
    assert (
        dict(zip(expected, evaluate(spark, function, list(expected), arrow_type)))
        == expected
    )


def reference_standardize_text(text: str) -> str:
    return " ".join(text.split()).title()


def test_tidy_text_examples(spark):
    examples = {
        "men's 3d-HUB": "Men'S 3D-Hub",
        "  nORTH ": "North",
        "a\xa0\r\nb\x1f": "A B",
        " \t": "",
        None: None,
    }
    assert_column_results(spark, tidy_text, examples)


def test_tidy_text_on_all_short_character_combinations(spark):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("aA é-1\t", repeat=length)
    ]
    assert_column_results(
        spark, tidy_text, {text: reference_standardize_text(text) for text in texts}
    )


def test_tidy_text_across_unicode_scripts(spark):
    code_points = (
        *range(0x530),
        *range(0x1E00, 0x2190),
        0x3000,
        0x7BB1,
        0xFB01,
        0x10428,
        0x1F4E6,
    )
    # Skip two letters that gained uppercase forms in Unicode 16, which Spark supports but Python 3.13 does not.
    chars = [char for char in map(chr, code_points) if char not in "ƛɤ"]
    texts = [
        text
        for char in chars
        for text in (char, f"{char}X", f"A{char}", f"x{char}{char}y")
    ]
    assert_column_results(
        spark, tidy_text, {text: reference_standardize_text(text) for text in texts}
    )
    assert_column_results(spark, is_blank, {char: char.isspace() for char in chars})


def test_long_strings_are_not_truncated(spark):
    texts = ["Word-1 " * 50_000 + "End", "wORD  " * 50_000]
    assert evaluate(spark, tidy_text, texts) == [
        reference_standardize_text(text) for text in texts
    ]
    assert evaluate(spark, split_fields, ['"' + 'a""' * 50_000 + '",b']) == [
        ['a"' * 50_000, "b"]
    ]


def test_parse_fraction(spark):
    valid_cases = {
        "0.2": 0.2,
        ".5": 0.5,
        "5.": 5,
        "70": 70,
        "15E-2": 0.15,
        " +0.1\xa0": 0.1,
    }
    valid_cases |= {" 15 % ": 0.15, "-5%%": -0.05}
    invalid_inputs = [
        None,
        "",
        "%",
        ".",
        "abc%",
        "10% off",
        "1 0",
        "10 % %",
        "0,15",
        "1d",
        "0x1p3",
        "inf",
        "1e999",
        "٣",
    ]
    assert_column_results(
        spark, parse_fraction, valid_cases | dict.fromkeys(invalid_inputs)
    )
    assert_column_results(
        spark, parse_number, {" 3 ": 3, "3%": None, "3 pcs": None, "$1,200.00": None}
    )
    assert_column_results(
        spark,
        is_percent_string,
        {"abc%\n": True, "%": True, "10% off": False, "0.1": False, None: False},
    )


def test_round_scaled_matches_numpy_rounding(spark):
    values = [
        1.015,
        2.675,
        0.125,
        -0.125,
        *(np.random.default_rng(1).integers(-(10**7), 10**7, 20_000) / 1000),
    ]
    assert (
        evaluate(spark, lambda v: round_scaled(v, 2), values, pa.float64())
        == np.round(values, 2).tolist()
    )


def test_money_sum_avoids_floating_point_error(spark):
    assert evaluate(
        spark, money_sum, [1e18, 0.01, -1e18, None, *[0.1] * 10], pa.float64()
    ) == [1.01]
    assert evaluate(spark, money_sum, [None], pa.float64()) == [0.0]


def test_money_sum_includes_very_large_amounts(spark):
    assert evaluate(spark, money_sum, [1e27, 5.0, float("nan")], pa.float64()) == [
        pytest.approx(1e27)
    ]
    assert evaluate(
        spark, money_sum, [1e300, 8.9e25, 0.07, -8.9e25, -1e300], pa.float64()
    ) == [0.07]


def test_parse_date_in_every_layout(spark):
    month_names = "Jan FEB mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
    expected = {}
    for year, month, day in product(
        (0, 1, 1582, 1900, 2011, 2024, 9999), range(14), range(33)
    ):
        try:
            expected_date = date(year, month, day)
        except ValueError:
            expected_date = None
        month_name = month_names[month - 1] if 1 <= month <= 12 else "Anf"
        texts = (
            f" {day}\xa0 {month_name} {year:04}",
            f"{month}/{day:02}/{year:04}",
            f"{day}-{month}-{year:04}\n",
        )
        expected |= dict.fromkeys(
            (*texts, f"{year:04}-{month:02}-{day}"), expected_date
        )
    invalid_inputs = [
        None,
        "",
        "3/9/25",
        "9 March 2025",
        "2025-03-09 00:00",
        "2025-03-09T",
    ]
    invalid_inputs += ["3.9.2025", "3/9-2025", "003/9/2025"]
    assert_column_results(
        spark,
        lambda text: parse_date(text, DEFAULTS.date_layouts),
        expected | dict.fromkeys(invalid_inputs),
    )


def test_parse_date_falls_back_to_next_layout(spark):
    expected = {
        "3/9/2025": date(2025, 3, 9),
        "25/3/2025": date(2025, 3, 25),
        "2025.Mar.1": date(2025, 3, 1),
    }
    assert_column_results(
        spark,
        lambda text: parse_date(text, ["M/D/YYYY", "D/M/YYYY", "YYYY.Mon.D"]),
        expected,
    )


@pytest.mark.parametrize("name", ["D/M", "D/M-YYYY", "D/D/YYYY", "D/M/YY"])
def test_rejects_invalid_date_layouts(name):
    with pytest.raises(ValueError, match="not a date layout"):
        DateLayout.named(name)


def test_swap_day_and_month(spark):
    expected = {
        date(2025, 3, 9): date(2025, 9, 3),
        date(2025, 3, 3): None,
        date(2025, 3, 13): None,
        None: None,
    }
    assert_column_results(spark, swap_day_and_month, expected, pa.date32())


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2026, 1, 1, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
    ]
    assert_column_results(
        spark, utc_date, {ts: ts.date() for ts in timestamps}, pa.timestamp("us", "UTC")
    )


def test_display_format_examples(spark):
    currency_cases = {
        1234.5: "$1,234.50",
        -1234.5: "($1,234.50)",
        0.0: "-",
        0.001: "$0.00",
        1.005: "$1.01",
        None: None,
    }
    assert_column_results(spark, format_currency, currency_cases, pa.float64())
    assert_column_results(
        spark,
        format_percent,
        {0.1235: "12.4%", -12.5: "-1250.0%", -0.0004: "0.0%", None: None},
        pa.float64(),
    )
    assert_column_results(
        spark,
        plain_decimal,
        {-0.0: "0", 100.0: "100", 1e7: "10000000", -1.25e-5: "-0.0000125"},
        pa.float64(),
    )


def test_plain_decimal_uses_shortest_round_trip_representation(spark):
    values = [
        1e23,
        2e23,
        2.0**-44,
        2.0**63,
        5e-324,
        1.7976931348623157e308,
        2.82879384806159e17,
    ]
    assert_column_results(
        spark,
        plain_decimal,
        {value: f"{Decimal(repr(value)).normalize():f}" for value in values},
        pa.float64(),
    )


def test_display_formats_match_decimal_arithmetic(spark):
    rng = random.Random(3)
    values = [
        float(f"{rng.randrange(1, 10**7)}e{rng.randrange(-12, 8)}") for _ in range(5000)
    ]
    decimals = {value: Decimal(repr(value)) for value in values}
    currency_cases = {
        value: f"${number.quantize(Decimal('0.01'), ROUND_HALF_UP):,}"
        for value, number in decimals.items()
    }
    percent_cases = {
        value: f"{(number * 100).quantize(Decimal('0.1'), ROUND_HALF_UP)}%"
        for value, number in decimals.items()
    }
    assert_column_results(spark, format_currency, currency_cases, pa.float64())
    assert_column_results(spark, format_percent, percent_cases, pa.float64())
    assert_column_results(
        spark,
        plain_decimal,
        {value: f"{number.normalize():f}" for value, number in decimals.items()},
        pa.float64(),
    )


def test_currency_format_and_column_width_avoid_double_to_string_for_typical_amounts(
    spark, monkeypatch
):
    def raise_on_conversion(*args):
        return F.raise_error("A double was printed").cast("string")

    monkeypatch.setattr(F, "format_number", raise_on_conversion)
    monkeypatch.setattr(display, "plain_decimal", raise_on_conversion)
    currency_cases = {
        999.995: "$1,000.00",
        -1002.05: "($1,002.05)",
        0.0049: "$0.00",
        999998.9999: "$999,999.00",
    }
    assert_column_results(spark, format_currency, currency_cases, pa.float64())
    assert collect_rows(
        column_width_profile(
            spark.createDataFrame(pa.table({"v": list(currency_cases)}))
        )
    ) == [("v", 11, 14)]


def test_plain_text_length_matches_decimal_arithmetic(spark):
    rng = random.Random(4)
    significands = [
        rng.randrange(-(10**num_digits), 10**num_digits)
        for num_digits in range(1, 16)
        for _ in range(400)
    ]
    values = [
        float(f"{significand}e{rng.randrange(-7, 2)}") for significand in significands
    ]
    lengths = {
        value: len(f"{Decimal(repr(value)).normalize():f}")
        for value in (*values, 1e11, 1.7e308)
    }
    assert_column_results(
        spark,
        lambda value: plain_text_length(value, DoubleType()),
        {-0.0: 1, None: None, **lengths},
        pa.float64(),
    )


@batch_test_settings
@given(
    st.lists(st.lists(st.text('",\\ é' + string.digits), min_size=1), min_size=20),
    st.booleans(),
)
def test_split_fields_round_trips_quoted_fields(spark, records, quote_all):
    assert (
        evaluate(
            spark, split_fields, [csv_line(record, quote_all) for record in records]
        )
        == records
    )


def test_split_fields_accepts_valid_and_rejects_malformed_lines(spark):
    def reference_split_fields(line: str) -> list[str] | None:
        """Return the parsed fields if some valid quoting of them reproduces the line, otherwise None."""
        fields = next(csv.reader([line])) or [""]
        quoting_variants = product(
            *(
                {csv_line([field]), csv_line([field], quote_all=True)}
                for field in fields
            )
        )
        return fields if line in map(",".join, quoting_variants) else None

    lines = [
        "".join(chars) for length in range(8) for chars in product('a,"', repeat=length)
    ]
    assert_column_results(
        spark, split_fields, {line: reference_split_fields(line) for line in lines}
    )
