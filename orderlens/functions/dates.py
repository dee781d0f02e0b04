"""Dates written in mixed layouts, and the fields derived from them."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.evaluation import evaluate_once
from orderlens.functions.text import squish_whitespace

# Regex for each part of a date layout.
_PART_PATTERNS = {"D": r"\d\d?", "M": r"\d\d?", "Mon": "[A-Za-z]{3}", "YYYY": r"\d{4}"}
_MONTH_NAMES = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"


@dataclass(frozen=True)
class DateLayout:
    """A date format made of ``D``, ``M`` or ``Mon``, and ``YYYY`` in any order, joined by the same separator.

    Strings are split by position instead of parsed with a date formatter, so results do not depend on the session's
    time zone, locale or parser policy, and non-matching strings incur no exception overhead.
    """

    parts: tuple[str, str, str]
    separator: str

    @classmethod
    def named(cls, name: str) -> "DateLayout":
        """Create a layout from a name such as ``D Mon YYYY`` or ``M/D/YYYY``."""
        match = re.fullmatch(r"([A-Za-z]+)([^A-Za-z0-9])([A-Za-z]+)\2([A-Za-z]+)", name)
        parts = match.group(1, 3, 4) if match else ()
        if set(parts) not in ({"D", "M", "YYYY"}, {"D", "Mon", "YYYY"}):
            raise ValueError(
                f"{name!r} is not a date layout: join D, M or Mon, and YYYY with one separator"
            )
        return cls(parts, match.group(2))

    def fits(self, normalized: Column) -> Column:
        """Return true if the whitespace-normalized text matches this layout, even if it is not a valid date."""
        pattern = re.escape(self.separator).join(
            _PART_PATTERNS[part] for part in self.parts
        )
        return normalized.contains(self.separator) & normalized.rlike(rf"\A{pattern}\z")

    def read(self, normalized: Column) -> Column:
        """Parse whitespace-normalized text with this layout, returning null if invalid. Years start at 0001."""
        first, first_two, last = (
            F.substring_index(normalized, self.separator, count) for count in (1, 2, -1)
        )
        fields = dict(
            zip(
                self.parts,
                (first, F.substring_index(first_two, self.separator, -1), last),
            )
        )
        month = (
            fields["M"]
            if "M" in fields
            else F.find_in_set(F.lower(fields["Mon"]), F.lit(_MONTH_NAMES))
        )
        iso = F.concat(
            fields["YYYY"], F.lit("-"), month.cast("string"), F.lit("-"), fields["D"]
        )
        return F.when(
            self.fits(normalized) & ~normalized.contains("0000"), iso.try_cast("date")
        )


def parse_date(text: Column, layouts: Sequence[str]) -> Column:
    """Parse text with the first layout that yields a valid date, or return null if none does."""
    return evaluate_once(
        squish_whitespace(text),
        lambda normalized: F.coalesce(
            *(DateLayout.named(name).read(normalized) for name in layouts)
        ),
    )


def parse_date_with_layout(text: Column, layouts: Sequence[str]) -> Column:
    """Parse text like ``parse_date``, but return a struct of the ``date`` and the matching ``layout``."""

    def try_parse(normalized: Column, name: str) -> Column:
        return evaluate_once(
            DateLayout.named(name).read(normalized),
            lambda date: F.when(
                date.isNotNull(),
                F.struct(date.alias("date"), F.lit(name).alias("layout")),
            ),
        )

    return evaluate_once(
        squish_whitespace(text),
        lambda normalized: F.coalesce(
            *(try_parse(normalized, name) for name in layouts)
        ),
    )


def swap_day_and_month(date: Column) -> Column:
    """Swap the day and month, returning null unless the result is a different valid date."""
    day, month = F.dayofmonth(date), F.month(date)
    return F.when((day <= 12) & (day != month), F.make_date(F.year(date), day, month))


def shipping_delay_days(ship_date: Column, order_date: Column) -> Column:
    """Return the days from order to shipment, which are negative if the ship date precedes the order date."""
    return F.datediff(ship_date, order_date).cast("bigint")


def order_month(order_date: Column) -> Column:
    """Return the month of the order, from 1 to 12."""
    return F.month(order_date).cast("bigint")


def order_year(order_date: Column) -> Column:
    """Return the year of the order."""
    return F.year(order_date).cast("bigint")


def month_index(year: Column, month: Column) -> Column:
    """Return the number of months since January of year 0, so that consecutive months differ by one."""
    return year * 12 + month - 1


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )
