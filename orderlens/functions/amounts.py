"""Row-level sales, profit and margin, and fixed-point aggregates that do not depend on summation order."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from orderlens.functions.numbers import round_scaled

MONEY_PLACES = 2
RATIO_PLACES = 4

_EXACT_DECIMAL_LIMIT = 9e27


def calculated_sales(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """Compute net sales, rounded to the cent. Invalid discounts are applied as is."""
    return round_scaled((quantity * unit_price) * (1.0 - discount), MONEY_PLACES)


def calculated_profit(sales: Column, cost: Column) -> Column:
    """Compute sales minus the row's total cost, rounded to the cent."""
    return round_scaled(sales - cost, MONEY_PLACES)


def profit_margin(profit: Column, sales: Column) -> Column:
    """Compute profit divided by sales to four decimal places, or null if sales are zero or null."""
    return round_scaled(F.try_divide(profit, sales), RATIO_PLACES)


def reporting_gap(reported: Column, calculated: Column) -> Column:
    """Compute the reported amount minus the calculated amount, rounded to the cent."""
    return round_scaled(reported - calculated, MONEY_PLACES)


@dataclass(frozen=True)
class FixedPointAmount:
    """An amount in integer cents or basis points, held in two parts that are summed separately and then combined.

    Values of up to 28 digits are stored as decimals in ``exact``. Larger values overflow to ``vast`` as doubles.
    """

    exact: Column
    vast: Column

    @classmethod
    def of(cls, value: Column, scale: int) -> Self:
        """Convert a number to fixed point with ``scale`` decimal places. NaN is treated as null."""
        units = F.rint(value * float(10**scale))
        # Casting through bigint avoids the slow, string-based conversion from double to decimal.
        decimal = F.coalesce(
            units.try_cast("bigint").cast("decimal(28,0)"),
            units.try_cast("decimal(28,0)"),
        )
        fits_decimal = F.abs(units) < _EXACT_DECIMAL_LIMIT
        return cls(
            F.when(fits_decimal, decimal),
            F.when(~fits_decimal & ~F.isnan(units), units),
        )

    @staticmethod
    def column_names(name: str) -> tuple[str, str]:
        """Return the names of the exact and overflow columns for the amount called ``name``."""
        return name, f"vast_{name}"

    @classmethod
    def stored(cls, name: str) -> Self:
        """Build an amount from the columns produced by ``named``."""
        return cls(*map(F.col, cls.column_names(name)))

    def named(self, name: str) -> list[Column]:
        """Return both parts as aliased columns."""
        return [
            part.alias(column)
            for part, column in zip((self.exact, self.vast), self.column_names(name))
        ]

    def total(
        self, condition: Column | None = None, over: WindowSpec | None = None
    ) -> Self:
        """Sum the amount, optionally filtered by ``condition`` or over a window. An empty sum is 0."""
        sums = [
            F.sum(part if condition is None else F.when(condition, part))
            for part in (self.exact, self.vast)
        ]
        return FixedPointAmount(
            *(
                F.coalesce(part if over is None else part.over(over), F.lit(0))
                for part in sums
            )
        )

    def __sub__(self, other: Self) -> Self:
        return FixedPointAmount(self.exact - other.exact, self.vast - other.vast)

    def as_double(self) -> Column:
        """Add both parts as a double, treating nulls as 0."""
        return F.coalesce(self.exact.cast("double"), F.lit(0.0)) + F.coalesce(
            self.vast, F.lit(0.0)
        )


def to_cents(dollars: Column) -> FixedPointAmount:
    """Convert dollars to integer cents."""
    return FixedPointAmount.of(dollars, MONEY_PLACES)


def to_basis_points(ratio: Column) -> FixedPointAmount:
    """Convert a ratio with four decimal places to integer basis points."""
    return FixedPointAmount.of(ratio, RATIO_PLACES)


def to_dollars(cents: FixedPointAmount) -> Column:
    """Convert a total in cents to dollars. An empty total is 0."""
    return cents.as_double() / float(10**MONEY_PLACES)


def mean_ratio(basis_points: FixedPointAmount, count: Column) -> Column:
    """Average ``count`` ratios from their total in basis points using a single division; null if ``count`` is 0."""
    return F.try_divide(basis_points.as_double(), count * float(10**RATIO_PLACES))


def money_sum(dollars: Column) -> Column:
    """Sum the non-null amounts, exact to the cent. An empty sum is 0."""
    return to_dollars(to_cents(dollars).total())
