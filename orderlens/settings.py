"""Audit thresholds and cleaning options, configurable per run."""

import math
from dataclasses import dataclass
from enum import StrEnum

from orderlens.functions.dates import DateLayout

# Strings that spreadsheets and export tools use to represent missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


class ConflictRule(StrEnum):
    """Rule for detecting conflicts among rows with the same order id. Repeated letters denote exact duplicates."""

    LONE_VERSION = "lone_version"
    """The id has multiple rows and at least one has no exact duplicate: AB and AAB conflict, AABB does not."""

    ANY_DIFFERENCE = "any_difference"
    """The id has more than one distinct version, so AABB also conflicts."""


@dataclass(frozen=True)
class Settings:
    """Configuration for cleaning and validating orders.

    Attributes:
        high_discount: A discount strictly above this fraction is flagged as unusually high.
        mismatch_tolerance: Maximum allowed difference between reported and recalculated amounts, in dollars.
        fill_value: Replacement for a missing region, ship mode or source system.
        date_layouts: Accepted date formats; the first that parses to a valid date is used.
        conflict_rule: Rule for detecting conflicts among rows with the same order id.
        missing_markers: Strings treated as null. Matched exactly, before any trimming.
        placeholder_order_ids: Sentinel values that sources use for a missing id. They cannot be used as upsert keys.
    """

    high_discount: float = 0.5
    mismatch_tolerance: float = 0.01
    fill_value: str = "Unknown"
    date_layouts: tuple[str, ...] = ("D Mon YYYY", "M/D/YYYY", "D-M-YYYY", "YYYY-M-D")
    conflict_rule: ConflictRule = ConflictRule.LONE_VERSION
    missing_markers: tuple[str, ...] = MISSING_MARKERS
    placeholder_order_ids: tuple[str, ...] = ("ORD-0000-0000000000",)

    def __post_init__(self) -> None:
        for name in ("date_layouts", "missing_markers", "placeholder_order_ids"):
            object.__setattr__(self, name, tuple(getattr(self, name)))
        object.__setattr__(self, "conflict_rule", ConflictRule(self.conflict_rule))
        if not math.isfinite(self.high_discount):
            raise ValueError("high_discount must be a finite fraction")
        if not self.mismatch_tolerance >= 0:
            raise ValueError("mismatch_tolerance must be zero or more")
        if not self.date_layouts:
            raise ValueError("date_layouts must name at least one layout")
        for layout in self.date_layouts:
            DateLayout.named(layout)


DEFAULTS = Settings()
