"""Suggest a region for orders that are missing one."""

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import most_frequent, has_text
from orderlens.models import HOLDOUT_FROM
from orderlens.operators.reshape import explode_rows
from orderlens.operators.skew import broadcast_or_salted_join
from orderlens.schema import ROW_ID
from orderlens.settings import DEFAULTS, Settings
from orderlens.sources.workspace import materialize

# Column sets used to infer the region, most predictive first. The final, empty level matches every order.
_BACKOFF_LEVELS = (("state", "city"), ("state",), ("city",), ("customer_id",), ())
_BACKOFF_KEYS = ("clue", "clue_value")

# A level with fewer matching training rows is used only if no other non-empty level meets this minimum.
_MIN_SUPPORT = 5


def _explode_backoff_levels(orders: DataFrame) -> DataFrame:
    def hash_level(columns: tuple[str, ...]) -> Column:
        all_present = reduce(
            and_, (has_text(F.col(name)) for name in columns), F.lit(True)
        )
        return F.when(all_present, F.xxhash64(F.lit(0), *columns))

    levels = explode_rows(
        _BACKOFF_KEYS,
        [(level, hash_level(columns)) for level, columns in enumerate(_BACKOFF_LEVELS)],
    )
    return orders.select(ROW_ID, "role", "region", levels).dropna(subset="clue_value")


def suggest_missing_region(
    deduplicated: DataFrame,
    holdout_from: date = HOLDOUT_FROM,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return a ``suggested_region`` and its ``confidence`` for rows without a region and for labelled holdout rows.

    The backoff model picks the most frequent training region for the row's city and state, falling back to its
    state, its city, its customer and finally all orders. The confidence is that region's smoothed share. ``role`` is
    unknown or holdout.
    """
    has_region = ~F.col("region").isin(settings.fill_value, "")
    role = (
        F.when(~has_region, "unknown")
        .when(F.col("order_date") >= holdout_from, "holdout")
        .otherwise("train")
    )
    orders = materialize(
        deduplicated.select(
            ROW_ID, role.alias("role"), "region", "state", "city", "customer_id"
        )
    )
    is_train = F.col("role") == "train"

    support = F.sum("count")
    is_global_fallback = F.col("clue") == len(_BACKOFF_LEVELS) - 1
    model = materialize(
        _explode_backoff_levels(orders.filter(is_train))
        .groupBy(*_BACKOFF_KEYS, "region")
        .count()
        .groupBy(*_BACKOFF_KEYS)
        .agg(
            most_frequent(F.col("region"), F.col("count")).alias("suggested_region"),
            ((F.max("count") + 0.5) / (support + 1)).alias("confidence"),
            (is_global_fallback | (support < _MIN_SUPPORT)).alias("is_weak"),
        )
    )
    return (
        broadcast_or_salted_join(
            _explode_backoff_levels(orders.filter(~is_train)),
            model,
            _BACKOFF_KEYS,
            spread_by=[ROW_ID],
            how="left",
        )
        .withColumn(
            "preference", F.when(F.isnotnull("confidence"), F.struct("is_weak", "clue"))
        )
        .groupBy(ROW_ID, "role", "region")
        .agg(
            *(
                F.min_by(name, "preference").alias(name)
                for name in ("suggested_region", "confidence")
            )
        )
    )
