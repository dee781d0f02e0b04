"""Detect orders that pass every quality rule but are outliers within their peer groups."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import finite_or_null
from orderlens.operators.extracts import is_flagged
from orderlens.operators.skew import broadcast_or_salted_join
from orderlens.schema import ROW_ID
from orderlens.sources.workspace import materialize

_FEATURES = ("price", "cost", "quantity", "discount", "delay")
# Each feature is standardized within the first of its peer groups in which the order has enough peers.
_FEATURES_BY_PEER_GROUP = {
    "product_name": ("price", "cost"),
    "sub_category": ("price", "cost"),
    "segment": ("quantity", "discount"),
    "ship_mode": ("delay",),
}

_MIN_PEERS = 20
_MIN_SPREAD = 0.05
# The distance between the first and last decile of a normal distribution, in standard deviations.
_INTERDECILE_RANGE_SIGMAS = 2.563
# Z-scores are clipped to this magnitude when estimating their covariance, so that outliers do not dominate it.
_Z_SCORE_CLIP = 3.0
_MIN_VARIANCE = 0.05


def _build_features() -> dict[str, Column]:
    """Build features, using log scales so ratios become distances. ``asinh`` is log-like but accepts values <= 0."""
    list_price = F.col("quantity") * F.col("unit_price")
    return {
        "price": F.asinh(F.col("unit_price") * 100),
        "cost": F.asinh(F.try_divide("cost", list_price) * 100),
        "quantity": F.asinh("quantity"),
        "discount": F.col("cleaned_discount"),
        "delay": F.log1p(F.col("shipping_delay_days") / 7),
    }


def _peer_percentiles(feature: str, group_col: str) -> Column:
    return F.percentile_approx(feature, [0.1, 0.5, 0.9], accuracy=1000).alias(
        f"{feature}_by_{group_col}"
    )


def _to_robust_z_scores(orders: DataFrame) -> DataFrame:
    """Replace each feature with its robust z-score in its peer group, or over all orders if the group is too small."""
    global_stats = orders.agg(
        *(_peer_percentiles(feature, "all") for feature in _FEATURES)
    ).first()
    with_stats = orders
    for group_col, features in _FEATURES_BY_PEER_GROUP.items():
        peer_stats = orders.groupBy(group_col).agg(
            F.count("*").alias("peers"),
            *(_peer_percentiles(feature, group_col) for feature in features),
        )
        peer_stats = materialize(
            peer_stats.filter(F.col("peers") >= _MIN_PEERS).drop("peers")
        )
        with_stats = broadcast_or_salted_join(
            with_stats, peer_stats, [group_col], spread_by=[ROW_ID], how="left"
        )

    def z_score(feature: str) -> Column:
        peer_stat_cols = [
            f"{feature}_by_{group_col}"
            for group_col, features in _FEATURES_BY_PEER_GROUP.items()
            if feature in features
        ]
        percentiles = F.coalesce(
            *peer_stat_cols, F.lit(global_stats[f"{feature}_by_all"])
        )
        scale = F.greatest(
            (percentiles[2] - percentiles[0]) / _INTERDECILE_RANGE_SIGMAS,
            F.lit(_MIN_SPREAD),
        )
        return F.coalesce((F.col(feature) - percentiles[1]) / scale, F.lit(0.0))

    return with_stats.withColumns({feature: z_score(feature) for feature in _FEATURES})


def _mahalanobis(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return each row's Mahalanobis distance from the origin, with the covariance estimated from clipped values."""
    clipped = [
        F.least(F.greatest(name, F.lit(-_Z_SCORE_CLIP)), F.lit(_Z_SCORE_CLIP))
        for name in columns
    ]
    moments = df.agg(*(F.avg(x * y) for x in clipped for y in clipped)).first()
    covariance = np.array([moment or 0.0 for moment in moments]).reshape(
        len(columns), -1
    )
    whitening = np.linalg.inv(
        np.linalg.cholesky(covariance + _MIN_VARIANCE * np.eye(len(columns)))
    )
    whitened = [
        sum(
            F.col(name) * float(weight) for name, weight in zip(columns, axis) if weight
        )
        for axis in whitening
    ]
    return F.sqrt(sum(component**2 for component in whitened))


def score_order_anomalies(deduplicated: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Compute an anomaly score for every unflagged order from its price, cost, quantity, discount and delay.

    ``score`` is a distance in standard deviations; typical orders score about 2. Each feature's signed z-score is also
    returned, and ``main_reason`` names the largest in magnitude. A feature that cannot be computed gets a z-score of 0.
    """
    features = [
        finite_or_null(value).alias(feature)
        for feature, value in _build_features().items()
    ]
    orders = _to_robust_z_scores(
        materialize(
            deduplicated.filter(~is_flagged()).select(
                ROW_ID, "order_id", *_FEATURES_BY_PEER_GROUP, *features
            )
        )
    )
    max_deviation = F.greatest(
        *(
            F.struct(F.abs(feature).alias("size"), F.lit(feature).alias("trait"))
            for feature in _FEATURES
        )
    )
    return orders.withColumn("score", _mahalanobis(orders, _FEATURES)).select(
        ROW_ID,
        "order_id",
        "score",
        (F.col("score") > threshold).alias("is_unusual"),
        max_deviation["trait"].alias("main_reason"),
        *(F.col(feature).alias(f"{feature}_deviation") for feature in _FEATURES),
    )
