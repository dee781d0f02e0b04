"""Predict the risk that an order is cancelled or returned, using only features known at order time."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.models import HOLDOUT_FROM
from orderlens.models.classifier import TRAIN, with_group_effect, with_probability
from orderlens.schema import COMPLETED, LOST_ORDER_STATUSES, ROW_ID
from orderlens.sources.workspace import materialize

_CATEGORICAL_FEATURES = ("category", "sub_category", "segment", "region", "ship_mode")

# Expected magnitude, in log odds, of the per-customer effect after controlling for order features.
_ACCOUNT_PRIOR_SCALE = 0.2


def _order_of_magnitude(col_name: str) -> Column:
    return F.rint(F.log10(F.greatest(F.col(col_name), F.lit(1.0))))


def predict_non_completion_risk(
    deduplicated: DataFrame, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Return each deduplicated row's ``risk``, ``label`` and ``role`` (train, holdout or unlabelled).

    Statuses, shipment timing, reported amounts and flags are excluded from the features. A missing discount is
    treated as zero, because whether the audit imputed it depends on the reported amounts.
    """
    status = F.col("order_status")
    label = (
        F.when(status.isin(*LOST_ORDER_STATUSES), 1)
        .when(status == COMPLETED, 0)
        .cast("bigint")
    )
    role = (
        F.when(label.isNull(), "unlabelled")
        .when(F.col("order_date") >= holdout_from, "holdout")
        .otherwise(TRAIN)
    )
    discount = F.least(F.greatest("cleaned_discount", F.lit(0.0)), F.lit(1.0))
    binned_features = {
        "discount_tenths": F.rint(discount * 10),
        "price_magnitude": _order_of_magnitude("unit_price"),
        "quantity_magnitude": _order_of_magnitude("quantity"),
    }
    orders = materialize(
        deduplicated.withColumns(
            {"role": role, "label": label, **binned_features}
        ).select(
            ROW_ID,
            "role",
            "label",
            "customer_id",
            *_CATEGORICAL_FEATURES,
            *binned_features
        )
    )
    scored = with_probability(
        orders, [*_CATEGORICAL_FEATURES, *binned_features], "risk"
    )
    scored = with_group_effect(
        scored, "customer_id", "risk", ROW_ID, _ACCOUNT_PRIOR_SCALE
    )
    return scored.select(ROW_ID, "role", "label", "risk")
