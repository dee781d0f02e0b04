"""Predict which queued rows a reviewer is likely to drop, based on past review decisions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.analysis.review import DROP, needs_review, get_latest_binding_decisions
from orderlens.models.classifier import TRAIN, with_probability
from orderlens.operators.rules import RULES
from orderlens.operators.versions import has_usable_order_id
from orderlens.schema import ROW_ID
from orderlens.settings import DEFAULTS, Settings
from orderlens.sources.workspace import materialize

DECISIONS_HOLDOUT_FROM = datetime(2026, 2, 8, tzinfo=UTC)


def predict_review_drop(
    deduplicated: DataFrame,
    decisions: DataFrame,
    holdout_from: datetime = DECISIONS_HOLDOUT_FROM,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each reviewed or queued row's ``drop_probability``, ``label`` and ``role`` (train, holdout or queued).

    The features are the row's quality flags and whether another version with the same valid order id exists.
    An interaction term lets a sales mismatch have a different effect on rows that have other versions.
    """
    has_other_version = (F.col("version_count") > 1) & has_usable_order_id(settings)
    conflict_features = {
        "has_rival": has_other_version,
        "unreconciled_rival": has_other_version & F.col("sales_mismatch_vs_reported"),
    }
    feature_cols = [*RULES, *conflict_features]
    label = (F.col("verdict") == DROP).cast("bigint")
    role = (
        F.when(label.isNull(), "queued")
        .when(F.col("reviewed_at") >= holdout_from, "holdout")
        .otherwise(TRAIN)
    )
    features_df = materialize(
        deduplicated.withColumns(conflict_features)
        .join(get_latest_binding_decisions(decisions), ROW_ID, "left")
        .filter(label.isNotNull() | needs_review())
        .select(ROW_ID, role.alias("role"), label.alias("label"), *feature_cols)
    )
    return with_probability(features_df, feature_cols, "drop_probability").drop(
        *feature_cols
    )
