"""Logistic regression that handles null and unseen feature values, and small or empty training sets."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.skew import broadcast_or_salted_join
from orderlens.sources.workspace import materialize

TRAIN = "train"


def with_probability(
    df: DataFrame,
    feature_cols: Sequence[str],
    output_col: str,
    prior_scale: float = 0.5,
    num_features: int = 2**18,
) -> DataFrame:
    """Fit on the rows whose ``role`` is ``TRAIN`` and add each row's predicted probability of ``label`` 1.

    Training rows are pre-aggregated by label and features, so the solver iterates over distinct combinations
    rather than individual orders. The probability is null if there are no training rows.

    Args:
        df: Input rows. Read twice, so it should be materialized.
        feature_cols: Categorical feature columns; numeric features should be bucketed into a few bins.
        output_col: Name of the probability column to add.
        prior_scale: Expected coefficient magnitude, in log odds. Smaller values regularize more strongly.
        num_features: Number of hash buckets. Every feature value, however rare, is hashed to one of them.
    """
    train_df = materialize(
        df.filter(F.col("role") == TRAIN).groupBy("label", *feature_cols).count()
    )
    num_examples, num_positives = train_df.agg(
        F.sum("count"), F.sum(F.col("count") * F.col("label"))
    ).first()
    if not num_examples:
        return df.withColumn(output_col, F.lit(None).cast("double"))
    if num_positives in (0, num_examples):
        return df.withColumn(
            output_col, F.lit((num_positives + 1) / (num_examples + 2))
        )

    hasher = FeatureHasher(
        numFeatures=num_features,
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        outputCol="features",
    )
    # Spark adds the penalty to the mean loss, so divide it by the number of examples.
    reg_param = 1 / (num_examples * prior_scale**2)
    regression = LogisticRegression(
        weightCol="count", regParam=reg_param, standardization=False, tol=1e-5
    )
    scored = regression.fit(hasher.transform(train_df)).transform(hasher.transform(df))
    return scored.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
    )


def with_group_effect(
    scored: DataFrame, key: str, score_col: str, salt_col: str, prior_scale: float
) -> DataFrame:
    """Adjust the probabilities in ``score_col`` by a per-``key`` effect estimated from the training residuals.

    Intended for keys whose cardinality is too high for one coefficient per value. The effect is one Newton step on
    the log odds, regularized by ``prior_scale``, so groups with few training rows are shrunk towards zero.
    """
    scored = materialize(scored)
    probability = F.col(score_col)
    newton_step = F.sum(F.col("label") - probability) / (
        F.sum(probability * (1 - probability)) + prior_scale**-2
    )
    train_df = scored.filter(F.col("role") == TRAIN).dropna(subset=key)
    effects = materialize(train_df.groupBy(key).agg(newton_step.alias("effect")))
    odds_against = F.try_divide(1 - probability, probability) * F.exp(-F.col("effect"))
    adjusted = F.coalesce(1 / (1 + odds_against), probability)
    return (
        broadcast_or_salted_join(scored, effects, [key], [salt_col], "left")
        .withColumn(score_col, adjusted)
        .drop("effect")
    )
