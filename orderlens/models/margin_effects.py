"""Estimate the separate effects of discount, region, segment and sub-category on profit margin."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.extracts import is_flagged
from orderlens.sources.workspace import materialize

FACTORS = ("region", "segment", "sub_category")

_INTERCEPT = "intercept"
_DISCOUNT = "cleaned_discount"
_SOLVER_STATE_COLUMNS = (
    "row_count",
    "diagonal",
    "coefficient",
    "residual",
    "direction",
    "direction_image",
)
# The solver stops once the squared residual has shrunk by this factor, which is the limit of double precision.
_CONVERGENCE_TOLERANCE = 1e-30


def fit_margin_regression(cleaned: DataFrame, reg_param: float = 1e-4) -> DataFrame:
    """Fit a ridge regression of margin on unflagged orders and return one row per ``coefficient``, with its row count.

    Each factor level has its own coefficient and features are not standardized. The fit minimizes the mean squared
    error plus ``reg_param`` times the squared coefficients, excluding the intercept. Orders are read once to build the
    sparse normal equations. The equations and coefficients stay distributed, so factors can have any cardinality.
    """
    train_df = materialize(
        cleaned.filter(~is_flagged())
        .dropna(subset=["profit_margin", *FACTORS])
        .groupBy(*FACTORS, _DISCOUNT)
        .agg(F.count("*").alias("orders"), F.sum("profit_margin").alias("margins"))
    )
    terms = F.array(
        _term(_INTERCEPT, F.lit(""), F.lit(1.0)),
        _term(_DISCOUNT, F.lit(""), F.col(_DISCOUNT)),
        *(_term(factor, F.col(factor), F.lit(1.0)) for factor in FACTORS),
    )
    design_entries = train_df.select("*", F.inline(terms).alias("term", "input"))
    order_count = F.col("orders")
    feature_value = F.col("input")
    total_orders = train_df.agg(F.sum(order_count)).first()[0] or 0
    ridge_penalty = F.when(F.col("term.factor") == _INTERCEPT, 0.0).otherwise(
        reg_param * total_orders
    )
    equations = design_entries.groupBy("term").agg(
        F.sum(order_count).alias("row_count"),
        (F.sum(order_count * feature_value * feature_value) + ridge_penalty).alias(
            "diagonal"
        ),
        F.sum(feature_value * F.col("margins")).alias("residual"),
    )
    off_diagonal = materialize(
        design_entries.select("*", F.inline(terms).alias("other", "other_input"))
        .filter(F.col("term") != F.col("other"))
        .groupBy("term", "other")
        .agg(
            F.sum(order_count * feature_value * F.col("other_input")).alias("coupling")
        )
    )
    return _solve_conjugate_gradient(equations, off_diagonal).select(
        "term.*", "row_count", "coefficient"
    )


def _term(factor: str, level: Column, feature_value: Column) -> Column:
    term = F.struct(F.lit(factor).alias("factor"), level.alias("factor_value"))
    return F.struct(term.alias("term"), feature_value.alias("input"))


def _solve_conjugate_gradient(
    equations: DataFrame, off_diagonal: DataFrame
) -> DataFrame:
    """Solve for each term's ``coefficient`` by conjugate gradient with a Jacobi (diagonal) preconditioner.

    Uses the Chronopoulos-Gear variant, which needs one join and one pair of sums per iteration. The ``image`` and
    ``direction_image`` columns hold matrix-vector products.
    """
    residual = F.col("residual")
    preconditioned = F.col("residual") / F.col("diagonal")
    state = equations.withColumns(
        dict.fromkeys(("coefficient", "direction", "direction_image"), F.lit(0.0))
    )
    errors, alpha = [], 1.0
    while True:
        off_diag_products = off_diagonal.join(state, "term").select(
            F.col("other").alias("term"), F.col("coupling") * preconditioned
        )
        diag_products = state.select(
            "term", *_SOLVER_STATE_COLUMNS, residual.alias("image")
        )
        summands = diag_products.unionByName(
            off_diag_products.toDF("term", "image"), allowMissingColumns=True
        )
        state = materialize(
            summands.groupBy("term").agg(
                *(F.sum(name).alias(name) for name in (*_SOLVER_STATE_COLUMNS, "image"))
            )
        )
        error, curvature = state.agg(
            F.sum(residual * preconditioned), F.sum(F.col("image") * preconditioned)
        ).first()
        errors.append(error or 0.0)
        if not errors[-1] > _CONVERGENCE_TOLERANCE * errors[0]:
            return state
        beta = error / errors[-2] if len(errors) > 1 else 0.0
        alpha = error / (curvature - beta * error / alpha)
        direction = preconditioned + beta * F.col("direction")
        matvec = F.col("image") + beta * F.col("direction_image")
        updates = {
            "coefficient": F.col("coefficient") + alpha * direction,
            "residual": residual - alpha * matvec,
        }
        state = state.withColumns(
            {"direction": direction, "direction_image": matvec, **updates}
        )
