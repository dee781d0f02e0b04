"""Test models against held-out data and simple baselines, and approximations against exact results."""

import random
from datetime import date
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from orderlens import audit_orders
from orderlens.models.forecast import forecast_monthly_sales, forecast_order_counts
from orderlens.models.margin_effects import FACTORS, fit_margin_regression
from orderlens.models.order_risk import predict_non_completion_risk
from orderlens.models.regions import suggest_missing_region
from orderlens.models.unusual_orders import score_order_anomalies
from orderlens.operators.audit import get_deduplicated_rows
from orderlens.queries.catalog import QUERIES
from tests.compare import collect_rows, run_duckdb_query
from tests.samples import make_scanned_orders

LATER_ORDER_DATES = {"order_date": "2025-08-01", "ship_date": "2025-08-02"}


@pytest.fixture(scope="module")
def run(spark, data_root):
    return (
        lambda name, scale="sf0.01": QUERIES[name](spark, str(data_root / scale))
        .toArrow()
        .to_pandas()
    )


@pytest.fixture(scope="module")
def audit_of(data_root):
    return cache(
        lambda scale: run_duckdb_query(
            "audit_orders", str(data_root / scale)
        ).to_pandas(date_as_object=False)
    )


@pytest.fixture(scope="module")
def audited(audit_of) -> pd.DataFrame:
    return audit_of("sf0.01")


@pytest.fixture(scope="module")
def completed(audited) -> pd.DataFrame:
    return audited[audited.kept & (audited.order_status == "Completed")]


def kept(spark, *overrides):
    return get_deduplicated_rows(audit_orders(make_scanned_orders(spark, *overrides)))


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def log_loss(labels: pd.Series, probability) -> float:
    return -np.mean(
        labels * np.log(probability) + (1 - labels) * np.log(1 - probability)
    )


def test_suggests_region_for_unseen_locations_unless_training_set_is_empty(spark):
    unseen = {"region": None, "state": None, "city": "Nowhere", "customer_id": None}
    assert (
        suggest_missing_region(kept(spark, {}, unseen)).first().suggested_region
        == "North"
    )
    assert collect_rows(suggest_missing_region(kept(spark, unseen))) == [
        (1, "unknown", "Unknown", None, None)
    ]


def test_risk_model_has_no_target_leakage(spark):
    training = [{"order_status": "Returned", "discount": "0.4"}, {"discount": "0"}] * 5
    outcome = {
        "order_status": "Cancelled",
        "payment_status": "Failed",
        "ship_date": None,
        "sales": None,
        "profit": 1,
    }
    holdout = [
        {**LATER_ORDER_DATES, "discount": None},
        {**LATER_ORDER_DATES, "discount": None, **outcome},
    ]
    risks = dict(
        collect_rows(
            predict_non_completion_risk(kept(spark, *training, *holdout)).select(
                "row_id", "risk"
            )
        )
    )
    assert risks[11] == risks[12] < risks[1]
    assert (
        predict_non_completion_risk(kept(spark, LATER_ORDER_DATES)).first().risk is None
    )
    assert 0 < predict_non_completion_risk(kept(spark, {})).first().risk < 0.5


def test_rare_category_and_small_account_each_affect_risk(spark):
    common = [
        {"category": f"C{n // 6}", "order_status": "Returned" if n % 3 else "Completed"}
        for n in range(7200)
    ]
    rare = [{"category": "Rare"}] * 5 + [
        {"category": "C1", "customer_id": "SMALL"}
    ] * 20
    holdout = [
        {"category": "Rare"},
        {"category": "Unseen"},
        {"category": "Unseen", "customer_id": "SMALL"},
    ]
    scored_df = predict_non_completion_risk(
        kept(
            spark,
            *({**LATER_ORDER_DATES, **order} for order in holdout),
            *common,
            *rare,
        )
    )
    rare_category_risk, baseline_risk, small_account_risk = (
        row.risk for row in scored_df.orderBy("row_id").take(3)
    )
    assert baseline_risk == pytest.approx(2 / 3, abs=0.02)
    assert (
        rare_category_risk < baseline_risk - 0.1
        and small_account_risk < baseline_risk - 0.03
    )


def test_ridge_regression_converges_with_high_cardinality_factors(spark):
    rng, num_rows = np.random.default_rng(1), 30_000
    cardinalities = dict(zip(FACTORS, (5, 3, 5500)))
    pdf = pd.DataFrame(
        {
            name: rng.integers(cardinality, size=num_rows).astype(str)
            for name, cardinality in cardinalities.items()
        }
    )
    pdf = pdf.assign(
        cleaned_discount=rng.integers(6, size=num_rows) / 10, data_quality_flag="OK"
    )
    pdf["profit_margin"] = (
        pdf.sub_category.astype(int) % 7 / 10
        - pdf.cleaned_discount
        + rng.normal(0, 0.05, num_rows)
    )
    result = (
        fit_margin_regression(spark.createDataFrame(pa.Table.from_pandas(pdf)))
        .toArrow()
        .to_pandas()
    )
    assert len(result) > 5000

    coefficients = result.set_index(["factor", "factor_value"]).coefficient
    fitted = (
        coefficients["intercept", ""]
        + coefficients["cleaned_discount", ""] * pdf.cleaned_discount
    )
    residuals = (
        pdf.profit_margin
        - fitted
        - sum(pdf[name].map(coefficients[name]) for name in FACTORS)
    ) / num_rows
    assert residuals.sum() == pytest.approx(0, abs=1e-12)
    assert residuals @ pdf.cleaned_discount == pytest.approx(
        1e-4 * coefficients["cleaned_discount", ""], abs=1e-12
    )
    assert all(
        (residuals.groupby(pdf[name]).sum() - 1e-4 * coefficients[name]).abs().max()
        < 1e-12
        for name in FACTORS
    )


def test_order_count_forecast_fits_trend_and_seasonality_despite_outlier_month():
    def expected_count(month: int) -> float:
        return 5000 * 1.01**month * (1.5 if month % 12 == 11 else 1)

    history = {0: 1} | {month: round(expected_count(month)) for month in range(6, 36)}
    assert forecast_order_counts(history, range(36, 48)) == pytest.approx(
        list(map(expected_count, range(36, 48))), rel=0.01
    )


def test_placeholder_dates_do_not_bias_trend():
    history = {-1500: 900} | {month: round(5000 * 1.01**month) for month in range(30)}
    assert forecast_order_counts(history, range(30, 42))[-1] == pytest.approx(
        5000 * 1.01**41, rel=0.005
    )


def test_forecast_trains_on_all_orders_before_cutoff_and_none_after(spark):
    rows = [
        {"order_date": f"{year}-{month}-15"}
        for year in (2020, 2021)
        for month in range(1, 13)
    ] * 10
    rows += [
        {"region": "South", "order_date": "1 Jan 1900"},
        {**LATER_ORDER_DATES, "quantity": 900},
        {**LATER_ORDER_DATES, "region": "West"},
    ]
    forecast_df = forecast_monthly_sales(kept(spark, *rows), date(2025, 7, 1)).where(
        "order_month = 8"
    )
    expected_sales = pytest.approx(1800, rel=0.001)
    assert sorted(collect_rows(forecast_df)) == [
        ("North", 2025, 8, expected_sales, 81_000),
        ("South", 2025, 8, 0, 0),
    ]


def test_injected_anomalies_get_highest_scores(spark):
    def make_order(
        price=100.0, quantity=2, cost_ratio=0.6, discount=0.1, delay_days=3
    ) -> dict:
        sales = round(quantity * price * (1 - discount), 2)
        cost = round(quantity * price * cost_ratio, 2)
        amounts = {
            "unit_price": price,
            "quantity": quantity,
            "sales": sales,
            "cost": cost,
            "profit": sales - cost,
        }
        return {
            **amounts,
            "discount": str(discount),
            "ship_date": str(np.datetime64("2024-05-24") + delay_days),
        }

    rng = random.Random(4)
    normal_orders = [
        make_order(
            rng.randrange(80, 120),
            rng.randrange(1, 5),
            rng.uniform(0.5, 0.7),
            delay_days=rng.randrange(1, 6),
        )
        for _ in range(300)
    ]
    anomalies = {
        "price": make_order(price=10_000.0),
        "quantity": make_order(quantity=900),
        "cost": make_order(cost_ratio=0.01),
        "discount": make_order(discount=0.5),
        "delay": make_order(delay_days=400),
    }
    scores = (
        score_order_anomalies(
            kept(spark, *anomalies.values(), {"discount": "0.9"}, *normal_orders)
        )
        .toArrow()
        .to_pandas()
    )
    assert len(scores) == 305
    assert scores[scores.is_unusual].set_index("row_id").main_reason.to_dict() == dict(
        enumerate(anomalies, start=1)
    )


def test_price_anomalies_are_scored_per_product(spark):
    def make_order(product: str, price: float) -> dict:
        amounts = {
            "unit_price": price,
            "sales": 1.8 * price,
            "cost": price,
            "profit": 0.8 * price,
        }
        return {"product_name": product, **amounts}

    normal_orders = [
        make_order(product, price + offset)
        for product, price in (("Case", 50), ("Phone", 900))
        for offset in range(10)
    ]
    scores_df = score_order_anomalies(
        kept(spark, make_order("Case", 905), *normal_orders * 4)
    )
    assert collect_rows(
        scores_df.where("is_unusual").select("row_id", "main_reason")
    ) == [(1, "price")]
