"""Tests for the order audit, using one hand-written row per rule edge case."""

from datetime import date

import pytest

from orderlens import ConflictRule, Settings, audit_orders, cleaned_orders
from orderlens.operators import extracts
from orderlens.operators.rules import RULES
from orderlens.reports import quality
from orderlens.schema import CLEANED_COLUMNS
from tests.compare import assert_same_rows, collect_rows
from tests.samples import make_scanned_orders

FILLED = "missing_discount_filled_as_zero"
UNRESOLVED = "missing_discount_unresolved"
HIGH = "unusually_high_discount"
NOT_COMPLETED = "non_completed_order"
SALES = "sales_mismatch_vs_reported"
PROFIT = "profit_mismatch_vs_reported"
COPY = "exact_duplicate_row"
CONFLICT = "conflicting_duplicate_order_id"
HALF_PRICE = {"sales": 100, "profit": -35}
RETURNED = {"sales": 190, "order_status": "Returned"}
REMOVED = {"kept": False}

# Each case is (overrides to a valid order, expected column values, expected triggered rules).
CASES = {
    "sound": (
        {},
        {"calculated_sales": 180, "profit_margin": 0.25, "shipping_delay_days": 3},
        [],
    ),
    "untidy text": (
        {
            "region": "  nORTH ",
            "customer_name": "o'brien-smith",
            "order_status": "COMPLETED",
            "customer_id": " c ",
        },
        {"region": "North", "customer_name": "O'Brien-Smith", "customer_id": " c "},
        [],
    ),
    "gaps are filled": (
        {"region": None, "ship_mode": "N/A"},
        {"region": "Unknown", "ship_mode": "Unknown"},
        ["missing_region", "missing_ship_mode"],
    ),
    "blank is not missing": ({"region": " \t "}, {"region": ""}, []),
    "percent": (
        {"discount": "10%"},
        {"cleaned_discount": 0.1, "is_percent_string": True},
        [],
    ),
    "no discount": (
        {"discount": None},
        {"cleaned_discount": 0, "profit_margin": 0.325},
        [FILLED, SALES, PROFIT],
    ),
    "no discount and no cost": (
        {"discount": "NaN", "cost": None},
        {"calculated_sales": None},
        [UNRESOLVED],
    ),
    "unreadable discount": (
        {"discount": "abc%", "sales": 200, "profit": 65},
        {"cleaned_discount": 0},
        [FILLED],
    ),
    "negative": (
        {"discount": "-0.19", "sales": 238, "profit": 103},
        {"profit_margin": 0.4328},
        ["negative_discount"],
    ),
    "high": (
        {"discount": "70%", "sales": 60, "profit": -75},
        {"profit_margin": -1.25},
        [HIGH],
    ),
    "at the threshold": ({"discount": "0.5", **HALF_PRICE}, {}, []),
    "judged before rounding": (
        {"discount": "0.50004", **HALF_PRICE},
        {"cleaned_discount": 0.5},
        [HIGH],
    ),
    "no sales": (
        {"quantity": 0, "sales": 0, "profit": -135},
        {"calculated_sales": 0, "profit_margin": None},
        [],
    ),
    "mixed layouts": (
        {"order_date": "21 Jul 2024", "ship_date": "08/31/2024"},
        {"shipping_delay_days": 41, "order_month": 7, "order_year": 2024},
        [],
    ),
    "separator decides": (
        {"order_date": "01-05-2024", "ship_date": "1/5/2024"},
        {
            "order_date": date(2024, 5, 1),
            "ship_date": date(2024, 1, 5),
            "shipping_delay_days": -117,
        },
        ["ship_before_order"],
    ),
    "unreadable dates": (
        {"order_date": "31/08/2024", "ship_date": None},
        {"order_month": None, "shipping_delay_days": None},
        ["unparseable_order_date", "unparseable_ship_date"],
    ),
    "a cent within tolerance": ({"sales": 180.01}, {}, []),
    "a cent beyond tolerance": (
        {"discount": "0.5", "sales": 100.01, "profit": -35},
        {},
        [SALES],
    ),
    "wrong profit": ({"profit": 50}, {"calculated_profit": 45, "profit": 50}, [PROFIT]),
    "half a cent": (
        {
            "quantity": 1,
            "unit_price": 2.03,
            "discount": "0.5",
            "sales": 1.01,
            "cost": 1,
            "profit": 0.01,
        },
        {"calculated_sales": 1.01},
        [],
    ),
    "cancelled": (
        {"order_status": "cancelled", "payment_status": "refunded"},
        {"order_status": "Cancelled", "payment_status": "Refunded"},
        [NOT_COMPLETED],
    ),
    "no status": ({"order_status": None}, {"order_status": None}, [NOT_COMPLETED]),
    "failed payment": ({"payment_status": "Failed"}, {}, []),
    "no category": ({"category": None}, {"category": None}, []),
    "AA first": ({"order_id": "AA"}, {"copies": 2}, [COPY]),
    "AA respelled": (
        {
            "order_id": "AA",
            "region": "NORTH",
            "discount": "10%",
            "order_date": "5/24/2024",
        },
        REMOVED,
        [COPY],
    ),
    "AB first": ({"order_id": "AB"}, {}, [CONFLICT]),
    "AB second": ({"order_id": "AB", **RETURNED}, {}, [SALES, NOT_COMPLETED, CONFLICT]),
    "AAB first": ({"order_id": "AAB"}, {}, [COPY, CONFLICT]),
    "AAB copy": ({"order_id": "AAB"}, REMOVED, [COPY, CONFLICT]),
    "AAB lone": ({"order_id": "AAB", **RETURNED}, {}, [SALES, NOT_COMPLETED, CONFLICT]),
    "AABB first": ({"order_id": "AABB"}, {}, [COPY]),
    "AABB copy": ({"order_id": "AABB"}, REMOVED, [COPY]),
    "AABB other": ({"order_id": "AABB", "city": "Akron"}, {}, [COPY]),
    "AABB other copy": ({"order_id": "AABB", "city": "Akron"}, REMOVED, [COPY]),
    "no id": ({"order_id": None}, {}, []),
    "no id either": ({"order_id": None, "city": "Akron"}, {}, []),
}


@pytest.fixture(scope="module")
def edge_orders(spark):
    return make_scanned_orders(
        spark, *(overrides for overrides, _, _ in CASES.values())
    )


@pytest.fixture(scope="module")
def audited_cases(edge_orders):
    return dict(zip(CASES, audit_orders(edge_orders).orderBy("row_id").collect()))


@pytest.mark.parametrize("case", CASES)
def test_edge_case(audited_cases, case):
    row, (_, expected_values, expected_rules) = audited_cases[case], CASES[case]
    expected = {"kept": True, **expected_values}
    assert {column: row[column] for column in expected} == expected
    assert [rule for rule in RULES if row[rule] is not False] == expected_rules
    assert row.data_quality_flag == ("; ".join(expected_rules) or "OK")


def test_issues_are_counted_before_deduplication(edge_orders):
    audited_df = audit_orders(edge_orders)
    counts = {
        row.Metric: row.Count for row in quality.quality_metrics(audited_df).collect()
    }
    assert len(counts) == 23
    assert counts["Total raw rows"] == 37
    assert counts["Rows remaining after dedup"] == 33
    assert counts["Conflicting duplicate order_ids (same ID, different data)"] == 2
    assert (
        counts["Rows with no quality flag (OK)"],
        counts["Rows with at least one quality flag"],
    ) == (13, 24)
    assert quality.flagged_rows(audited_df).count() == 19


def test_extract_row_counts(edge_orders):
    audited_df = audit_orders(edge_orders)
    cleaned_df = cleaned_orders(audited_df)
    row_counts = {
        "completed": extracts.completed_orders(cleaned_df).count(),
        "non_completed": extracts.non_completed_orders(cleaned_df).count(),
        "problem_payment": extracts.problem_payments(cleaned_df).count(),
        "flagged": extracts.flagged_orders(audited_df).count(),
    }
    assert row_counts == {
        "completed": 29,
        "non_completed": 4,
        "problem_payment": 2,
        "flagged": 24,
    }
    assert (
        dict(
            collect_rows(
                extracts.order_extracts(audited_df).groupBy("extract_name").count()
            )
        )
        == row_counts
    )


def test_audit_is_independent_of_input_row_order(edge_orders):
    shuffled_df = edge_orders.repartition(5).sortWithinPartitions(
        "row_id", ascending=False
    )
    cleaned_df = cleaned_orders(audit_orders(shuffled_df))
    assert cleaned_df.columns == list(CLEANED_COLUMNS)
    assert_same_rows(
        collect_rows(cleaned_df),
        collect_rows(cleaned_orders(audit_orders(edge_orders))),
    )


def test_retained_row_does_not_inherit_flags_from_duplicates(spark):
    orders_df = make_scanned_orders(
        spark,
        {"order_id": None, "region": "unknown"},
        {"order_id": "NULL", "region": None},
    )
    assert collect_rows(
        audit_orders(orders_df).orderBy("row_id").select("kept", "data_quality_flag")
    ) == [
        (True, COPY),
        (False, f"missing_region; {COPY}"),
    ]


def test_audit_applies_custom_settings(spark):
    settings = Settings(
        high_discount=0.05,
        mismatch_tolerance=5,
        fill_value="n.a.",
        date_layouts=["D/M/YYYY"],
        conflict_rule=ConflictRule.ANY_DIFFERENCE,
    )
    version = {
        "order_id": "X",
        "region": None,
        "order_date": "1/5/2024",
        "ship_date": "2/5/2024",
        "sales": 184,
    }
    audited_df = audit_orders(
        make_scanned_orders(spark, *[version] * 2, *[{**version, "city": "Akron"}] * 2),
        settings,
    )
    result_df = audited_df.select(
        "region", "order_date", "data_quality_flag"
    ).distinct()
    assert collect_rows(result_df) == [
        ("n.a.", date(2024, 5, 1), f"missing_region; {HIGH}; {COPY}; {CONFLICT}")
    ]
    labels = {
        row.Metric
        for row in quality.quality_metrics(audited_df, settings=settings).collect()
    }
    assert {
        "Unusually high discount (>5%) flagged",
        "Missing region (filled as n.a.)",
    } <= labels


@pytest.mark.parametrize(
    "nonsense",
    [
        {"high_discount": float("nan")},
        {"mismatch_tolerance": -1},
        {"date_layouts": ()},
        {"conflict_rule": "never"},
    ],
)
def test_rejects_invalid_settings(nonsense):
    with pytest.raises(ValueError):
        Settings(**nonsense)
