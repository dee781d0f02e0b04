"""Test report queries against small synthetic datasets with hand-calculated expected results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderlens.queries.catalog import QUERIES
from tests.compare import assert_same_rows, collect_rows
from tests.samples import make_orders, write_tables

COPY = "exact_duplicate_row"
CONFLICT = "conflicting_duplicate_order_id"
LONG_NAME = "Q" + "ab" * 15_000


def make_sale(price: float, cost: float, **overrides) -> dict:
    """Build a single-unit, undiscounted sale with consistent sales, cost and profit amounts."""
    amounts = {
        "quantity": 1,
        "unit_price": price,
        "sales": price,
        "cost": cost,
        "profit": price - cost,
    }
    return {**amounts, "discount": "0", **overrides}


INPUT_TABLES = {
    "sales": [
        make_sale(100, 50, order_id="A"),
        make_sale(100, 50, order_id="A", region="NORTH"),
        make_sale(
            300,
            270,
            order_id=None,
            sub_category=None,
            segment=None,
            order_date="2023-12-31",
            ship_date="2023-12-30",
        ),
        make_sale(
            400,
            300,
            region="East",
            category="Garden",
            sub_category="Pots",
            segment="Trade",
            ship_mode="Air",
        ),
        make_sale(
            10,
            5,
            region=None,
            quantity=None,
            category=None,
            order_date=None,
            ship_mode=None,
        ),
        make_sale(999, 1, order_status="returned", payment_status="refunded"),
        make_sale(
            999, 1, order_status="Returned", payment_status="Failed", region="East"
        ),
        make_sale(
            999,
            1,
            order_status="On Hold",
            payment_status="Failed",
            region="East",
            order_id=None,
        ),
        make_sale(999, 1, order_status=None, payment_status="Pending", region="West"),
    ],
    "ids": [
        *[{"order_id": "TWICE"}] * 2,
        {"order_id": "SPLIT"},
        {"order_id": "SPLIT", "city": None, "payment_status": "Failed"},
        *[{"order_id": "BOTH"}] * 2,
        {"order_id": "BOTH", "state": "Iowa"},
        {"order_id": " twice"},
    ],
    "discounts": [
        {"discount": None, "sales": 200.0},
        {"discount": None, "sales": 150.0},
        {"discount": "-0.1"},
        {"discount": "10"},
        {"discount": "0.6", "sales": 80.0},
        {"discount": "0.6", "sales": 500.0},
        {"discount": "0.6", "sales": 0.0, "quantity": 0.0},
        {"discount": "0.6", "sales": None},
        {"sales": 190.0},
    ],
    "names": [
        {"customer_id": "C\x001", "customer_name": "Ann", "product_name": "Lamp 📦"},
        {"customer_id": "D1", "customer_name": "ann", "product_name": "Lamp 📦"},
        {"customer_id": "C\x002", "customer_name": "Bo", "product_name": "Lamp X"},
        {"customer_id": "D2", "customer_name": "Bo", "product_name": "Lam X"},
        {"customer_id": "D2", "customer_name": "Cy", "product_name": "Hub 12"},
        {"customer_id": "E", "customer_name": "Cy", "product_name": "Hub 13"},
        {
            "customer_id": "F",
            "customer_name": "Cy",
            "city": None,
            "product_name": LONG_NAME,
        },
        {"customer_id": None, "customer_name": "Cy", "product_name": LONG_NAME + "c"},
    ],
    "vast": [
        make_sale(1e27, 5e26),
        make_sale(100, 75),
        make_sale(100, 75, region="East"),
        make_sale(1, 4e24, region="East"),
    ],
}

UNTRIGGERED_RULES = (
    "missing_ship_mode missing_discount_filled_as_zero missing_discount_unresolved negative_discount "
    "unusually_high_discount unparseable_ship_date sales_mismatch_vs_reported profit_mismatch_vs_reported"
).split()

# Expected results for queries where row order matters.
EXPECTED_ORDERED = {
    ("sales_by_region", "sales"): [
        ("East", 400.0, 100.0, 1, 0.25),
        ("North", 400.0, 80.0, 1, 0.3),
        ("Unknown", 0.0, 0.0, 1, None),
    ],
    ("sales_by_region", "vast"): [
        ("North", 1e27, 5e26, 2, 0.375),
        ("East", 101.0, -4e24, 2, -2e24),
    ],
    ("sales_by_category", "sales"): [
        ("Garden", 400.0, 100.0, 1, 0.25),
        ("Technology", 400.0, 80.0, 1, 0.3),
    ],
    ("sales_by_subcategory", "sales"): [
        ("Garden", "Pots", 400.0, 100.0, 1, 0.25),
        ("Technology", "Phones", 100.0, 50.0, 1, 0.5),
    ],
    ("profit_margin_by_segment", "sales"): [
        ("Trade", 400.0, 100.0, 1, 0.25),
        ("Consumer", 100.0, 50.0, 2, 0.5),
    ],
    ("sales_by_month", "sales"): [
        (2023, 12, 300.0, 30.0, 0),
        (2024, 5, 500.0, 150.0, 2),
    ],
    ("shipping_by_mode", "sales"): [
        ("Air", 3.0, 1),
        ("First Class", 1.0, 1),
        ("Unknown", None, 1),
    ],
    ("order_status_by_region_long", "sales"): [
        ("East", "On Hold", 0),
        ("East", "Returned", 1),
        ("North", "Returned", 1),
    ],
    ("order_status_by_region", "sales"): [("East", 0, 1), ("North", 0, 1)],
    ("payment_status_by_region_long", "sales"): [
        ("East", "Failed", 1),
        ("North", "Refunded", 1),
        ("West", "Pending", 1),
    ],
    ("payment_status_by_region", "sales"): [
        ("East", 1, 0, 0),
        ("North", 0, 0, 1),
        ("West", 0, 1, 0),
    ],
}
EXPECTED_UNORDERED = {
    ("margin_confidence", "sales"): [
        *(
            (column, name, 1, 0.25, None, None, None)
            for column, name in [("region", "East"), ("category", "Garden")]
        ),
        ("region", "North", 2, 0.3, 0.2, -0.092, 0.692),
        ("category", "Technology", 2, 0.3, 0.2, -0.092, 0.692),
        ("segment", "Trade", 1, 0.25, None, None, None),
        ("segment", "Consumer", 1, 0.5, None, None, None),
    ],
    ("flagged_sales_exposure", "sales"): [
        *((rule, 0, 0.0, 0.0) for rule in (*UNTRIGGERED_RULES[1:], CONFLICT)),
        *(
            (rule, 1, 0.0, 0.0)
            for rule in (
                "missing_region",
                "missing_ship_mode",
                "unparseable_order_date",
            )
        ),
        ("ship_before_order", 1, 300.0, 0.375),
        (COPY, 1, 100.0, 0.125),
        ("any", 3, 400.0, 0.5),
    ],
    ("issue_rates", "ids"): [
        *(
            (rule, 0, 0.0, 0, 0.0)
            for rule in (*UNTRIGGERED_RULES, "missing_region", "unparseable_order_date")
        ),
        *(
            (rule, 0, 0.0, 0, 0.0)
            for rule in ("ship_before_order", "non_completed_order")
        ),
        (COPY, 4, 4 / 8, 2, 2 / 6),
        (CONFLICT, 5, 5 / 8, 4, 4 / 6),
    ],
    ("conflict_fields", "ids"): [
        ("SPLIT", "city", 2),
        ("SPLIT", "payment_status", 2),
        ("BOTH", "state", 2),
    ],
    ("duplicate_overlap", "ids"): [
        ("exact_only", 1, 2),
        ("conflict_only", 1, 2),
        ("both", 1, 3),
    ],
    ("order_id_variants", "ids"): [("TWICE", "TWICE", 2, 2), ("TWICE", " twice", 1, 2)],
    ("conflict_evidence", "ids"): [
        ("SPLIT", 3, 1, 180.0, "Completed", CONFLICT, 3, ""),
        ("SPLIT", 4, 1, 180.0, "Completed", CONFLICT, 3, "city,payment_status"),
        ("BOTH", 5, 2, 180.0, "Completed", f"{COPY}; {CONFLICT}", 5, ""),
        ("BOTH", 7, 1, 180.0, "Completed", CONFLICT, 5, "state"),
    ],
    ("unexplained_mismatches", "discounts"): [
        (9, "E9", 2.0, 100.0, 0.1, 190.0, 180.0, 10.0)
    ],
    ("implied_discounts", "discounts"): [
        (1, "E1", 0.0, 0.0, "no_discount"),
        (2, "E2", 0.0, 0.25, "other_discount"),
        (3, "E3", -0.1, 0.1, "sign_error"),
        (4, "E4", 10.0, 0.1, "percent_as_number"),
        (5, "E5", 0.6, 0.6, "as_recorded"),
        (6, "E6", 0.6, -1.5, "unexplained"),
        (7, "E7", 0.6, None, "undecidable"),
        (8, "E8", 0.6, None, "undecidable"),
    ],
    ("customer_identity_groups", "names"): [
        *((customer_id, "C\x001", 2) for customer_id in ("C\x001", "D1")),
        *((customer_id, "C\x002", 3) for customer_id in ("C\x002", "D2", "E")),
        ("F", "F", 1),
    ],
    ("product_name_groups", "names"): [
        *(
            (name, row_count, "Lamp 📦", 3)
            for name, row_count in [("Lamp 📦", 2), ("Lamp X", 1), ("Lam X", 1)]
        ),
        *((name, 1, name, 1) for name in ("Hub 12", "Hub 13")),
        *((name, 1, LONG_NAME, 2) for name in (LONG_NAME, LONG_NAME + "c")),
    ],
}
EXPECTED = EXPECTED_ORDERED | EXPECTED_UNORDERED


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")
    input_dirs = {
        name: write_tables(root / name, raw_orders=make_orders(*rows))
        for name, rows in INPUT_TABLES.items()
    }

    def run_query(query_name: str, table_name: str) -> list[tuple]:
        return collect_rows(QUERIES[query_name](spark, input_dirs[table_name]))

    with ThreadPoolExecutor(6) as pool:
        yield {
            case: pool.submit(run_query, *case)
            for case in (*EXPECTED, ("kpi_extremes", "sales"))
        }


@pytest.mark.parametrize("case", EXPECTED, ids="-".join)
def test_query_returns_expected_rows(results, case):
    assert_same_rows(
        results[case].result(), EXPECTED[case], in_order=case in EXPECTED_ORDERED
    )


def test_kpi_extremes_ranks_ties_equally_and_excludes_nulls(results):
    def get_ranks_by_region(measure: str, extreme: str) -> dict[str, int]:
        rows = results["kpi_extremes", "sales"].result()
        return {
            row[4]: row[5]
            for row in rows
            if row[:4] == ("sales_by_region", "", measure, extreme)
        }

    assert get_ranks_by_region("total_calculated_sales", "highest") == {
        "East": 1,
        "North": 1,
        "Unknown": 3,
    }
    assert get_ranks_by_region("avg_profit_margin", "lowest") == {"East": 1, "North": 2}
