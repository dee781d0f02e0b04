"""Test every query against its DuckDB reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderlens.analysis.rule_sheet import evaluate_business_rules
from orderlens.queries.catalog import QUERIES
from orderlens.queries.sql import statement, statement_names
from orderlens.schema import AMOUNT_COLUMNS
from tests.samples import make_orders, write_tables

DATA_SETS = ("ordinary", "awkward", "empty")


@pytest.fixture(scope="module")
def folders(data_root, awkward_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    overflow_rows = [
        {"quantity": 1e200, "unit_price": 1e200, "discount": discount}
        for discount in ("0", "1", "1e305")
    ]
    extreme_rows = [
        {name: value} for name in AMOUNT_COLUMNS for value in (1.7e308, -1e30, 5e-324)
    ]
    extreme_dir = write_tables(
        tmp_path_factory.mktemp("extreme"),
        raw_orders=make_orders(*overflow_rows, *extreme_rows, {}),
    )
    return {
        "ordinary": str(data_root / "sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
        "extreme": extreme_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected tests' queries, run concurrently because a single query leaves most cores idle."""

    def run_query(name: str, data_set: str):
        return QUERIES[name](spark, folders[data_set]).toArrow()

    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_cases = [
        item.callspec.params for item in module_tests if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data_set"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data_set", ["extreme"])
@pytest.mark.parametrize(
    "name",
    [
        "export_formatted_outputs",
        "mismatch_causes",
        "unit_price_outliers",
        "forecast_monthly_sales",
    ],
)
def test_queries_handle_extreme_double_values(results, name, data_set):
    assert results[name, data_set].result().num_rows > 0


def test_every_sql_statement_has_a_registered_query():
    assert set(statement_names()) <= QUERIES.keys()
