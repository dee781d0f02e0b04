"""Test physical plan properties that affect performance on large inputs."""

import re

import pytest

from orderlens.queries.catalog import QUERIES


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_audit_shuffles_once_without_python_udfs_or_joins(plan_of):
    operators = extract_operators(plan_of("audit_orders"))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)
    assert not [name for name in operators if "Python" in name or "Join" in name]


def test_row_level_summaries_prune_unused_columns(plan_of):
    plan = plan_of("date_issue_summary")
    assert "ReadSchema: struct<order_date:string,ship_date:string>" in plan
    assert "Window" not in extract_operators(plan)


def test_kpis_clean_only_required_columns_after_deduplication(plan_of):
    plan = plan_of("sales_by_region")
    plan_after_dedup = plan[plan.rindex(") Window") :]
    assert set(re.findall(r"RLIKE\((\w+)#", plan_after_dedup)) == {
        "region",
        "order_status",
    }


@pytest.mark.parametrize(
    ("name", "status"),
    [("sales_by_region", "Completed"), ("payment_status_by_region_long", "Refunded")],
)
def test_kpis_filter_by_status_before_shuffle(plan_of, name, status):
    plan = plan_of(name)
    assert re.search(rf"Condition : .*{status}", plan[: plan.index(") Exchange")])


def test_filter_on_flags_does_not_duplicate_parsing(plan_of):
    assert plan_of("unexplained_mismatches").count("regexp_extract(") == 1


def test_review_sample_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 50, Partial", plan_of("review_sample"))
