"""Tests for the CLI commands that load files and maintain stored tables; ``test_publish`` covers the others."""

import pytest

from orderlens.cli import main
from orderlens.plans.current import CurrentOrders
from orderlens.plans.gate import DeliveryQualityGate
from orderlens.plans.merge import MergedOrders
from orderlens.plans.reviewed import ReviewedOrders
from orderlens.plans.version_history import VersionHistory
from orderlens.sources.sinks import read_published
from orderlens.streaming.sales import RegionalSales
from tests.compare import collect_rows
from tests.samples import VALID_ORDER, csv_line, make_message, make_orders, write_tables


@pytest.fixture(scope="module")
def paths(tmp_path_factory) -> tuple[str, str, str]:
    tables = {
        "raw_orders": make_orders({"order_id": "A"}, {"order_id": "B"}),
        "order_feed": [make_message(9, region=None)],
        "review_decisions": [{"review_id": 1, "row_id": 2, "verdict": "drop"}],
    }
    data_dir = write_tables(tmp_path_factory.mktemp("data") / "with space", **tables)
    return tuple(f"{data_dir}/{name}.parquet" for name in tables)


def test_load_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, order in {
        "a.csv": VALID_ORDER,
        "b.csv": dict(sorted(VALID_ORDER.items())),
    }.items():
        (tmp_path / "in" / name).write_text(
            "\n".join([csv_line(list(order)), csv_line(list(order.values())), "cut"])
        )
    main(["load-files", str(tmp_path / "in"), str(tmp_path / "out"), "--clean"])
    cleaned_df = read_published(spark, str(tmp_path / "out"), "cleaned_orders", "csv")
    assert collect_rows(cleaned_df.select("order_id", "data_quality_flag")) == [
        ("A", "exact_duplicate_row")
    ]
    assert read_published(spark, str(tmp_path / "out"), "quarantine").count() == 2


def test_merge(spark, tmp_path, paths):
    history_path, feed_path, _ = paths
    main(["merge", str(tmp_path), history_path, feed_path])
    assert sorted(
        collect_rows(
            MergedOrders(spark, f"{tmp_path}/orders").read().select("origin_id")
        )
    ) == [(1,), (2,), (9,)]


def test_upsert(spark, tmp_path, paths):
    history_path, feed_path, _ = paths
    main(["upsert", str(tmp_path), history_path, feed_path])
    assert sorted(
        collect_rows(CurrentOrders(spark, str(tmp_path)).read().select("origin_id"))
    ) == [(2,), (9,)]


def test_versions(spark, tmp_path, paths):
    history_path, feed_path, _ = paths
    main(["versions", str(tmp_path), history_path, feed_path])
    assert collect_rows(
        VersionHistory(spark, str(tmp_path))
        .read()
        .dropna(subset="valid_to")
        .select("origin_id")
    ) == [(1,)]


def test_gate(spark, tmp_path, paths):
    history_path, feed_path, _ = paths
    main(["gate", history_path, feed_path, str(tmp_path), "--min-hits", "1"])
    assert (
        DeliveryQualityGate(spark, str(tmp_path)).deliveries().first().breached_rules
        == "missing_region"
    )


def test_review(spark, tmp_path, paths):
    history_path, _, decisions_path = paths
    main(["review", str(tmp_path), history_path, decisions_path])
    assert collect_rows(
        ReviewedOrders(spark, str(tmp_path)).dropped().select("order_id")
    ) == [("B",)]


def test_stream(spark, tmp_path, paths):
    _, feed_path, _ = paths
    main(
        [
            "stream",
            "regional-sales",
            feed_path,
            str(tmp_path),
            "--fill-value",
            "Elsewhere",
        ]
    )
    assert collect_rows(RegionalSales(spark, str(tmp_path)).read()) == [
        ("Elsewhere", 180, 45, 1, 0.25)
    ]
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    with pytest.raises(SystemExit, match="--history"):
        main(["stream", "new-orders", feed_path, str(tmp_path)])


def test_query_prints_first_rows(spark, paths, capsys):
    main(["query", "order_status_issue_summary", paths[0].rpartition("/")[0]])
    assert "Completed orders" in capsys.readouterr().out
