"""Test the main pipeline and the export job through the CLI."""

import csv
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderlens.cli import main
from orderlens.plans.export import export_display_copies
from orderlens.plans.publish import GROUP_BY_TABLE, PublishTarget, run_pipeline
from orderlens.reports.kpis import KPI_TABLES, unpivot_kpi_tables
from tests.compare import collect_rows
from tests.samples import VALID_ORDER, make_orders, write_tables


def read_csv_rows(table_dir: Path) -> list[dict]:
    """Read a table's CSV part files one at a time, as an external tool would."""
    return [
        row
        for file in sorted(table_dir.glob("part-*"))
        for row in csv.DictReader(file.read_text().splitlines())
    ]


@pytest.fixture(scope="module")
def published(spark, data_root, tmp_path_factory) -> Path:
    """Publish the tables as CSV, overwriting partial output from an interrupted run."""
    destination = tmp_path_factory.mktemp("published")
    for name in ("cleaned_orders", "sales_by_region"):
        (destination / GROUP_BY_TABLE[name] / name / "_temporary").mkdir(parents=True)
        (destination / GROUP_BY_TABLE[name] / name / "part-99999.csv").write_text(
            "region\nleft over\n"
        )
    main(
        [
            "clean",
            str(data_root / "sf0.001" / "raw_orders.parquet"),
            str(destination),
            "--format",
            "csv",
        ]
    )
    return destination


def test_export_writes_formatted_copies_without_modifying_source(published, tmp_path):
    def read_part_files() -> dict[Path, bytes]:
        return {file: file.read_bytes() for file in published.rglob("part-*")}

    original_files = read_part_files()
    main(
        [
            "export",
            str(published),
            str(tmp_path),
            "--source-format",
            "csv",
            "--format",
            "csv",
        ]
    )
    assert read_part_files() == original_files

    source_rows, formatted_rows = (
        read_csv_rows(base_dir / "kpi" / "sales_by_region")
        for base_dir in (published, tmp_path)
    )
    assert [row["total_calculated_sales"] for row in formatted_rows] == [
        f"${float(row['total_calculated_sales']):,.2f}" for row in source_rows
    ]
    width_rows = read_csv_rows(tmp_path / "column_widths")
    widths = {
        (row["table_name"], row["column_name"]): int(row["width"]) for row in width_rows
    }
    assert {table for table, _ in widths} == set(GROUP_BY_TABLE)
    assert (
        widths["cleaned_orders", "ship_date"],
        widths["duplicate_summary", "Metric"],
    ) == (13, 40)


def test_clean_includes_extra_columns_in_deduplication_and_prints_summary(
    spark, tmp_path, capsys
):
    rows = [{**VALID_ORDER, "note": note} for note in ("gift", "N/A", None)]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "orders.parquet")
    main(
        [
            "clean",
            str(tmp_path / "orders.parquet"),
            str(tmp_path / "out"),
            "--high-discount",
            "0.05",
        ]
    )
    summary = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert len(summary) == 16
    assert ["1", "Exact duplicate rows removed"] in summary
    assert ["3", "Unusually high discount (>5%) flagged"] in summary
    assert (
        "note"
        not in PublishTarget(spark, str(tmp_path / "out"))
        .read("cleaned_orders")
        .columns
    )


def publish_statuses(spark, base_dir: Path, statuses) -> PublishTarget:
    data_dir = write_tables(
        base_dir / "data",
        raw_orders=make_orders(*({"order_status": status} for status in statuses)),
    )
    target = PublishTarget(spark, str(base_dir / "published"))
    run_pipeline(f"{data_dir}/raw_orders.parquet", target)
    return target


def test_publishes_high_cardinality_statuses(spark, tmp_path):
    publish_statuses(spark, tmp_path, (f"S{n}" for n in range(10_001)))
    tables = {
        name: pq.read_table(tmp_path / "published" / group / name)
        for name, group in GROUP_BY_TABLE.items()
    }
    assert tables["order_status_by_region_long"].num_rows == 10_001
    assert collect_rows(tables["order_status_by_region"]) == [("North", *[1] * 10_001)]


def test_statuses_named_like_metadata_columns_are_unpivoted_and_exported(
    spark, tmp_path
):
    target = publish_statuses(spark, tmp_path, ["_metadata", "_file", "_row", "_row"])
    export_dir = tmp_path / "copies"
    unpivoted_df = unpivot_kpi_tables(
        target.read_all(["order_status_by_region"])
    ).select("measure", "value")
    assert sorted(collect_rows(unpivoted_df)) == [
        ("_File", 1),
        ("_Metadata", 1),
        ("_Row", 2),
    ]
    export_display_copies(target, PublishTarget(spark, str(export_dir)))
    assert collect_rows(
        pq.read_table(export_dir / "kpi" / "order_status_by_region")
    ) == [("North", 1, 1, 2)]


def test_nothing_is_written_when_columns_are_missing(spark, tmp_path):
    pq.write_table(pa.table({"order_id": ["A"]}), tmp_path / "orders.parquet")
    with pytest.raises(SystemExit, match="order_date, ship_date"):
        main(["clean", str(tmp_path / "orders.parquet"), str(tmp_path / "out")])
    assert not (tmp_path / "out").exists()


def test_rejects_destination_overlapping_source(spark, published):
    with pytest.raises(ValueError, match="overlaps the source"):
        run_pipeline(
            str(published / "cleaned" / "cleaned_orders"),
            PublishTarget(spark, str(published)),
        )
    with pytest.raises(ValueError, match="overlaps the source"):
        main(["export", str(published), str(published)])


def test_query_command_writes_output(spark, data_root, tmp_path):
    main(
        [
            "query",
            "date_issue_summary",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path),
            "--format",
            "csv",
        ]
    )
    assert len(read_csv_rows(tmp_path / "date_issue_summary")) == 3
