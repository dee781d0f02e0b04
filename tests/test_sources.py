"""Test sources and sinks. The malformed lines and edge-case values are synthetic."""

from datetime import date, datetime
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens import audit_orders, cleaned_orders, read_orders
from orderlens.operators.reshape import cross_tab, get_pivot_value
from orderlens.schema import ORDER_COLUMNS, RAW_ORDERS_SCHEMA
from orderlens.sources import keyed_table
from orderlens.sources.exports import Exports, read_export_lines
from orderlens.sources.keyed_table import DELETED, KeyedTable
from orderlens.sources.orders import MissingColumnsError, scan_orders
from orderlens.sources.sinks import FORMATS, read_published, write_table
from orderlens.sources.workspace import get_scratch_dir
from tests.compare import assert_same_rows, collect_rows, spark_settings
from tests.samples import NAN, VALID_ORDER, csv_line, make_scanned_orders

HEADER = csv_line(ORDER_COLUMNS)


def make_csv_record(**overrides) -> str:
    return csv_line(
        [{**VALID_ORDER, **overrides}[name] for name in ORDER_COLUMNS], quote_all=True
    )


def test_error_lists_all_missing_columns(spark, tmp_path):
    pq.write_table(
        pa.Table.from_pylist([VALID_ORDER]).drop_columns(["cost", "city"]),
        tmp_path / "orders.parquet",
    )
    with pytest.raises(MissingColumnsError) as exc_info:
        read_orders(spark, str(tmp_path))
    assert exc_info.value.missing == ["city", "cost"]


def test_scan_orders_is_idempotent(spark):
    scanned_df = make_scanned_orders(
        spark, {"region": "NA", "city": " NA", "state": "none", "cost": NAN}
    )
    assert collect_rows(scanned_df.select("region", "city", "state", "cost")) == [
        (None, " NA", "none", None)
    ]
    assert collect_rows(scan_orders(scanned_df)) == collect_rows(scanned_df)


def test_typed_columns_are_accepted(spark, tmp_path):
    typed_values = {
        "order_date": date(2024, 5, 24),
        "ship_date": datetime(2024, 5, 27, 9),
        "discount": 0.1,
        "quantity": 2,
    }
    pq.write_table(
        pa.Table.from_pylist([{**VALID_ORDER, **typed_values, "order_id": 17}]),
        tmp_path / "orders.parquet",
    )
    orders_df = read_orders(spark, str(tmp_path))
    assert orders_df.schema.simpleString() == RAW_ORDERS_SCHEMA.simpleString()
    audited_df = audit_orders(orders_df)
    assert collect_rows(
        audited_df.select("order_id", "shipping_delay_days", "data_quality_flag")
    ) == [("17", 3, "OK")]


def test_csv_rows_are_numbered_in_source_order(spark, tmp_path):
    row_counts = {"a.csv": 3, "b.csv": 40, "c.csv": 7}
    for name, num_rows in row_counts.items():
        lines = [
            make_csv_record(order_id=f"{name}{n}", city="two\nlines", quantity=" 2 ")
            + ",NA"
            for n in range(num_rows)
        ]
        (tmp_path / name).write_text("\n".join([HEADER + ",my.note", *lines]))
    orders_df = read_orders(spark, str(tmp_path), "csv", multi_line=True).orderBy(
        "row_id"
    )
    expected_ids = [
        f"{name}{n}" for name, num_rows in row_counts.items() for n in range(num_rows)
    ]
    assert collect_rows(orders_df.select("row_id", "order_id")) == list(
        enumerate(expected_ids, start=1)
    )
    assert collect_rows(
        orders_df.select("city", "quantity", "`my.note`").distinct()
    ) == [("two\nlines", 2.0, None)]


def test_large_csv_file_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, *(make_csv_record(order_id=str(n)) for n in range(1, 301))])
    )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        orders_df = read_orders(spark, str(tmp_path), "csv")
    assert len(orders_df.inputFiles()) > 8
    assert sorted(collect_rows(orders_df.select("row_id", "order_id"))) == [
        (n, str(n)) for n in range(1, 301)
    ]


def test_embedded_newline_raises_without_multi_line_option(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, make_csv_record(city="two\nlines")])
    )
    with pytest.raises(Exception, match="MALFORMED"):
        read_orders(spark, str(tmp_path), "csv")


def test_lines_of_split_files_are_numbered_in_order(spark, tmp_path):
    for name in ("x.csv", "y.csv"):
        (tmp_path / name).write_text("\r\n".join(str(n) for n in range(1, 501)))
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines = read_export_lines(spark, str(tmp_path)).orderBy("line_id").collect()
    assert [line.line_id for line in lines] == list(range(1, 1001))
    assert [line.file_name[-5:] for line in lines] == ["x.csv"] * 500 + ["y.csv"] * 500
    assert all(line.line_no == int(line.line_text) for line in lines)


def test_every_record_is_either_loaded_or_rejected_with_a_reason(spark, tmp_path):
    valid_record = make_csv_record(product_name='6" \\ pipe, bent', sales="$1,200.00")
    (tmp_path / "good.csv").write_text(
        "\n".join(
            [
                "\ufeff" + HEADER,
                valid_record,
                "",
                "a,b",
                valid_record + ",",
                valid_record[:-1],
            ]
        )
    )
    (tmp_path / "headless.csv").write_text("\n".join([valid_record, valid_record]))
    exports = Exports(read_export_lines(spark, str(tmp_path)))
    assert collect_rows(
        exports.loaded().select("line_no", "product_name", "sales")
    ) == [(2, '6" \\ pipe, bent', None)]
    assert collect_rows(
        exports.rejected().orderBy("line_id").select("line_no", "reason")
    ) == [
        (4, "too_few_fields"),
        (5, "too_many_fields"),
        (6, "malformed_quotes"),
        (2, "header_not_accepted"),
    ]


@pytest.mark.parametrize("file_format", FORMATS)
def test_round_trip_preserves_schema_and_values(spark, tmp_path, file_format):
    ids = [" padded ", "a,b", '"', '""', 'say "x"', "\\", '\\"', "a\nb", "a\r\nb"]
    ids += ["\r", "\t", "#1", "\ufeffid", "箱📦", None]
    edge_case_values = {
        "region": " ",
        "city": None,
        "order_date": "1 Jan 0001",
        "ship_date": "30-12-2011",
        "cost": 1e-7 / 3,
    }
    orders_df = make_scanned_orders(
        spark,
        *({"order_id": key, "customer_id": key, **edge_case_values} for key in ids),
    )
    cleaned_df = cleaned_orders(audit_orders(orders_df))
    for df in (cleaned_df, cleaned_df.limit(0)):
        write_table(df, str(tmp_path), "orders", file_format)
        stored_df = read_published(spark, str(tmp_path), "orders", file_format)
        assert stored_df.dtypes == df.dtypes
        assert_same_rows(collect_rows(stored_df), collect_rows(df))


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "orders").mkdir()
    (tmp_path / "orders" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path), "orders")
    assert (tmp_path / "orders" / "notes.txt").read_text() == "keep"


def test_cross_tab_handles_blank_dotted_and_colliding_column_names(spark):
    statuses = ["", "(Blank)", "A.B", "Region"]
    counts_df = spark.createDataFrame(
        pa.table(
            {"region": ["N", "N", "N", "S"], "status": statuses, "n": [1, 2, 3, 4]}
        )
    )
    pivoted_df = cross_tab(counts_df, "region", "status", "n")
    assert pivoted_df.columns == ["region", "(blank)", "(Blank)_", "A.B", "Region_"]
    assert [get_pivot_value(field) for field in pivoted_df.schema] == [
        "region",
        *statuses,
    ]
    assert sorted(collect_rows(pivoted_df)) == [("N", 1, 2, 3, 0), ("S", 0, 0, 0, 4)]
    with spark_settings(spark, {"spark.sql.pivotMaxValues": "3"}):
        assert (
            cross_tab(counts_df, "region", "status", "n").columns == pivoted_df.columns
        )


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    def make_changes(*rows):
        return spark.createDataFrame(
            pa.table(list(zip(*rows)), ["key", "value", DELETED])
        )

    table = KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL("key long, value string"),
        ["key"],
        fold_after=4,
    )
    assert not table.exists() and table.read().isEmpty()
    commits = [
        ([(1, "a", False), (2, "b", False)], {1: "a", 2: "b"}),
        ([(1, "c", False), (2, "b", True), (3, "d", False)], {1: "c", 3: "d"}),
        ([(1, "c", True), (2, "e", False)], {2: "e", 3: "d"}),
        ([(3, "f", False)], {2: "e", 3: "f"}),
        ([(9, "z", True)], {2: "e", 3: "f"}),
    ]
    for version, (rows, expected) in enumerate(commits):
        make_changes((7, "half written", False)).write.parquet(
            str(tmp_path / f"{version:012d}-{version:012d}")
        )
        assert 7 not in dict(collect_rows(table.read()))
        table.commit(make_changes(*rows))
        assert sorted(collect_rows(table.read())) == sorted(expected.items())
    assert dict(collect_rows(table.read(before=2))) == commits[1][1]
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        f"{0:012d}-{3:012d}",
        f"{4:012d}-{4:012d}",
    }
    assert sorted(collect_rows(table.difference(2, only=F.lit(True)))) == [
        (1, "c", True),
        (2, "e", False),
    ]


def test_keyed_table_prunes_buckets_and_compacts_small_deltas_without_rewriting_base(
    spark, tmp_path, monkeypatch
):
    def make_range_df(*bounds: int, value: int):
        return spark.range(*bounds).withColumn("value", F.lit(value))

    monkeypatch.setattr(keyed_table, "ROWS_PER_BUCKET", 200)
    table = KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL("id long, value int"),
        ["id"],
        fold_after=3,
    )
    table.commit(make_range_df(5000, value=0))
    for value in (1, 2, 3):
        table.commit(
            make_range_df(value, value + 2, value=value).withColumn(
                DELETED, F.col("id") == 1
            )
        )
    assert (
        not list(tmp_path.glob(f"{0:012d}-{3:012d}*"))
        and (tmp_path / f"{1:012d}-{3:012d}").exists()
    )

    small_lookup_df = table.find(spark.range(4))
    assert sorted(collect_rows(small_lookup_df)) == [(0, 0), (2, 2), (3, 3)]
    assert sum("bucket=" in file for file in small_lookup_df.inputFiles()) <= 4
    assert sum("bucket=" in file for file in table.read().inputFiles()) == 32
    large_lookup_df = table.find(spark.range(1, 9000, 3))
    assert sorted(collect_rows(large_lookup_df)) == [
        (4, 3),
        *((key, 0) for key in range(7, 5000, 3)),
    ]


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
