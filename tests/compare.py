"""Helpers for comparing Spark results with expected ones."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from orderlens.queries.sql import statement
from orderlens.sources import filesystem
from tests.samples import SCHEMAS


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def evaluate(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Sequence,
    arrow_type=None,
) -> list:
    """Apply a column function to each value and collect the results."""
    column = pa.array(values, arrow_type or pa.string())
    return [
        row[0]
        for row in collect_rows(
            spark.createDataFrame(pa.table({"v": column})).select(function(F.col("v")))
        )
    ]


def run_duckdb_query(name: str, data_dir: str) -> pa.Table:
    """Run the named query's SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement(name)).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    return tuple(
        f"{value + 0.0:.9g}" if isinstance(value, float) else repr(value)
        for value in row
    )


def _values_match(one, other) -> bool:
    both_floats = isinstance(one, float) and isinstance(other, float)
    return (
        math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-12)
        if both_floats
        else one == other
    )


def assert_same_rows(
    actual: Sequence[tuple], expected: Sequence[tuple], in_order: bool = False
) -> None:
    if not in_order:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


# Disable partition coalescing and automatic broadcast joins so that small inputs are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def count_scanned_rows(store_dir: Path, job: Callable[[], object]) -> int:
    """Count the rows in the Parquet directories a job opens under ``store_dir``, an upper bound on rows scanned."""
    with mock.patch.object(
        DataFrameReader, "parquet", autospec=True, side_effect=DataFrameReader.parquet
    ) as read_spy:
        job()
    read_dirs = {
        Path(path) for call in read_spy.call_args_list for path in call.args[1:]
    }
    files = [
        file
        for read_dir in read_dirs
        if read_dir.is_relative_to(store_dir)
        for file in read_dir.rglob("part-*")
    ]
    return sum(pq.read_metadata(file).num_rows for file in files)


class SimulatedFailure(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_before_commit(table_folder: str = "") -> Iterator[None]:
    """Inject a failure after a job writes a table's data but before it commits."""
    create_marker = filesystem.create_marker

    def fail_on_commit(spark: SparkSession, path: str) -> None:
        if f"{table_folder}/_commits" in path:
            raise SimulatedFailure
        create_marker(spark, path)

    with mock.patch.object(filesystem, "create_marker", fail_on_commit):
        yield
