"""Helpers for running this package's Python code on the executors."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from orderlens.sources import filesystem
from orderlens.sources.workspace import new_scratch_path

_PACKAGE = __name__.partition(".")[0]
_contexts_with_package = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors through shared storage, once per application."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source)
    path = f"{new_scratch_path(spark, _PACKAGE)}.zip"
    filesystem.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_package.add(sc)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def group_round_robin(df: DataFrame, group_id_col: str) -> GroupedData:
    """Group by an integer id, assigning similarly sized groups to partitions round-robin. Hashing would cause skew."""
    return df.repartitionById(get_shuffle_partitions(df), group_id_col).groupBy(
        group_id_col
    )


def make_arrow_udf(
    spark: SparkSession,
    function: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    result_type: str,
) -> Callable[[Column], Column]:
    """Create a UDF that iterates over a task's Arrow batches.

    It is marked non-deterministic only so that the optimizer never copies it into a filter and evaluates it twice.
    """
    ship_package(spark)
    return F.arrow_udf(function, result_type).asNondeterministic()
