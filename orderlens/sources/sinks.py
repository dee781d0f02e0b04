"""Write tables as Parquet, ORC or CSV directories and read them back losslessly."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.schema import published_schema
from orderlens.sources import filesystem

FORMATS = ("parquet", "orc", "csv")

# Null is written as an empty field and the empty string as "". Whitespace and line breaks are preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable on read, so cap their size.
_CSV_ROWS_PER_FILE = 500_000
_SPARK_FILE_PREFIXES = ("part-", "_", ".")
_CONCURRENT_JOBS = 8


def write_table(
    df: DataFrame, base_dir: str, name: str, file_format: str = "parquet"
) -> None:
    """Write a table to ``base_dir/name``, overwriting any previous or partial output. Sort order is preserved.

    Raises:
        FileExistsError: The target directory contains files that Spark did not write. They are left untouched.
    """
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose from {', '.join(FORMATS)}"
        )
    path = filesystem.join(base_dir, name)
    unexpected = [
        entry
        for entry in filesystem.list_names(df.sparkSession, path)
        if not _is_spark_file(entry)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} is not a published table: it holds {', '.join(unexpected)}"
        )
    options = (
        {**_CSV_OPTIONS, "maxRecordsPerFile": _CSV_ROWS_PER_FILE}
        if file_format == "csv"
        else {}
    )
    df.write.save(path, file_format, mode="overwrite", **options)


def _is_spark_file(name: str) -> bool:
    return name.startswith(_SPARK_FILE_PREFIXES)


def read_published(
    spark: SparkSession, base_dir: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table written by ``write_table``. CSV column types are looked up by column name."""
    path = filesystem.join(base_dir, name)
    if file_format != "csv":
        return spark.read.load(path, file_format)
    # With a nullValue that never occurs, Spark reads an empty field as null but keeps "" as the empty string.
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    header = spark.read.csv(path, **options).columns
    return spark.read.csv(path, schema=published_schema(header), **options)


def sort_by_write_order(df: DataFrame) -> DataFrame:
    """Restore the row order in which a published table was written, since Spark reads larger files first."""
    indexed_df = df.withColumns(
        {"_file": F.col("_metadata.file_name"), "_row": F.monotonically_increasing_id()}
    )
    return indexed_df.orderBy("_file", "_row").drop("_file", "_row")


def run_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, since most report tables are too small to saturate a cluster."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def write_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    base_dir: str,
    file_format: str = "parquet",
) -> None:
    """Write the tables concurrently, each to ``base_dir/<name>``."""
    run_concurrently(
        spark,
        lambda name: write_table(tables[name], base_dir, name, file_format),
        tables,
    )
