"""The main job: clean and audit raw orders, then publish the cleaned table and both reports."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.audit import audit_orders, cleaned_orders
from orderlens.reports import kpis, quality
from orderlens.schema import CLEANED_COLUMNS
from orderlens.settings import DEFAULTS, Settings
from orderlens.sources import filesystem
from orderlens.sources.orders import extra_columns, read_orders
from orderlens.sources.sinks import (
    read_published,
    run_concurrently,
    write_table,
    write_tables,
)
from orderlens.sources.workspace import materialize, stored_as_table

logger = logging.getLogger(__name__)

CLEANED_TABLE = "cleaned_orders"

# Published tables by group. Each table is written to <destination>/<group>/<table>.
TABLE_GROUPS = {
    "cleaned": (CLEANED_TABLE,),
    "quality": quality.QUALITY_TABLES,
    "kpi": tuple(kpis.KPI_TABLES),
}
GROUP_BY_TABLE = {
    name: group for group, names in TABLE_GROUPS.items() for name in names
}


@dataclass(frozen=True)
class PublishTarget:
    """The output location and file format of the eighteen published tables."""

    spark: SparkSession
    destination: str
    file_format: str = "parquet"

    def folder(self, group: str) -> str:
        """Return the output directory of a table group."""
        return filesystem.join(self.destination, group)

    def read(self, name: str) -> DataFrame:
        """Read a published table."""
        return read_published(
            self.spark, self.folder(GROUP_BY_TABLE[name]), name, self.file_format
        )

    def read_all(self, names: Collection[str]) -> dict[str, DataFrame]:
        """Read several published tables and return them keyed by name."""
        return dict(zip(names, run_concurrently(self.spark, self.read, names)))

    def write(self, name: str, df: DataFrame) -> None:
        """Publish a table, overwriting any existing version."""
        write_table(df, self.folder(GROUP_BY_TABLE[name]), name, self.file_format)

    def row_counts(self) -> DataFrame:
        """Read back each table and return its ``bundle``, ``table_name`` and ``row_count``."""

        def count_rows(name: str) -> DataFrame:
            labels = (
                F.lit(GROUP_BY_TABLE[name]).alias("bundle"),
                F.lit(name).alias("table_name"),
            )
            return self.read(name).agg(*labels, F.count("*").alias("row_count"))

        return reduce(
            DataFrame.unionByName,
            run_concurrently(self.spark, count_rows, GROUP_BY_TABLE),
        )


def publish_cleaned(audited_df: DataFrame, target: PublishTarget) -> None:
    """Write the cleaned table."""
    target.write(CLEANED_TABLE, cleaned_orders(audited_df))


def publish_quality_report(
    audited_df: DataFrame, target: PublishTarget, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the seven summaries and the flagged rows, and return the metrics. ``audited_df`` is scanned twice."""
    metrics_df = materialize(quality.quality_metrics(audited_df, settings=settings))
    summaries = {
        name: quality.summary_table(metrics_df, name) for name in quality.SUMMARIES
    }
    tables = {"flagged_rows": quality.flagged_rows(audited_df), **summaries}
    write_tables(target.spark, tables, target.folder("quality"), target.file_format)
    return metrics_df


def publish_kpi_report(cleaned_df: DataFrame, target: PublishTarget) -> None:
    """Write the nine KPI tables, each sorted for display. A failed write does not stop the others."""
    totals = kpis.kpi_totals(cleaned_df)
    run_concurrently(
        target.spark,
        lambda name: target.write(name, kpis.kpi_table(totals, name)),
        kpis.KPI_TABLES,
    )


def require_disjoint_paths(
    spark: SparkSession, source_path: str, *output_paths: str
) -> None:
    """Raise ``ValueError`` if an output path overlaps the source path, since a job must not modify its source."""
    for output_path in output_paths:
        if filesystem.paths_overlap(spark, source_path, output_path):
            raise ValueError(
                f"The output {output_path} overlaps the source {source_path}"
            )


def run_pipeline(
    source_path: str,
    target: PublishTarget,
    source_format: str = "parquet",
    settings: Settings = DEFAULTS,
    multi_line: bool = False,
) -> list[Row]:
    """Audit the orders at ``source_path`` once, publish all eighteen tables and return the combined summary.

    Columns outside the order schema are used in duplicate detection but are not published. Every table is
    fully overwritten, so a rerun after an interruption at any point gives the same output as an uninterrupted run.

    Raises:
        MissingColumnsError: The source is missing required order columns. Raised before anything is written.
    """
    require_disjoint_paths(target.spark, source_path, *map(target.folder, TABLE_GROUPS))
    scanned_df = read_orders(
        target.spark, source_path, source_format, settings, multi_line
    )
    audited_df = audit_orders(
        scanned_df, settings, also_compare=extra_columns(scanned_df)
    )
    required_cols = dict.fromkeys((*CLEANED_COLUMNS, *quality.QUALITY_INPUT_COLUMNS))
    staged_df = stored_as_table(audited_df.select(*required_cols), "audit")
    publish_tasks = (
        lambda: publish_quality_report(staged_df, target, settings),
        lambda: publish_kpi_report(cleaned_orders(staged_df), target),
        lambda: publish_cleaned(staged_df, target),
    )
    metrics_df, *_ = run_concurrently(target.spark, lambda task: task(), publish_tasks)
    summary = quality.combined_summary(metrics_df).collect()
    for row in summary:
        logger.info("%s: %d", row.Metric, row.Count)
    return summary
