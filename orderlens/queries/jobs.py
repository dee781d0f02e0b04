"""Publishing jobs. Each writes its output tables and reads them back to produce its result."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans import file_loads, publish
from orderlens.plans.export import export_display_copies
from orderlens.plans.publish import CLEANED_TABLE, PublishTarget
from orderlens.queries import inputs
from orderlens.reports.kpis import KPI_TABLES, unpivot_kpi_tables
from orderlens.reports.quality import QUALITY_INPUT_COLUMNS, SUMMARIES
from orderlens.sources.exports import EXTRA_VALUES, Exports
from orderlens.sources.workspace import new_scratch_path, stored_as_table


def _new_publish_target(spark: SparkSession) -> PublishTarget:
    return PublishTarget(spark, new_scratch_path(spark, "published"))


def _run_main_job(spark: SparkSession, data_dir: str) -> PublishTarget:
    target = _new_publish_target(spark)
    publish.run_pipeline(inputs.table_path(data_dir, "raw_orders"), target)
    return target


def clean_and_report_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job and return row counts for its eighteen output tables."""
    return _run_main_job(spark, data_dir).row_counts()


def cleaned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned table: standardized, recalculated and flagged, with exact duplicates removed."""
    target = _new_publish_target(spark)
    publish.publish_cleaned(inputs.load_audited_orders(spark, data_dir), target)
    return target.read(CLEANED_TABLE)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the quality report and return the metrics from its seven summary tables."""
    target = _new_publish_target(spark)
    audited_df = stored_as_table(
        inputs.load_audited_orders(spark, data_dir).select(*QUALITY_INPUT_COLUMNS),
        "audit",
    )
    publish.publish_quality_report(audited_df, target)
    position = (F.col("_metadata.row_index") + 1).alias("position")
    summaries = target.read_all(SUMMARIES).items()
    return reduce(
        DataFrame.unionByName,
        (
            df.select(F.lit(name).alias("table_name"), position, "Metric", "Count")
            for name, df in summaries
        ),
    )


def kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the KPI report and return the measures from its nine tables in long format."""
    target = _new_publish_target(spark)
    publish.publish_kpi_report(inputs.load_cleaned_orders(spark, data_dir), target)
    return unpivot_kpi_tables(target.read_all(KPI_TABLES))


def export_formatted_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job, export all its tables with display formatting and return the formatted cleaned table."""
    export_target = _new_publish_target(spark)
    export_display_copies(_run_main_job(spark, data_dir), export_target)
    return export_target.read(CLEANED_TABLE)


def check_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV export, reporting missing or extra header columns and the number of valid records."""
    return Exports(inputs.load_file_lines(spark, data_dir)).file_report()


def load_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into one typed table, quarantining malformed records."""
    return file_loads.load_exports(
        inputs.load_file_lines(spark, data_dir), new_scratch_path(spark, "exports")
    ).drop(EXTRA_VALUES)


def clean_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the CSV exports as a single dataset and write the result to a directory of CSV files."""
    return file_loads.clean_exports(
        inputs.load_file_lines(spark, data_dir), new_scratch_path(spark, "exports")
    )
