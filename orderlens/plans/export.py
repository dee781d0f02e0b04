"""The export job: write display-formatted copies of the published tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans.publish import (
    GROUP_BY_TABLE,
    TABLE_GROUPS,
    PublishTarget,
    require_disjoint_paths,
)
from orderlens.reports.display import column_width_profile, format_for_display
from orderlens.sources.sinks import sort_by_write_order, run_concurrently, write_table

WIDTHS_TABLE = "column_widths"


def export_display_copies(source: PublishTarget, target: PublishTarget) -> None:
    """Write a formatted copy of each of the eighteen tables, plus one table of their column widths.

    The published tables are not modified. A rerun overwrites the copies.
    """
    for group in TABLE_GROUPS:
        require_disjoint_paths(
            target.spark,
            source.folder(group),
            *map(target.folder, (*TABLE_GROUPS, WIDTHS_TABLE))
        )

    def export_table(name: str) -> DataFrame:
        df = source.read(name)
        target.write(
            name,
            format_for_display(
                sort_by_write_order(df) if GROUP_BY_TABLE[name] == "kpi" else df
            ),
        )
        return column_width_profile(df).select(F.lit(name).alias("table_name"), "*")

    widths_df = reduce(
        DataFrame.unionByName,
        run_concurrently(target.spark, export_table, GROUP_BY_TABLE),
    )
    write_table(widths_df, target.destination, WIDTHS_TABLE, target.file_format)
