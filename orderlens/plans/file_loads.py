"""Jobs that ingest CSV exports from multiple sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.audit import audit_orders, cleaned_orders
from orderlens.plans.publish import CLEANED_TABLE
from orderlens.schema import ROW_ID
from orderlens.settings import DEFAULTS, Settings
from orderlens.sources.exports import EXTRA_VALUES, Exports
from orderlens.sources.sinks import read_published, write_table, write_tables

LOADED_TABLE = "loaded_orders"
QUARANTINE_TABLE = "quarantine"


def load_exports(
    lines: DataFrame, destination: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write valid records to a typed table, quarantine the rest, and return the typed table.

    Both tables are fully overwritten, so reruns are idempotent.
    """
    exports = Exports(lines)
    tables = {
        LOADED_TABLE: exports.loaded(settings),
        QUARANTINE_TABLE: exports.rejected(),
    }
    write_tables(lines.sparkSession, tables, destination)
    return read_published(lines.sparkSession, destination, LOADED_TABLE)


def clean_exports(
    lines: DataFrame, destination: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the exports, clean them as a single source, write the result as CSV and return the written table.

    Rows are ordered by file name, then line number. Extra columns are used in duplicate detection but not written.
    """
    loaded_df = load_exports(lines, destination, settings).withColumn(
        ROW_ID, F.struct("file_name", "line_no", "line_id")
    )
    audited_df = audit_orders(loaded_df, settings, also_compare=[EXTRA_VALUES])
    write_table(cleaned_orders(audited_df), destination, CLEANED_TABLE, "csv")
    return read_published(lines.sparkSession, destination, CLEANED_TABLE, "csv")
