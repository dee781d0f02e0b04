"""Read the auxiliary input tables: the message feed, export lines, review decisions and the rule sheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlens.sources.orders import require_columns


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table and conform it to ``schema`` without cleaning its values.

    Raises:
        MissingColumnsError: The table is missing columns declared in the schema.
    """
    df = spark.read.parquet(path)
    require_columns(df, schema.names, path)
    return df.to(schema)
