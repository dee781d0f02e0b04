"""Checkpointed execution of corpus pipeline stages, so an interrupted run resumes after its last completed stage."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.queries.inputs import table_path
from orderlens.sources import filesystem

type Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_COMPLETION_MARKER = "_finished"


def write_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> dict[str, str]:
    """Run each stage on the previous stage's output, starting from the ``documents`` table in ``data_dir``.

    Each attempt writes a new Parquet table under ``output_dir`` and is committed by a completion marker, so nothing
    is ever overwritten. A completed table is reused only for the same stage name and input: if any ``documents``
    file changes, all stages rerun. Changes to a stage's code are not detected; use a new directory in that case.

    Returns:
        A mapping from stage name to output path, in stage order.
    """
    output_paths = {}
    input_path = table_path(data_dir, "documents")
    version = _hash_file_listing(spark, input_path)
    for name, stage in stages:
        attempts_dir = filesystem.join(output_dir, name, version)
        if completed_versions := filesystem.list_names(
            spark, filesystem.join(attempts_dir, _COMPLETION_MARKER)
        ):
            version = completed_versions[0]
        else:
            version = uuid.uuid4().hex
            stage(spark, spark.read.parquet(input_path), data_dir).write.parquet(
                filesystem.join(attempts_dir, version)
            )
            filesystem.create_marker(
                spark, filesystem.join(attempts_dir, _COMPLETION_MARKER, version)
            )
        output_paths[name] = input_path = filesystem.join(attempts_dir, version)
    return output_paths


def _hash_file_listing(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of a table's files without opening them."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    digest = F.coalesce(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")), F.lit(0)
    )
    return files_df.agg(F.lower(F.hex(digest))).first()[0]
