"""Checkpointing and caching of intermediate results, tolerant of executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources import filesystem


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in a single local process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which every executor can reach.

    Only a session that runs on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="orderlens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch directory."""
    return filesystem.join(get_scratch_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the scratch directory, truncating its lineage."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but delete upstream shuffle files now instead of waiting for garbage collection."""
    checkpointed_df = materialize(rows)
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def stored_as_table(rows: DataFrame, purpose: str) -> DataFrame:
    """Like ``materialize``, but write Parquet so that downstream readers benefit from column pruning."""
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
