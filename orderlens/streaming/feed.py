"""The streaming source for the order feed, plus the base class and helpers shared by all feed jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from orderlens.operators.duplicates import row_digest
from orderlens.schema import FEED_SCHEMA
from orderlens.settings import DEFAULTS, Settings
from orderlens.sources import filesystem
from orderlens.sources.keyed_table import empty_table
from orderlens.sources.orders import scan_orders

# State never expires, so store it in RocksDB rather than on the heap and checkpoint only each batch's changelog.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs so that a query can copy them at startup."""
    unset_keys = [key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_CONF[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw messages from a Parquet directory or a single Parquet file, using ``FEED_SCHEMA``."""
    if filesystem.is_file(spark, path):
        # The file source requires a directory or a glob, so express the single file as a glob.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir or '.'}/{{{file_name}}}"
    reader = spark.readStream.schema(FEED_SCHEMA)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def drop_repeats(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``columns``, keeping the first row and using the same equality as batch jobs.

    Streaming deduplication has no map-side combine, so every duplicate of a hot key would be shuffled to one task.
    To avoid this skew, each input partition is first deduplicated using only task-local state.
    """

    # Nested so that it is serialized with the tasks and executors do not need this package installed.
    def is_first_in_task(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        first_seen, row_numbers = {}, count()
        for digests in batches:
            indexed = zip(digests.to_numpy(zero_copy_only=False), row_numbers)
            yield pa.array(
                [
                    first_seen.setdefault(digest, index) == index
                    for digest, index in indexed
                ],
                pa.bool_(),
            )

    hashed_df = stream.withColumn("_digest", row_digest(stream, columns))
    locally_deduped_df = hashed_df.filter(
        F.arrow_udf(is_first_in_task, "boolean").asNondeterministic()("_digest")
    )
    return locally_deduped_df.dropDuplicates(["_digest"]).drop("_digest")


class BatchFolders:
    """An append-only table partitioned by micro-batch, so that a replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, table_dir: str, schema: StructType) -> None:
        self._spark = spark
        self._folder = table_dir
        self._schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its partition."""
        df.to(self._schema).write.parquet(
            filesystem.join(self._folder, f"batch={batch_id}"), mode="overwrite"
        )

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        if not filesystem.list_names(self._spark, self._folder):
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(self._folder).drop("batch")


class FeedJob(ABC):
    """A streaming job that stores its tables and checkpoint in one directory and resumes from it on restart."""

    def __init__(
        self, spark: SparkSession, job_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.folder = job_dir
        self.settings = settings

    @abstractmethod
    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Build the job's transformations and sink for a stream of scanned messages."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output table as of the last completed batch."""

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the job directory."""
        return filesystem.join(self.folder, name)

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a ``read_feed`` stream.

        With an ``interval`` such as ``"1 minute"``, use a processing-time trigger. Otherwise, process all
        available data and stop.
        """
        writer = self.writer(scan_orders(feed, self.settings)).option(
            "checkpointLocation", self.path("checkpoint")
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with _QUERY_START_LOCK, _state_store_defaults(feed.sparkSession):
            return writer.start()

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all available messages and return the job's output table."""
        self.start(feed).awaitTermination()
        return self.read()
