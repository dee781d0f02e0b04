"""Upserts and lookups on plain Parquet, for jobs that update a table incrementally."""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.operators.sieve import split_by_bloom_filter
from orderlens.operators.skew import broadcast_or_salted_join
from orderlens.sources import filesystem

DELETED = "_deleted"
ROWS_PER_BUCKET = 250_000

_VERSION = "_version"
_ADDRESS = "_address"
_BUCKET = "bucket"
_COMMITS_DIR = "_commits"
_COMMIT_MARKER_PATTERN = re.compile(r"(\d+)-(\d+)-(\d+)-(\d+)")
# Maximum number of lookup hashes pushed down to the Parquet reader as a filter; larger lookups use a join.
_MAX_FILTER_HASHES = 1000
# Staging partition for rows that still need to be shuffled into their bucket. Table reads never scan it.
_FALLBACK_BUCKET = -1


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return spark.range(0).select().to(schema).limit(0)


def bucket_count(rows: int) -> int:
    """Return the number of buckets, a power of two, for a run with the given row count."""
    return 1 << (rows // ROWS_PER_BUCKET).bit_length()


class _Run(NamedTuple):
    """A sorted run holding the changes from versions ``first`` through ``last``. ``buckets`` is a power of two."""

    first: int
    last: int
    rows: int = 0
    buckets: int = 1

    @property
    def name(self) -> str:
        """The run's directory name."""
        return f"{self.first:012d}-{self.last:012d}{'-buckets' if self.buckets > 1 else ''}"


@dataclass(frozen=True)
class KeyedTable:
    """A log-structured table of sorted runs, where lookup and upsert cost is proportional to the rows involved.

    A row's lookup hash (``_address``) is the hash of ``find_by``, or of ``keys`` by default, and must never change.
    Every run is sorted by this hash, and large runs are also bucketed by it so that lookups can prune buckets.

    A run is committed once its marker exists in ``_commits``, so an interrupted write is invisible and safe to retry.
    Compaction merges the most recent runs once there are ``fold_after`` of them and none is larger than all later
    ones combined. A large run is therefore rewritten only after a comparable number of rows has changed. The caller
    is responsible for expiring runs superseded by compaction.

    Concurrent writers are not supported. Keys must be unique and non-null.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    find_by: Sequence[Column | str] = ()
    fold_after: int = 8

    def versions(self) -> range:
        """Return the range from the first committed version through the last."""
        runs = self._live_runs()
        return range(runs[0].first, runs[-1].last + 1) if runs else range(0)

    def exists(self) -> bool:
        """Return True if the table has at least one commit."""
        return bool(self.versions())

    def require_exists(self) -> None:
        """Raise ``FileNotFoundError`` if the table has no commits."""
        if not self.exists():
            raise FileNotFoundError(f"No table has been started at {self.folder}")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``."""
        return self._visible(self._latest(self._live_runs(before)))

    def find(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the snapshot rows whose lookup hash occurs in ``lookup_df``, which is evaluated multiple times.

        A rare hash collision also returns all rows of the colliding value, but no matching row is ever missed.
        """
        runs = self._live_runs(before)
        hashes_df = lookup_df.select(self._address).distinct()
        if not runs:
            return self.read(before)
        hashes = [row[0] for row in hashes_df.take(_MAX_FILTER_HASHES + 1)]
        if len(hashes) <= _MAX_FILTER_HASHES:
            matched_df, changes_df = (
                self._scan(subset, hashes).filter(F.col(_ADDRESS).isin(hashes))
                for subset in (runs, runs[1:])
            )
            return self._visible(self._without_outdated(matched_df, changes_df))
        bucket = F.pmod(self._address, max(run.buckets for run in runs))
        counts_by_bucket = dict(
            lookup_df.select(bucket.alias(_BUCKET)).groupBy(_BUCKET).count().collect()
        )
        candidates_df, changes_df = (
            split_by_bloom_filter(
                self._scan(subset, counts_by_bucket),
                hashes_df,
                [_ADDRESS],
                sum(counts_by_bucket.values()),
            )[0]
            for subset in (runs, runs[1:])
        )
        matched_df = broadcast_or_salted_join(
            candidates_df, hashes_df, [_ADDRESS], self.keys, "left_semi"
        )
        return self._visible(self._without_outdated(matched_df, changes_df))

    def difference(self, version: int, only: Column) -> DataFrame:
        """Return the rows a version upserted, plus the rows it replaced or deleted with ``DELETED`` set to true.

        ``only`` filters the rows and must depend solely on values that never change for a given key.
        """
        changes_df = self._scan(
            [run for run in self._all_runs() if run.first == run.last == version]
        ).filter(only)
        replaced_df = self.find(changes_df, before=version).join(
            changes_df.select(*self.keys), list(self.keys), "left_semi"
        )
        upserted_df = self._visible(changes_df).withColumn(DELETED, F.lit(False))
        return upserted_df.unionByName(replaced_df.withColumn(DELETED, F.lit(True)))

    def commit(
        self,
        changes_df: DataFrame,
        version: int | None = None,
        buckets: int = 1,
        in_place: Column | None = None,
    ) -> None:
        """Upsert rows by key. Rows whose optional ``DELETED`` column is true are tombstones that delete their key.

        Args:
            changes_df: Rows to upsert or delete. Evaluated once.
            version: Version to commit. Streaming jobs pass the batch id so that replaying a batch is idempotent.
            buckets: The ``bucket_count`` for the changes, if the approximate row count is known. Without it, a large
                run is written twice: once to count its rows and once to bucket them.
            in_place: Predicate for rows that an upstream shuffle has already partitioned into these ``buckets``,
                which are not shuffled again. An incorrect predicate produces small files but no data loss.
        """
        next_version = self.versions().stop
        version = next_version if version is None else version
        if version < next_version:
            # Structured Streaming only commits a batch's state once its rows have been consumed.
            changes_df.write.save(format="noop", mode="append")
            return
        is_deleted = (
            F.col(DELETED)
            if DELETED in changes_df.columns
            else F.lit(False).alias(DELETED)
        )
        stored_df = changes_df.select(
            *self.schema.names,
            is_deleted,
            F.lit(version).alias(_VERSION),
            self._address,
        )
        self._write(stored_df, _Run(version, version, buckets=buckets), in_place)
        self._fold()

    @property
    def _address(self) -> Column:
        return F.xxhash64(*(self.find_by or self.keys)).alias(_ADDRESS)

    @property
    def _stored_schema(self) -> StructType:
        return (
            StructType([*self.schema])
            .add(DELETED, "boolean")
            .add(_VERSION, "long")
            .add(_ADDRESS, "long")
        )

    def _path(self, *names: str) -> str:
        return filesystem.join(self.folder, *names)

    def _write(
        self, rows: DataFrame, run: _Run, in_place: Column | None = None
    ) -> None:
        rows = rows.to(self._stored_schema)
        if run.buckets > 1:
            self._write_buckets(rows, run, in_place)
        else:
            rows.sortWithinPartitions(_ADDRESS).write.parquet(
                self._path(run.name), "overwrite"
            )
        written_df = self._scan([run])
        run = run._replace(rows=written_df.count())
        if run.buckets == 1 and bucket_count(run.rows) > 1:
            run = run._replace(buckets=bucket_count(run.rows))
            self._write_buckets(written_df, run)
        filesystem.create_marker(
            self.spark, self._path(_COMMITS_DIR, "-".join(map(str, run)))
        )

    def _write_buckets(
        self, rows: DataFrame, run: _Run, in_place: Column | None = None
    ) -> None:
        run_path = self._path(run.name)
        bucket = F.pmod(_ADDRESS, run.buckets)

        def write_partitioned(df: DataFrame, mode: str) -> None:
            df.sortWithinPartitions(_BUCKET, _ADDRESS).write.partitionBy(
                _BUCKET
            ).parquet(run_path, mode)

        def rebalance_by_bucket(df: DataFrame) -> DataFrame:
            return df.withColumn(_BUCKET, bucket).hint("rebalance", _BUCKET)

        if in_place is None:
            write_partitioned(rebalance_by_bucket(rows), "overwrite")
            return
        write_partitioned(
            rows.withColumn(
                _BUCKET, F.when(in_place, bucket).otherwise(_FALLBACK_BUCKET)
            ),
            "overwrite",
        )
        for fallback_path in filesystem.find_existing_paths(
            self.spark, run_path, [f"{_BUCKET}={_FALLBACK_BUCKET}"]
        ):
            write_partitioned(
                rebalance_by_bucket(
                    self.spark.read.schema(self._stored_schema).parquet(fallback_path)
                ),
                "append",
            )

    def _fold(self) -> None:
        older_runs = self._live_runs()
        runs_to_compact = [older_runs.pop()]
        while older_runs and older_runs[-1].rows <= sum(
            run.rows + 1 for run in runs_to_compact
        ):
            runs_to_compact.insert(0, older_runs.pop())
        if len(runs_to_compact) >= self.fold_after:
            latest_df = self._latest(runs_to_compact)
            self._write(
                latest_df if older_runs else latest_df.filter(~F.col(DELETED)),
                _Run(runs_to_compact[0].first, runs_to_compact[-1].last),
            )

    def _scan(
        self, runs: Sequence[_Run], hashes: Collection[int] | None = None
    ) -> DataFrame:
        """Read all rows stored in the runs, pruning to the buckets for ``hashes`` if given."""
        paths = [path for run in runs for path in self._folders(run, hashes)]
        if not paths:
            return empty_table(self.spark, self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _folders(self, run: _Run, hashes: Collection[int] | None) -> list[str]:
        run_path = self._path(run.name)
        if run.buckets == 1:
            return [run_path]
        hashes = range(run.buckets) if hashes is None else hashes
        return filesystem.find_existing_paths(
            self.spark,
            run_path,
            {f"{_BUCKET}={hash_value % run.buckets}" for hash_value in hashes},
        )

    def _latest(self, runs: Sequence[_Run]) -> DataFrame:
        """Return the latest row per key. In large runs, only rows that a later run may have changed are shuffled."""
        small_runs = [run for run in runs[:-1] if run.buckets == 1]
        latest_df = self._scan(runs[-1:])
        if small_runs:
            latest_df = latest_df.unionByName(
                self._without_outdated(self._scan(small_runs), self._scan(runs[1:]))
            )
        for next_index, run in enumerate(runs[:-1], start=1):
            if run.buckets > 1:
                changes_df = self._scan(runs[next_index:])
                change_count = sum(later_run.rows for later_run in runs[next_index:])
                maybe_changed_df, unchanged_df = split_by_bloom_filter(
                    self._scan([run]), changes_df, self.keys, change_count
                )
                latest_df = latest_df.unionByName(unchanged_df).unionByName(
                    self._without_outdated(maybe_changed_df, changes_df)
                )
        return latest_df

    def _without_outdated(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        changed_keys_df = changes_df.select(
            F.struct(*self.keys).alias("_changed_key"),
            F.col(_VERSION).alias("_changed_in"),
        )
        is_outdated = (F.struct(*self.keys) == F.col("_changed_key")) & (
            F.col(_VERSION) < F.col("_changed_in")
        )
        return rows.join(changed_keys_df, is_outdated, "left_anti")

    def _visible(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.filter(~F.col(DELETED)).select(*self.schema.names)

    def _all_runs(self) -> list[_Run]:
        matches = map(
            _COMMIT_MARKER_PATTERN.fullmatch,
            filesystem.list_names(self.spark, self._path(_COMMITS_DIR)),
        )
        return [_Run(*map(int, match.groups())) for match in matches if match]

    def _live_runs(self, before: int | None = None) -> list[_Run]:
        """Return the minimal list of runs covering all versions, or those preceding ``before``, oldest first."""
        live_runs: list[_Run] = []
        for run in sorted(self._all_runs(), key=lambda run: (run.last, -run.first)):
            if before is None or run.last < before:
                live_runs = [
                    *(other for other in live_runs if other.last < run.first),
                    run,
                ]
        return live_runs
