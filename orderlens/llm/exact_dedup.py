"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its text digests into a run. The runs are then merged in binomial rounds: with partition ids
written in base ``fan_in``, the partitions that differ only in digit r exchange runs in round r. Each partition
merges the runs it receives, keeping one entry per text with the smallest identifier. To avoid collecting the whole
corpus at a single root, each digest range has its own tree, rooted at the partition with the same index. Each round
divides a partition's digest range by ``fan_in``, so run sizes stay constant across rounds. A duplicate group takes
a single entry per run, regardless of its size.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrays import unflatten_bytes, flatten_bytes, find_run_starts
from orderlens.llm.documents import (
    DOC_KEY_COLUMNS,
    MAX_DOC_ID,
    doc_id,
    document_key,
    select_documents_by_key,
    text_or_empty,
)
from orderlens.llm.tasks import ship_package
from orderlens.operators.skew import salted_join
from orderlens.sources.workspace import materialize, materialize_and_release

type Keep = Literal["smallest", "largest"]

# A text is identified by its SHA-256, plus its XXH64 and byte length as extra checks against collisions.
_IDENTITY_DTYPE = np.dtype(f"S{32 + 8 + 4}")
_ENTRY_DTYPE = np.dtype(
    [("identity", _IDENTITY_DTYPE), ("rank", "i8"), ("row", "i8"), ("group_size", "i8")]
)
_RUN_SCHEMA = "partition long, run binary"
_RUN_ENTRIES = 1_000_000
_BATCHES_PER_RUN = 100


class DigestCollisionError(RuntimeError):
    """Raised when different texts have the same digests."""


def mark_exact_duplicates(
    docs: DataFrame,
    keep: Keep = "smallest",
    fan_in: int = 4,
    compare_texts: bool = True,
) -> DataFrame:
    """Group rows with identical text and mark the row to keep in each group.

    Null and empty texts are treated as equal, and long texts are compared in full. Exactly one row per group is
    kept, even if entire rows are duplicated; a row with a null id is kept only if its group has no non-null id.
    Other columns are ignored, and an empty DataFrame produces no rows.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns.
        keep: Whether to keep the smallest or largest id in each group.
        fan_in: Number of runs merged at once. A value of 2 gives strictly binomial trees.
        compare_texts: Whether to also verify that the texts in each group are byte-for-byte identical.

    Returns:
        For each input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and the document key.

    Raises:
        DigestCollisionError: ``compare_texts`` is enabled and a group contains different texts.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    ship_package(docs.sparkSession)
    maybe_invert = F.bitwise_not if keep == "largest" else lambda x: x
    # Rows with a non-null doc_id get negative row ids, so they sort before null ids even when tied at the maximum rank.
    row_id = (
        F.when(doc_id().isNull(), 0)
        .otherwise(-1)
        .bitwiseXOR(F.monotonically_increasing_id())
    )
    rows = materialize(
        docs.select(
            doc_id(),
            *document_key(),
            _identity(text_or_empty()).alias("identity"),
            F.coalesce(maybe_invert(doc_id()), F.lit(MAX_DOC_ID)).alias("rank"),
            row_id.alias("row"),
        )
    )
    duplicate_groups_df = materialize(
        _tree_merge(rows, fan_in).filter(F.col("group_size") > 1)
    )
    if compare_texts:
        _check_digest_collisions(docs)
    is_unique = F.col("group_size").isNull()
    return salted_join(rows, duplicate_groups_df, ["identity"], ["row"], "left").select(
        "doc_id",
        F.when(is_unique, F.col("doc_id"))
        .when(F.col("keep_row") < 0, maybe_invert(F.col("keep_rank")))
        .alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex(F.substring("identity", 1, 32))).alias("text_sha256"),
        *DOC_KEY_COLUMNS,
    )


def drop_exact_duplicates(docs: DataFrame, keep: Keep = "smallest") -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` marks as kept, with all their original columns."""
    return select_documents_by_key(
        docs, mark_exact_duplicates(docs, keep).filter("kept")
    )


def _identity(text: Column) -> Column:
    collision_checks = F.lpad(F.hex(F.xxhash64(text)), 16, "0"), F.lpad(
        F.hex(F.octet_length(text)), 8, "0"
    )
    return F.unhex(F.concat(F.sha2(text, 256), *collision_checks))


def _check_digest_collisions(docs: DataFrame) -> None:
    """Raise if different texts share an identity. Texts are deduplicated before their only shuffle."""
    text_counts_df = (
        docs.select(text_or_empty().alias("text"))
        .distinct()
        .groupBy(_identity(F.col("text")))
        .count()
    )
    if not materialize_and_release(text_counts_df.filter(F.col("count") > 1)).isEmpty():
        raise DigestCollisionError(
            "Different texts have the same SHA-256, XXH64 and length"
        )


def _tree_merge(rows: DataFrame, fan_in: int) -> DataFrame:
    """Return the minimum rank (``keep_rank``), its row id (``keep_row``) and the ``group_size`` per ``identity``."""
    min_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        rows.count() / _RUN_ENTRIES,
        2,
    )
    rounds = math.ceil(math.log(min_partitions, fan_in))
    partitions = fan_in**rounds
    partitioners = [
        partial(_partition_run, partitions=partitions, fan_in=fan_in, digit=digit)
        for digit in reversed(range(rounds))
    ]

    def build_initial_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for run_index, run_batches in enumerate(batched(batches, _BATCHES_PER_RUN)):
            batch = pa.concat_batches(run_batches)
            entries = np.ones(len(batch), _ENTRY_DTYPE)
            entries["identity"] = flatten_bytes(batch["identity"])[0].view(
                _IDENTITY_DTYPE
            )
            entries["rank"], entries["row"] = batch["rank"], batch["row"]
            sender = (batch["partition"][0].as_py() + run_index) % partitions
            yield from partitioners[0](_merge_entries(entries), sender).to_batches()

    def make_merge_step(
        partitioner: Callable[[np.ndarray, int], pa.Table],
    ) -> Callable[[pa.Table], pa.Table]:
        return lambda runs: partitioner(_merge_runs(runs), runs["partition"][0].as_py())

    partition_id = F.spark_partition_id().alias("partition")
    runs_df = rows.select("identity", "rank", "row", partition_id).mapInArrow(
        build_initial_runs, _RUN_SCHEMA
    )
    for partitioner in partitioners[1:]:
        runs_df = runs_df.groupBy("partition").applyInArrow(
            make_merge_step(partitioner), _RUN_SCHEMA
        )
    output_schema = "identity binary, keep_rank long, keep_row long, group_size long"
    return runs_df.groupBy("partition").applyInArrow(_merge_root_runs, output_schema)


def _merge_entries(entries: np.ndarray) -> np.ndarray:
    """Return a sorted run with one entry per identity. NumPy's stable sort detects and merges presorted runs."""
    entries = entries[np.argsort(entries["identity"], kind="stable")]
    starts = find_run_starts(entries["identity"])
    merged = entries[starts]
    merged["rank"] = np.minimum.reduceat(entries["rank"], starts)
    is_min_rank = entries["rank"] == np.repeat(
        merged["rank"], np.diff(starts, append=len(entries))
    )
    merged["row"] = np.minimum.reduceat(
        np.where(is_min_rank, entries["row"], MAX_DOC_ID), starts
    )
    merged["group_size"] = np.add.reduceat(entries["group_size"], starts)
    return merged


def _merge_runs(runs: pa.Table) -> np.ndarray:
    return _merge_entries(
        flatten_bytes(runs["run"].combine_chunks())[0].view(_ENTRY_DTYPE)
    )


def _partition_run(
    run: np.ndarray, sender: int, partitions: int, fan_in: int, digit: int
) -> pa.Table:
    """Split a run by target partition: ``sender`` with one digit replaced by that of the entry's root partition."""
    hash_prefixes = run["identity"].astype("S4").view(">u4").astype(np.int64)
    roots = (hash_prefixes * partitions) >> 32
    stride = fan_in**digit
    targets = sender + (roots // stride % fan_in - sender // stride % fan_in) * stride
    starts = find_run_starts(targets)
    slices = [
        run[start:stop].tobytes() for start, stop in pairwise([*starts, len(run)])
    ]
    return pa.table(
        {"partition": targets[starts], "run": pa.array(slices, pa.binary())}
    )


def _merge_root_runs(runs: pa.Table) -> pa.Table:
    run = _merge_runs(runs)
    identities = unflatten_bytes(
        run["identity"].copy().view(np.uint8),
        np.arange(len(run) + 1) * _IDENTITY_DTYPE.itemsize,
    )
    columns = [
        identities.cast(pa.binary()),
        run["rank"].copy(),
        run["row"].copy(),
        run["group_size"].copy(),
    ]
    return pa.table(columns, names=["identity", "keep_rank", "keep_row", "group_size"])
