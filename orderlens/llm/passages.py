"""Cutting a corpus into shards of bounded size such that equal windows always meet in one shard.

A suffix automaton or a Burrows-Wheeler transform must fit one task, and comparing every shard with every document
would be quadratic. So each window of symbols is given an *anchor*, the smallest hash of the shorter runs inside it.
Equal windows have equal anchors, and neighbouring windows mostly share theirs, so anchors are few. A window whose
anchor occurs once in the corpus repeats nothing and goes no further. All others go to the shard of their anchor's
*owner*, the first document that has it; consecutive windows with one owner travel together as a *passage*.

An owner whose passages would overfill a shard, as with boilerplate or a flood of copies, is split. Its passages are
anchored again by the hash of each whole window, so that a new owner holds the first occurrence of every window sent
to it. Its own passages can then be repeated in as many shards as it takes to hold the others.

Hashes only decide where text goes; the shard's index compares the text itself, so nothing is ever removed wrongly.
A repeat could be missed only by a 64-bit collision with a different window of an owner that is split both times.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.arrays import (
    cut_bytes,
    flat_bytes,
    ranges,
    run_starts,
    slice_bounds,
    to_list,
)
from orderlens.llm.documents import KEY, document_key, whole_text
from orderlens.llm.tasks import dealt_in_turn, ship_package, shuffle_partitions
from orderlens.operators.skew import lookup
from orderlens.sources.workspace import materialize, materialize_and_release

PLACE = (*KEY, "start")

_UNITS = "id_order long, text_hash long, start long, content binary"
_UNIT_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in PLACE), ("content", pa.binary())]
)
_BLOCK_BYTES = 4 << 20
_BLOCK_ANCHORS = 1 << 18
_CACHE_SIZED_BYTES = 64 << 10
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Windows(ABC):
    """Runs of ``length`` symbols. A subclass says what a symbol is, and whether a document can repeat itself."""

    length: int
    repeat_within_documents: ClassVar[bool]

    def __post_init__(self):
        if self.length < 1:
            raise ValueError("A window must hold at least one symbol")

    @property
    @abstractmethod
    def anchor_length(self) -> int:
        """How many symbols an anchor covers: enough to be rare, and few enough that many windows share one."""

    @abstractmethod
    def units(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Parts of bounded size that hold each window exactly once, with the number of their first symbol."""

    @abstractmethod
    def symbols(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For units laid end to end: a 64-bit value per symbol, and the offsets of the symbols and of the end."""


def shard_passages(docs: DataFrame, windows: Windows, shard_bytes: int) -> DataFrame:
    """The passages that may hold a repeated window, each window in a shard with its first occurrence.

    Returns:
        The document key, ``start`` (in symbols), ``content`` and ``shard``. Read a shard with ``in_corpus_order``.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(*document_key(), whole_text().cast("binary").alias("content"))
    units = texts.mapInArrow(
        lambda batches: _cut_units(batches, windows), _UNITS
    ).withColumn("rank", F.col("id_order"))
    passages = _owned_passages(
        units, _total_bytes(texts), windows, windows.anchor_length
    )
    shards = max(1, math.ceil(_total_bytes(passages) / shard_bytes))

    crowded = _crowded_owners(passages, shard_bytes)
    routed = passages.withColumn("salt", F.lit(-1))
    if not crowded.isEmpty():
        overflow = lookup(passages, crowded, ["owner"], PLACE, "left_semi")
        fitting = lookup(routed, crowded, ["owner"], PLACE, "left_anti")
        routed = fitting.unionByName(_split(overflow, windows, shard_bytes))
    return routed.select(
        *PLACE,
        "content",
        F.pmod(F.xxhash64("owner", "salt"), shards).cast("int").alias("shard"),
    )


def in_corpus_order(shard: pa.Table) -> list[tuple[int, int, int, bytes]]:
    """A shard's distinct passages as ``(id_order, text_hash, start, content)``, earliest first."""
    return sorted(set(zip(*(to_list(shard[name]) for name in (*PLACE, "content")))))


def _total_bytes(rows: DataFrame) -> int:
    return rows.agg(F.sum(F.length("content"))).first()[0] or 0


def _crowded_owners(passages: DataFrame, shard_bytes: int) -> DataFrame:
    """The owners that would take over a quarter of a shard, with the number of ``salts`` that they need."""
    salts = F.ceil(4 * F.sum(F.length("content")) / shard_bytes).alias("salts")
    return materialize(passages.groupBy("owner").agg(salts).filter(F.col("salts") > 1))


def _split(overflow: DataFrame, windows: Windows, shard_bytes: int) -> DataFrame:
    ranked = (
        overflow.select(*PLACE, "content")
        .orderBy(*PLACE)
        .withColumn("rank", F.monotonically_increasing_id())
    )
    units = materialize_and_release(ranked)
    passages = _owned_passages(units, _total_bytes(units), windows, windows.length)
    sized = lookup(
        passages, _crowded_owners(passages, shard_bytes), ["owner"], PLACE, "left"
    )
    salts = F.coalesce("salts", F.lit(1))
    every_salt = F.sequence(F.lit(0), salts - 1)
    one_salt = F.array(F.pmod(F.xxhash64(*PLACE), salts))
    chosen = F.when(F.col("rank") == F.col("owner"), every_salt).otherwise(one_salt)
    return sized.withColumn("salt", F.explode(chosen)).drop("salts")


def _owned_passages(
    units: DataFrame, total_bytes: int, windows: Windows, anchor_length: int
) -> DataFrame:
    """The passages whose anchors repeat, with their ``owner``: the lowest ``rank`` of a unit with that anchor.

    Units are dealt into blocks, and a block reports each of its anchors once, so common anchors make no hot keys.
    """
    block_bytes = min(
        _BLOCK_BYTES, _BLOCK_ANCHORS * (windows.length - anchor_length + 1)
    )
    block = F.pmod(
        F.xxhash64(*PLACE),
        max(shuffle_partitions(units), math.ceil(total_bytes / block_bytes)),
    )
    blocks = dealt_in_turn(units.withColumn("block", block.cast("int")), "block")
    anchors = blocks.applyInArrow(
        lambda block_units: _report_anchors(block_units, windows, anchor_length),
        "anchor long, reporter int, lowest_rank long, repeats boolean",
    )
    same_anchor = Window.partitionBy("anchor")
    repeated = anchors.select(
        "reporter",
        "anchor",
        F.min("lowest_rank").over(same_anchor).alias("owner"),
        (F.col("repeats") | (F.count("*").over(same_anchor) > 1)).alias("repeats"),
    ).filter("repeats")
    passages = blocks.cogroup(
        dealt_in_turn(repeated.drop("repeats"), "reporter")
    ).applyInArrow(
        lambda block_units, owners: _cut_passages(
            block_units, owners, windows, anchor_length
        ),
        f"{_UNITS}, rank long, owner long",
    )
    return materialize_and_release(passages)


def _cut_units(
    batches: Iterator[pa.RecordBatch], windows: Windows
) -> Iterator[pa.RecordBatch]:
    """The units of each document. Repeated rows are passed on once per task, so that they cannot flood a block."""
    seen = set()
    for batch in batches:
        for start, stop in slice_bounds(batch["content"], _BLOCK_BYTES):
            units = []
            for *key, text in zip(*map(to_list, batch[start:stop].columns)):
                if tuple(key) not in seen:
                    seen.add(tuple(key))
                    units += [(*key, *unit) for unit in windows.units(text)]
            if units:
                yield pa.record_batch(list(zip(*units)), _UNIT_SCHEMA)


class _Runs(NamedTuple):
    """Runs of consecutive windows that share one occurrence of an anchor, in a few units laid end to end."""

    units: pa.RecordBatch
    data: np.ndarray
    symbol_offsets: np.ndarray
    unit_starts: np.ndarray
    unit: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray


def _slide(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Combine every ``width`` consecutive values, in a logarithmic number of steps over overlapping halves."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _ODD_MULTIPLIER
    mixed += right
    mixed ^= mixed >> np.uint64(29)
    mixed *= _ODD_MULTIPLIER
    return mixed


def _anchor_runs(
    block: pa.Table, windows: Windows, anchor_length: int
) -> Iterator[_Runs]:
    for batch in block.to_batches():
        for start, stop in slice_bounds(batch["content"], _CACHE_SIZED_BYTES):
            units = batch[start:stop]
            data, unit_offsets = flat_bytes(units["content"])
            symbols, symbol_offsets = windows.symbols(data)
            unit_starts = np.searchsorted(symbol_offsets, unit_offsets)
            hashes = _slide(symbols, anchor_length, _mix).view(np.int64)
            anchors = _slide(hashes, windows.length - anchor_length + 1, np.minimum)

            opens_run = np.ones(len(anchors), bool)
            opens_run[1:] = (anchors[1:] != anchors[:-1]) | (
                hashes[: len(anchors) - 1] == anchors[:-1]
            )
            opens_run[unit_starts[:-1]] = True
            first = np.flatnonzero(opens_run)
            unit = np.searchsorted(unit_starts, first, side="right") - 1
            end = np.minimum(
                np.append(first[1:], len(anchors)),
                unit_starts[unit + 1] - windows.length + 1,
            )
            inside = first < end
            first = first[inside]
            yield _Runs(
                units,
                data,
                symbol_offsets,
                unit_starts,
                unit[inside],
                first,
                end[inside],
                anchors[first],
            )


def _report_anchors(block: pa.Table, windows: Windows, anchor_length: int) -> pa.Table:
    all_runs = _anchor_runs(block, windows, anchor_length)
    parts = [
        (runs.anchor, runs.units["rank"].to_numpy()[runs.unit]) for runs in all_runs
    ]
    anchors, ranks = map(np.concatenate, zip(*parts))
    order = np.argsort(anchors)
    starts = run_starts(anchors[order])
    lowest, highest = (
        extreme.reduceat(ranks[order], starts) for extreme in (np.minimum, np.maximum)
    )
    return pa.table(
        {
            "anchor": anchors[order[starts]],
            "reporter": np.full(len(starts), block["block"][0].as_py(), np.int32),
            "lowest_rank": lowest,
            "repeats": (
                np.diff(starts, append=len(order)) > 1
                if windows.repeat_within_documents
                else lowest < highest
            ),
        }
    )


def _cut_passages(
    block: pa.Table, repeated: pa.Table, windows: Windows, anchor_length: int
) -> pa.Table:
    schema = _UNIT_SCHEMA.append(pa.field("rank", pa.int64())).append(
        pa.field("owner", pa.int64())
    )
    if not len(repeated):
        return schema.empty_table()
    repeated = repeated.sort_by("anchor")
    anchors = repeated["anchor"].to_numpy()
    owners = repeated["owner"].to_numpy()
    batches = []
    for runs in _anchor_runs(block, windows, anchor_length):
        found = np.searchsorted(anchors, runs.anchor).clip(max=len(anchors) - 1)
        hits = np.flatnonzero(anchors[found] == runs.anchor)
        if not len(hits):
            continue
        unit, first, stop, owner = (
            runs.unit[hits],
            runs.first[hits],
            runs.stop[hits],
            owners[found[hits]],
        )
        continues = (
            (first[1:] == stop[:-1])
            & (unit[1:] == unit[:-1])
            & (owner[1:] == owner[:-1])
        )
        opens = np.append(True, ~continues)
        closes = np.append(~continues, True)
        unit, first = unit[opens], first[opens]
        byte_starts = runs.symbol_offsets[first]
        sizes = runs.symbol_offsets[stop[closes] + windows.length - 1] - byte_starts
        content = cut_bytes(
            runs.data[ranges(byte_starts, sizes)], np.append(0, sizes.cumsum())
        )
        id_order, text_hash, start, rank = (
            runs.units[name].to_numpy()[unit] for name in (*PLACE, "rank")
        )
        start = start + first - runs.unit_starts[unit]
        columns = [
            id_order,
            text_hash,
            start,
            content.cast(pa.binary()),
            rank,
            owner[opens],
        ]
        batches.append(pa.record_batch(columns, schema))
    return pa.Table.from_batches(batches, schema).combine_chunks()
