"""Pack tokenized documents into as few fixed-size training sequences as possible, using minimum bin slack.

Pieces of equal length are interchangeable, so the packing plan for the whole corpus is computed from its length
histogram, which has at most ``capacity`` entries regardless of the document count. Each piece is then matched to the
plan by its row number among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    concat_ranges,
    iter_slice_bounds,
)
from orderlens.llm.documents import doc_id, text_or_empty
from orderlens.llm.tasks import ship_package, get_shuffle_partitions
from orderlens.llm.vocabulary import (
    SLICE_BYTES,
    TOKEN_ID_DTYPE,
    broadcast_tokenizer,
    get_worker_encoder,
)
from orderlens.sources.workspace import materialize

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLAN_COLUMNS = (
    "length",
    "first_number",
    "pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it only if it is longer than ``capacity``.

    The first piece of a split document holds the remainder; all later pieces are full. A null or empty text yields
    one piece containing only ``eos_token_id``. Null ids are passed through, duplicate rows each get their own pieces,
    empty input yields no rows, and other columns are ignored.

    Returns:
        One row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
        and the binary-encoded ``ids``.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    ship_package(docs.sparkSession)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = get_worker_encoder(tokenizer_broadcast)
        for batch in batches:
            for start, stop in iter_slice_bounds(batch["text"], SLICE_BYTES):
                yield _build_piece_batch(
                    batch["doc_id"][start:stop],
                    encoder.encode(batch["text"][start:stop]),
                    capacity,
                    eos_token_id,
                )

    return docs.select(
        doc_id(), F.make_valid_utf8(text_or_empty()).alias("text")
    ).mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def _build_piece_batch(
    doc_ids: pa.Array, encoded_docs: pa.Array, capacity: int, eos_token_id: int
) -> pa.RecordBatch:
    data, byte_offsets = flatten_bytes(encoded_docs)
    offsets = byte_offsets // TOKEN_ID_DTYPE.itemsize
    token_ids = np.insert(data.view(TOKEN_ID_DTYPE), offsets[1:], eos_token_id)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    lengths = np.minimum(ends, capacity)
    piece_token_ids = unflatten_bytes(
        token_ids.view(np.uint8),
        np.concatenate([[0], lengths.cumsum()]) * TOKEN_ID_DTYPE.itemsize,
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": piece_token_ids.cast(pa.binary()),
        }
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to pieces with ``doc_id``, ``piece`` and ``length`` columns.

    All other columns are materialized and shuffled once with the pieces, so drop or hash ``ids`` first if only the
    layout is needed. The two output columns overwrite any of the same name, and tied pieces get distinct positions.

    Raises:
        ValueError: A length is null or not between 1 and ``capacity``.
    """
    # Salt the row numbering to avoid skew, since most pieces can have the same length.
    salt = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), get_shuffle_partitions(pieces)
    )
    salted = materialize(
        pieces.select(F.struct("*").alias("row"), "length", salt.alias("lane"))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(salted.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )
    plan = np.array(list(_iter_plan_rows(histogram, capacity)), np.int64).reshape(
        -1, len(_PLAN_COLUMNS)
    )
    plan_df = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(_PLAN_COLUMNS, plan.T)))
    )

    index = F.col("number") - F.col("first_number")
    assigned = (
        _number_pieces_by_length(salted)
        .join(F.broadcast(plan_df), "length")
        .filter(index.between(0, F.col("pieces") - 1))
    )
    row = (
        F.col("row")
        .withField(
            "sequence_id",
            F.col("first_sequence")
            + F.call_function("div", index, F.col("per_sequence")),
        )
        .withField(
            "offset",
            F.col("first_offset") + index % F.col("per_sequence") * F.col("length"),
        )
    )
    return assigned.select(row.alias("row")).select("row.*")


def _number_pieces_by_length(salted: DataFrame) -> DataFrame:
    """Add ``number``, the one-based row number among pieces of the same length."""
    rows_before = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", rows_before.alias("before"))
    )
    bucket_row_number = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("row.doc_id", "row.piece")
    )
    return salted.join(bucket_offsets, ["length", "lane"]).withColumn(
        "number", F.col("before") + bucket_row_number
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``, with concatenated ``ids`` and piece ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def _iter_plan_rows(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern and length, mapping a range of piece numbers to sequences and offsets."""
    assigned_counts, first_sequence = Counter(), 0
    for pattern, num_sequences in minimum_slack_patterns(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, assigned_counts[
                length
            ] + 1, count * num_sequences, count, first_sequence, offset
            assigned_counts[length] += count * num_sequences
            offset += count * length
        first_sequence += num_sequences


def minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Greedily generate packing patterns as ``(piece counts by length, number of sequences using the pattern)``.

    Each pattern starts with the longest remaining piece, which is the hardest to fit, and adds the combination of
    other pieces that minimizes slack. That combination stays optimal while enough pieces remain, so all sequences
    using it are emitted at once. This at least halves the remaining count of some length and leaves it below
    ``capacity``, so there are O(capacity log capacity) patterns for any number of pieces.
    """
    remaining = Counter(histogram)
    while remaining:
        longest_piece = Counter([max(remaining)])
        pattern = longest_piece + solve_subset_sum(
            remaining - longest_piece, capacity - max(remaining)
        )
        num_sequences = min(
            remaining[length] // count for length, count in pattern.items()
        )
        remaining -= Counter(
            {length: count * num_sequences for length, count in pattern.items()}
        )
        yield pattern, num_sequences


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Select the pieces with the largest total length within ``capacity``, preferring longer pieces on ties.

    Bit ``s`` of ``reachable`` is set if a subset of the pieces considered so far sums to ``s``.
    """
    capacity_mask = (2 << capacity) - 1
    reachable = 1
    history = []
    for length in sorted(
        (length for length in available if length <= capacity), reverse=True
    ):
        for _ in range(min(available[length], capacity // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected
