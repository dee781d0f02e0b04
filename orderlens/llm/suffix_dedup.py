"""Byte-level substring deduplication, using bounded interval expansion on a Burrows-Wheeler transform (BWT).

``passages`` partitions the candidate duplicate text into shards. Each shard's rotations are sorted to compute its
BWT. Starting from the interval of the empty string, intervals are extended backward by one symbol per level,
breadth-first; the first interval to end at a row gives the longest common prefix (LCP) of that row and the next
(Beller, Gog, Ohlebusch and Schnattinger, 2013). LCP values are found in increasing order, so the search stops at the
minimum match length: rows that no interval has separated by then share a prefix of that length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.llm.arrays import concat_ranges
from orderlens.llm.passages import (
    SlidingWindows,
    sort_distinct_passages,
    shard_passages,
)
from orderlens.llm.spans import (
    SPAN_LIST_TYPE,
    SPAN_SCHEMA,
    Spans,
    apply_spans,
    merge_spans,
    build_span_table,
)
from orderlens.llm.tasks import group_round_robin

_UNIT_BYTES = 64 << 10
_RESULT_TYPE = pa.struct(
    [
        ("n_bytes", pa.int64()),
        ("n_removed", pa.int64()),
        ("removed_spans", SPAN_LIST_TYPE),
        ("kept_bytes", pa.binary()),
    ]
)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Matches are found in the
    original input and may overlap, but never cross documents. Null text is treated as empty, and null ids sort last.
    Texts sharing an id are ordered by hash; rows with the same id and text are one document and get the same result.
    Other columns are preserved, result columns overwrite columns of the same name, and empty input returns no rows.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns.
        min_bytes: Minimum length of a duplicate substring to remove.
        shard_bytes: Mean size of a shard. A task needs about 80 times as much memory.

    Returns:
        The rows with ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal half-open byte ranges) and
        ``kept_bytes``, which is binary because a span boundary can fall inside a multi-byte character.
    """
    passages_df = shard_passages(docs, ByteWindows(min_bytes), shard_bytes)
    spans_df = group_round_robin(passages_df, "shard").applyInArrow(
        lambda shard: _find_repeated_spans(shard, min_bytes), SPAN_SCHEMA
    )
    return apply_spans(docs, spans_df, _remove_spans, _RESULT_TYPE)


class ByteWindows(SlidingWindows):
    """Sliding windows over bytes."""

    repeat_within_documents = True

    @property
    def anchor_length(self) -> int:
        return max(1, min(32, self.length // 2))

    def units(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        for start in range(0, len(text) - self.length + 1, _UNIT_BYTES):
            yield start, text[start : start + _UNIT_BYTES + self.length - 1]

    def symbols(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return data.astype(np.uint64), np.arange(len(data) + 1)


def sort_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all rotations, sorted by prefix doubling on at least their first ``depth`` bytes.

    Backward extension of strings up to that length does not depend on the order beyond it.
    """
    size = len(text)
    keys = np.ndarray(size, ">u8", np.resize(text, size + 7), strides=1).astype(
        np.uint64
    )
    order, prefix_length = np.argsort(keys), 8
    while prefix_length < depth:
        sorted_keys = keys[order]
        ranks = np.zeros(size, np.int64)
        ranks[order[1:]] = (sorted_keys[1:] != sorted_keys[:-1]).cumsum()
        keys = ranks * size + np.roll(ranks, -prefix_length)
        order = order[np.argsort(keys[order], kind="stable")]
        prefix_length = 2 * prefix_length
    return order


def compute_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the LCP length of each sorted rotation and its predecessor from the BWT alone, capped at ``max_lcp``."""
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable").astype(np.int32)
    lf_mapping, prev_occurrence, next_occurrence = (
        np.full(size, fill, np.int32) for fill in (0, -1, size)
    )
    lf_mapping[symbol_order] = np.arange(size)
    ties = np.flatnonzero(np.diff(bwt[symbol_order]) == 0)
    prev_occurrence[symbol_order[ties + 1]], next_occurrence[symbol_order[ties]] = (
        symbol_order[ties],
        symbol_order[ties + 1],
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(max_lcp):
        # Extend each interval by every symbol it contains, LF-mapping that symbol's first and last occurrence in it.
        rows = concat_ranges(starts, ends - starts)
        first_rows = rows[prev_occurrence[rows] < np.repeat(starts, ends - starts)]
        last_rows = rows[next_occurrence[rows] >= np.repeat(ends, ends - starts)]
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        is_new = lcp[ends] == max_lcp
        starts, ends = starts[is_new], ends[is_new]
        lcp[ends] = length
    lcp[0] = 0
    return lcp[:-1]


def find_repeated_windows(
    text: np.ndarray, is_window_start: np.ndarray, length: int
) -> np.ndarray:
    """Return the positions in ``is_window_start`` whose ``length``-byte window duplicates an earlier window."""
    order = sort_rotations(text, length)
    group_starts = np.flatnonzero(compute_lcp_array(text[order - 1], length) < length)
    is_candidate = is_window_start[order]
    first_positions = np.minimum.reduceat(
        np.where(is_candidate, order, len(text)), group_starts
    )
    return np.sort(
        order[
            is_candidate
            & (
                order
                > np.repeat(first_positions, np.diff(group_starts, append=len(text)))
            )
        ]
    )


def _find_repeated_spans(shard: pa.Table, min_bytes: int) -> pa.Table:
    """Find the spans to remove. Exact duplicates of an earlier passage are removed whole and excluded from the BWT."""
    passage_locations, spans = {}, []
    for *doc_key, start, content in sort_distinct_passages(shard):
        if content in passage_locations:
            spans.append((*doc_key, start, start + len(content)))
        else:
            passage_locations[content] = (*doc_key, start)
    text = np.frombuffer(b"".join(passage_locations), np.uint8)
    sizes = np.fromiter(map(len, passage_locations), np.int64)
    offsets = sizes.cumsum() - sizes
    is_window_start = np.zeros(len(text), bool)
    is_window_start[concat_ranges(offsets, sizes - min_bytes + 1)] = True
    duplicate_positions = find_repeated_windows(text, is_window_start, min_bytes)
    positions_by_passage = np.split(
        duplicate_positions, np.searchsorted(duplicate_positions, offsets[1:])
    )
    for (*doc_key, start), offset, positions in zip(
        passage_locations.values(), offsets, positions_by_passage
    ):
        starts = positions + (start - offset)
        spans += [(*doc_key, *span) for span in merge_spans(starts, starts + min_bytes)]
    return build_span_table(spans)


def _remove_spans(text: bytes, spans: Spans) -> tuple:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    kept_bytes = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return len(text), len(text) - len(kept_bytes), spans, kept_bytes
