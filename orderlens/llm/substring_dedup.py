"""Word-level substring deduplication across documents, using suffix automata and matching statistics.

``passages`` partitions the candidate duplicate text into reference shards, and a suffix automaton is built for each
shard. Streaming text through an automaton yields, for every word, the length of the longest match with an earlier
document that ends at that word; maximal matching spans that meet the length threshold are removed.

The strategy depends on the total shard size. Up to ``broadcast_bytes``, the automata are broadcast and documents are
matched without being shuffled. Collecting the automata and matching each against every document does not scale past
that, so each automaton then stays in the task that built it and matches only its own shard. The results are identical.
"""

import pickle
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderlens.llm.documents import document_key
from orderlens.llm.passages import (
    SlidingWindows,
    sort_distinct_passages,
    shard_passages,
)
from orderlens.llm.spans import (
    SPAN_LIST_TYPE,
    SPAN_SCHEMA,
    Cut,
    Spans,
    apply_spans,
    merge_spans,
    rewrite_texts,
    build_span_table,
)
from orderlens.llm.tasks import group_round_robin
from orderlens.llm.words import iter_word_blocks, find_word_bounds

_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("removed_spans", SPAN_LIST_TYPE),
        ("kept_text", pa.string()),
    ]
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    keep_spacing: bool = True,
    shard_bytes: int = 1 << 19,
    broadcast_bytes: int = 2 << 20,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Matches are found in the original input,
    before any removal. A null or empty text has no words. Rows with the same id, including duplicate rows, are not
    deduplicated against each other, and null ids are treated as a single id that sorts last. Every row gets a result
    and keeps its other columns; result columns overwrite columns of the same name. Empty input returns no rows.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns.
        min_words: Minimum length of a match to remove.
        keep_spacing: Preserve the whitespace between remaining words instead of joining them with single spaces.
        shard_bytes: Mean size of a reference shard. Its automaton takes about 70 times as much memory.
        broadcast_bytes: Maximum total shard size for which the automata are broadcast.

    Returns:
        The rows with ``n_words``, ``n_removed``, ``removed_spans`` (half-open word ranges) and ``kept_text``.
    """
    remove_spans = (
        _remove_spans_keep_spacing if keep_spacing else _remove_spans_and_rejoin
    )
    passages_df = shard_passages(docs, WordWindows(min_words), shard_bytes)
    if (passages_df.agg(F.sum(F.length("content"))).first()[0] or 0) <= broadcast_bytes:
        return _deduplicate_with_broadcast(docs, passages_df, min_words, remove_spans)
    spans_df = group_round_robin(passages_df, "shard").applyInArrow(
        lambda shard: _find_shard_spans(shard, min_words), SPAN_SCHEMA
    )
    return apply_spans(docs, spans_df, remove_spans, _RESULT_TYPE)


class SuffixAutomaton:
    """Generalized suffix automaton over words that tracks the first document containing each sequence."""

    def __init__(self, passages: Iterable[tuple[int, list[bytes]]]):
        """Build the automaton from ``(document, words)`` pairs sorted by document."""
        self._moves: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        self._first_document = [0]
        for document, words in passages:
            last_state = 0
            for word in words:
                last_state = self._extend(last_state, word, document)

    def _new_state(
        self,
        transitions: dict[bytes, int],
        suffix_link: int,
        length: int,
        document: int,
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._length.append(length)
        self._first_document.append(document)
        return len(self._link) - 1

    def _extend(self, state: int, word: bytes, document: int) -> int:
        transitions = self._moves
        suffix_links = self._link
        if word in transitions[state]:
            return self._solid_successor(state, word)
        new_state = self._new_state({}, 0, self._length[state] + 1, document)
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = suffix_links[state]
        if state >= 0:
            suffix_links[new_state] = self._solid_successor(state, word)
        return new_state

    def _solid_successor(self, state: int, word: bytes) -> int:
        """Return the target state for ``word``, cloning it first if it also represents longer sequences."""
        transitions = self._moves
        suffix_links = self._link
        target = transitions[state][word]
        length = self._length[state] + 1
        if self._length[target] == length:
            return target
        suffix_links[target] = clone = self._new_state(
            transitions[target].copy(),
            suffix_links[target],
            length,
            self._first_document[target],
        )
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = suffix_links[state]
        return clone

    def matching_statistics(self, words: list[bytes], document: int) -> list[int]:
        """Return the length of the longest match ending at each word, against documents before ``document``."""
        transitions = self._moves
        suffix_links = self._link
        lengths = self._length
        first_document = self._first_document
        match_lengths, state, match_length = [], 0, 0
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target is not None and first_document[target] < document:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = suffix_links[state]
                match_length = lengths[state]
            match_lengths.append(match_length)
        return match_lengths


class WordWindows(SlidingWindows):
    """Sliding windows over words. Within a unit, each word is followed by a single space."""

    repeat_within_documents = False

    @property
    def anchor_length(self) -> int:
        return max(1, self.length // 2)

    def units(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        for word_offset, words in iter_word_blocks(text, self.length):
            if len(words) >= self.length:
                yield word_offset, b" ".join(words) + b" "

    def symbols(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.append(0, np.flatnonzero(data == 0x20) + 1)
        words = data.tobytes().split()
        return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)), offsets


def _get_first_documents(
    passages: list[tuple[int, int, int, bytes]],
) -> dict[bytes, int]:
    first_documents = {}
    for document, _, _, content in passages:
        first_documents.setdefault(content, document)
    return first_documents


def _build_automaton(first_documents: dict[bytes, int]) -> SuffixAutomaton:
    return SuffixAutomaton(
        (document, content.split()) for content, document in first_documents.items()
    )


def _find_matched_spans(match_lengths: list[int], min_words: int) -> Spans:
    """Return the spans of matches that have at least ``min_words`` words and are not extended by the next word."""
    candidates = enumerate(pairwise([*match_lengths, 0]), start=1)
    return [
        (end - length, end)
        for end, (length, next_length) in candidates
        if length >= min_words and next_length <= length
    ]


def _find_shard_spans(shard: pa.Table, min_words: int) -> pa.Table:
    passages = sort_distinct_passages(shard)
    spans = []
    first_documents = _get_first_documents(passages)
    automaton = _build_automaton(first_documents)
    for document, text_hash, word_offset, content in passages:
        if first_documents[content] < document:
            matches = [(0, content.count(b" "))]
        else:
            matches = _find_matched_spans(
                automaton.matching_statistics(content.split(), document), min_words
            )
        spans += [
            (document, text_hash, word_offset + start, word_offset + end)
            for start, end in matches
        ]
    return build_span_table(spans)


def _deduplicate_with_broadcast(
    docs: DataFrame, passages_df: DataFrame, min_words: int, remove_spans: Cut
) -> DataFrame:
    def build_shard_automaton(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "automaton": [
                    pickle.dumps(
                        _build_automaton(
                            _get_first_documents(sort_distinct_passages(shard))
                        )
                    )
                ]
            }
        )

    automaton_rows = (
        group_round_robin(passages_df, "shard")
        .applyInArrow(build_shard_automaton, "automaton binary")
        .collect()
    )
    automata = docs.sparkSession.sparkContext.broadcast(
        [pickle.loads(row.automaton) for row in automaton_rows]
    )

    def deduplicate_text(text: bytes, document: int) -> tuple:
        spans = []
        for word_offset, words in iter_word_blocks(text, min_words):
            for automaton in automata.value:
                matches = _find_matched_spans(
                    automaton.matching_statistics(words, document), min_words
                )
                spans += [
                    (word_offset + start, word_offset + end) for start, end in matches
                ]
        return remove_spans(
            text, merge_spans(*np.array(sorted(spans)).reshape(-1, 2).T)
        )

    return rewrite_texts(docs, deduplicate_text, document_key()[0], _RESULT_TYPE)


def _remove_spans_and_rejoin(text: bytes, spans: Spans) -> tuple:
    words, kept_words, cursor = text.split(), [], 0
    for start, end in spans:
        kept_words += words[cursor:start]
        cursor = end
    kept_words += words[cursor:]
    return (
        len(words),
        len(words) - len(kept_words),
        spans,
        b" ".join(kept_words).decode(errors="replace"),
    )


def _remove_spans_keep_spacing(text: bytes, spans: Spans) -> tuple:
    """Remove each span with its trailing whitespace (leading, at end of text) and return a ``_RESULT_TYPE`` tuple."""
    starts, ends = find_word_bounds(text)
    kept_segments, cursor = [], 0
    for start, end in spans:
        is_at_end = end == len(starts)
        kept_segments.append(
            text[
                cursor : (
                    (ends[start - 1] if start else 0) if is_at_end else starts[start]
                )
            ]
        )
        cursor = len(text) if is_at_end else starts[end]
    kept_text = b"".join([*kept_segments, text[cursor:]]).decode(errors="replace")
    return len(starts), sum(end - start for start, end in spans), spans, kept_text
