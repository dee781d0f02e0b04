"""Exact token counts, with long documents encoded in overlapping chunks that are spliced back together.

A tokenizer splits text into words from left to right and encodes each word independently. A chunk starting at any
offset therefore aligns with the full-text encoding as soon as one of its words starts at a true word boundary. The
previous chunk is already aligned, so its word boundaries are correct except near its end. A complete word found in
both chunks, far enough from both chunk boundaries, therefore guarantees that splicing there changes no tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrays import iter_slices
from orderlens.llm.documents import text_or_empty
from orderlens.llm.segmenters import Segmenter, make_segmenter_loader
from orderlens.llm.tasks import make_arrow_udf
from orderlens.llm.vocabulary import SLICE_BYTES


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add ``n_tokens``, matching the tokenizer library's count for the full text, excluding BOS and EOS tokens.

    Requires no shuffle. A null or empty text has 0 tokens. Document ids are not read, so null and duplicate ids have
    no effect. Other columns are preserved, an existing ``n_tokens`` is overwritten, and empty input returns no rows.

    Args:
        docs: Documents with a ``text`` column.
        tokenizer_path: A ``tokenizers`` JSON file or a SentencePiece ``.model``.
        chunk_chars: Longer texts are encoded in chunks of about this size, which bounds the tokenizer's memory.
        overlap_chars: Initial overlap between chunks. It is doubled as needed until the chunks can be aligned.
    """
    if chunk_chars < 1 or overlap_chars < 1:
        raise ValueError("chunk_chars and overlap_chars must be positive")
    load_segmenter = make_segmenter_loader(docs.sparkSession, tokenizer_path)

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter = load_segmenter()
        for texts in iter_slices(batches, SLICE_BYTES):
            is_long = pc.utf8_length(texts).to_numpy() > chunk_chars
            counts = np.zeros(len(texts), np.int64)
            counts[~is_long] = segmenter.count(texts.filter(~is_long))
            for row in np.flatnonzero(is_long):
                counts[row] = sum(
                    map(
                        len,
                        encode_in_chunks(
                            segmenter, texts[row].as_py(), chunk_chars, overlap_chars
                        ),
                    )
                )
            yield pa.array(counts)

    token_count_udf = make_arrow_udf(docs.sparkSession, count_batch_tokens, "long")
    return docs.withColumn(
        "n_tokens", token_count_udf(F.make_valid_utf8(text_or_empty()))
    )


@dataclass(frozen=True)
class _Chunk:
    """The encoding of ``text[start:end]``, with each word's first token index and its offset in the full text."""

    start: int
    end: int
    ids: list[int]
    word_tokens: np.ndarray
    word_starts: np.ndarray

    @classmethod
    def encode(cls, segmenter: Segmenter, text: str, start: int, end: int) -> "_Chunk":
        ids, offsets, word_tokens = segmenter.encode(text[start:end])
        word_starts = start + np.array(
            [offsets[token_index][0] for token_index in word_tokens.tolist()], np.int64
        )
        return cls(start, end, ids, word_tokens, word_starts)

    def word(self, index: int) -> tuple[list[int], int] | None:
        """Return a word's token ids and the next word's offset, or None for the last word, which may be truncated."""
        if index + 1 == len(self.word_tokens):
            return None
        return (
            self.ids[self.word_tokens[index] : self.word_tokens[index + 1]],
            self.word_starts[index + 1],
        )


def _find_splice_point(
    left: _Chunk, right: _Chunk, aligned_from: int, margin: int
) -> tuple[int, int] | None:
    """Return each chunk's token index for the first word that both encode identically, or None if there is none."""
    common_starts = np.intersect1d(
        left.word_starts, right.word_starts, return_indices=True
    )
    for position, left_index, right_index in zip(*common_starts):
        if (
            right.start + margin <= position <= left.end - margin
            and left.word_tokens[left_index] >= aligned_from
        ):
            word = left.word(left_index)
            if word is not None and word == right.word(right_index):
                return left.word_tokens[left_index], right.word_tokens[right_index]
    return None


def encode_in_chunks(
    segmenter: Segmenter, text: str, chunk_chars: int, overlap_chars: int
) -> Iterator[list[int]]:
    """Yield the token ids of the full text as consecutive lists, one per chunk."""
    left = _Chunk.encode(segmenter, text, 0, chunk_chars + overlap_chars)
    aligned_from = 0
    while left.end < len(text):
        right_start = left.end - overlap_chars
        overlap = overlap_chars
        while left.end < len(text):
            right = _Chunk.encode(
                segmenter, text, right_start, right_start + overlap + chunk_chars
            )
            if splice := _find_splice_point(
                left, right, aligned_from, segmenter.margin
            ):
                yield left.ids[aligned_from : splice[0]]
                left, aligned_from = right, splice[1]
                break
            overlap *= 2
            left = _Chunk.encode(segmenter, text, left.start, right_start + overlap)
    yield left.ids[aligned_from:]
