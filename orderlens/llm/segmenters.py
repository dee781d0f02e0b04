"""Adapters for ``tokenizers`` and SentencePiece models that segment text into independently encoded words."""

from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlens.llm.arrays import find_run_starts, to_list
from orderlens.llm.vocabulary import (
    TOKEN_ID_DTYPE,
    WordCache,
    broadcast_tokenizer,
    load_tokenizer,
    get_worker_encoder,
)

# Lookahead a split pattern needs past the end of a word, e.g. for contractions such as 'll.
_LOOKAHEAD_CHARS = 4
# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"


class Encoding(NamedTuple):
    """A text's token ids, their character offsets, and the index of each word's first token."""

    ids: list[int]
    offsets: list[tuple[int, int]]
    word_tokens: np.ndarray


class Segmenter(Protocol):
    """A tokenizer for which truncating a text only affects word starts in the last ``margin`` remaining characters."""

    margin: int

    def encode(self, text: str) -> Encoding:
        """Encode one text without BOS or EOS tokens."""

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text in a batch of short texts."""


class PatternSegmenter:
    """Segmenter for a ``tokenizers`` model, where words are the matches of its split pattern."""

    def __init__(self, tokenizer: Tokenizer, cache: WordCache):
        self._tokenizer, self._cache = tokenizer, cache
        added_token_lengths = [
            len(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self.margin = max(added_token_lengths, default=0) + _LOOKAHEAD_CHARS

    def encode(self, text: str) -> Encoding:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return Encoding(
            encoding.ids, encoding.offsets, find_run_starts(np.array(encoding.word_ids))
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        return (
            pc.binary_length(self._cache.encode(texts)).to_numpy()
            // TOKEN_ID_DTYPE.itemsize
        )


class SentencePieceSegmenter:
    """Segmenter for a SentencePiece model. A word starts where a space follows a non-space character. If any
    vocabulary piece spans such a boundary, no word starts are reported and texts cannot be split.
    """

    margin = _LOOKAHEAD_CHARS

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        pieces = [
            self._processor.id_to_piece(piece_id)
            for piece_id in range(self._processor.get_piece_size())
        ]
        has_multiword_pieces = any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
        )
        self._opens_word = np.array(
            [
                piece.startswith(_SPACE_MARKER) and not has_multiword_pieces
                for piece in pieces
            ]
        )
        self._closes_word = np.array(
            [not piece.endswith(_SPACE_MARKER) for piece in pieces]
        )

    def encode(self, text: str) -> Encoding:
        encoding = self._processor.encode_as_offset_mapping(text)
        ids = np.array(encoding["ids"], np.intp)
        is_word_start = self._opens_word[ids]
        is_word_start[1:] &= self._closes_word[ids[:-1]]
        return Encoding(
            encoding["ids"], encoding["offsets"], np.flatnonzero(is_word_start)
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        return np.array(
            [len(self._processor.encode(text)) for text in to_list(texts)], np.int64
        )


def make_segmenter_loader(spark: SparkSession, path: str) -> Callable[[], Segmenter]:
    """Broadcast a SentencePiece ``.model`` or a ``tokenizers`` JSON file and return a loader to call on executors."""
    if Path(path).suffix == ".model":
        model_broadcast = spark.sparkContext.broadcast(Path(path).read_bytes())
        return lambda: SentencePieceSegmenter(model_broadcast.value)
    tokenizer_broadcast = broadcast_tokenizer(spark, path)
    return lambda: PatternSegmenter(
        load_tokenizer(tokenizer_broadcast.value),
        get_worker_encoder(tokenizer_broadcast),
    )
