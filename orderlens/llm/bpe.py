"""Byte-pair encoding (BPE) and decoding for DataFrames, matching the output of the ``tokenizers`` library.

The library is only used for normalization and pre-tokenization, as configured in the tokenizer file. Merges are
applied with the segment trees in ``merge_tree``, and decoding uses a lookup table.
"""

import json
import re
from collections.abc import Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrays import flatten_bytes, segment_sums, iter_slices, to_list
from orderlens.llm.documents import text_or_empty, with_struct_fields
from orderlens.llm.merge_tree import ABSENT, MergeTable
from orderlens.llm.tasks import make_arrow_udf
from orderlens.llm.vocabulary import (
    SLICE_BYTES,
    TOKEN_ID_DTYPE,
    WordCache,
    broadcast_tokenizer,
    load_tokenizer,
    pack_ids,
)

_PIECES_PER_STEP = 8192
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize ``text``, adding ``ids`` (packed little-endian unsigned 32-bit token ids) and the count ``n_tokens``.

    No BOS or EOS token is added; special token strings in the text map to their ids. Null or empty text produces
    no ids, and long text is never truncated. Rows are processed independently without a shuffle, so null ids,
    duplicate rows and empty DataFrames pass through. Other columns are preserved, except that the two output
    columns overwrite any of the same name.

    Raises:
        ValueError: The file does not define a plain BPE tokenizer.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    _require_plain_bpe(json.loads(tokenizer_bc.value))

    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encode_batches(batches, tokenizer_bc.value)

    ids = make_arrow_udf(docs.sparkSession, bpe_encode, "binary")(
        F.make_valid_utf8(text_or_empty())
    )
    return _with_token_count(docs.withColumn("ids", ids))


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode the packed ``ids`` into a ``decoded`` text column, including special tokens.

    Null or empty ids decode to an empty string. Out-of-vocabulary ids and a truncated trailing id are skipped.
    Rows and other columns pass through as in ``encode``.
    """
    tokenizer_bc = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)
    _require_plain_bpe(json.loads(tokenizer_bc.value))

    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            Decoder(tokenizer_bc.value).decode, iter_slices(batches, SLICE_BYTES)
        )

    decode_udf = make_arrow_udf(encoded_df.sparkSession, bpe_decode, "string")
    complete_ids = F.substring(
        "ids", 1, F.length("ids") - F.length("ids") % TOKEN_ID_DTYPE.itemsize
    )
    return encoded_df.withColumn(
        "decoded", decode_udf(F.coalesce(complete_ids, F.lit(b"")))
    )


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode in a single UDF, using one Python worker per task instead of two."""
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    _require_plain_bpe(json.loads(tokenizer_bc.value))

    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(tokenizer_bc.value)
        for ids in _encode_batches(batches, tokenizer_bc.value):
            yield pa.StructArray.from_arrays(
                [ids, decoder.decode(ids)], ["ids", "decoded"]
            )

    round_trip_udf = make_arrow_udf(
        docs.sparkSession, bpe_round_trip, "ids binary, decoded string"
    )
    return _with_token_count(
        with_struct_fields(docs, round_trip_udf(F.make_valid_utf8(text_or_empty())))
    )


def _encode_batches(
    batches: Iterator[pa.Array], tokenizer_json: str
) -> Iterator[pa.Array]:
    encoder = Encoder(tokenizer_json)
    cache = WordCache(encoder.splitter, encoder.encode)
    for texts in iter_slices(batches, SLICE_BYTES):
        yield cache.encode(texts).cast(pa.binary())


def _with_token_count(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.withColumn(
        "n_tokens", (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    )


def _require_plain_bpe(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    if model["type"] != "BPE" or any(
        model.get(option) for option in _UNSUPPORTED_OPTIONS
    ):
        raise ValueError(
            f"Only BPE models without {', '.join(_UNSUPPORTED_OPTIONS)} are supported"
        )
    if decoder is not None and decoder["type"] != "ByteLevel":
        raise ValueError(f"The {decoder['type']} decoder is not supported")
    for token in config["added_tokens"]:
        if (
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or token["normalized"]
        ):
            raise ValueError(
                f"The added token {token['content']} must be matched literally"
            )


class Encoder:
    """Encodes pieces of text as packed token ids."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        vocabulary = model["vocab"]
        end_of_word_suffix = model["end_of_word_suffix"] or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = MergeTable(rules)
        self._inner_ids = _ids_by_code_point(vocabulary, "")
        self._final_ids = _ids_by_code_point(vocabulary, end_of_word_suffix)
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.splitter = load_tokenizer(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )

    def encode(self, pieces: list[str]) -> list[bytes]:
        """Return the packed token ids for each piece."""
        return list(
            chain.from_iterable(
                map(self._encode_step, batched(pieces, _PIECES_PER_STEP))
            )
        )

    def _encode_step(self, pieces: tuple[str, ...]) -> list[bytes]:
        words, special_ids, piece_offsets = self._split(pieces)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = np.concatenate([[0], lengths.cumsum()])
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner_ids.take(code_points, mode="clip")
        symbols[offsets[1:] - 1] = self._final_ids.take(
            code_points[offsets[1:] - 1], mode="clip"
        )
        symbols[offsets[list(special_ids)]] = list(special_ids.values())

        in_vocab = symbols != ABSENT
        symbols[in_vocab] = self._merges.merge(
            symbols[in_vocab], segment_sums(in_vocab, offsets, np.int64)
        )
        is_token = symbols != ABSENT
        return pack_ids(
            symbols[is_token], segment_sums(is_token, offsets[piece_offsets], np.int64)
        )

    def _split(
        self, pieces: tuple[str, ...]
    ) -> tuple[list[str], dict[int, int], list[int]]:
        """Return the pre-tokenized words, special token ids by placeholder word index, and per-piece word offsets."""
        normalizer = self.splitter.normalizer
        pre_tokenizer = self.splitter.pre_tokenizer
        normalize = normalizer.normalize_str if normalizer else str
        pre_tokenize = (
            pre_tokenizer.pre_tokenize_str
            if pre_tokenizer
            else lambda text: [(text, None)]
        )
        words, special_ids, offsets = [], {}, [0]
        for piece in pieces:
            for part in self._special.split(piece):
                if part in self._special_ids:
                    special_ids[len(words)] = self._special_ids[part]
                    words.append(" ")
                else:
                    words += [word for word, _ in pre_tokenize(normalize(part)) if word]
            offsets.append(len(words))
        return words, special_ids, offsets


def _ids_by_code_point(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
    """Map each code point to the id of its character plus ``suffix``. The last entry covers all higher code points."""
    char_ids = {
        ord(token[0]): token_id
        for token, token_id in vocabulary.items()
        if token and token[1:] == suffix
    }
    table = np.full(max(char_ids, default=0) + 2, ABSENT)
    table[list(char_ids)] = list(char_ids.values())
    return table


class Decoder:
    """Decodes packed token ids to text. If the tokenizer defines no decoder, tokens are joined with spaces."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        to_bytes, separator = (
            (_byte_level_bytes, b"") if config["decoder"] else (str.encode, b" ")
        )
        token_bytes = [
            to_bytes(id_to_token[i]) if i in id_to_token else None
            for i in range(max(id_to_token) + 2)
        ]
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._is_known = self._spellings.is_valid().to_numpy(zero_copy_only=False)
        self._separator = pa.scalar(separator, pa.large_binary())

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to a string."""
        data, byte_offsets = flatten_bytes(packed_ids)
        ids = data.view(TOKEN_ID_DTYPE)
        in_vocab = self._is_known.take(ids, mode="clip")
        counts = segment_sums(
            in_vocab, byte_offsets // TOKEN_ID_DTYPE.itemsize, np.int64
        )
        tokens = pa.LargeListArray.from_arrays(
            np.concatenate([[0], counts.cumsum()]), self._spellings.take(ids[in_vocab])
        )
        joined = pc.binary_join(tokens, self._separator)
        return pa.array(
            [text.decode(errors="replace") for text in to_list(joined)], pa.string()
        )


# Byte-level vocabularies map printable bytes to themselves and the rest to consecutive code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)))
}


def _byte_level_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )
