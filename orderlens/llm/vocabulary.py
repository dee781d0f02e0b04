"""Tokenizer loading, and encoding with a per-word cache.

Token ids are serialized as *packed ids*: a binary value of little-endian unsigned 32-bit integers.
"""

import json
import os
import re
import secrets
from collections.abc import Callable, Collection
from itertools import batched, filterfalse, islice
from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from orderlens.llm.arrays import unflatten_bytes, flatten_bytes, to_list

TOKEN_ID_DTYPE = np.dtype("<u4")
SLICE_BYTES = 4 << 20

_CACHE_BYTES = 100 << 20
_ENTRY_OVERHEAD_BYTES = 130
_WORDS_PER_CALL = 512

# Split patterns under which no token extends from a visible character to whitespace, or from a letter to punctuation.
_WORD_PATTERNS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
)
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

_worker_encoders = WeakKeyDictionary()


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a ``tokenizers`` JSON file, so executors need no local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Parallelism is off by default, as each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _get_component_steps(component) -> list[dict]:
    if component is None:
        return []
    config = json.loads(component.__getstate__())
    return config.get("normalizers") or config.get("pretokenizers") or [config]


def encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Return True if the tokenizer's config guarantees that splitting text at a word end changes no token ids."""
    pre_tokenizers = _get_component_steps(tokenizer.pre_tokenizer)
    regex_steps = [
        step
        for step in pre_tokenizers
        if step.get("pattern", {}).get("Regex") in _WORD_PATTERNS
    ]
    regex_steps = [
        step
        for step in regex_steps
        if (step["behavior"], step["invert"]) == ("Removed", True)
    ]
    byte_level_steps = [
        step
        for step in pre_tokenizers
        if step["type"] == "ByteLevel" and not step["add_prefix_space"]
    ]
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        all(
            step["type"] in ("NFC", "Lowercase") or step == _WHITESPACE_NORMALIZER
            for step in _get_component_steps(tokenizer.normalizer)
        )
        and len(regex_steps) + len(byte_level_steps) == len(pre_tokenizers)
        and (bool(regex_steps) or any(step["use_regex"] for step in byte_level_steps))
        and not any(
            token.rstrip or token.single_word or re.search(r"[\s.,]", token.content)
            for token in added_tokens
        )
    )


def _find_word_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return ``offsets`` plus positions where whitespace follows a visible character, or a period or comma follows a-z."""
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((next_bytes == ord(" ")) | (next_bytes == ord("\n"))) & (
        prev_bytes > ord(" ")
    )
    is_boundary[1:-1] |= (
        ((next_bytes == ord(".")) | (next_bytes == ord(",")))
        & (prev_bytes >= ord("a"))
        & (prev_bytes <= ord("z"))
    )
    # In UTF-8, all non-ASCII whitespace is either two bytes starting with C2 or three starting with E1 to E3.
    is_boundary[2:] &= prev_bytes != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """Encodes texts word by word, using a size-bounded cache of each word's token ids.

    If the tokenizer does not encode words independently, each full text is treated as a single word.
    """

    def __init__(
        self, tokenizer: Tokenizer, encode_words: Callable[[list[str]], list[bytes]]
    ):
        self._by_word = encodes_words_independently(tokenizer)
        self._encode_words = encode_words
        self._known: dict[str, bytes] = {}
        self._size = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed ids of each text."""
        data, offsets = flatten_bytes(texts)
        boundaries = (
            _find_word_ends(data, offsets) if self._by_word else np.unique(offsets)
        )
        words = unflatten_bytes(data, boundaries).dictionary_encode()
        packed_ids = pa.array(
            self._look_up(to_list(words.dictionary.cast(pa.large_string()))),
            pa.large_binary(),
        )
        ids, word_offsets = flatten_bytes(packed_ids.take(words.indices))
        return unflatten_bytes(ids, word_offsets[np.searchsorted(boundaries, offsets)])

    def _look_up(self, words: list[str]) -> list[bytes]:
        # Evict the newer half of the cache, since frequent words tend to be inserted early.
        while self._size > _CACHE_BYTES:
            self._known = dict(islice(self._known.items(), len(self._known) // 2))
            self._size = _estimate_cache_bytes(self._known.keys(), self._known.values())
        if cache_misses := list(filterfalse(self._known.__contains__, words)):
            encoded = self._encode_words(cache_misses)
            self._known.update(zip(cache_misses, encoded))
            self._size += _estimate_cache_bytes(cache_misses, encoded)
        return list(map(self._known.__getitem__, words))


def _estimate_cache_bytes(words: Collection[str], packed_ids: Collection[bytes]) -> int:
    return (
        sum(map(len, words))
        + sum(map(len, packed_ids))
        + _ENTRY_OVERHEAD_BYTES * len(words)
    )


def pack_ids(ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """Split token ids into packed groups of the given sizes."""
    offsets = np.concatenate([[0], counts.cumsum()]) * TOKEN_ID_DTYPE.itemsize
    return to_list(unflatten_bytes(ids.astype(TOKEN_ID_DTYPE).view(np.uint8), offsets))


def build_library_encoder(tokenizer_json: str) -> WordCache:
    """Build an encoder backed by the ``tokenizers`` library that adds no BOS or EOS tokens.

    Words are encoded in batches, separated by a random special token that does not occur in any text.
    """
    tokenizer = load_tokenizer(tokenizer_json)
    separator = f"\x01{secrets.token_urlsafe(12)}"
    tokenizer.add_special_tokens([separator])
    separator_id = tokenizer.token_to_id(separator)

    def encode_words(words: list[str]) -> list[bytes]:
        packed_ids = []
        for batch in batched(words, _WORDS_PER_CALL):
            (encoding,) = tokenizer.encode_batch_fast(
                [separator.join([*batch, ""])], add_special_tokens=False
            )
            ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
            packed_ids += pack_ids(
                ids[ids != separator_id],
                np.diff(np.flatnonzero(ids == separator_id), prepend=-1) - 1,
            )
        return packed_ids

    return WordCache(tokenizer, encode_words)


def get_worker_encoder(tokenizer_broadcast: Broadcast) -> WordCache:
    """Return the worker's ``build_library_encoder`` result, cached until it runs a task without this broadcast."""
    if tokenizer_broadcast not in _worker_encoders:
        _worker_encoders[tokenizer_broadcast] = build_library_encoder(
            tokenizer_broadcast.value
        )
    return _worker_encoders[tokenizer_broadcast]
