"""Tests for token counting, encoding and decoding against the ``tokenizers`` library run on unchunked texts."""

import json
import random
from collections import Counter
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlens.llm import bpe, vocabulary
from orderlens.llm.merge_tree import ABSENT, MergeTable
from orderlens.llm.segmenters import PatternSegmenter, SentencePieceSegmenter
from orderlens.llm.token_counts import count_tokens, encode_in_chunks
from orderlens.llm.vocabulary import (
    WordCache,
    encodes_words_independently,
    build_library_encoder,
    resolve_tokenizer_path,
)
from tests.compare import collect_rows

FRAGMENTS = [
    *" \n\t.,'sA7é\xa0\x85　̸́İΣ箱📦<",
    "  ",
    "'ll",
    "'re",
    "the",
    "aaaaaaaa",
    "<|endoftext|>",
    "<|end",
]
texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=120
).map("".join)


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request) -> str:
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def tokenizer(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoders(path) -> tuple[WordCache, WordCache]:
    bpe_encoder = bpe.Encoder(Path(path).read_text())
    return WordCache(bpe_encoder.splitter, bpe_encoder.encode), build_library_encoder(
        Path(path).read_text()
    )


@pytest.fixture(scope="module")
def segmenter(tokenizer, encoders) -> PatternSegmenter:
    return PatternSegmenter(tokenizer, encoders[1])


@pytest.fixture(scope="module")
def piece_path() -> str:
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def processor(piece_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=piece_path)


@pytest.fixture(scope="module")
def piece_segmenter(piece_path) -> SentencePieceSegmenter:
    return SentencePieceSegmenter(Path(piece_path).read_bytes())


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("chunking", [{}, {"chunk_chars": 150, "overlap_chars": 8}])
def test_token_counts_match_unchunked_encoding(docs, corpus, path, tokenizer, chunking):
    counts_df = count_tokens(docs, path, **chunking)
    assert len(counts_df.columns) == len(docs.columns)
    expected = Counter(
        (doc_id, len(encode_token_ids(tokenizer, text))) for doc_id, text in corpus
    )
    assert Counter(collect_rows(counts_df.select("doc_id", "n_tokens"))) == expected


@settings(deadline=None, max_examples=200)
@given(texts, st.integers(1, 60), st.integers(1, 60))
def test_chunked_encoding_preserves_token_ids(
    tokenizer, segmenter, text, chunk_chars, overlap_chars
):
    text *= 5
    assert list(
        chain(*encode_in_chunks(segmenter, text, chunk_chars, overlap_chars))
    ) == encode_token_ids(tokenizer, text)


def test_chunk_overlap_grows_for_long_word_then_shrinks(tokenizer, segmenter):
    text = "some words " * 40 + "x" * 3000 + " more words" * 2000
    chunks = list(encode_in_chunks(segmenter, text, 500, 64))
    assert list(chain(*chunks)) == encode_token_ids(tokenizer, text)
    assert len(chunks) > 20


def test_sentencepiece_token_counts_match_unchunked_encoding(
    docs, corpus, piece_path, processor
):
    expected = Counter(
        (doc_id, len(processor.encode(text or ""))) for doc_id, text in corpus
    )
    assert (
        Counter(
            collect_rows(count_tokens(docs, piece_path).select("doc_id", "n_tokens"))
        )
        == expected
    )


@settings(deadline=None, max_examples=200)
@given(texts, st.integers(1, 60), st.integers(1, 60))
def test_sentencepiece_chunked_encoding_preserves_token_ids(
    processor, piece_segmenter, text, chunk_chars, overlap_chars
):
    text = f"{text}▁ {text} ▁{text}{' ' * 40}{text}" + " more words" * 40
    chunks = list(encode_in_chunks(piece_segmenter, text, chunk_chars, overlap_chars))
    assert list(chain(*chunks)) == processor.encode(text)


def test_sentencepiece_encodes_long_text_in_chunks(piece_segmenter):
    assert (
        max(map(len, encode_in_chunks(piece_segmenter, "some words " * 2000, 500, 64)))
        < 120
    )


def test_encoding_and_decoding_match_library(docs, corpus, path, tokenizer):
    result_df = bpe.decode(bpe.encode(docs, path), path).select(
        "doc_id", "n_tokens", "ids", "decoded"
    )
    encoded = [(doc_id, encode_token_ids(tokenizer, text)) for doc_id, text in corpus]
    expected = [
        (
            doc_id,
            len(ids),
            packed(ids),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        for doc_id, ids in encoded
    ]
    assert Counter(collect_rows(result_df)) == Counter(expected)


def test_byte_level_round_trip_is_lossless(docs):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    assert (
        bpe.decode(bpe.encode(docs, path), path)
        .filter("decoded != coalesce(text, '')")
        .isEmpty()
    )


def test_decoding_null_unknown_and_malformed_ids_matches_library(
    spark, path, tokenizer
):
    id_lists = [[], [10**9, 64, 60_000], [127], [64, 158, 65]]
    encoded_df = spark.createDataFrame(
        pa.table({"ids": [None, *map(packed, id_lists)]})
    )
    expected = [
        "",
        *(tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists),
    ]
    assert [row[1] for row in collect_rows(bpe.decode(encoded_df, path))] == expected


@settings(deadline=None, max_examples=200)
@given(st.lists(texts, max_size=4))
def test_per_word_encoding_preserves_token_ids(tokenizer, encoders, batch):
    for encoder in encoders:
        encoded = encoder.encode(pa.array(batch, pa.string())).to_pylist()
        assert encoded == [packed(encode_token_ids(tokenizer, text)) for text in batch]


def test_encoding_handles_long_word_and_full_cache(tokenizer, encoders, monkeypatch):
    monkeypatch.setattr(vocabulary, "_CACHE_BYTES", 1000)
    for text in ("".join(random.Random(1).choices("aethn", k=60_000)), "the next text"):
        for encoder in encoders:
            assert encoder.encode(pa.array([text])).to_pylist() == [
                packed(encode_token_ids(tokenizer, text))
            ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer.from_str(json.dumps(config))
    text = "one.\ntwo, three"
    assert not encodes_words_independently(tokenizer)
    encoded = build_library_encoder(json.dumps(config)).encode(pa.array([text]))
    assert encoded.to_pylist() == [packed(encode_token_ids(tokenizer, text))]


@pytest.mark.parametrize("words", [3, 400])
def test_merges_leftmost_lowest_rank_pair_first(words):
    rng = random.Random(words)
    rules = {
        (rng.randrange(2 + i // 4), rng.randrange(2 + i // 4)): 2 + i // 2
        for i in range(40)
    }
    ranked_pairs = rng.sample(list(rules), len(rules))

    def reference_merge(word: list[int]) -> list[int]:
        while candidates := [
            (ranked_pairs.index(pair), i)
            for i, pair in enumerate(zip(word, word[1:]))
            if pair in rules
        ]:
            rank, position = min(candidates)
            word = [*word[:position], rules[ranked_pairs[rank]], *word[position + 2 :]]
        return word

    samples = [rng.choices(range(3), k=rng.randrange(34)) for _ in range(words)]
    merge_table = MergeTable([(*pair, rules[pair]) for pair in ranked_pairs])
    merged = merge_table.merge(
        np.array(list(chain(*samples))), np.array(list(map(len, samples)))
    )
    assert merged[merged != ABSENT].tolist() == list(
        chain(*map(reference_merge, samples))
    )


def test_rejects_unsupported_tokenizer_config(no_docs, tmp_path):
    config = json.loads(Path(resolve_tokenizer_path("word_bpe_49k.json")).read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(no_docs, str(tmp_path / "dropout.json"))


def test_empty_table(no_docs, path):
    assert (
        collect_rows(count_tokens(no_docs, path))
        == collect_rows(bpe.decode(bpe.encode(no_docs, path), path))
        == []
    )


def test_decoding_skips_truncated_last_id_without_affecting_other_rows(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    id_bytes = packed(encode_token_ids(Tokenizer.from_file(path), "one two"))
    # The serialized token IDs are intentionally truncated.
    values = [id_bytes[:-1], id_bytes, id_bytes[:1], None, id_bytes]
    encoded_df = spark.createDataFrame(pa.table({"ids": values})).coalesce(1)
    assert [row.decoded for row in bpe.decode(encoded_df, path).collect()] == [
        "one",
        "one two",
        "",
        "",
        "one two",
    ]
