"""Tests for word- and byte-level substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderlens.llm.passages import shard_passages
from orderlens.llm.substring_dedup import (
    SuffixAutomaton,
    WordWindows,
    remove_repeated_passages,
)
from orderlens.llm.suffix_dedup import (
    compute_lcp_array,
    remove_repeated_bytes,
    sort_rotations,
)
from tests.compare import LARGE_DATA_CONF, collect_rows, spark_settings
from tests.llm.corpora import (
    apply_random_edits,
    make_documents_df,
    id_order,
    random_text,
    split_words,
)


def reference_word_dedup(corpus, window: int) -> Counter:
    tokenized_docs = [
        (doc_id, tuple(split_words(text)))
        for doc_id, text in sorted(corpus, key=lambda row: id_order(row[0]))
    ]
    first_doc_by_ngram, rows = {}, Counter()
    for doc_id, words in tokenized_docs:
        ngrams = (words[i : i + window] for i in range(len(words) - window + 1))
        duplicate_starts = [
            i
            for i, ngram in enumerate(ngrams)
            if first_doc_by_ngram.setdefault(ngram, doc_id) != doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        rows[doc_id, len(words), len(removed_positions), kept_text] += 1
    return rows


def reference_byte_dedup(corpus, window: int) -> Counter:
    def sort_key(row) -> tuple:
        return id_order(row[0]), xxh64_intdigest(row[1], 42) ^ (1 << 63)

    doc_counts = Counter((doc_id, (text or "").encode()) for doc_id, text in corpus)
    seen, rows = set(), Counter()
    for doc_id, text in sorted(doc_counts, key=sort_key):
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if text[i : i + window] in seen:
                removed_mask[i : i + window] = True
            seen.add(text[i : i + window])
        n_spans = int(np.diff(removed_mask, prepend=False, append=False).sum()) // 2
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        rows[
            doc_id, len(text), int(removed_mask.sum()), n_spans, kept_bytes
        ] += doc_counts[doc_id, text]
    return rows


def run_word_dedup(docs, window: int, **options) -> Counter:
    deduped_df = remove_repeated_passages(docs, window, **options).select(
        "doc_id", "n_words", "n_removed", "kept_text"
    )
    return Counter(
        (*row[:3], " ".join(split_words(row[3]))) for row in collect_rows(deduped_df)
    )


def run_byte_dedup(docs, window: int, **options) -> Counter:
    deduped_df = remove_repeated_bytes(docs, window, **options)
    return Counter(
        collect_rows(
            deduped_df.select(
                "doc_id", "n_bytes", "n_removed", F.size("removed_spans"), "kept_bytes"
            )
        )
    )


@pytest.mark.parametrize(
    ("window", "sizes"),
    [
        (13, {}),
        (13, {"broadcast_bytes": 0, "keep_spacing": False}),
        (13, {"broadcast_bytes": 0, "shard_bytes": 6000}),
        (4, {"shard_bytes": 100_000, "broadcast_bytes": 10**8}),
        (1, {"broadcast_bytes": 0, "shard_bytes": 20_000}),
    ],
)
def test_word_dedup_matches_reference_in_broadcast_and_sharded_modes(
    docs, corpus, window, sizes
):
    assert run_word_dedup(docs, window, **sizes) == reference_word_dedup(corpus, window)


@pytest.mark.parametrize(
    ("window", "sizes"),
    [(100, {}), (100, {"shard_bytes": 6000}), (17, {"shard_bytes": 50_000})],
)
def test_byte_dedup_matches_reference_across_shard_sizes(docs, corpus, window, sizes):
    assert run_byte_dedup(docs, window, **sizes) == reference_byte_dedup(corpus, window)


def test_dedup_at_length_threshold_and_document_boundaries(spark):
    texts = [
        "a b\nc d",
        "e f",
        "x\ta  b c\n\ny c d e f",
        " z\nb c d\n",
        " a b c ",
        "q r s q r s",
    ]
    corpus = list(enumerate(texts))
    deduped_df = remove_repeated_passages(make_documents_df(spark, corpus), 3).orderBy(
        "doc_id"
    )
    assert [row.kept_text for row in deduped_df.collect()] == [
        "a b\nc d",
        "e f",
        "x\ty c d e f",
        " z",
        "",
        "q r s q r s",
    ]
    deduped_df = remove_repeated_bytes(
        make_documents_df(
            spark, [(1, "abcd"), (2, "ef"), (3, "cdef-bcd-ab"), (4, "zzzzz")]
        ),
        3,
    )
    assert [row.kept_bytes for row in deduped_df.orderBy("doc_id").collect()] == [
        b"abcd",
        b"ef",
        b"cdef--ab",
        b"z",
    ]


def test_near_duplicates_and_boilerplate_do_not_skew_shards(spark):
    rng = random.Random(3)
    original = random_text(rng, 200)
    boilerplate = random_text(rng, 10)
    texts = [
        *(apply_random_edits(rng, original, 2) for _ in range(600)),
        *(boilerplate + random_text(rng, 30, 5) for _ in range(1200)),
    ]
    corpus = list(enumerate(texts))
    shard_bytes = 40_000
    with spark_settings(spark, LARGE_DATA_CONF):
        passages_df = shard_passages(
            make_documents_df(spark, corpus), WordWindows(13), shard_bytes
        )
        shard_sizes = [
            size
            for _, size in collect_rows(
                passages_df.groupBy("shard").agg(F.sum(F.length("content")))
            )
        ]
        assert (
            sum(shard_sizes) > 20 * shard_bytes and max(shard_sizes) < 4 * shard_bytes
        )
        results = run_word_dedup(
            make_documents_df(spark, corpus),
            13,
            shard_bytes=shard_bytes,
            broadcast_bytes=0,
        )
    assert results == reference_word_dedup(corpus, 13)


@pytest.mark.parametrize(
    "corpus", [[], [(1, None), (2, "short")], [(1, random_text(random.Random(1), 99))]]
)
def test_tables_without_duplicates(spark, corpus):
    assert run_word_dedup(make_documents_df(spark, corpus), 13) == reference_word_dedup(
        corpus, 13
    )
    assert run_byte_dedup(
        make_documents_df(spark, corpus), 100
    ) == reference_byte_dedup(corpus, 100)


@settings(deadline=None)
@given(
    st.lists(st.text("abc", max_size=25), max_size=5),
    st.text("abcd", max_size=25),
    st.integers(0, 5),
)
def test_matching_statistics_use_only_earlier_documents(references, query, doc_index):
    automaton = SuffixAutomaton(enumerate(map(list, references)))
    expected = [
        max(
            (
                end - start
                for start in range(end)
                if any(query[start:end] in text for text in references[:doc_index])
            ),
            default=0,
        )
        for end in range(1, len(query) + 1)
    ]
    assert automaton.matching_statistics(list(query), doc_index) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"\xff", b"ab", b"ab" * 6]), min_size=1, max_size=30
    ),
    st.integers(1, 40),
)
def test_lcp_array_matches_common_prefix_lengths_up_to_limit(parts, limit):
    text = np.frombuffer(b"".join(parts), np.uint8)
    order = sort_rotations(text, limit)
    rotations = [np.resize(np.roll(text, -start), limit).tobytes() for start in order]
    assert rotations == sorted(rotations)
    expected_lcp = [
        0,
        *(len(commonprefix(pair)) for pair in zip(rotations, rotations[1:])),
    ]
    assert compute_lcp_array(text[order - 1], limit).tolist() == expected_lcp
