"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force all-pairs reference."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from orderlens.llm.simhash import (
    build_near_duplicate_edges,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.compare import LARGE_DATA_CONF, collect_rows, spark_settings
from tests.llm.corpora import id_order, split_words

UINT64_MASK = 2**64 - 1


def signed(value: int) -> int:
    return value - 2**64 if value >> 63 else value


def reference_simhash(text: str | None) -> int:
    words = split_words(
        "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")
    )
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def pairs_within_hamming_radius(fingerprints, radius: int):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) & UINT64_MASK).bit_count() <= radius
    ]


@pytest.fixture(scope="module")
def expected(corpus) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in corpus]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_components(
        fingerprints, pairs_within_hamming_radius(fingerprints, 2)
    )
    assert any(len(component) > 1 for component in components.values())
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    member_id
                    for member_id, member_hash in doc_fingerprints
                    if member_hash in components[fingerprint]
                ),
                key=id_order,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_groups_match_all_pairs_reference(docs, expected):
    groups_df = group_near_duplicates(docs).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert Counter(collect_rows(groups_df)) == Counter(expected)


def test_dedup_keeps_one_document_per_group(docs, expected):
    deduped_df = drop_near_duplicates(docs)
    fingerprints = {fingerprint for _, fingerprint, _ in expected}
    components = reference_components(
        fingerprints, pairs_within_hamming_radius(fingerprints, 2)
    )
    assert deduped_df.columns == docs.columns
    assert Counter(
        (row[0], components[reference_simhash(row[1])])
        for row in collect_rows(deduped_df)
    ) == Counter(
        {
            (component_id, components[fingerprint])
            for _, fingerprint, component_id in expected
        }
    )


@pytest.mark.parametrize(
    ("radius", "tile_size"), [(0, 8), (2, 1), (2, 4), (2, 1024), (5, 16)]
)
def test_tiling_preserves_connectivity_in_chains_and_dense_clusters(
    spark, radius, tile_size
):
    rng = random.Random(radius)
    hashes = [0, UINT64_MASK, 1 << 63, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(400):
        hashes.append(
            rng.choice(hashes)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(1, 7)))
        )
    dense_cluster = [hashes[5] ^ rng.getrandbits(12) for _ in range(250)]
    fingerprints = sorted(set(map(signed, hashes + dense_cluster)))
    with spark_settings(spark, LARGE_DATA_CONF):
        edges = collect_rows(
            build_near_duplicate_edges(
                spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
                radius,
                tile_size,
            )
        )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, pairs_within_hamming_radius(fingerprints, radius)
    )


def test_empty_table(no_docs):
    assert collect_rows(group_near_duplicates(no_docs)) == []
