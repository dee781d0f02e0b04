"""Near-duplicate detection with SimHash, using exact tiled comparison of fingerprints.

Distinct fingerprints are sorted by popcount and split into tiles. Each pair of tiles is compared exhaustively with
NumPy XOR and popcount, unless their popcounts differ by more than the Hamming radius, which rules out any match.
That alone would still be quadratic, so tiles are built within LSH buckets: a fingerprint is split into
``radius + 1`` bands, near duplicates match on at least one, and each band's value determines a bucket. This causes
no false negatives. An oversized bucket is split into parts, and each pair of parts is compared in a separate task.
"""

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement, pairwise, product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderlens.llm.arrays import iter_slices, to_list
from orderlens.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_id,
    document_key,
    select_documents_by_key,
    text_or_empty,
)
from orderlens.llm.tasks import make_arrow_udf, ship_package, get_shuffle_partitions
from orderlens.llm.words import iter_word_blocks
from orderlens.operators.components import connected_components
from orderlens.operators.skew import broadcast_or_salted_join
from orderlens.sources.workspace import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42

_TILES_PER_PART = 64
_SLICE_BYTES = 4 << 20


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, a long computed as the strict bitwise majority of the XXH64 hashes of the text's shingles.

    ASCII letters are lowercased, words are split on ASCII whitespace, and every occurrence of a shingle counts. A text
    with fewer than ``shingle_words`` words is a single shingle; a null or blank text has fingerprint 0.
    """

    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_slices(batches, _SLICE_BYTES):
            packed = b"".join(
                _compute_fingerprint(text, shingle_words) for text in to_list(texts)
            )
            yield pa.array(np.frombuffer(packed, np.int64))

    fingerprint_udf = make_arrow_udf(docs.sparkSession, compute_fingerprints, "long")
    return docs.withColumn(
        "fingerprint", fingerprint_udf(text_or_empty().cast("binary"))
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    shingle_count = 0
    for _, words in iter_word_blocks(text.lower(), shingle_words):
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        shingle_count += len(hashes)
    return np.packbits(2 * bit_counts > shingle_count).tobytes()


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 256
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Null and blank texts have fingerprint 0 and are linked like any other. Every input row, including duplicates, gets
    a result. A null id is the component id only if the group has no other id. Other columns are ignored, and empty
    input returns no rows.

    Returns:
        Per row: ``doc_id``, ``fingerprint``, ``component_id`` (the group's smallest id), ``is_first`` (whether this
        is the document with that id) and the document key.
    """
    if shingle_words < 1 or tile_size < 1 or not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(
            f"shingle_words and tile_size must be positive, and radius from 0 to {FINGERPRINT_BITS - 1}"
        )
    hashed_df = with_fingerprint(
        docs.select(doc_id(), *document_key(), "text"), shingle_words
    )
    fingerprints_df = materialize(
        hashed_df.drop("text").withColumn("row", F.monotonically_increasing_id())
    )
    edges_df = build_near_duplicate_edges(
        materialize(fingerprints_df.select("fingerprint").distinct()), radius, tile_size
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    labelled_df = broadcast_or_salted_join(
        fingerprints_df, components_df, ["fingerprint"], ["row"], "left"
    )
    members_df = materialize(
        labelled_df.withColumn("component", F.coalesce("component", "fingerprint"))
    )

    current_doc = F.struct(*DOC_KEY_COLUMNS, "doc_id")
    groups_df = members_df.groupBy("component").agg(
        F.min(current_doc).alias("first"), F.count("*").alias("size")
    )
    first_doc = F.coalesce("first", current_doc)
    return broadcast_or_salted_join(
        members_df,
        materialize(groups_df.filter(F.col("size") > 1)),
        ["component"],
        ["row"],
        "left",
    ).select(
        "doc_id",
        "fingerprint",
        first_doc["doc_id"].alias("component_id"),
        (current_doc == first_doc).alias("is_first"),
        *DOC_KEY_COLUMNS,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each ``group_near_duplicates`` group, with all its columns."""
    return select_documents_by_key(
        docs, group_near_duplicates(docs, shingle_words, radius).filter("is_first")
    )


def build_near_duplicate_edges(
    fingerprints_df: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Build ``left``/``right`` edges with the same connected components as all pairs within ``radius`` bits.

    ``fingerprints_df`` must be unique on ``fingerprint``. Each task emits a spanning forest, not every matching pair.
    """
    ship_package(fingerprints_df.sparkSession)
    part_size = tile_size * _TILES_PER_PART
    buckets_per_band = max(
        get_shuffle_partitions(fingerprints_df),
        math.ceil(2 * fingerprints_df.count() / part_size),
    )
    bucketed_df = fingerprints_df.withColumn(
        "cell", F.explode(F.array(*_lsh_buckets(radius + 1, buckets_per_band)))
    )
    part_counts_df = bucketed_df.groupBy("cell").agg(
        F.ceil(F.count("*") / part_size).alias("parts")
    )
    oversized_buckets_df = materialize(part_counts_df.filter(F.col("parts") > 1))

    num_parts = F.coalesce("parts", F.lit(1))
    pair_key = F.struct(
        "cell", F.least("part", "partner"), F.greatest("part", "partner")
    )
    return (
        broadcast_or_salted_join(
            bucketed_df, oversized_buckets_df, ["cell"], ["fingerprint"], "left"
        )
        .withColumn("part", F.pmod(F.hash("fingerprint"), num_parts))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_parts - 1)))
        .select(
            "fingerprint",
            (F.col("part") > F.col("partner")).alias("is_visitor"),
            pair_key.alias("meeting"),
        )
        .repartition(get_shuffle_partitions(fingerprints_df), "meeting")
        .groupBy("meeting")
        .applyInArrow(
            lambda part_pair: _compare_parts(part_pair, radius, tile_size),
            "left long, right long",
        )
    )


def _lsh_buckets(num_bands: int, buckets_per_band: int) -> Iterator[Column]:
    for band, (low, high) in enumerate(
        pairwise(FINGERPRINT_BITS * i // num_bands for i in range(num_bands + 1))
    ):
        band_value = F.shiftrightunsigned(
            F.shiftleft("fingerprint", FINGERPRINT_BITS - high),
            FINGERPRINT_BITS - high + low,
        )
        yield F.pmod(F.xxhash64(band_value), buckets_per_band) * num_bands + band


def _compare_parts(part_pair: pa.Table, radius: int, tile_size: int) -> pa.Table:
    """Link near-duplicate fingerprints across two parts, or within one part if no row has ``is_visitor`` set."""
    fingerprints = part_pair["fingerprint"].to_numpy()
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(fingerprints))
    popcounts = np.bitwise_count(bits).astype(int)
    popcount_order = np.argsort(popcounts, kind="stable")
    is_right = part_pair["is_visitor"].to_numpy()[popcount_order]
    left_tiles, right_tiles = (
        [side[start : start + tile_size] for start in range(0, len(side), tile_size)]
        for side in (popcount_order[~is_right], popcount_order[is_right])
    )
    for left, right in (
        product(left_tiles, right_tiles)
        if right_tiles
        else combinations_with_replacement(left_tiles, 2)
    ):
        if (
            max(
                popcounts[right[0]] - popcounts[left[-1]],
                popcounts[left[0]] - popcounts[right[-1]],
            )
            <= radius
        ):
            rows, columns = np.nonzero(
                np.bitwise_count(bits[left, None] ^ bits[right]) <= radius
            )
            roots = _union_components(roots, left[rows], right[columns])
    is_non_root = fingerprints != fingerprints[roots]
    return pa.table(
        {"left": fingerprints[is_non_root], "right": fingerprints[roots[is_non_root]]}
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each ``left[i]`` and ``right[i]``, and return every node's union-find root."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
