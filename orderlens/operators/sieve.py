"""Bloom filter pre-filtering to reduce the data shuffled by joins.

A Bloom filter is built from the join keys of the smaller side and broadcast. Its size is capped; beyond the cap,
more false positives reach the exact join, but there are never false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.evaluation import built_once
from orderlens.sources.workspace import stored_as_table

# Caps the filter at 32 MB, enough for 16 million keys.
MAX_BLOCKS = 1 << 18

_KEYS_PER_BLOCK = 64
_WORDS_PER_BLOCK = 16
_HASH = "_key_hash"
_BLOCK = "_block"
_WORDS = "_words"
_KEY_ROWS, _RANK = "_key_rows", "_rank"


@built_once
def _word_index_and_mask() -> tuple[Column, Column]:
    """Return a key's word index within its block and the mask of the four bits it sets in that word."""
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({_HASH}, {shift}) & 63))"
        for shift in (4, 10, 16, 22)
    )
    return F.pmod(_HASH, _WORDS_PER_BLOCK).cast("int"), F.expr(mask_sql)


@built_once
def _aggregate_bloom_words() -> Column:
    word_index, mask = _word_index_and_mask()
    return F.array(
        *(F.bit_or(F.when(word_index == i, mask)) for i in range(_WORDS_PER_BLOCK))
    ).alias(_WORDS)


def split_by_bloom_filter(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into candidate matches for ``other_df`` and definite non-matches.

    The keys must have the same types on both sides. ``key_count`` is the approximate number of keys in
    ``other_df`` and is only used to size the filter.
    """
    num_blocks = min(key_count // _KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    key_hash = F.xxhash64(*keys)
    hash_cols = {
        _HASH: key_hash,
        _BLOCK: F.shiftrightunsigned(key_hash, 28) % num_blocks,
    }
    bloom_df = (
        other_df.withColumns(hash_cols)
        .select(*hash_cols)
        .repartition(_BLOCK)
        .groupBy(_BLOCK)
        .agg(_aggregate_bloom_words())
    )
    word_index, mask = _word_index_and_mask()
    may_match = F.equal_null(F.get(_WORDS, word_index).bitwiseAND(mask), mask)
    probed_df = rows.withColumns(hash_cols).join(F.broadcast(bloom_df), _BLOCK, "left")
    return probed_df.filter(may_match).select(*rows.columns), probed_df.filter(
        ~may_match
    ).select(*rows.columns)


def bloom_anti_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join that shuffles only candidate matches. Best when few rows match; scans both sides multiple times."""
    candidates_df, unmatched_df = split_by_bloom_filter(
        rows, other_df, keys, other_df.count()
    )
    return unmatched_df.unionByName(
        candidates_df.join(other_df.select(*keys), list(keys), "left_anti")
    )


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Column
) -> DataFrame:
    """Keep the first row per key by ``order_by``. Best for mostly unique keys: only candidates are shuffled in full.

    Null is treated as a regular key. ``rows`` is scanned multiple times, including each time the result is evaluated.
    """
    counts_df = rows.groupBy(*keys).agg(F.count("*").alias(_KEY_ROWS))
    duplicate_keys_df = stored_as_table(
        counts_df.filter(F.col(_KEY_ROWS) > 1).select(*keys), "repeated-keys"
    )
    key_count = duplicate_keys_df.count()
    if not key_count:
        return rows
    candidates_df, unique_df = split_by_bloom_filter(
        rows, duplicate_keys_df, keys, key_count
    )
    ranked_df = candidates_df.withColumn(
        _RANK, F.row_number().over(Window.partitionBy(*keys).orderBy(order_by))
    )
    return unique_df.unionByName(
        stored_as_table(ranked_df.filter(F.col(_RANK) == 1).drop(_RANK), "first-rows")
    )
