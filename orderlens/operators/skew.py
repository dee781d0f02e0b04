"""Joins and group aggregations that handle data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

MAX_SKEWED_GROUPS = 16_384

# Splitting a group smaller than this costs more than it saves.
_MIN_SKEWED_ROWS = 4096
_SPLITS_PER_PARTITION = 4
_BUCKETS_PER_SPLIT = 4
_FIELD_BYTES = 16
_SALT = "_salt"


def _split_count(df: DataFrame) -> int:
    return _SPLITS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def find_skewed_groups(
    df: DataFrame, groupings: Sequence[Sequence[str]]
) -> tuple[int, list[Column | None]]:
    """Find the groups that would skew a shuffle: those larger than a quarter of the mean partition size.

    A histogram of key hashes identifies oversized buckets with minimal shuffle, and exact group counts are computed
    only for those buckets. Each grouping has at most ``MAX_SKEWED_GROUPS`` skewed groups, regardless of table size.

    Args:
        df: Input data. Only the grouping columns are scanned, once or twice.
        groupings: Lists of columns, each a superset of the first list. Null is treated as a regular value.

    Returns:
        The row count above which a group is skewed, and for each grouping a predicate matching the rows
        of its skewed groups, or None if it has none.
    """
    num_splits = min(_split_count(df), MAX_SKEWED_GROUPS)
    hash_cols = [F.xxhash64(*columns) for columns in groupings]
    bucket = F.pmod(hash_cols[0], num_splits * _BUCKETS_PER_SPLIT)
    histogram = dict(df.groupBy(bucket).count().collect())
    threshold = max(_MIN_SKEWED_ROWS, sum(histogram.values()) // num_splits)

    skewed_hashes: list[list[int]] = [[] for _ in groupings]
    if skewed_buckets := [
        bucket_id for bucket_id, count in histogram.items() if count > threshold
    ]:
        candidates_df = df.filter(bucket.isin(skewed_buckets)).select(
            F.posexplode(F.array(*hash_cols))
        )
        for grouping_index, key_hash, _ in (
            candidates_df.groupBy("pos", "col")
            .count()
            .filter(F.col("count") > threshold)
            .collect()
        ):
            skewed_hashes[grouping_index].append(key_hash)
    return threshold, [
        key_hash.isin(sorted(hashes)) if hashes else None
        for key_hash, hashes in zip(hash_cols, skewed_hashes)
    ]


def repartition_by_bucket(df: DataFrame, hash_col: str, num_buckets: int) -> DataFrame:
    """Repartition by a hash column so that all hashes in a partition are equal modulo ``num_buckets``.

    The column is overwritten with the partition id, and windows partitioned by it need no further shuffle.
    """
    num_partitions = num_buckets * math.ceil(
        df.sparkSession.sparkContext.defaultParallelism / num_buckets
    )
    return df.withColumn(
        hash_col, F.pmod(hash_col, num_partitions).cast("int")
    ).repartitionById(num_partitions, hash_col)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has at most one row per key, salting the join key to avoid skew.

    The salt is derived from ``spread_by``, which should vary within a key. Lookup rows are replicated only for the
    salts that occur with their key, so rare keys do not fan out. ``df`` is scanned twice.
    """
    salted_df = df.withColumn(_SALT, F.pmod(F.xxhash64(*spread_by), _split_count(df)))
    salted_lookup_df = (
        salted_df.select(*keys, _SALT).distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, _SALT], how).drop(_SALT)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without moving a group into a single partition.

    Rows with a null key belong to no group and get null aggregates.
    """
    return salted_join(df, df.groupBy(*keys).agg(*aggregates), keys, spread_by, "left")


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df`` by scanning it: a fixed size per field plus the byte length of non-numeric values."""
    non_numeric_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    text = F.concat_ws("", *(F.col(name).cast("string") for name in non_numeric_cols))
    return (
        df.agg(F.sum(F.octet_length(text) + _FIELD_BYTES * len(df.columns))).first()[0]
        or 0
    )


def fits_broadcast(df: DataFrame) -> bool:
    """True if the estimated size of ``df`` is within the session's auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold > 0 and estimate_size_bytes(df) <= threshold


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` fits the session's broadcast threshold, otherwise ``salted_join``."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, spread_by, how)
