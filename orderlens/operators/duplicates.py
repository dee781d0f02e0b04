"""Detect exact duplicates and conflicting keys with a single shuffle of the rows.

Duplicates share a key, so rows are shuffled by key and compared in windows. Only rows that share a window with
another row are compared, which saves most of the work when comparison requires cleaning every column first.

To avoid oversized partitions, each row's shuffle key is the first of these that is not skewed:

1. its business key;
2. its blocking key, that is, the business key plus the columns that can be compared without cleaning;
3. its version;
4. a per-row salt.

A window sees only part of a key or version that is split this way. Totals for these few skewed groups come from a
grouped aggregation instead, which combines map-side before the shuffle, and are broadcast back to their rows.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.evaluation import built_once
from orderlens.functions.names import column
from orderlens.operators.skew import repartition_by_bucket, find_skewed_groups
from orderlens.settings import ConflictRule

_SHUFFLE_KEY = "_lane"
_VERSION = "_version"
_WEIGHT = "_weight"
_POSITION = "_position"
_SKEWED_TOTALS = "_split_totals"


def row_digest(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Return a SHA-256 row fingerprint of the given columns. Nulls hash equally, and negative zero hashes as zero."""
    dtypes = dict(rows.dtypes)
    values = [
        (F.col(name) + 0.0).alias(name) if dtypes[name] == "double" else name
        for name in columns
    ]
    return F.unhex(
        F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "true"}), 256)
    )


def is_conflict(rule: ConflictRule) -> Column:
    """Return whether a key conflicts, based on its ``version_count`` and ``lone_rows`` (rows without a duplicate)."""
    has_multiple_versions = F.col("version_count") > 1
    return (
        has_multiple_versions
        if rule is ConflictRule.ANY_DIFFERENCE
        else has_multiple_versions & (F.col("lone_rows") > 0)
    )


def mark_duplicates(
    rows: DataFrame,
    key: str,
    version: Column,
    position_col: str,
    block_by: Sequence[str] = (),
    weight: Column | None = None,
    buckets: int = 1,
) -> DataFrame:
    """Annotate each row with duplicate and version counts for its key.

    Args:
        rows: Input rows. Read more than once, so it should be a plain scan or be materialized.
        key: The business key. Rows with a null key can be duplicates of each other but get no key totals.
        version: A struct of all values that duplicates must share, including the key. May be expensive to evaluate.
        position_col: A unique, orderable column; the duplicate with the lowest position is kept.
        block_by: Blocking columns, whose raw values are equal across duplicates.
        weight: The number of source rows that each row represents, expected to be small; 1 by default.
        buckets: Number of buckets, if the result will be bucketed by the hash of the key. Each task then gets
            the rows of one bucket, except for rows with skewed keys.

    Returns:
        The input rows with ``copies`` (size of the row's duplicate group), ``first_position`` and ``kept`` (whether
        the row is first in its group), plus the key totals ``key_rows``, ``version_count`` and ``lone_rows``, which
        are null for rows without a key.
    """
    blocking_cols = [key, *block_by]
    threshold, (in_skewed_key, in_skewed_block) = find_skewed_groups(
        rows, [[key], blocking_cols]
    )
    rows = rows.withColumns(
        {
            _WEIGHT: F.lit(1) if weight is None else weight,
            _POSITION: F.col(position_col),
        }
    )
    agg_input = (
        rows
        if in_skewed_block is None
        else _preaggregate_identical_rows(rows.drop(position_col))
    )

    shuffle_key = F.xxhash64(key)
    if in_skewed_key is not None:
        shuffle_key = F.when(in_skewed_key, F.xxhash64(*blocking_cols)).otherwise(
            shuffle_key
        )
    keyed = rows.withColumn(_SHUFFLE_KEY, shuffle_key)
    if in_skewed_block is not None:
        skewed_versions = _versions(agg_input.filter(in_skewed_block), version).filter(
            F.col("copies") > threshold
        )
        keyed = _salt_skewed_rows(
            keyed, F.when(in_skewed_block, version), skewed_versions
        )

    shuffled = (
        repartition_by_bucket(keyed, _SHUFFLE_KEY, buckets)
        if buckets > 1
        else keyed.repartition(_SHUFFLE_KEY)
    )
    marked = _with_window_totals(shuffled, key, version)
    if in_skewed_key is not None:
        # Spark eliminates this join and its scan from queries that do not use the key totals.
        skewed_keys = _aggregate_by_key(
            _versions(agg_input.filter(in_skewed_key & F.isnotnull(key)), version), key
        )
        marked = _coalesce_skewed_totals(
            _join_skewed_totals(marked, skewed_keys, key), _key_aggregates()
        )
    return marked.drop(_SHUFFLE_KEY, _VERSION, _WEIGHT, _POSITION)


@built_once
def _version_aggregates() -> Mapping[str, Column]:
    return {"copies": F.sum(_WEIGHT), "first_position": F.min(_POSITION)}


@built_once
def _key_aggregates() -> Mapping[str, Column]:
    copies = F.when(F.col("kept"), F.col("copies"))
    return {
        "key_rows": F.sum(copies),
        "version_count": F.count(copies),
        "lone_rows": F.count_if(copies == 1),
    }


def _alias_columns(exprs: Mapping[str, Column]) -> list[Column]:
    return [expr.alias(name) for name, expr in exprs.items()]


def _salt_skewed_rows(
    keyed: DataFrame, version: Column, skewed_versions: DataFrame
) -> DataFrame:
    """Derive the shuffle key from ``version`` where it is not null, or from a per-row salt for skewed versions."""
    shuffle_key = (
        F.when(F.isnotnull(_SKEWED_TOTALS), F.xxhash64(_POSITION))
        .when(F.isnotnull(_VERSION), F.xxhash64(_VERSION))
        .otherwise(F.col(_SHUFFLE_KEY))
    )
    with_totals = _join_skewed_totals(
        keyed.withColumn(_VERSION, version), skewed_versions, _VERSION
    )
    return with_totals.withColumn(_SHUFFLE_KEY, shuffle_key).drop(_VERSION)


def _with_window_totals(shuffled: DataFrame, key: str, version: Column) -> DataFrame:
    """Add version and key totals within each shuffle key. All windows reuse the partitioning by shuffle key."""
    key_window = Window.partitionBy(_SHUFFLE_KEY, key)
    version_window = Window.partitionBy(_SHUFFLE_KEY, key, _VERSION)
    has_key = F.isnotnull(key)
    return (
        shuffled.withColumn("_lane_rows", F.count(_POSITION).over(key_window))
        .withColumn(_VERSION, F.when(F.col("_lane_rows") > 1, version))
        .withColumns(
            {
                name: agg.over(version_window)
                for name, agg in _version_aggregates().items()
            }
        )
        .transform(_coalesce_skewed_totals, _version_aggregates())
        .withColumn("kept", F.equal_null(_POSITION, "first_position"))
        .withColumns(
            {
                name: F.when(has_key, agg.over(key_window))
                for name, agg in _key_aggregates().items()
            }
        )
        .drop("_lane_rows")
    )


def _preaggregate_identical_rows(rows: DataFrame) -> DataFrame:
    """Collapse rows with identical raw values, so that the version is evaluated only once per distinct row."""
    content_cols = map(column, rows.drop(_WEIGHT, _POSITION).columns)
    return rows.groupBy(*content_cols).agg(
        F.sum(_WEIGHT).alias(_WEIGHT), F.min(_POSITION).alias(_POSITION)
    )


def _versions(rows: DataFrame, version: Column) -> DataFrame:
    """Aggregate the totals for each version."""
    return (
        rows.withColumn(_VERSION, version)
        .groupBy(_VERSION)
        .agg(*_alias_columns(_version_aggregates()))
    )


def _aggregate_by_key(versions: DataFrame, key: str) -> DataFrame:
    """Aggregate the totals for each key, treating each version as one kept row."""
    deduplicated = versions.select(
        F.col(_VERSION)[key].alias(key), "copies", F.lit(True).alias("kept")
    )
    return deduplicated.groupBy(key).agg(*_alias_columns(_key_aggregates()))


def _join_skewed_totals(rows: DataFrame, totals: DataFrame, join_key: str) -> DataFrame:
    """Broadcast-join the totals of skewed groups, whose number is bounded by ``find_skewed_groups``."""
    lookup = totals.select(
        join_key, F.struct(*totals.drop(join_key).columns).alias(_SKEWED_TOTALS)
    )
    return rows.join(F.broadcast(lookup), join_key, "left")


def _coalesce_skewed_totals(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Replace partial window totals with the joined full totals, where present."""
    if _SKEWED_TOTALS not in rows.columns:
        return rows
    return rows.withColumns(
        {name: F.coalesce(f"{_SKEWED_TOTALS}.{name}", name) for name in names}
    ).drop(_SKEWED_TOTALS)
