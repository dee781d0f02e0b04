"""Unit price outlier detection and fuzzy matching of product names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.text import most_frequent, has_text
from orderlens.operators.components import connected_components
from orderlens.operators.ranking import with_running_total
from orderlens.operators.skew import broadcast_or_salted_join, with_group_totals
from orderlens.schema import ROW_ID
from orderlens.sources.workspace import materialize


def compute_median_prices(prices: DataFrame) -> DataFrame:
    """Compute ``product_rows`` and the exact lower ``median_price`` per product, for any number of rows or prices."""
    counts = prices.groupBy("product_name", "unit_price").count()
    cumulative_counts = with_running_total(
        counts, F.col("count"), ["unit_price"], within=["product_name"]
    )
    median_rank = F.shiftright(F.col("overall_total") + 1, 1)
    is_median = (F.col("running_total") >= median_rank) & (
        F.col("running_total") - F.col("count") < median_rank
    )
    return cumulative_counts.filter(is_median).select(
        "product_name",
        F.col("unit_price").alias("median_price"),
        F.col("overall_total").alias("product_rows"),
    )


def unit_price_outliers(
    deduplicated: DataFrame, min_rows: int = 10, max_ratio: float = 4.0
) -> DataFrame:
    """Find rows priced over ``max_ratio`` times above or below their product's median. Prices are not corrected."""
    prices = materialize(
        deduplicated.filter(
            (F.col("unit_price") > 0) & has_text(F.col("product_name"))
        ).select(ROW_ID, "order_id", "product_name", "unit_price")
    )
    medians = materialize(
        compute_median_prices(prices).filter(F.col("product_rows") >= min_rows)
    )
    return (
        broadcast_or_salted_join(prices, medians, ["product_name"], spread_by=[ROW_ID])
        .withColumn("price_ratio", F.col("unit_price") / F.col("median_price"))
        .filter(~F.col("price_ratio").between(1 / max_ratio, max_ratio))
        .select(*prices.columns, "median_price", "product_rows", "price_ratio")
    )


def _hash_prefixes_and_suffixes(names: DataFrame) -> DataFrame:
    """Hash the prefix and suffix (``sides``) at every split point, in time linear in the length of the names.

    Each hash is the XOR of per-character hashes that include the character's offset from the start of the name
    (prefix) or from its end (suffix), so a running XOR yields all of them. An empty string is the end sentinel.
    """
    characters = F.array_append(F.split("name", ""), "")
    arrays = names.repartition("name_id").select(
        "name_id", F.length("name").alias("length"), characters.alias("all")
    )
    exploded = arrays.select(
        "name_id", "length", F.posexplode("all").alias("place", "character")
    )
    fwd_hash = F.xxhash64("place", "character")
    rev_hash = F.xxhash64(F.col("length") - F.col("place"), "character")
    running = (
        Window.partitionBy("name_id")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    unbounded = running.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    hashed = exploded.select(
        "name_id",
        F.col("character").rlike("[^0-9]").alias("can_change"),
        rev_hash.alias("own"),
        F.bit_xor(fwd_hash).over(running).bitwiseXOR(fwd_hash).alias("before"),
        F.bit_xor(rev_hash)
        .over(unbounded)
        .bitwiseXOR(F.bit_xor(rev_hash).over(running))
        .alias("after"),
    )
    insertion_key = F.array("before", F.col("after").bitwiseXOR(F.col("own")))
    deletion_key = F.when(F.col("can_change"), F.array("before", "after"))
    return hashed.select(
        "name_id", F.explode(F.array(insertion_key, deletion_key)).alias("sides")
    ).dropna(subset="sides")


def build_single_edit_edges(names: DataFrame) -> DataFrame:
    """Build edges that connect distinct names with an edit distance of 1 and the same digits.

    Each name is split at every position, either between two characters or by deleting a non-digit character, and
    the prefix and suffix form a blocking key. Names in a block are all within one edit of each other, so each is
    linked to the lowest ``name_id`` instead of generating all pairs. A block has at most one name per Unicode
    character. Blocking shuffles only the hashes, and each candidate edge is then verified against the actual names.

    Args:
        names: One row per name, with a unique ``name_id`` and the ``name``.
    """
    name = F.col("name")
    candidates = (
        _hash_prefixes_and_suffixes(names)
        .select(
            F.col("name_id").alias("left"),
            F.min("name_id").over(Window.partitionBy("sides")).alias("right"),
        )
        .filter(F.col("left") != F.col("right"))
        .distinct()
    )
    for side in ("left", "right"):
        candidates = candidates.join(
            names.select(F.col("name_id").alias(side), name.alias(f"{side}_name")), side
        )
    return candidates.filter(F.levenshtein("left_name", "right_name", 1) == 1).select(
        "left", "right"
    )


def product_name_groups(deduplicated: DataFrame) -> DataFrame:
    """Map each product name to the most frequent spelling in its connected component of single-edit matches.

    Names with different digits are treated as different models and are never linked.
    """
    names = materialize(
        deduplicated.filter(has_text(F.col("product_name")))
        .groupBy(F.col("product_name").alias("name"))
        .agg(F.count("*").alias("row_count"), F.min(ROW_ID).alias("name_id"))
    )
    components = connected_components(build_single_edit_edges(names)).withColumnRenamed(
        "node", "name_id"
    )
    members = materialize(
        names.join(components, "name_id", "left").withColumn(
            "component", F.coalesce("component", "name_id")
        )
    )
    canonical_name = most_frequent(F.col("name"), F.col("row_count")).alias(
        "usual_name"
    )
    clusters = with_group_totals(
        members,
        ["component"],
        ["name_id"],
        canonical_name,
        F.count("*").alias("group_size"),
    )
    return clusters.select(
        F.col("name").alias("product_name"), "row_count", "usual_name", "group_size"
    )
