"""Consistency checks for customer ids and names, which the cleaning step does not validate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import most_frequent, has_text
from orderlens.operators.components import connected_components
from orderlens.operators.skew import salted_join, with_group_totals
from orderlens.sources.workspace import materialize

_IDENTITY_COLUMNS = ("customer_name", "state", "city")


def find_customer_name_conflicts(cleaned_df: DataFrame) -> DataFrame:
    """Return customer ids that have more than one normalized name, with the most frequent name for each."""
    return (
        cleaned_df.filter(F.isnotnull("customer_id") & has_text(F.col("customer_name")))
        .groupBy("customer_id", "customer_name")
        .count()
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("name_count"),
            F.sum("count").alias("row_count"),
            most_frequent(F.col("customer_name"), F.col("count")).alias("usual_name"),
            F.max("count").alias("usual_name_rows"),
        )
        .filter(F.col("name_count") > 1)
    )


def customer_identity_groups(standardized_df: DataFrame) -> DataFrame:
    """Group customer ids that are transitively linked by a matching name, state and city.

    Returns every id with its group's minimum id and size. Ids that share an identity are each linked to the
    minimum id, which yields the same connected components as linking every pair.
    """
    has_full_identity = F.least(*(has_text(F.col(name)) for name in _IDENTITY_COLUMNS))
    identities_df = materialize(
        standardized_df.dropna(subset="customer_id")
        .select(
            "customer_id",
            F.when(has_full_identity, F.struct(*_IDENTITY_COLUMNS)).alias("identity"),
        )
        .distinct()
    )
    identified_df = identities_df.dropna(subset="identity")
    identity_stats_df = identified_df.groupBy("identity").agg(
        F.min("customer_id").alias("right"), F.count("*").alias("ids")
    )
    edges_df = salted_join(
        identified_df,
        identity_stats_df.filter(F.col("ids") > 1),
        ["identity"],
        spread_by=["customer_id"],
    )
    components_df = connected_components(
        edges_df.withColumnRenamed("customer_id", "left")
    )

    groups_df = with_group_totals(
        components_df,
        ["component"],
        ["node"],
        F.min("node").alias("group_id"),
        F.count("*").alias("group_size"),
    )
    return (
        identities_df.select("customer_id")
        .distinct()
        .join(groups_df.withColumnRenamed("node", "customer_id"), "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("group_id", "customer_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
