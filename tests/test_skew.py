"""Test operators on skewed tables in which one key or one duplicate group holds a third of the rows."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.operators import skew
from orderlens.operators.components import connected_components
from orderlens.operators.ranking import with_row_number, with_running_total
from orderlens.queries import inputs
from tests.compare import (
    LARGE_DATA_CONF,
    assert_same_rows,
    collect_rows,
    spark_settings,
)
from tests.samples import make_edge_case_orders, make_message, make_orders, write_tables

HOT_KEY_ROW_COUNT = 6000


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with spark_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory) -> str:
    rng = random.Random(5)
    format_variants = [
        {},
        {"region": " north"},
        {"discount": "10%"},
        {"order_date": "24-5-2024"},
    ]
    rows = [
        *make_edge_case_orders(rng, 2000),
        *(
            {
                "order_id": "COPIED",
                "profit": rng.choice([0.0, -0.0]),
                **rng.choice(format_variants),
            }
            for _ in range(2 * HOT_KEY_ROW_COUNT)
        ),
        *({"order_id": "COPIED", "city": f"Town {n}"} for n in range(50)),
        *(
            {"order_id": "SHARED", "sales": float(rng.randrange(HOT_KEY_ROW_COUNT))}
            for _ in range(HOT_KEY_ROW_COUNT)
        ),
        *(
            {"order_id": "PAIRED", "city": f"Town {n // 2}"}
            for n in range(HOT_KEY_ROW_COUNT)
        ),
        *(
            {"order_id": None, "unit_price": float(rng.randrange(HOT_KEY_ROW_COUNT))}
            for _ in range(HOT_KEY_ROW_COUNT)
        ),
    ]
    keys = ["COPIED", "SHARED", "PAIRED", None] * 2
    feed = [
        make_message(n, hours=n, order_id=key, profit=0.0) for n, key in enumerate(keys)
    ]
    rng.shuffle(rows)
    return write_tables(
        tmp_path_factory.mktemp("skewed"),
        raw_orders=make_orders(*rows),
        order_feed=feed,
    )


def largest_partition_share(df) -> float:
    sizes = Counter(
        row[-1]
        for row in collect_rows(df.withColumn("partition", F.spark_partition_id()))
    )
    return max(sizes.values()) / sizes.total()


def test_audit_distributes_skewed_groups_across_partitions(spark, skewed_dir):
    assert (
        largest_partition_share(
            inputs.load_audited_orders(spark, skewed_dir).select("copies")
        )
        < 0.16
    )


def test_hot_keys_are_aggregated_only_when_conflict_flag_is_selected(
    spark, skewed_dir, capsys
):
    audited_df = inputs.load_audited_orders(spark, skewed_dir)

    def count_file_scans(column: str) -> int:
        audited_df.select(column).explain()
        return capsys.readouterr().out.count("FileScan")

    assert (
        count_file_scans("kept")
        == count_file_scans("conflicting_duplicate_order_id") - 1
    )


def test_hot_keys_add_aggregates_without_second_full_shuffle(spark, skewed_dir, capsys):
    inputs.load_audited_orders(spark, skewed_dir).explain()
    plan_lines = capsys.readouterr().out.splitlines()
    shuffles = [
        (line, child)
        for line, child in zip(plan_lines, plan_lines[1:])
        if "Exchange hashpartitioning" in line
    ]
    assert [
        "_lane" in line for line, child in shuffles if "Aggregate" not in child
    ] == [True]
    assert all("BroadcastHashJoin" in line for line in plan_lines if "Join" in line)


@pytest.fixture(scope="module")
def keyed(spark):
    id_col = F.col("id")
    key = F.when(id_col % 3 == 0, 0).when(id_col % 7 != 0, id_col % 500)
    return spark.range(30_000).withColumn("key", key)


def test_only_skewed_groups_are_reported(keyed):
    threshold, (is_hot_key, is_hot_row) = skew.find_skewed_groups(
        keyed, [["key"], ["key", "id"]]
    )
    assert collect_rows(keyed.filter(is_hot_key).select("key").distinct()) == [(0,)]
    assert is_hot_row is None
    assert threshold < 10_000


def test_group_totals_match_window_aggregate_with_balanced_partitions(keyed):
    totals_df = skew.with_group_totals(
        keyed, ["key"], ["id"], F.sum("id").alias("total")
    )
    expected_total = F.when(
        F.isnotnull("key"), F.sum("id").over(Window.partitionBy("key"))
    )
    assert_same_rows(
        collect_rows(totals_df), collect_rows(keyed.select("key", "id", expected_total))
    )
    assert largest_partition_share(totals_df) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", ["-1", "1k", "1MB"])
def test_join_broadcasts_below_threshold_and_salts_otherwise(
    spark, keyed, capsys, how, limit
):
    lookup_df = spark.range(0, 600, 2).select(
        F.col("id").alias("key"), F.lit("fact").alias("fact")
    )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined_df = skew.broadcast_or_salted_join(
            keyed, lookup_df, ["key"], ["id"], how
        )
    assert_same_rows(
        collect_rows(joined_df), collect_rows(keyed.join(lookup_df, "key", how))
    )
    joined_df.explain()
    plan = capsys.readouterr().out
    assert ("_salt" in plan) == (limit != "1MB")
    assert ("Broadcast" in plan) == (limit == "1MB")


def test_row_numbers_and_running_totals_span_partitions(keyed):
    df = keyed.fillna(-1)
    order_by = [F.desc("key"), "id"]
    numbered_df = with_row_number(df, order_by)
    assert [
        row[0]
        for row in collect_rows(numbered_df.orderBy(*order_by).select("position"))
    ] == list(range(1, 30_001))

    window = Window.partitionBy("key")
    expected_df = df.select(
        "key", "id", F.sum("id").over(window), F.sum("id").over(window.orderBy("id"))
    )
    assert_same_rows(
        collect_rows(with_running_total(df, F.col("id"), ["id"], within=["key"])),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize("chunk_edges", [5, 1_000_000])
def test_connected_components_handles_long_chains_stars_and_pairs(spark, chunk_edges):
    rng = random.Random(2)
    nodes = [f"n{node_id}" for node_id in rng.sample(range(10**6), 9000)]
    chain = nodes[:3000]
    star = nodes[3000:6000]
    pair_nodes = nodes[6000:]
    pairs = list(zip(pair_nodes[::2], pair_nodes[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], spoke) for spoke in star),
        *pairs,
        *pairs[:9],
        ("alone", "alone"),
    ]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["left", "right"]))

    nodes_by_component = {}
    for node, component in collect_rows(connected_components(edges_df, chunk_edges)):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )
    assert all(
        component in members for component, members in nodes_by_component.items()
    )
