"""Connected components by iterative graph contraction.

Each iteration sorts the edges, runs a local union-find in every task, and keeps only the edges between conflicting
roots of the same node. Nodes are ranked by a newly seeded hash in every iteration, so the graph is expected to lose
a constant fraction of its nodes each time, regardless of topology: a chain takes a logarithmic number of
iterations, and the edges of a high-degree node are split across tasks like any others.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.skew import salted_join
from orderlens.sources.workspace import materialize


def connected_components(edges: DataFrame, chunk_size: int = 1_000_000) -> DataFrame:
    """Label the components of an undirected graph whose edges are the non-null columns ``left`` and ``right``.

    Returns one row per ``node`` that has an edge to another node. Its ``component`` is one of the component's nodes.
    Each task buffers about ``chunk_size`` edges at a time, and iteration stops once the remaining edges fit one chunk.
    """
    remaining = materialize(
        edges.filter(F.col("left") != F.col("right")).select("left", "right").distinct()
    )
    contractions = []
    for seed in count():
        ranked = remaining.withColumns(
            {
                f"{side}_rank": F.xxhash64(side, F.lit(seed))
                for side in ("left", "right")
            }
        )
        if remaining.count() <= chunk_size:
            break
        sorted_edges = ranked.orderBy(
            F.greatest("left_rank", "right_rank"), F.least("left_rank", "right_rank")
        )
        # A node has at most one row per chunk, so the window is small even for high-degree nodes.
        min_root = F.min(F.struct(F.xxhash64("root", F.lit(seed)), "root")).over(
            Window.partitionBy("node")
        )
        roots = materialize(
            _local_roots_by_chunk(sorted_edges, chunk_size).withColumn(
                "component", min_root["root"]
            )
        )
        contractions.append(roots.select("node", "component").distinct())
        conflicting_roots = roots.filter(F.col("root") != F.col("component")).select(
            "root", "component"
        )
        remaining = materialize(conflicting_roots.toDF("left", "right").distinct())

    labels = materialize(
        _local_roots_by_chunk(ranked.coalesce(1), chunk_size).withColumnRenamed(
            "root", "component"
        )
    )
    for contraction in reversed(contractions):
        final_labels = labels.select(
            F.col("node").alias("component"), F.col("component").alias("final")
        )
        joined = salted_join(
            contraction, final_labels, ["component"], spread_by=["node"], how="left"
        )
        labels = materialize(
            joined.select("node", F.coalesce("final", "component").alias("component"))
        )
    return labels


def _local_roots_by_chunk(ranked: DataFrame, chunk_size: int) -> DataFrame:
    """Map each ``node`` to the lowest-ranked ``root`` that it is connected to within each chunk of edges."""

    # Both functions are nested so they are serialized with the tasks and executors do not need this package installed.
    def union_find(chunk: pa.RecordBatch) -> pa.RecordBatch:
        encoded = pa.concat_arrays([chunk["left"], chunk["right"]]).dictionary_encode()
        endpoints = encoded.indices.to_numpy()
        nodes = encoded.dictionary
        ranks = np.empty(len(nodes), dtype=np.int64)
        ranks[endpoints] = np.concatenate([chunk["left_rank"], chunk["right_rank"]])
        rank_order = np.argsort(ranks)
        left, right = np.split(np.argsort(rank_order)[endpoints], 2)
        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root[root] != root).any():
                root = root[root]
        return pa.record_batch(
            {"node": nodes.take(rank_order), "root": nodes.take(rank_order[root])}
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                yield union_find(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield union_find(pa.concat_batches(buffer))

    node_type = ranked.schema["left"].dataType.simpleString()
    return ranked.mapInArrow(process_partition, f"node {node_type}, root {node_type}")
