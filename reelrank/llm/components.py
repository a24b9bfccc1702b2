"""Connected components for large graphs, computed by contracting bounded edge partitions until no edges remain."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.spread import salted_lookup_join
from reelrank.sources.scratch import materialize

EDGES_PER_TASK = 2**20
EDGE_SCHEMA = "node bigint, root bigint"


def local_components(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    left, right = np.split(node_indices, 2)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return nodes, nodes[roots]


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` connected to another node, with the smallest node in its component as ``root``.

    ``edges`` has two columns of 64-bit node ids. In each iteration, every task contracts its edges into star
    graphs. Nodes that appear in multiple tasks connect those stars, forming the edges of the next iteration.
    """
    edges = _materialize_edges(edges.toDF("node", "root"))
    parent_levels = []
    while n_edges := edges.count():
        contracted = _contract(
            edges, math.ceil(n_edges / edges_per_task), seed=len(parent_levels)
        )
        # Each node has at most one row per task, so window partitions stay small even for high-degree nodes.
        parent = F.min("root").over(Window.partitionBy("node"))
        with_parents = materialize(contracted.withColumn("parent", parent).distinct())
        parent_levels.append(
            with_parents.filter(F.col("root") == F.col("parent")).select(
                "node", "parent"
            )
        )
        edges = _materialize_edges(
            with_parents.select("root", "parent").toDF("node", "root")
        )

    roots = parent_levels.pop().toDF("node", "root") if parent_levels else edges
    for parents in reversed(parent_levels):
        joined = salted_lookup_join(
            parents, roots.toDF("parent", "root"), "parent", "node", "left"
        )
        roots = materialize(
            joined.select("node", F.coalesce("root", "parent").alias("root"))
        )
    return roots


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in the connected component of each ``node``."""
    connected_nodes = materialize(
        nodes.select("node", "first_id").join(connected_components(edges), "node")
    )
    component_ids = connected_nodes.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labels = salted_lookup_join(connected_nodes, component_ids, "root", "node").select(
        "node", "component_id"
    )
    return nodes.join(labels, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter(F.col("node") != F.col("root")).distinct())


def _contract(edges: DataFrame, n_partitions: int, seed: int) -> DataFrame:
    """Contract the edges in each partition into star graphs.

    Edges are partitioned by their lower endpoint hash, so even a long chain shrinks by a steady fraction per
    iteration. Range partitioning co-locates a node's edges while still splitting those of a high-degree node.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if edge_batches := list(batches):
            endpoints = (
                column.to_numpy()
                for column in pa.Table.from_batches(edge_batches).columns
            )
            yield pa.record_batch(
                list(local_components(*endpoints)), names=["node", "root"]
            )

    hashes = [F.xxhash64(F.lit(seed), endpoint) for endpoint in edges.columns]
    return edges.repartitionByRange(
        n_partitions, F.least(*hashes), F.greatest(*hashes)
    ).mapInArrow(contract_partition, EDGE_SCHEMA)
