"""Local and distributed connected components."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varvelake.llm.tasks import Columns, map_parts, hash_partition_id, stored
from varvelake.operators.joins import lookup_join

EDGE_SCHEMA = "node bigint, target bigint"

_EDGES_PER_PARTITION = 1_000_000


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find over the edges. ``roots[i]`` is the smallest member of the set of ``i``."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract(edges: pa.Table) -> Columns:
    """Replace the edges with one from each non-root node to the smallest node in its component."""
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["target"].to_numpy()])
    nodes, node_idx = np.unique(endpoints, return_inverse=True)
    targets = nodes[union_sets(np.arange(len(nodes)), *np.split(node_idx, 2))]
    return nodes[targets != nodes], targets[targets != nodes]


def _compress_paths(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest parent, if it has one (pointer jumping)."""
    parents_df = edges_df.groupBy("node").agg(F.min("target").alias("onward"))
    joined_df = lookup_join(
        edges_df, stored(parents_df.withColumnRenamed("node", "target")), "target"
    )
    is_updated = F.col("onward").isNotNull().alias("moved")
    return joined_df.select(
        "node", F.coalesce("onward", "target").alias("target"), is_updated
    )


def connected_components(
    edges_df: DataFrame, edges_per_partition: int = _EDGES_PER_PARTITION
) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by its smallest node (the root).

    ``edges_df`` holds undirected edges in ``EDGE_SCHEMA`` and should be cheap to read. Iterations
    alternate between contracting partitions of about ``edges_per_partition`` edges and pointer
    jumping, until only star graphs remain. The iteration count is logarithmic in the longest path.
    Edges are partitioned by child node, so even a very large star does not cause skew.
    """
    num_partitions = max(1, math.ceil(edges_df.count() / edges_per_partition))
    partitioned_df = edges_df.select(
        "node", "target", hash_partition_id(num_partitions, "node", "target")
    )
    while True:
        edges_df = stored(map_parts(partitioned_df, _contract, EDGE_SCHEMA))
        if num_partitions == 1:
            break
        compressed_df = stored(_compress_paths(edges_df))
        is_unconverged = (F.count("*") > 1) | F.bool_or("moved")
        if (
            compressed_df.groupBy("node")
            .agg(is_unconverged.alias("is_open"))
            .filter("is_open")
            .isEmpty()
        ):
            break
        partitioned_df = compressed_df.select(
            "node", "target", hash_partition_id(num_partitions, "node")
        )
    return edges_df.withColumnRenamed("target", "component")


def with_component(
    df: DataFrame, components_df: DataFrame, node_col: str = "node"
) -> DataFrame:
    """Add the ``component`` of each node in ``node_col``. An isolated node is its own component."""
    joined_df = df.join(
        components_df.withColumnRenamed("node", node_col).hint("merge"),
        node_col,
        "left",
    )
    return joined_df.withColumn("component", F.coalesce("component", node_col))
