"""Cluster near-duplicate sets from their LSH band keys without materializing candidate pairs.

1. Identical sets are deduplicated to a single node.
2. Nodes are bucketed by band key and linked to each bucket's leader, its minimum node. The
   connected components of these edges are neighbourhoods; no candidate pair spans two of them.
3. Each neighbourhood's sets are shuffled once to a single task, which clusters them exactly.
4. Oversized neighbourhoods are split into blocks that overlap only in their leaders. Buckets that
   still contain multiple clusters are then resolved in tiles of bounded size, which compare the
   members outside the bucket's largest cluster against all members.

Every candidate pair is therefore either verified or already connected, and the cost of a group of
near duplicates is linear in its size.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varvelake.llm.banding import WeightedSets, cluster_candidates
from varvelake.llm.components import EDGE_SCHEMA, connected_components, with_component
from varvelake.llm.frames import with_group_aggregates
from varvelake.llm.ragged import from_binary, from_lists
from varvelake.llm.tasks import (
    Columns,
    estimate_partition_count,
    map_parts,
    hash_partition_id,
    stored,
)
from varvelake.operators.joins import lookup_join

FEATURES_PER_BLOCK = 1_000_000


def _cluster_partition(threshold: float, part: pa.Table) -> Columns:
    features, offsets = from_binary(part["features"], np.uint64)
    weights = from_binary(part["weights"], np.float32)[0]
    if not len(weights):
        weights = np.ones(len(features), np.float32)
    sets = WeightedSets(features, weights, offsets, part["total"].to_numpy())
    band_keys = np.asfortranarray(
        from_lists(part["bands"])[0].reshape(part.num_rows, -1)
    )
    component_ids = part["component"].to_numpy()
    _, first_indices, inverse_indices = np.unique(
        component_ids, return_index=True, return_inverse=True
    )
    roots = cluster_candidates(
        sets, band_keys, first_indices[inverse_indices], threshold
    )
    merged_indices = first_indices[roots[first_indices] != first_indices]
    return component_ids[merged_indices], component_ids[roots[merged_indices]]


def _verify_candidates(
    tiles_df: DataFrame, items_df: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Verify each tile's candidate pairs and return edges between similar nodes' components."""
    partition_count = estimate_partition_count(tiles_df, F.col("size"), block_size // 2)
    assignments_df = tiles_df.select(
        hash_partition_id(partition_count, "tile"), "node", "component"
    ).distinct()
    features_df = items_df.select(
        F.col("item").alias("node"), "bands", "features", "weights", "total"
    )
    candidates_df = assignments_df.join(features_df.hint("merge"), "node")
    return stored(
        map_parts(candidates_df, partial(_cluster_partition, threshold), EDGE_SCHEMA)
    )


def _node_block_id(block_count: Column) -> Column:
    return F.pmod(F.xxhash64("node"), block_count)


def _build_neighbourhood_tiles(members_df: DataFrame, block_size: int) -> DataFrame:
    """Build one tile per neighbourhood block, containing its nodes and their bucket leaders."""
    leader_edges_df = stored(
        members_df.select("node", F.col("leader").alias("target"), "size").distinct()
    )
    neighbourhoods_df = connected_components(leader_edges_df.filter("node != target"))
    component_edges_df = stored(with_component(leader_edges_df, neighbourhoods_df))
    sized_df = with_group_aggregates(
        component_edges_df, "component", "node", load=(F.sum, "size")
    )
    tile = F.xxhash64("component", _node_block_id(F.ceil(F.col("load") / block_size)))
    endpoints = F.explode(F.array("node", "target"))
    return (
        sized_df.select(tile.alias("tile"), endpoints.alias("node"), "size", "load")
        .groupBy("tile", "node")
        .agg(F.max("size").alias("size"), (F.max("load") > block_size).alias("is_cut"))
        .withColumn("component", F.col("node"))
    )


def _build_bucket_tiles(members_df: DataFrame, block_size: int) -> DataFrame:
    """Build tiles pairing each member outside a bucket's largest cluster with all other members."""
    unresolved_buckets_df = (
        members_df.groupBy("bucket", "component")
        .agg(F.sum("size").alias("size"))
        .groupBy("bucket")
        .agg(
            F.max_by("component", F.struct("size", "component")).alias("main"),
            F.ceil((F.sum("size") - F.max("size")) / block_size).alias("rows"),
            F.ceil(F.sum("size") / block_size).alias("columns"),
        )
        .filter("rows > 0")
    )
    node_row = _node_block_id(F.col("rows"))
    node_column = _node_block_id(F.col("columns"))
    all_rows, all_columns = (
        F.sequence(F.lit(0), F.col(axis) - 1) for axis in ("rows", "columns")
    )
    column_tiles = F.transform(
        all_rows, lambda row: F.xxhash64("bucket", row, node_column)
    )
    row_tiles = F.transform(
        all_columns, lambda column: F.xxhash64("bucket", node_row, column)
    )
    in_largest_cluster = F.col("component") == F.col("main")
    tile = F.explode(
        F.when(in_largest_cluster, column_tiles).otherwise(
            F.array_union(column_tiles, row_tiles)
        )
    )
    unresolved_members_df = lookup_join(
        members_df, stored(unresolved_buckets_df), "bucket", "inner"
    )
    return unresolved_members_df.select(tile.alias("tile"), "node", "size", "component")


def cluster_by_similarity(
    items_df: DataFrame, threshold: float, block_size: int = FEATURES_PER_BLOCK
) -> DataFrame:
    """Cluster items that share a band key and have a similarity of at least ``threshold``.

    ``items_df`` is a materialized DataFrame with ``item`` (bigint), ``bands`` (array of keys),
    ``features`` (packed sorted 64-bit hashes), ``weights`` (packed floats; null means unit
    weights), and the ``digest`` and ``total`` weight of the full set. Features unique to one set
    may be omitted. Each task processes a small multiple of ``block_size`` features at a time.
    Returns the output of ``connected_components``.
    """
    size = F.octet_length("features") / 8 + F.size("bands")
    metadata_df = stored(items_df.select("item", "bands", "digest", size.alias("size")))
    item_nodes_df = stored(
        with_group_aggregates(metadata_df, "digest", "item", node=(F.min, "item"))
    )
    buckets_df = item_nodes_df.filter("item = node").select(
        "node", "size", F.explode("bands").alias("bucket")
    )
    with_leaders_df = with_group_aggregates(
        buckets_df, "bucket", "node", leader=(F.min, "node"), last=(F.max, "node")
    )
    members_df = stored(with_leaders_df.filter("leader != last").drop("last"))

    tiles_df = stored(_build_neighbourhood_tiles(members_df, block_size))
    edges_df = _verify_candidates(tiles_df, items_df, threshold, block_size)
    split_nodes_df = tiles_df.filter("is_cut").select("node")
    if not split_nodes_df.isEmpty():
        split_members_df = members_df.join(
            split_nodes_df.distinct().hint("merge"), "node", "semi"
        )
        clustered_df = stored(
            with_component(split_members_df, connected_components(edges_df))
        )
        bucket_tiles_df = stored(_build_bucket_tiles(clustered_df, block_size))
        edges_df = edges_df.union(
            _verify_candidates(bucket_tiles_df, items_df, threshold, block_size)
        )
    return connected_components(
        edges_df.union(item_nodes_df.filter("item != node").select("item", "node"))
    )


def with_cluster_min_doc_id(
    items_df: DataFrame, threshold: float, block_size: int, *passthrough_cols: str
) -> DataFrame:
    """Return ``doc_id``, ``passthrough_cols`` and ``first_id`` for each item.

    ``first_id`` is the minimum ``doc_id`` in the item's cluster. See ``cluster_by_similarity`` for
    the requirements on ``items_df``. Skew in the number of items per document is tolerated.
    """
    components_df = cluster_by_similarity(items_df, threshold, block_size)
    clustered_df = stored(
        with_component(
            items_df.select("item", "doc_id", *passthrough_cols), components_df, "item"
        )
    )
    with_min_id_df = with_group_aggregates(
        clustered_df, "component", "item", first_id=(F.min, "doc_id")
    )
    return with_min_id_df.select("doc_id", *passthrough_cols, "first_id")
