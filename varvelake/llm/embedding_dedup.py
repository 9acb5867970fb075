"""Near-duplicate embedding detection using a forest of random-projection trees."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varvelake.llm.components import connected_components, union_sets, with_component
from varvelake.llm.frames import with_group_aggregates
from varvelake.llm.ragged import (
    from_lists,
    counts_to_offsets,
    counts_to_row_indices,
    run_start_mask,
    to_lists,
)
from varvelake.llm.spill_trees import SpillForest
from varvelake.llm.tasks import (
    Columns,
    estimate_partition_count,
    map_parts,
    hash_partition_id,
    stored,
    with_computed_columns,
)
from varvelake.llm.words import salt_hashes
from varvelake.operators.joins import lookup_join

_VALUES_PER_PARTITION = 2_000_000
_LEAVES_PER_BATCH = 1024
_ROUTING_COLUMNS = ("vector", "scope", "count")


def _normalize_rows(
    values: np.ndarray, offsets: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the selected rows as L2-normalized float64 vectors. They must have equal length."""
    dim = offsets[rows[0] + 1] - offsets[rows[0]]
    vectors = values[offsets[rows, None] + np.arange(dim)].astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _route_to_leaves(
    forest: SpillForest, vectors: pa.Array, scopes: pa.Array, counts: pa.Array
) -> Columns:
    values, offsets = from_lists(vectors)
    shapes = np.column_stack(
        [np.diff(offsets), list(map(forest.depth, counts.to_pylist()))]
    )
    assignments = []
    for shape in np.unique(shapes, axis=0):
        group_rows = np.flatnonzero((shapes == shape).all(axis=1))
        rows, leaves = forest.route(
            _normalize_rows(values, offsets, group_rows), int(shape[1])
        )
        assignments.append((group_rows[rows], leaves))
    rows, leaves = map(np.concatenate, zip(*assignments))
    leaves = salt_hashes(leaves, scopes.to_numpy()[rows]).view(np.int64)
    return [
        to_lists(
            leaves[np.argsort(rows, kind="stable")],
            counts_to_offsets(np.bincount(rows)),
        )
    ]


def _assign_tiles(routed_df: DataFrame, block_vectors: int) -> DataFrame:
    """Assign each vector to one comparison tile per leaf.

    Oversized leaves are split into blocks, with one tile per block pair. Their vectors are
    replicated to every tile that includes their block.
    """
    sized_df = routed_df.withColumn("numbers", F.size("vector") + F.size("leaves"))
    exploded_df = sized_df.withColumn("leaf", F.explode("leaves")).drop("leaves")
    block_count_agg = F.ceil(F.count("*") / block_vectors).alias("blocks")
    oversized_leaves_df = stored(
        exploded_df.groupBy("leaf").agg(block_count_agg).filter("blocks > 1")
    )
    block_count = F.coalesce("blocks", F.lit(1))
    block_id = F.pmod(F.xxhash64("node"), block_count)
    other_block_id = F.col("other")
    return (
        lookup_join(exploded_df, oversized_leaves_df, "leaf")
        .withColumn("other", F.explode(F.sequence(F.lit(0), block_count - 1)))
        .withColumn(
            "tile",
            F.xxhash64(
                "leaf",
                F.least(block_id, other_block_id),
                F.greatest(block_id, other_block_id),
            ),
        )
        .withColumn("side", F.signum(block_id - other_block_id).cast("int"))
        .select("tile", "leaf", "side", "node", "copies", "numbers", *_ROUTING_COLUMNS)
    )


def _share_earlier_leaf(leaf_id: int, leaf_lists: pa.Array) -> np.ndarray:
    """Return a boolean matrix marking the pairs of lists that share a leaf id below ``leaf_id``."""
    leaf_ids, offsets = from_lists(leaf_lists)
    row_count = len(leaf_lists)
    is_earlier = leaf_ids < leaf_id
    earlier_leaves, col_indices = np.unique(leaf_ids[is_earlier], return_inverse=True)
    row_indices = counts_to_row_indices(np.diff(offsets))[is_earlier]
    shares_leaf = np.zeros((row_count, row_count), bool)
    for start in range(0, len(earlier_leaves), _LEAVES_PER_BATCH):
        batch_size = min(_LEAVES_PER_BATCH, len(earlier_leaves) - start)
        membership = np.zeros((row_count, batch_size), np.float32)
        in_batch = (col_indices >= start) & (col_indices < start + batch_size)
        membership[row_indices[in_batch], col_indices[in_batch] - start] = 1
        shares_leaf |= membership @ membership.T > 0
    return shares_leaf


class _TileComparator:
    """Compares vectors within each tile of a partition, emitting only counts and spanning edges.

    A pair is counted only in its lowest shared leaf. Linked vectors are routed again to find that
    leaf, because shuffling a vector's leaf list to each of its leaves would be quadratic in the
    number of leaves.
    """

    def __init__(self, forest: SpillForest, part: pa.Table):
        self._forest = forest
        self._part = part
        self._vectors = from_lists(part["vector"])
        self._tile, self._leaf, self._side, self._node, self._copies = (
            part[name].to_numpy() for name in ("tile", "leaf", "side", "node", "copies")
        )

    def _compare(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``rows`` linked within a tile and their upper-triangular adjacency matrix."""
        vectors = _normalize_rows(*self._vectors, rows)
        sides = self._side[rows]
        adjacency = np.zeros((len(rows), len(rows)), bool)
        left = slice(0, np.sum(sides <= 0))
        right = slice(np.sum(sides < 0), None)
        adjacency[left, right] = (
            vectors[left] @ vectors[right].T >= self._forest.threshold
        )
        adjacency = np.triu(adjacency, 1)
        linked_indices = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
        return rows[linked_indices], adjacency[np.ix_(linked_indices, linked_indices)]

    def _leaves_by_node(self, rows: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Return the sorted distinct nodes in ``rows`` and the leaf ids of each node."""
        nodes, first_indices = np.unique(self._node[rows], return_index=True)
        inputs = (
            self._part[name].take(rows[first_indices]).combine_chunks()
            for name in _ROUTING_COLUMNS
        )
        return nodes, _route_to_leaves(self._forest, *inputs)[0]

    def _summarize(
        self, rows: np.ndarray, adjacency: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        link_counts = (adjacency | adjacency.T) @ self._copies[rows]
        roots = union_sets(np.arange(len(rows)), *np.nonzero(adjacency))
        nodes = self._node[rows]
        has_links = link_counts > 0
        return nodes[has_links], nodes[roots[has_links]], link_counts[has_links]

    def results(self) -> Columns:
        order = np.lexsort((self._node, self._side, self._tile))
        tiles = np.split(order, np.flatnonzero(run_start_mask(self._tile[order]))[1:])
        tile_matches = [
            (rows, adjacency)
            for rows, adjacency in map(self._compare, tiles)
            if len(rows)
        ]
        if not tile_matches:
            return [], [], []
        nodes, leaves = self._leaves_by_node(
            np.concatenate([rows for rows, _ in tile_matches])
        )
        summaries = []
        for rows, adjacency in tile_matches:
            leaf_lists = leaves.take(np.searchsorted(nodes, self._node[rows]))
            deduped_adjacency = adjacency & ~_share_earlier_leaf(
                self._leaf[rows[0]], leaf_lists
            )
            summaries.append(self._summarize(rows, deduped_adjacency))
        return list(map(np.concatenate, zip(*summaries)))


def _compare_tiles(forest: SpillForest, part: pa.Table) -> Columns:
    return _TileComparator(forest, part).results()


def _with_dedup_key(embeddings_df: DataFrame) -> DataFrame:
    """Add a ``key``: a 128-bit hash of label and vector for valid rows, otherwise ``vec_id``."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    hashes = [F.hex(F.xxhash64(F.lit(seed), "label", vector)) for seed in range(2)]
    key = F.when(is_valid, F.concat_ws(":", *hashes)).otherwise(
        F.col("vec_id").cast("string")
    )
    return embeddings_df.filter("vec_id is not null").select(
        F.col("vec_id").cast("bigint"),
        key.alias("key"),
        F.xxhash64("label", F.size(vector)).alias("scope"),
        vector.alias("vector"),
    )


def embedding_components(
    embeddings_df: DataFrame,
    forest: SpillForest = SpillForest(),
    block_vectors: int = 1024,
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` and ``kept``. Two rows are
    linked if they have the same ``label``, share a leaf of the forest, and their ``embedding``
    cosine similarity, computed in double precision, is at least the forest's threshold.
    ``n_links`` counts direct links, ``component_id`` is the minimum id in the component, and
    ``kept`` flags the row with that id.

    Identical vectors are deduplicated before comparison, so their cost is linear. A leaf with more
    than ``block_vectors`` vectors is compared blockwise across tasks; no pair is skipped.

    A row has no links if its label is null or its vector is null, empty, all zeros, or contains a
    null or non-finite value. Vectors of different dimensions are never linked. Only one row is
    used per id, rows with a null id are dropped, and other columns are ignored.
    """
    keyed_df = _with_dedup_key(embeddings_df)
    ids_df = stored(keyed_df.groupBy("vec_id").agg(F.min("key").alias("key")))
    members_df = stored(
        with_group_aggregates(
            ids_df, "key", "vec_id", node=(F.min, "vec_id"), copies=(F.sum, F.lit(1))
        )
    )
    representatives_df = members_df.filter("vec_id = node and key != string(vec_id)")
    distinct_df = stored(
        keyed_df.join(representatives_df.hint("merge"), ["vec_id", "key"])
        .drop("key")
        .distinct()
    )
    with_counts_df = lookup_join(
        distinct_df, stored(distinct_df.groupBy("scope").count()), "scope"
    )
    route = partial(_route_to_leaves, forest)
    routed_df = stored(
        with_computed_columns(
            with_counts_df, route, "leaves array<bigint>", *_ROUTING_COLUMNS
        )
    )

    tiles_df = _assign_tiles(routed_df, block_vectors)
    partition_count = estimate_partition_count(
        tiles_df, F.col("numbers"), _VALUES_PER_PARTITION
    )
    edges_df = stored(
        map_parts(
            tiles_df.drop("numbers").select(
                "*", hash_partition_id(partition_count, "tile")
            ),
            partial(_compare_tiles, forest),
            "node bigint, target bigint, n_links bigint",
        )
    )
    link_counts_df = edges_df.groupBy("node").agg(F.sum("n_links").alias("to_others"))
    clustered_df = with_component(
        representatives_df.select("node"), connected_components(edges_df)
    )
    node_results_df = stored(clustered_df.join(link_counts_df, "node"))
    component = F.coalesce("component", "node")
    return lookup_join(members_df, node_results_df, "node").select(
        "vec_id",
        (F.coalesce("to_others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
