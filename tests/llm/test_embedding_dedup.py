from __future__ import annotations

import numpy as np
import pytest

from tests.llm.support import create_df, brute_force_components
from tests.support import INF, NAN, assert_rows_equal
from varvelake.llm.embedding_dedup import embedding_components
from varvelake.llm.spill_trees import SpillForest

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_forest_meets_target_recall_at_threshold_with_small_leaves():
    rng, num_pairs = np.random.default_rng(0), 3000
    base = l2_normalize(rng.standard_normal((num_pairs, 64)))
    noise = rng.standard_normal((num_pairs, 64))
    noise = l2_normalize(noise - base * (noise * base).sum(axis=1, keepdims=True))
    vectors = np.vstack([base, 0.93 * base + np.sqrt(1 - 0.93**2) * noise])
    forest = SpillForest(recall=0.99, leaf_size=32)
    rows, leaves = forest.route(vectors, forest.depth(len(vectors)))
    assignments = set(zip(rows.tolist(), leaves.tolist()))
    matched_rows = {
        row for row, leaf in assignments if (row + num_pairs, leaf) in assignments
    }
    assert len(matched_rows) / num_pairs >= 0.985
    assert np.unique(leaves, return_counts=True)[1].mean() <= 32


def test_leaf_routing_is_independent_of_batch():
    vectors = l2_normalize(np.random.default_rng(2).standard_normal((200, 300)))
    forest = SpillForest()
    rows, leaves = forest.route(vectors, 8)
    for row in range(0, 200, 20):
        assert sorted(forest.route(vectors[[row]], 8)[1]) == sorted(leaves[rows == row])


@pytest.mark.parametrize("block_vectors", [1024, 25], ids=["whole leaves", "in blocks"])
def test_edge_counts_and_components_match_brute_force(spark, block_vectors):
    rng = np.random.default_rng(1)
    centroids = np.repeat(rng.standard_normal((201, 16)), [200] + [2] * 200, axis=0)
    vectors = (centroids + 0.27 * rng.standard_normal(centroids.shape)).astype(
        np.float32
    )
    vectors[:40] = vectors[40]
    labels = rng.integers(0, 2, len(vectors))
    ids = rng.permutation(len(vectors)) - 300

    normalized = l2_normalize(vectors.astype(np.float64))
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = brute_force_components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    edge_counts = dict(zip(ids.tolist(), adjacency.sum(axis=1).tolist()))
    expected = [(i, edge_counts[i], roots[i], i == roots[i]) for i in roots]

    df = create_df(spark, zip(ids.tolist(), vectors.tolist(), labels.tolist()), SCHEMA)
    forest = SpillForest(recall=1 - 1e-7, leaf_size=40)
    assert_rows_equal(embedding_components(df, forest, block_vectors), expected)


def test_embedding_components_handle_edge_case_rows(spark, as_if_huge):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [INF, 1.0]] * 2
    singletons = [
        *((vector, 1) for vector in invalid_vectors),
        ([1.0, 0.0], None),
        ([1.0, 0.0], None),
    ]
    singletons += [([1.0, 0.0], 2), ([1.0, 0.0, 0.0], 1), ([-1.0, 0.0], 1)]
    near_duplicates = [[1.0, 0.0], [1.0, 0.0], [3e38, 1e37], [1e-44, 0.0]]
    rows = [(n, *row) for n, row in enumerate(singletons)]
    rows += [(100 + n, vector, 1) for n, vector in enumerate(near_duplicates)]
    rows += [rows[-1], (None, [1.0, 0.0], 1)]
    schema = f"{SCHEMA}, key string, node string"
    actual = embedding_components(
        create_df(spark, [(*row, "x", "y") for row in rows], schema)
    )
    expected = [(n, 0, n, True) for n in range(len(singletons))]
    assert_rows_equal(actual, expected + [(100 + n, 3, 100, n == 0) for n in range(4)])


def test_empty_table(spark):
    assert_rows_equal(embedding_components(create_df(spark, [], SCHEMA)), [])
