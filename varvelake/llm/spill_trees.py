"""A forest of random-projection spill trees for unit vectors.

Each node splits on a random hyperplane through the origin, and vectors close to it are routed to
both children. A node's hyperplane is derived from its position, so no tree is built or stored and
any task can route any vector. Because the splits are data-independent, the probability of
separating two vectors depends only on their angle, and the number of trees can be derived from
the target recall.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from varvelake.llm.words import mix64, salt_hashes

# Number of projection directions shared by the nodes at one tree level; each node uses one.
_DIRECTIONS_PER_LEVEL = 8


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round values so that projections are exact regardless of summation order or batching."""
    return np.rint(values * 2**20) / 2**20


@dataclass(frozen=True)
class SpillForest:
    """Routes vectors of cosine similarity ``threshold`` to a shared leaf with probability ``recall``.

    ``spill`` is half the width of the overlap, in standard deviations of a projection.
    """

    threshold: float = 0.93
    recall: float = 0.9999
    spill: float = 0.15
    leaf_size: int = 256
    seed: int = 0

    @cached_property
    def parting_chance(self) -> float:
        """Probability that a single split separates two vectors at the similarity threshold."""
        conditional_std = math.sqrt(max(1 - self.threshold**2, 1e-12))
        step = 0.001
        projection_grid = np.arange(self.spill + step / 2, 8, step)
        z_scores = (self.spill + self.threshold * projection_grid) / conditional_std
        tail_probs = np.array([math.erfc(z / math.sqrt(2)) / 2 for z in z_scores])
        density = np.exp(-(projection_grid**2) / 2) / math.sqrt(2 * math.pi)
        return max(2 * step * float(density @ tail_probs), 1e-12)

    def depth(self, vector_count: int) -> int:
        child_fraction = (1 + math.erf(self.spill / math.sqrt(2))) / 2
        return max(
            1, math.ceil(math.log(self.leaf_size / vector_count, child_fraction))
        )

    def tree_count(self, depth: int) -> int:
        tree_miss_prob = 1 - (1 - self.parting_chance) ** depth
        return math.ceil(math.log(1 - self.recall, tree_miss_prob))

    def route(self, vectors: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return leaf assignments as parallel arrays of row indices and 64-bit leaf IDs."""
        vectors = _quantize(vectors)
        assignments = [
            self._descend(vectors, tree, depth)
            for tree in range(self.tree_count(depth))
        ]
        return tuple(map(np.concatenate, zip(*assignments)))

    def _descend(
        self, vectors: np.ndarray, tree: int, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(vectors))
        node_ids = mix64(np.full(len(vectors), tree + 1, np.uint64))
        for level in range(depth):
            rng = np.random.default_rng([self.seed, tree, level])
            directions = _quantize(
                rng.standard_normal((vectors.shape[1], _DIRECTIONS_PER_LEVEL))
            )
            projections = (vectors @ directions)[
                rows, node_ids % np.uint64(_DIRECTIONS_PER_LEVEL)
            ]
            branches, indices = np.nonzero(
                [projections <= self.spill, projections >= -self.spill]
            )
            rows = rows[indices]
            node_ids = salt_hashes(node_ids[indices], branches + 1)
        return rows, node_ids
