"""MinHash LSH banding, and clustering of candidate pairs by exact similarity."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from varvelake.llm.components import union_sets
from varvelake.llm.ragged import (
    iter_batch_slices,
    concat_ranges,
    counts_to_row_indices,
    run_start_mask,
)
from varvelake.llm.words import mix64, salt_hashes

_PAIRS_PER_BATCH = 500_000
_FEATURES_PER_BATCH = 500_000


@dataclass(frozen=True)
class LshBanding:
    """Splits signatures into ``bands`` of ``rows`` samples. Sets collide if any band matches."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_samples: int) -> LshBanding:
        """Return the most selective banding that reaches ``recall`` at similarity ``threshold``."""
        if not 0 < threshold <= 1:
            raise ValueError("the similarity threshold must be above 0 and at most 1")
        for rows in range(max_samples, 0, -1):
            for bands in range(1, max_samples // rows + 1):
                if cls(bands, rows).collision_chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(f"{max_samples} samples cannot reach a recall of {recall}")

    @property
    def samples(self) -> int:
        return self.bands * self.rows

    def collision_chance(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a bucket key per signature and band, salted so that keys differ across bands."""
        hashed = salt_hashes(
            mix64(signatures.astype(np.uint64)), np.arange(self.samples)
        )
        return hashed.reshape(-1, self.bands, self.rows).sum(axis=2, dtype=np.uint64)


class WeightedSets:
    """Weighted sets of sorted features. ``totals`` includes the weights of omitted features."""

    def __init__(
        self,
        features: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        totals: np.ndarray,
    ):
        self._weights = weights
        self._offsets = offsets
        self._totals = totals
        self._sizes = np.diff(offsets)
        self._features = np.unique(features, return_inverse=True)[1]
        self._entries = counts_to_row_indices(self._sizes) << 32 | self._features

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's weighted Jaccard similarity: sum(min weights) / sum(max weights)."""
        intersection = np.zeros(len(left))
        for batch in iter_batch_slices(self._sizes[right], _FEATURES_PER_BATCH):
            sizes = self._sizes[right[batch]]
            pair_idx = counts_to_row_indices(sizes)
            right_idx = concat_ranges(self._offsets[right[batch]], sizes)
            lookup_keys = left[batch][pair_idx] << 32 | self._features[right_idx]
            left_idx = np.minimum(
                np.searchsorted(self._entries, lookup_keys), len(self._entries) - 1
            )
            min_weights = np.minimum(self._weights[right_idx], self._weights[left_idx])
            min_weights[self._entries[left_idx] != lookup_keys] = 0
            intersection[batch] = np.bincount(pair_idx, min_weights, len(sizes))
        return intersection / (self._totals[left] + self._totals[right] - intersection)


def cluster_candidates(
    sets: WeightedSets, band_keys: np.ndarray, roots: np.ndarray, threshold: float
) -> np.ndarray:
    """Merge the clusters in ``roots`` wherever two sets share a band key and meet ``threshold``.

    Equivalent to comparing all candidate pairs, but with far fewer comparisons. In each bucket,
    pivots are chosen from the smallest clusters, compared with members of other clusters, and
    removed. A bucket is finished once a single cluster remains, so near-duplicates cost one
    comparison each. The number of pivots doubles on each iteration.
    """
    for band, keys in enumerate(band_keys.T):
        members, pivot_count = np.arange(len(keys)), 1
        while len(members):
            cluster_sizes = np.bincount(roots)[roots[members]]
            members = members[
                np.lexsort((roots[members], cluster_sizes, keys[members]))
            ]
            is_bucket_start = run_start_mask(keys[members])
            bucket_starts, bucket_ends = _get_run_bounds(is_bucket_start)
            _, cluster_ends = _get_run_bounds(
                is_bucket_start | run_start_mask(roots[members])
            )
            is_pivot = np.arange(len(members)) - bucket_starts < pivot_count
            pivots = np.flatnonzero(is_pivot & (cluster_ends < bucket_ends))
            candidate_counts = (bucket_ends - cluster_ends)[pivots]
            for batch in iter_batch_slices(candidate_counts, _PAIRS_PER_BATCH):
                left = np.repeat(members[pivots[batch]], candidate_counts[batch])
                right = members[
                    concat_ranges(cluster_ends[pivots[batch]], candidate_counts[batch])
                ]
                for group_ids in (roots, *band_keys.T[:band]):
                    needs_comparison = group_ids[left] != group_ids[right]
                    left = left[needs_comparison]
                    right = right[needs_comparison]
                is_similar = sets.similarity(left, right) >= threshold
                roots = union_sets(roots, left[is_similar], right[is_similar])
            has_multiple_clusters = cluster_ends[bucket_starts] < bucket_ends
            members = members[has_multiple_clusters & ~is_pivot]
            pivot_count = 2 * pivot_count
    return roots


def _get_run_bounds(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of the run containing each element."""
    bounds = np.append(np.flatnonzero(is_start), len(is_start))
    run_ids = np.cumsum(is_start)
    return bounds[run_ids - 1], bounds[run_ids]
