"""A minimal perfect hash function, built with the hash-and-displace algorithm."""

from __future__ import annotations

import itertools

import numpy as np

from varvelake.llm.words import salt_hashes


class MinimalPerfectHash:
    """Maps ``n`` distinct 64-bit keys one-to-one onto slots 0 to ``n - 1``.

    Keys are hashed into ``n`` buckets. In descending order of size, each bucket gets the first
    seed that maps its keys to free slots; single-key buckets store a free slot directly. Unknown
    keys map to arbitrary slots, so callers must compare against the key stored in the slot.
    """

    def __init__(self, keys: np.ndarray):
        if len(np.unique(keys)) != len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        self._size = len(keys)
        self._seeds = np.zeros(self._size, np.int64)
        keys = keys[np.argsort(self._reduce(keys))]
        buckets = self._reduce(keys)
        bucket_sizes = np.bincount(buckets)[buckets]
        is_occupied = np.zeros(self._size, bool)
        for size in range(bucket_sizes.max(), 1, -1):
            self._place(keys[bucket_sizes == size].reshape(-1, size), is_occupied)
        self._seeds[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~is_occupied)

    def _reduce(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self._size)).astype(np.int64)

    def _place(self, pending: np.ndarray, is_occupied: np.ndarray) -> None:
        """Find collision-free seeds for equal-sized buckets, given one row of keys per bucket."""
        for seed in itertools.count(1):
            if not len(pending):
                return
            slots = self._reduce(salt_hashes(pending, np.array([seed])))
            slot_counts = np.bincount(slots.ravel(), minlength=self._size) + is_occupied
            is_collision_free = (slot_counts[slots] == 1).all(axis=1)
            self._seeds[self._reduce(pending[is_collision_free, 0])] = seed
            is_occupied[slots[is_collision_free]] = True
            pending = pending[~is_collision_free]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        seeds = self._seeds[self._reduce(keys)]
        return np.where(seeds < 0, ~seeds, self._reduce(salt_hashes(keys, seeds)))
