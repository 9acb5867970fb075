"""A single island of a grouping genetic algorithm for bin packing, based on Falkenauer (1996).

A packing is an array mapping each item to its bin. Genes represent whole bins, not items.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

_UNPLACED = -1
_MAX_INJECTED_BINS = 4
_MAX_EMPTIED_BINS = 3


class Island:
    """Evolves packings for the given item ``lengths``, which must be in descending order."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = rng
        volume_lower_bound = -(-int(self._lengths.sum()) // capacity)
        self.fewest_possible = max(
            volume_lower_bound, int((2 * self._lengths > capacity).sum())
        )

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the bin count and the negated sum of squared loads; lower is better.

        The tiebreaker favours uneven loads, which make the emptiest bin easier to eliminate.
        """
        loads = self._loads(packing)
        return len(loads), -int((loads**2).sum())

    def emptiest_bin(self, packing: np.ndarray) -> int:
        return int(self._loads(packing).argmin())

    def best_fit(self, packing: np.ndarray) -> np.ndarray:
        """Assign each unplaced item, longest first, to the fullest bin that can fit it."""
        packing, unplaced_items = packing.copy(), np.flatnonzero(packing == _UNPLACED)
        free_capacity = self._capacity - self._loads(packing)
        usable_bins = np.flatnonzero(
            free_capacity >= self._lengths[unplaced_items].min(initial=self._capacity)
        )
        open_bins = sorted(
            zip(free_capacity[usable_bins].tolist(), usable_bins.tolist())
        )
        bin_count = len(free_capacity)
        for item, length in zip(
            unplaced_items.tolist(), self._lengths[unplaced_items].tolist()
        ):
            index = bisect_left(open_bins, (length, 0))
            if index < len(open_bins):
                remaining, bin_id = open_bins.pop(index)
            else:
                remaining = self._capacity
                bin_id = bin_count
                bin_count = bin_count + 1
            packing[item] = bin_id
            insort(open_bins, (remaining - length, bin_id))
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _trade_up(self, packing: np.ndarray) -> np.ndarray:
        """Swap unplaced items with shorter placed items wherever that improves bin utilization."""
        packing, free_capacity = packing.copy(), self._capacity - self._loads(packing)
        candidates = np.flatnonzero(packing != _UNPLACED)
        candidates = candidates[free_capacity[packing[candidates]] > 0]
        candidate_bins = packing[candidates]
        candidate_lengths = self._lengths[candidates]
        for item in np.flatnonzero(packing == _UNPLACED).tolist():
            while len(candidates):
                gains = self._lengths[item] - candidate_lengths
                gains[gains > free_capacity[candidate_bins]] = 0
                best_index = gains.argmax()
                if gains[best_index] <= 0:
                    break
                free_capacity[candidate_bins[best_index]] -= gains[best_index]
                packing[item], packing[candidates[best_index]] = (
                    candidate_bins[best_index],
                    _UNPLACED,
                )
                candidate_lengths[best_index] = self._lengths[item]
                item, candidates[best_index] = candidates[best_index], item
        return packing

    def _some_bins(self, scores: np.ndarray, max_bins: int) -> np.ndarray:
        """Select up to ``max_bins`` bins with the lowest ``scores`` after random jitter."""
        jittered_scores = (scores + 1) * self._random.uniform(1, 2, len(scores))
        return np.argsort(jittered_scores)[: self._random.integers(1, max_bins + 1)]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled ``donor`` bins and repack the ``receiver`` bins that overlap them."""
        injected_bins = self._some_bins(
            self._capacity - self._loads(donor), _MAX_INJECTED_BINS
        )
        is_injected = np.isin(donor, injected_bins)
        child = np.where(np.isin(receiver, receiver[is_injected]), _UNPLACED, receiver)
        for new_bin, donor_bin in enumerate(injected_bins, start=receiver.max() + 1):
            child[donor == donor_bin] = new_bin
        return self.best_fit(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty a few random bins, favouring the least loaded, and repack their items."""
        emptied_bins = self._some_bins(self._loads(packing), _MAX_EMPTIED_BINS)
        partial_packing = np.where(np.isin(packing, emptied_bins), _UNPLACED, packing)
        return self.best_fit(self._trade_up(partial_packing))

    def evolve(
        self, population: list[np.ndarray], population_size: int, max_offspring: int
    ) -> list[np.ndarray]:
        """Generate up to ``max_offspring`` packings and return the best ``population_size``.

        Results are sorted by ascending cost. An empty population is seeded with best-fit
        decreasing. The best packing is always retained, and the search stops early once it is
        provably optimal.
        """
        population = population or [
            self.best_fit(np.full(len(self._lengths), _UNPLACED))
        ]
        # Deduplicate by cost so that copies of one good packing cannot dominate the population.
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(max_offspring):
            costs = sorted(by_cost)[:population_size]
            if costs[0][0] == self.fewest_possible:
                break
            receiver_rank, donor_rank = sorted(
                self._random.integers(len(costs), size=2)
            )
            child = self.mutate(
                self.crossover(
                    by_cost[costs[receiver_rank]], by_cost[costs[donor_rank]]
                )
            )
            by_cost.setdefault(self.cost(child), child)
        return [by_cost[cost] for cost in sorted(by_cost)[:population_size]]
