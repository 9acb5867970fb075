"""Vectorized tokenization and 64-bit hashing of words and word n-grams for a batch of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from varvelake.llm.ragged import (
    from_binary,
    counts_to_offsets,
    concat_ranges,
    counts_to_row_indices,
)

# An odd constant, 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Rehash each hash with its corresponding integer salt."""
    return mix64(hashes + salts.astype(np.uint64) * GOLDEN_GAMMA)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte string ``data[start:end]``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_block(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64(uint64_view[start] & _BYTE_MASKS[np.minimum(end - start, 8)])

    lengths = ends - starts
    hashes = hash_block(starts, ends) + lengths.astype(np.uint64) * GOLDEN_GAMMA
    long_idx = np.flatnonzero(lengths > 8)
    counts = (lengths[long_idx] - 1) // 8
    offsets = concat_ranges(np.ones_like(long_idx), counts) * 8
    span_ends = np.repeat(ends[long_idx], counts)
    tail_hashes = salt_hashes(
        hash_block(np.repeat(starts[long_idx], counts) + offsets, span_ends), offsets
    )
    hashes[long_idx] += np.add.reduceat(tail_hashes, counts_to_offsets(counts)[:-1])
    return hashes


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes (space, tab, LF, VT, FF and CR)."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Windows(NamedTuple):
    """Word n-grams, each with its hash, source range index and first word index."""

    hashes: np.ndarray
    owners: np.ndarray
    firsts: np.ndarray


class Words:
    """Whitespace-delimited words, indexed consecutively across a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``byte_offsets[t]`` and
    at word ``offsets[t]``; a null text is treated as empty.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.byte_offsets = from_binary(texts, np.uint8)
        space_mask = is_space(self.data)
        boundary_before = np.insert(space_mask, 0, True)
        boundary_after = np.append(space_mask, True)
        boundary_before[self.byte_offsets] = boundary_after[self.byte_offsets] = True
        self.starts = np.flatnonzero(boundary_before[:-1] & ~space_mask)
        self.ends = np.flatnonzero(boundary_after[1:] & ~space_mask) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self._rolling = None

    def line_offsets(self) -> np.ndarray:
        """Return the first word index of each non-blank line, followed by the total word count."""
        line_starts = np.searchsorted(
            self.starts, np.flatnonzero(self.data == ord("\n"))
        )
        return np.union1d(self.offsets, line_starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def hash_runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a rolling hash of each word range ``[start, end)``, ignoring whitespace."""
        if self._rolling is None:
            num_words = len(self.starts)
            terms = hash_spans(self.data, self.starts, self.ends)
            terms *= np.cumprod(np.full(num_words, GOLDEN_GAMMA))
            prefix_sums = np.insert(np.cumsum(terms), 0, 0)
            self._rolling = prefix_sums, np.cumprod(
                np.full(num_words, _GOLDEN_GAMMA_INVERSE)
            )
        prefix_sums, inverse_powers = self._rolling
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])

    def windows(
        self, range_starts: np.ndarray, range_ends: np.ndarray, size: int | np.ndarray
    ) -> Windows:
        """Return all n-grams of ``size`` words in each word range; ``size`` may vary by range."""
        counts = np.maximum(range_ends - range_starts - size + 1, 0)
        starts = concat_ranges(range_starts, counts)
        sizes = size if np.isscalar(size) else np.repeat(size, counts)
        return Windows(
            self.hash_runs(starts, starts + sizes),
            counts_to_row_indices(counts),
            starts,
        )

    def text_windows(self, size: int | np.ndarray) -> Windows:
        return self.windows(self.offsets[:-1], self.offsets[1:], size)
