"""Word-level tokenization cache, so that each distinct word in a corpus is tokenized only once."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from varvelake.llm.ragged import (
    from_binary,
    counts_to_offsets,
    concat_ranges,
    to_binary,
)
from varvelake.llm.words import hash_spans, is_space

# Takes a list of strings; returns a flat array of token IDs and the token count of each string.
Encoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read a tokenizer file from ``path``, defaulting to ``default_name`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


def _segment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Split texts before a word's leading space, and between a letter and a comma or period."""
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    next_bytes = data[spaces + 1]
    is_boundary[spaces] = ~is_space(next_bytes) & ~np.isin(
        next_bytes, _MULTIBYTE_SPACE_LEAD_BYTES
    )
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    lowercased = data[before_punctuation] | 0x20
    is_boundary[before_punctuation + 1] = (lowercased >= ord("a")) & (
        lowercased <= ord("z")
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class TokenCache:
    """Encodes texts segment by segment, caching each segment's token IDs by its 64-bit hash.

    Only valid for tokenizers whose tokens never span a ``_segment_offsets`` boundary. Memory use
    is fixed by ``slots``, which must be a power of two; the cache is cleared when it fills up.
    """

    def __init__(self, encoder: Encoder, slots: int = 1 << 21):
        self._encoder, self._slots = encoder, slots
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(self._slots, np.uint64)
        self._spans = np.full((self._slots, 2), -1, np.int32)
        self._ids = np.empty(4 * self._slots, np.int32)
        self._key_count = self._id_count = 0

    def _claim_slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, inserting new keys into the first free slot."""
        slots = (keys % np.uint64(self._slots)).astype(np.int64)
        pending = np.flatnonzero(self._keys[slots] != keys)
        while len(pending):
            to_insert = pending[self._keys[slots[pending]] == 0]
            self._keys[slots[to_insert]] = keys[to_insert]
            pending = pending[self._keys[slots[pending]] != keys[pending]]
            slots[pending] = (slots[pending] + 1) % self._slots
        return slots

    def _learn(self, slots: np.ndarray, segments: pa.Array) -> None:
        ids, counts = self._encoder(
            [raw.decode(errors="replace") for raw in segments.to_pylist()]
        )
        start, self._id_count = self._id_count, self._id_count + len(ids)
        if self._id_count > len(self._ids):
            self._ids = np.resize(self._ids, self._id_count)
        self._ids[start : self._id_count] = ids
        self._spans[slots] = np.column_stack(
            [start + counts_to_offsets(counts)[:-1], counts]
        )
        self._key_count += len(slots)

    def _encode_segments(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        if self._key_count > 0.75 * self._slots or self._id_count > 3.75 * self._slots:
            self._clear()
        slots = self._claim_slots(
            np.maximum(hash_spans(data, bounds[:-1], bounds[1:]), 1)
        )
        spans = self._spans.take(slots, axis=0)
        misses = np.flatnonzero(spans[:, 0] < 0)
        if len(misses):
            unique_misses = misses[np.unique(slots[misses], return_index=True)[1]]
            sizes = bounds[unique_misses + 1] - bounds[unique_misses]
            self._learn(
                slots[unique_misses],
                to_binary(
                    data[concat_ranges(bounds[unique_misses], sizes)],
                    counts_to_offsets(sizes),
                ),
            )
            spans[misses] = self._spans[slots[misses]]
        return self._ids[concat_ranges(*spans.T)], spans[:, 1]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs and per-text offsets, treating null texts as empty."""
        data, text_offsets = from_binary(texts, np.uint8)
        bounds = _segment_offsets(data, text_offsets)
        batch_size = self._slots // 8
        results = [(np.empty(0, np.int32), np.empty(0, np.int32))]
        for start in range(0, len(bounds) - 1, batch_size):
            batch_bounds = bounds[start : start + batch_size + 1]
            results.append(
                self._encode_segments(
                    data[batch_bounds[0] : batch_bounds[-1]],
                    batch_bounds - batch_bounds[0],
                )
            )
        ids, counts = map(np.concatenate, zip(*results))
        return ids, counts_to_offsets(counts)[np.searchsorted(bounds, text_offsets)]
