"""Byte-level BPE encoding and decoding using a token rank file.

Pre-tokens are encoded in two stages. A batched minimal perfect hash lookup resolves those already
in the vocabulary. The rest fall back to heap-based byte-pair merging.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from varvelake.llm.frames import unwrap_row, wrap_row
from varvelake.llm.perfect_hash import MinimalPerfectHash
from varvelake.llm.ragged import (
    from_binary,
    from_lists,
    counts_to_offsets,
    to_binary,
    to_lists,
)
from varvelake.llm.tasks import Columns, with_computed_columns
from varvelake.llm.token_cache import TokenCache, read_vocabulary
from varvelake.llm.words import hash_spans

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Pre-tokenizer for the default vocabulary: contractions, letters, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode ``piece`` as token ids by merging adjacent pairs, lowest rank first, then leftmost.

    Parts are stored as a doubly linked list of start offsets and candidate merges in a heap, so a
    piece of n bytes takes O(n log n).
    """
    size, get_rank = len(piece), ranks.get
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    pairs = (
        (get_rank(piece[start : start + 2]), start, start + 2)
        for start in range(size - 1)
    )
    heap = [pair for pair in pairs if pair[0] is not None]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if middle >= end or next_start[middle] != end:
            continue
        # Point the merged right part past the end of the piece to invalidate its heap entries.
        next_start[start], next_start[middle], prev_start[end] = end, size + 1, start
        if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if (
            end < size
            and (rank := get_rank(piece[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, next_start[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


def _hash_pieces(pieces: pa.Array) -> np.ndarray:
    data, offsets = from_binary(pieces, np.uint8)
    return hash_spans(data, offsets[:-1], offsets[1:])


class BytePairCodec:
    """BPE codec for one vocabulary. Each ``rank_file`` line holds a base64 token and its rank."""

    def __init__(self, rank_file: bytes):
        lines = map(bytes.split, rank_file.splitlines())
        self._ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        if any(bytes([value]) not in self._ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary must have a token for every byte")
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )

        keys = _hash_pieces(pa.array(list(self._ranks)))
        self._perfect_hash = MinimalPerfectHash(keys)
        self._id_in_slot = np.empty(len(keys), np.int32)
        self._id_in_slot[self._perfect_hash.slots(keys)] = list(self._ranks.values())
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._cache = TokenCache(self._encode_strings)

    def whole_token_ids(self, pieces: pa.Array) -> np.ndarray:
        """Return the token id of each piece, or -1 if it is not in the vocabulary."""
        ids = self._id_in_slot[self._perfect_hash.slots(_hash_pieces(pieces))]
        is_token = pc.equal(self._tokens.take(ids), pieces).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_token, ids, -1)

    def _encode_strings(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        matches = list(map(self._split, strings))
        pieces = pa.array(chain.from_iterable(matches), pa.large_binary())
        piece_ids = self.whole_token_ids(pieces)
        is_miss = piece_ids < 0
        merged = [
            merge_bytes(piece, self._ranks)
            for piece in pieces.filter(is_miss).to_pylist()
        ]
        counts = np.ones(len(pieces), np.int64)
        counts[is_miss] = list(map(len, merged))
        ids = np.repeat(piece_ids, counts)
        ids[ids < 0] = list(chain.from_iterable(merged))
        return ids, np.diff(
            counts_to_offsets(counts)[counts_to_offsets(list(map(len, matches)))]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return to_lists(*self._cache.encode(texts))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = from_lists(id_lists)
        in_range = (ids >= 0) & (ids < len(self._tokens))
        tokens = self._tokens.take(ids[in_range].astype(np.int32))
        if tokens.null_count or not in_range.all():
            raise ValueError("an id to decode is null or not in the vocabulary")
        data, token_offsets = from_binary(tokens, np.uint8)
        return to_binary(data, token_offsets[offsets])


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes) -> BytePairCodec:
    """Return the codec, cached per worker process so that tasks reuse its token cache."""
    return BytePairCodec(rank_file)


def _encode(rank_file: bytes, decode_again: bool, texts: pa.Array) -> Columns:
    ids = _get_codec(rank_file).encode(texts)
    return [ids, _get_codec(rank_file).decode(ids)] if decode_again else [ids]


def _decode(rank_file: bytes, id_lists: pa.Array) -> Columns:
    return [_get_codec(rank_file).decode(id_lists)]


def encode_texts(
    documents: DataFrame, ranks_path: str | None = None, decode_again: bool = False
) -> DataFrame:
    """Tokenize each ``text`` in full into an ``ids`` column, without a shuffle.

    Special-token strings are treated as ordinary text. With ``decode_again``, the ids are also
    decoded into ``decoded`` in the same pass. Null or empty text produces no ids. All input rows
    and columns are preserved, except that existing columns with the output names are overwritten.
    """
    encode = partial(_encode, read_vocabulary(ranks_path, DEFAULT_RANKS), decode_again)
    output_cols = {"ids": "array<int>"} | (
        {"decoded": "binary"} if decode_again else {}
    )
    schema = ", ".join(map(" ".join, output_cols.items()))
    return unwrap_row(
        with_computed_columns(wrap_row(documents), encode, schema, "row.text"),
        *output_cols,
    )


def decode_ids(df: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, overwriting it if it exists.

    The output is binary because a slice of ids may end inside a multi-byte character. A null
    array produces no bytes; an out-of-vocabulary id fails the job.
    """
    decode = partial(_decode, read_vocabulary(ranks_path, DEFAULT_RANKS))
    return unwrap_row(
        with_computed_columns(wrap_row(df), decode, "decoded binary", "row.ids"),
        "decoded",
    )
