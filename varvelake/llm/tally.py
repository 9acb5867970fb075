"""Aggregate hashed keys across the corpus and join the totals back to their documents.

A corpus has about as many shingles as words, too many to shuffle as individual rows. Documents
are therefore hash-partitioned into blocks. Each block pre-aggregates its keys and sends them,
packed, to the shards that own them; a shard responds only for keys whose total differs from the
sender's.

With millions of shards, a block would have one key per shard, and a shard would receive a frequent
key from millions of blocks. At that scale, keys are routed through relays, as in a butterfly
network: a relay acts as a shard for its senders and as a block for the next hop. No task receives
data from more than ``_MAX_FAN_OUT`` others, so even the most frequent keys do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varvelake.llm.ragged import from_binary, concat_ranges, run_start_mask, to_binary
from varvelake.llm.tasks import (
    PART,
    Columns,
    estimate_partition_count,
    map_parts,
    hash_partition_id,
    cogroup_partitions,
)

_BLOCK_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 16
_MAX_FAN_OUT = 20_000

_REQUEST_SCHEMA = f"{PART} int, sender int, start int, keys binary, totals binary"
_RESPONSE_SCHEMA = f"{PART} int, places binary, totals binary"


class KeyedValues(Protocol):
    """A block's aggregation input: uniformly hashed uint64 ``keys``, each with a 64-bit value."""

    keys: np.ndarray
    values: np.ndarray


Block = TypeVar("Block", bound=KeyedValues)


class _KeyRequests:
    """The keys and partial totals received by a shard or relay."""

    def __init__(self, key_bytes: int, part: pa.Table):
        self._part = part
        self.values, self._offsets = from_binary(part["totals"], np.int64)
        padded = np.zeros((len(self.values), 8), np.uint8)
        padded[:, :key_bytes] = from_binary(part["keys"], np.uint8)[0].reshape(
            -1, key_bytes
        )
        self.keys = padded.view(np.uint64).ravel()

    def answers(self, totals: np.ndarray) -> Columns:
        changed = np.flatnonzero(totals != self.values)
        key_indices = concat_ranges(
            self._part["start"].to_numpy(), np.diff(self._offsets)
        )[changed]
        offsets = np.searchsorted(changed, self._offsets)
        packed = to_binary(key_indices.astype(np.int32), offsets), to_binary(
            totals[changed], offsets
        )
        return [
            column.filter(np.diff(offsets) > 0)
            for column in (self._part["sender"], *packed)
        ]


@dataclass(frozen=True)
class _ShuffleTopology:
    """A multi-hop shuffle whose partition IDs have ``hops`` digits in base ``fan_out``.

    Each hop replaces one digit of the sender's ID with the matching digit of the key's shard ID,
    most significant first.
    """

    fan_out: int
    hops: int
    key_bytes: int
    combine: np.ufunc

    @property
    def part_count(self) -> int:
        return self.fan_out**self.hops

    def _aggregate(
        self, block: KeyedValues
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct keys, their totals, and each input key's index into them."""
        order = np.argsort(block.keys)
        keys = block.keys[order]
        values = block.values[order]
        is_first = run_start_mask(keys)
        inverse = np.empty(len(keys), np.int32)
        inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
        totals = values[is_first]
        duplicates = np.flatnonzero(~is_first)
        self.combine.at(totals, inverse[order[duplicates]], values[duplicates])
        return keys[is_first], totals, inverse

    def _ask(self, read_block: Callable, hop: int, part: pa.Table) -> Columns:
        keys, totals, _ = self._aggregate(read_block(part))
        shards = (keys >> np.uint64(32)).astype(np.int64) * self.part_count >> 32
        sender = part[PART][0].as_py()
        stride = self.fan_out ** (self.hops - hop)
        starts = np.flatnonzero(run_start_mask(shards // stride))
        receivers = shards[starts] // stride * stride + sender % stride
        offsets = np.append(starts, len(keys))
        truncated_keys = keys.view(np.uint8).reshape(-1, 8)[:, : self.key_bytes]
        packed = to_binary(truncated_keys, offsets), to_binary(totals, offsets)
        return receivers, np.full(len(starts), sender), starts, *packed

    def _conclude(
        self,
        read_block: Callable,
        finalize: Callable,
        part: pa.Table,
        responses: pa.Table | None = None,
    ) -> Columns:
        block = read_block(part)
        _, totals, inverse = self._aggregate(block)
        if responses:
            changed = from_binary(responses["places"], np.int32)[0]
            totals[changed] = from_binary(responses["totals"], np.int64)[0]
        return finalize(block, totals[inverse])

    def resolve(
        self,
        df: DataFrame,
        read_block: Callable,
        finalize: Callable,
        schema: str,
        hop: int = 1,
    ) -> DataFrame:
        finalize_partition = partial(self._conclude, read_block, finalize)
        if hop > self.hops:
            return map_parts(df, finalize_partition, schema)
        requests = map_parts(df, partial(self._ask, read_block, hop), _REQUEST_SCHEMA)
        read_requests = partial(_KeyRequests, self.key_bytes)
        responses = self.resolve(
            requests, read_requests, _KeyRequests.answers, _RESPONSE_SCHEMA, hop + 1
        )
        return cogroup_partitions(df, responses, finalize_partition, schema)


def with_corpus_totals(
    rows: DataFrame,
    payload_col: str,
    read_block: Callable[[pa.Table], Block],
    combine: np.ufunc,
    finalize: Callable[[Block, np.ndarray], Columns],
    schema: str,
    key_bytes: int = 8,
) -> DataFrame:
    """Call ``finalize`` on every block of ``rows`` with the corpus-wide total of each of its keys.

    Blocks are sized by ``payload_col`` and hash-partitioned on both it and ``doc_id``, so neither
    duplicate texts nor a shared placeholder ID causes skew. Rows that match on both columns still
    would, so pass them through ``deduplicate_rows`` first. ``read_block`` is called twice per
    block. ``combine`` is ``np.add`` or ``np.minimum``.

    When no relay is needed, keys are truncated to their lowest ``key_bytes`` bytes. A shard holds
    about a million keys, so with six bytes one key in 300 million collides with another.
    """
    row_size = F.coalesce(F.octet_length(payload_col), F.lit(0)) + _ROW_OVERHEAD_BYTES
    block_count = estimate_partition_count(rows, row_size, _BLOCK_BYTES)
    hops = max(1, math.ceil(math.log(block_count, _MAX_FAN_OUT)))
    fan_out = math.ceil(block_count ** (1 / hops))
    topology = _ShuffleTopology(fan_out, hops, key_bytes if hops == 1 else 8, combine)
    blocks = rows.select(
        "*", hash_partition_id(topology.part_count, "doc_id", payload_col)
    )
    return topology.resolve(blocks, read_block, finalize, schema)
