"""Pack tokenized documents into as few training sequences as possible.

``tokenize_into_pieces`` splits only documents that exceed the sequence length, ``pack_pieces``
assigns each piece a sequence and offset, and ``assemble_sequences`` concatenates the token ids.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from varvelake.llm.frames import unwrap_row, wrap_row
from varvelake.llm.grouping_ga import Island
from varvelake.llm.ragged import counts_to_offsets, to_binary
from varvelake.llm.tasks import (
    PART,
    Columns,
    map_parts,
    hash_partition_id,
    stored,
    with_computed_columns,
)
from varvelake.llm.token_cache import TokenCache, read_vocabulary
from varvelake.operators.joins import lookup_join

DEFAULT_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096

_TOKEN_ID_BYTES = 4
_PACKING_SCHEMA = (
    f"{PART} int, lengths array<int>, bins array<int>, cost array<bigint>, emptiest int"
)
_MOVES_TYPE = "map<int, struct<sequence_id: bigint, offset: bigint>>"

# Words are tokenized in batches, with this separator marking the end of each word.
_WORD_SEPARATOR = "~"
_WORDS_PER_CALL = 256


class _Encoder:
    """Wraps a ``tokenizers`` tokenizer to encode whole texts or distinct words."""

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.by_word = TokenCache(self._encode_words)

    def encode_each(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return ids, np.fromiter(map(len, encodings), np.int64)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        separator_ids = self.encode_each([_WORD_SEPARATOR])[0]
        results = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids = self.encode_each([f" {_WORD_SEPARATOR} ".join([*batch, ""])])[0]
            is_separator = np.isin(ids, separator_ids)
            if is_separator.sum() == len(batch):
                counts = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
                results.append((ids[~is_separator], counts))
            else:
                results.append(self.encode_each(batch))
        return tuple(map(np.concatenate, zip(*results)))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: bytes) -> _Encoder:
    """Return the worker process's cached encoder, so its word cache is reused across tasks."""
    return _Encoder(tokenizer_json)


def _tokenize(
    tokenizer_json: bytes, end_id: int, word_by_word: bool, texts: pa.Array
) -> Columns:
    if word_by_word:
        ids, offsets = _encoder(tokenizer_json).by_word.encode(texts)
    else:
        ids, counts = _encoder(tokenizer_json).encode_each(
            texts.fill_null("").to_pylist()
        )
        offsets = counts_to_offsets(counts)
    terminated_ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
    return [to_binary(terminated_ids, offsets + np.arange(len(offsets)))]


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 1,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32); other columns are dropped. A null or empty text yields only
    ``end_id``. Every row is processed, including duplicates and rows with a null id.

    ``word_by_word`` is several times faster. It produces the same ids if the tokenizer drops
    whitespace and splits letters from punctuation, as the default tokenizer does.
    """
    tokenizer_json = read_vocabulary(tokenizer_path, DEFAULT_TOKENIZER)
    tokenize = partial(_tokenize, tokenizer_json, end_id, word_by_word)
    encoded = with_computed_columns(
        documents.select("doc_id", "text"), tokenize, "ids binary", "text"
    )
    piece_bytes = capacity * _TOKEN_ID_BYTES
    byte_starts = F.sequence(F.lit(1), F.octet_length("ids"), F.lit(piece_bytes))
    pieces = F.transform(
        byte_starts, lambda start: F.substring("ids", start, piece_bytes)
    )
    return encoded.select("doc_id", F.posexplode(pieces).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        (F.octet_length("ids") / _TOKEN_ID_BYTES).cast("bigint").alias("length"),
        "ids",
    )


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Pieces are partitioned into shards of about ``shard_pieces``.

    Each shard has ``islands`` islands in a ring topology. In each of the ``epochs``, an island
    generates ``children`` packings, keeps the top ``population``, and migrates a copy of its best
    packing to the next island.
    """

    shard_pieces: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children: int = 6
    seed: int = 0


def _run_epoch(
    capacity: int, evolution: EvolutionConfig, epoch: int, island_rows: pa.Table
) -> Columns:
    island_id = island_rows[PART][0].as_py()
    lengths = island_rows["lengths"][0].values.to_numpy()
    initial_population = [
        bins.values.to_numpy() for bins in island_rows["bins"].drop_null()
    ]
    island = Island(
        lengths, capacity, np.random.default_rng([evolution.seed, island_id, epoch])
    )
    # Sort so the result does not depend on row order after the shuffle.
    initial_population.sort(key=np.ndarray.tobytes)
    population = island.evolve(
        initial_population, evolution.population, evolution.children
    )

    next_island_id = (
        island_id - island_id % evolution.islands + (island_id + 1) % evolution.islands
    )
    island_ids = [island_id] * len(population) + [next_island_id]
    packings = [*population, population[0]]
    bins = [packing.astype(np.int32) for packing in packings]
    costs = [list(island.cost(packing)) for packing in packings]
    return (
        island_ids,
        [lengths] * len(island_ids),
        bins,
        costs,
        list(map(island.emptiest_bin, packings)),
    )


def _with_shard(rows: DataFrame, shard_count: int, most: int) -> DataFrame:
    """Assign shards by hashing ``doc_id`` and ``piece``, redistributing any over ``most`` rows."""
    sharded = rows.withColumn(
        "shard", hash_partition_id(shard_count, "row.doc_id", "row.piece")
    )
    skewed_shards = sharded.groupBy("shard").count().filter(F.col("count") > most)
    if shard_count == 1 or skewed_shards.isEmpty():
        return sharded
    shard_by_position = hash_partition_id(shard_count, F.monotonically_increasing_id())
    shard = F.when(F.col("count").isNull(), F.col("shard")).otherwise(shard_by_position)
    return stored(
        lookup_join(sharded, stored(skewed_shards), "shard")
        .withColumn("shard", shard)
        .drop("count")
    )


def _best_packings(
    pieces: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Return the best packing per ``shard``, with ``lengths`` and ``bins`` by descending length."""
    first_island = F.col("shard") * evolution.islands
    packings = (
        pieces.groupBy("shard")
        .agg(F.sort_array(F.collect_list("length"), asc=False).alias("lengths"))
        .select(
            F.explode(
                F.sequence(first_island, first_island + evolution.islands - 1)
            ).alias(PART),
            "lengths",
            F.lit(None).cast("array<int>").alias("bins"),
        )
    )
    for epoch in range(evolution.epochs):
        packings = map_parts(
            packings, partial(_run_epoch, capacity, evolution, epoch), _PACKING_SCHEMA
        )
    shard = F.floor(F.col(PART) / evolution.islands).cast("int").alias("shard")
    best = F.min(F.struct("cost", "bins", "lengths", "emptiest")).alias("best")
    return stored(packings.groupBy(shard).agg(best).select("shard", "best.*"))


def _repack_emptiest_bins(
    packings: DataFrame, capacity: int, evolution: EvolutionConfig, most: int
) -> DataFrame:
    """Repack the pieces from all shards' emptiest bins together, unless there are over ``most``.

    Adds ``moves``, which maps each repacked piece's rank in its shard to its new sequence and offset.
    """
    leftovers = (
        packings.select("*", F.posexplode("bins").alias("place", "bin"))
        .filter("bin = emptiest")
        .selectExpr("shard AS doc_id", "place + 1 AS piece", "lengths[place] AS length")
    )
    if not most or leftovers.count() > most:
        return packings.withColumn("moves", F.lit(None).cast(_MOVES_TYPE))
    moves = F.map_from_entries(
        F.collect_list(F.struct("piece", F.struct("sequence_id", "offset")))
    )
    repacked = pack_pieces(leftovers, capacity, evolution).withColumnRenamed(
        "doc_id", "shard"
    )
    return packings.join(
        repacked.groupBy("shard").agg(moves.alias("moves")).hint("merge"), "shard"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Add or replace each piece's ``sequence_id`` and ``offset``, packing contiguously from 0.

    ``pieces`` requires ``doc_id``, ``piece`` and ``length``; a length that is null or outside 1 to
    ``capacity`` fails the job. All rows and columns are preserved, and duplicate rows are placed
    separately. No shard uses more sequences than best-fit decreasing would, and the emptiest
    sequences of all shards are then repacked together.

    Ties in length are broken by ``doc_id`` and ``piece``, so the result does not depend on input
    partitioning. The exception is a skewed id, including null, whose rows exceed the shard size
    limit: they are redistributed across all shards by row position.
    """
    rows = stored(wrap_row(pieces))
    piece_count = rows.count()
    shard_count = max(1, math.ceil(piece_count / evolution.shard_pieces))
    length = F.when(
        F.col("row.length").between(1, capacity), F.col("row.length")
    ).otherwise(F.raise_error(f"the length of a piece must be from 1 to {capacity}"))
    sharded = _with_shard(rows, shard_count, 2 * evolution.shard_pieces)
    sharded = sharded.withColumn("length", length.cast("int"))

    # Repack at most half of the pieces at each level so the recursion terminates.
    max_leftovers = piece_count // 2 if shard_count > 1 else 0
    packings = _best_packings(sharded, capacity, evolution)
    packings = _repack_emptiest_bins(packings, capacity, evolution, max_leftovers)

    rank_window = Window.partitionBy("shard").orderBy(
        F.desc("length"), "row.doc_id", "row.piece"
    )
    sequence_window = Window.partitionBy("shard", "bin").orderBy("rank")
    assigned = (
        sharded.withColumn("rank", F.row_number().over(rank_window))
        .join(packings.select("shard", "bins", "moves").hint("merge"), "shard")
        .withColumn("bin", F.element_at("bins", F.col("rank")))
        .withColumn("move", F.try_element_at("moves", "rank"))
        .withColumn("offset", F.sum("length").over(sequence_window) - F.col("length"))
    )
    global_bin_id = F.col("bin").cast("bigint") * shard_count + F.col("shard")
    sequence_id = F.coalesce(2 * F.col("move.sequence_id") + 1, 2 * global_bin_id)
    return unwrap_row(
        assigned, sequence_id=sequence_id, offset=F.coalesce("move.offset", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and per-piece ``doc_ids`` and ``offsets``.

    The offsets mark where a trainer resets position ids and the attention mask.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", concatenated_ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each piece's sequence and offset, using the default tokenizer and sequence length.

    Token ids are replaced with an ``ids_crc32`` checksum to avoid shuffling them.
    """
    pieces = tokenize_into_pieces(documents, word_by_word=True)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
