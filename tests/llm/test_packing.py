from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import TEXT_SCHEMA, create_df, random_text, read_sample_rows
from tests.support import assert_rows_equal, to_tuples
from varvelake.llm import packing
from varvelake.llm.grouping_ga import Island
from varvelake.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from varvelake.llm.queries import packed_sequences
from varvelake.llm.token_cache import read_vocabulary

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


@pytest.fixture(scope="module")
def expected_pieces():
    tokenizer = Tokenizer.from_buffer(read_vocabulary(None, packing.DEFAULT_TOKENIZER))

    def build_pieces(doc_id: int, text: str | None, capacity: int) -> list[tuple]:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = [
            (start, ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        ]
        return [
            (doc_id, n, start, len(chunk), chunk.tobytes())
            for n, (start, chunk) in enumerate(chunks)
        ]

    return build_pieces


def generate_adversarial_lengths(num_bins: int, seed: int) -> np.ndarray:
    """Generate triples of lengths that nearly fill bins of 1000; best-fit decreasing packs them poorly."""
    pairs = np.random.default_rng(seed).integers(255, 365, (num_bins, 2))
    return np.sort(np.append(pairs, 990 - pairs.sum(axis=1)))[::-1]


def validate_and_count_sequences(
    placements: list[tuple[int, int, int]], capacity: int
) -> int:
    """Assert that (sequence, offset, length) rows are contiguous and within capacity; count the sequences."""
    next_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == next_offsets[sequence_id] and offset + length <= capacity
        next_offsets[sequence_id] += length
    return len(next_offsets)


def test_crossover_inherits_whole_bins_and_assigns_every_item():
    lengths = generate_adversarial_lengths(30, 0)
    island = Island(lengths, 1000, np.random.default_rng(0))
    receiver = np.arange(len(lengths))
    donor = island.evolve([], 4, 200)[0]

    def get_bins(assignment: np.ndarray) -> set[frozenset]:
        return {
            frozenset(np.flatnonzero(assignment == bin_id))
            for bin_id in np.unique(assignment)
        }

    for _ in range(20):
        child = island.crossover(receiver, donor)
        assert child.min() == 0 and np.bincount(child, lengths).max() <= 1000
        assert get_bins(child) & get_bins(donor) - get_bins(receiver)


def test_best_packing_migrates_to_next_island_in_ring():
    lengths = generate_adversarial_lengths(30, 0)
    elite = Island(lengths, 1000, np.random.default_rng(0)).evolve([], 4, 200)[0]
    singleton_bins = np.arange(len(lengths))
    population = pa.table(
        {"part": [5, 5], "lengths": [lengths] * 2, "bins": [singleton_bins, elite]}
    )
    island_ids, _, packings, *_ = packing._run_epoch(
        1000, EvolutionConfig(children=0), 0, population
    )
    assert island_ids == [5, 5, 3] and packings[-1].tolist() == elite.tolist()


def test_island_model_beats_best_fit_decreasing_regardless_of_partitioning(spark):
    lengths = generate_adversarial_lengths(60, 1)
    greedy_bin_count = (
        Island(lengths, 1000, np.random.default_rng(0)).evolve([], 1, 0)[0].max() + 1
    )
    pieces_df = create_df(
        spark,
        [(n, 0, length) for n, length in enumerate(lengths.tolist())],
        PIECE_SCHEMA,
    )
    packed_dfs = [
        pack_pieces(pieces_df.repartition(n), 1000, EvolutionConfig(children=100))
        for n in (1, 5)
    ]
    rows = to_tuples(packed_dfs[0])
    assert (
        60
        <= validate_and_count_sequences([(s, o, n) for _, _, n, s, o in rows], 1000)
        <= greedy_bin_count - 3
    )
    assert_rows_equal(packed_dfs[1], rows)


@pytest.mark.parametrize("word_by_word", [False, True])
def test_pieces_match_reference_tokenizer_on_edge_cases(
    spark, expected_pieces, word_by_word
):
    fragments = [*" \n.,'sA1é~Σ́  語", "<|endoftext|>", "word"]
    rng = np.random.default_rng(0)
    texts = [None, "", " ", "a " * 15, "a " * 16, "a " * 16, random_text(3000, "long")]
    texts += ["".join(rng.choice(fragments, 30)) for _ in range(300)]
    df = create_df(
        spark,
        [(n, text, "x") for n, text in enumerate(texts)],
        f"{TEXT_SCHEMA}, ids string",
    )
    expected = [
        piece for n, text in enumerate(texts) for piece in expected_pieces(n, text, 16)
    ]
    assert_rows_equal(
        tokenize_into_pieces(df, capacity=16, word_by_word=word_by_word), expected
    )


def test_sequences_contain_all_pieces_across_shards(spark):
    rows = [(n, random_text(n % 40, n)) for n in range(200)] + [
        (5, random_text(5, 5)),
        (None, None),
    ]
    pieces_df = tokenize_into_pieces(create_df(spark, rows), capacity=64)
    conflicting_df = pieces_df.selectExpr(
        "*", "'a' AS shard", "'b' AS rank", "'c' AS offset"
    )
    packed_df = pack_pieces(conflicting_df, 64, EvolutionConfig(shard_pieces=50))
    packed_rows = packed_df.toArrow().to_pylist()
    sequences = {row[0]: row[1] for row in to_tuples(assemble_sequences(packed_df))}
    assert sum(row["piece"] == 0 for row in packed_rows) == len(rows)
    validate_and_count_sequences(
        [(row["sequence_id"], row["offset"], row["length"]) for row in packed_rows], 64
    )
    for row in packed_rows:
        assert sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])
        assert (row["shard"], row["rank"]) == ("a", "b")


def test_sharding_does_not_leave_underfilled_sequences(spark):
    pieces_df = create_df(spark, [(n, 0, 1) for n in range(1000)], PIECE_SCHEMA)
    rows = to_tuples(pack_pieces(pieces_df, 10, EvolutionConfig(shard_pieces=40)))
    assert (
        validate_and_count_sequences([(s, o, n) for _, _, n, s, o in rows], 10)
        == 100
        == len(rows) / 10
    )


def test_null_and_placeholder_ids_do_not_skew_shards(spark, monkeypatch):
    shard_sizes = []
    original_best_packings = packing._best_packings

    def record_shard_sizes(*args):
        best_df = original_best_packings(*args)
        shard_sizes.extend(len(row.lengths) for row in best_df.collect())
        return best_df

    monkeypatch.setattr(packing, "_best_packings", record_shard_sizes)
    rows = [(doc_id, 0, 1 + n % 4) for n in range(300) for doc_id in (n, None, -1)]
    packed_rows = to_tuples(
        pack_pieces(
            create_df(spark, rows, PIECE_SCHEMA), 10, EvolutionConfig(shard_pieces=60)
        )
    )
    assert max(shard_sizes) <= 120 and Counter(
        row[:3] for row in packed_rows
    ) == Counter(rows)
    assert (
        validate_and_count_sequences([(s, o, n) for _, _, n, s, o in packed_rows], 10)
        <= 226
    )


def test_accepts_empty_table_and_rejects_oversized_piece(spark):
    assert_rows_equal(packing.build_packing_manifest(create_df(spark, [])), [])
    with pytest.raises(Exception, match="from 1 to 10"):
        pack_pieces(create_df(spark, [(1, 0, 11)], PIECE_SCHEMA), 10).collect()


def test_packing_query_is_within_one_sequence_of_lower_bound(
    spark, sample_dir, expected_pieces
):
    actual = to_tuples(packed_sequences(spark, sample_dir))
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for row in read_sample_rows(sample_dir, "documents")
        for piece in expected_pieces(row["doc_id"], row["text"], 4096)
    ]
    assert sorted(row[:5] for row in actual) == sorted(expected)
    lower_bound = math.ceil(sum(row[3] for row in actual) / 4096)
    assert (
        validate_and_count_sequences([(row[5], row[6], row[3]) for row in actual], 4096)
        <= lower_bound + 1
    )
