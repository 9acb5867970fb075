from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import create_df, random_text, brute_force_components
from tests.support import assert_rows_equal, to_tuples
from varvelake.llm import tally
from varvelake.llm.banding import LshBanding, WeightedSets, cluster_candidates
from varvelake.llm.components import EDGE_SCHEMA, connected_components
from varvelake.llm.frames import unwrap_row, with_group_aggregates, wrap_row
from varvelake.llm.ragged import counts_to_offsets
from varvelake.llm.words import Words


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab\0é \n\t\x0b\x1c ", max_size=40), max_size=6))
def test_words_split_on_ascii_whitespace_and_hashes_match_only_if_equal(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [re.findall(r"[^ \t-\r]+", text or "") for text in texts]
    actual = [
        words.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)
    ]
    assert [actual[a:b] for a, b in zip(words.offsets, words.offsets[1:])] == expected

    bigrams = [
        bigram for doc_words in expected for bigram in zip(doc_words, doc_words[1:])
    ]
    hashes = words.text_windows(2).hashes.tolist()
    assert (
        len(set(zip(bigrams, hashes, strict=True)))
        == len(set(bigrams))
        == len(set(hashes))
    )


@pytest.mark.parametrize(
    "fan_out", [1000, 3, 2], ids=["direct", "one relay", "two relays"]
)
def test_corpus_totals_match_global_word_counts(spark, monkeypatch, fan_out):
    def read_block(block: pa.Table) -> SimpleNamespace:
        hashes, row_indices, _ = Words(block["text"]).text_windows(1)
        ones = np.ones(len(hashes), np.int64)
        return SimpleNamespace(
            keys=hashes, values=ones, doc_ids=block["doc_id"].take(row_indices)
        )

    monkeypatch.setattr(tally, "_MAX_FAN_OUT", fan_out)
    texts = [
        f"the {random_text(n % 20, n % 7)} {random_text(3, -n)} the" for n in range(100)
    ] + [""]
    counts_df = tally.with_corpus_totals(
        create_df(spark, enumerate(texts)),
        "text",
        read_block,
        np.add,
        lambda block, totals: (block.doc_ids, totals),
        "doc_id bigint, count bigint",
    )
    word_counts = Counter(" ".join(texts).split())
    expected = [
        (n, word_counts[word]) for n, text in enumerate(texts) for word in text.split()
    ]
    assert_rows_equal(counts_df, expected)


@pytest.mark.parametrize("shared", ["doc_id", "text"])
def test_rows_with_duplicate_id_or_text_are_distributed_across_blocks(spark, shared):
    def read_block(block: pa.Table) -> SimpleNamespace:
        keys = np.zeros(block.num_rows, np.uint64)
        return SimpleNamespace(keys=keys, values=np.ones(len(keys), np.int64))

    df = spark.range(800).selectExpr("id AS doc_id", "string(id) AS text")
    sizes_df = tally.with_corpus_totals(
        df.withColumn(shared, F.lit(0).cast(df.schema[shared].dataType)),
        "text",
        read_block,
        np.add,
        lambda block, totals: ([len(totals)], totals[:1]),
        "in_block bigint, in_all bigint",
    )
    block_sizes, corpus_totals = zip(*to_tuples(sizes_df))
    assert max(block_sizes) < 200 and set(corpus_totals) == {800}


def test_banding_is_tuned_to_target_recall():
    banding = LshBanding.tuned(0.8, 0.9999, 128)
    assert banding == LshBanding(bands=24, rows=5)
    assert (
        banding.collision_chance(0.8)
        >= 0.9999
        > LshBanding(23, 5).collision_chance(0.8)
    )
    with pytest.raises(ValueError):
        LshBanding.tuned(0.1, 0.9999, 8)


@pytest.mark.parametrize("seed", range(20))
def test_pivot_clustering_matches_brute_force_over_candidate_pairs(seed):
    rng = np.random.default_rng(seed)
    sets = [
        np.sort(rng.choice(9, rng.integers(3, 8), replace=False)) for _ in range(60)
    ]
    band_keys = rng.integers(0, 2 + seed, (len(sets), 3))
    sizes = np.array([len(members) for members in sets])
    weighted_sets = WeightedSets(
        np.concatenate(sets), np.ones(sizes.sum()), counts_to_offsets(sizes), sizes
    )
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if (band_keys[a] == band_keys[b]).any()
        and len({*sets[a]} & {*sets[b]}) / len({*sets[a], *sets[b]}) >= 0.8
    ]
    actual = cluster_candidates(weighted_sets, band_keys, np.arange(len(sets)), 0.8)
    assert dict(enumerate(actual.tolist())) == brute_force_components(
        range(len(sets)), edges
    )


@pytest.mark.parametrize("links_per_part", [1000, 60])
def test_connected_components_of_paths_stars_and_loops(spark, links_per_part):
    nodes = random.Random(1).sample(range(-(2**40), 2**40), 200)
    edges = [
        *zip(nodes[:80], nodes[1:80]),
        *((nodes[80], leaf) for leaf in nodes[81:150]),
    ]
    edges += [
        (nodes[160], nodes[161]),
        (nodes[161], nodes[160]),
        (nodes[170], nodes[170]),
    ]
    expected = brute_force_components(nodes, edges)
    actual = connected_components(create_df(spark, edges, EDGE_SCHEMA), links_per_part)
    assert_rows_equal(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )


def test_group_aggregates_spread_hot_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(1000).withColumn("group", (F.col("id") >= 900).cast("int"))
    totals_df = with_group_aggregates(
        df, "group", "id", first=(F.min, "id"), size=(F.sum, F.lit(1))
    )
    actual = to_tuples(
        totals_df.select("group", "first", "size", F.spark_partition_id())
    )
    assert {row[:3] for row in actual} == {(0, 0, 900), (1, 900, 100)}
    assert len(actual) == 1000 and len({row[3] for row in actual if row[0] == 0}) > 2


def test_row_wrapping_preserves_column_names_and_replaces_conflicting_columns(spark):
    df = create_df(spark, [(1, 2, 3)], "row int, `a.b` int, Kept int")
    result = unwrap_row(wrap_row(df), kept=F.lit(True))
    assert result.columns == ["row", "a.b", "kept"] and to_tuples(result) == [
        (1, 2, True)
    ]
