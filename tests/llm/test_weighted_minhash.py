from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    TEXT_SCHEMA,
    index_by_id,
    replace_random_words,
    create_df,
    limit_partition_rows,
    random_words,
    random_text,
    brute_force_components,
)
from tests.support import assert_rows_equal
from varvelake.llm.weighted_minhash import (
    consistent_weighted_samples,
    keep_one_per_class,
    cluster_near_duplicates,
)
from varvelake.llm.words import mix64


def brute_force_clusters(
    texts: dict[int, str], idf_floor: float = 0.5
) -> dict[int, int]:
    def count_shingles(text: str) -> Counter:
        words = text.lower().split()
        return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))

    counts = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    doc_freqs = Counter(
        shingle for doc_shingles in counts.values() for shingle in doc_shingles
    )
    idf = {
        shingle: idf_floor
        + (1 - idf_floor) * (1 - math.log(doc_freq) / math.log(len(texts) + 1))
        for shingle, doc_freq in doc_freqs.items()
    }

    def weighted_jaccard(left: Counter, right: Counter) -> float:
        def sum_weights(shingle_counts: Counter) -> float:
            return sum(
                count * idf[shingle] for shingle, count in shingle_counts.items()
            )

        return (
            sum_weights(left & right) / sum_weights(left | right)
            if left.keys() & right.keys()
            else 0
        )

    edges = [
        (a, b)
        for a, b in combinations(texts, 2)
        if weighted_jaccard(counts[a], counts[b]) >= 0.8
    ]
    return brute_force_components(texts, edges)


def compute_clusters(spark, texts: dict[int, str], **options) -> dict[int, int]:
    rows_by_id = index_by_id(
        cluster_near_duplicates(create_df(spark, texts.items()), **options)
    )
    assert all(
        row["kept"] == (doc_id == row["class_id"]) for doc_id, row in rows_by_id.items()
    )
    return {doc_id: row["class_id"] for doc_id, row in rows_by_id.items()}


def test_sample_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    features = mix64(np.arange(1, 301, dtype=np.uint64))
    left = rng.uniform(0.2, 5, 300).astype(np.float32)
    right = (left * rng.uniform(0.4, 1.6, 300)).astype(np.float32)
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    samples = [
        consistent_weighted_samples(features, weights, 10_000)
        for weights in (left, right)
    ]
    assert np.mean(samples[0] == samples[1]) == pytest.approx(expected, abs=0.015)


@pytest.mark.parametrize("block_size", [1_000_000, 1500], ids=["whole", "in blocks"])
def test_clusters_match_brute_force(spark, block_size):
    texts = [random_text(80, ("single", i)) for i in range(30)]
    for group, size in enumerate([2, 3, 5, 8, 60]):
        words = random_words(120 + 20 * group, group)
        texts += [
            replace_random_words(words, copy_index % 5, (group, copy_index))
            for copy_index in range(size)
        ]
    texts += [texts[0].upper(), texts[1].replace(" ", "\n "), f"{texts[2]} {texts[2]}"]
    corpus = {(37 * i) % 1009 - 500: text for i, text in enumerate(texts)}
    expected = brute_force_clusters(corpus)
    assert 40 < len(set(expected.values())) < 70
    assert compute_clusters(spark, corpus, block_size=block_size) == expected


def test_boilerplate_is_downweighted_without_splitting_large_clusters(spark):
    boilerplate = random_text(184, "boilerplate")
    original = random_words(200, "original")
    pages = {i: f"{boilerplate} {random_text(20, i)}" for i in range(100)}
    near_duplicates = {
        100 + i: replace_random_words(original, 1, i) for i in range(100)
    }
    actual = compute_clusters(spark, pages | near_duplicates)
    # Without IDF weighting, any two pages would have a Jaccard similarity of 180 / 220.
    assert actual == {
        **{doc_id: doc_id for doc_id in pages},
        **dict.fromkeys(near_duplicates, 100),
    }


def test_duplicate_rows_and_placeholder_ids_do_not_skew_partitions(spark, monkeypatch):
    texts = [random_text(20, i) for i in range(300)]
    placeholder_rows = [
        (-1, f"{text} {suffix}") for text in texts for suffix in ("yes", "no")
    ]
    other_rows = [
        (1, f"{texts[0]} maybe"),
        (2, random_text(20, "b")),
        (2, texts[1]),
        (3, random_text(20, "b")),
    ]
    duplicates_df = spark.range(600).select(
        F.lit(4).cast("bigint"), F.lit(random_text(20, "repeated"))
    )
    limit_partition_rows(monkeypatch, 300)
    clusters_df = cluster_near_duplicates(
        create_df(spark, placeholder_rows + other_rows).union(duplicates_df)
    )
    assert_rows_equal(
        clusters_df.drop("kept"), [(-1, -1), (1, -1), (2, -1), (3, -1), (4, 4)]
    )


def test_edge_case_rows(spark):
    long_doc_words = random_words(60_000, "long")
    texts = [
        None,
        None,
        "",
        " \n",
        "two words",
        "Two  words",
        "two",
        " ".join(long_doc_words),
    ]
    rows = [
        *enumerate([*texts, replace_random_words(long_doc_words, 50, 0)]),
        (4, "two words"),
        (None, "two words"),
    ]
    schema = f"{TEXT_SCHEMA}, class_id string, part string, item string"
    docs_df = create_df(spark, [(*row, "x", "y", "z") for row in rows], schema)
    clusters_df = cluster_near_duplicates(docs_df)
    class_ids = [0, 1, 2, 3, 4, 4, 6, 7, 7]
    assert_rows_equal(
        clusters_df,
        [
            (doc_id, class_id, doc_id == class_id)
            for doc_id, class_id in enumerate(class_ids)
        ],
    )
    deduplicated_df = keep_one_per_class(docs_df, clusters_df).select(
        "doc_id", "class_id"
    )
    assert_rows_equal(
        deduplicated_df, [(doc_id, "x") for doc_id in [None, *set(class_ids)]]
    )


def test_empty_table(spark):
    assert_rows_equal(cluster_near_duplicates(create_df(spark, [])), [])
