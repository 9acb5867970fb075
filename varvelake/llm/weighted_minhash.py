"""Near-duplicate detection using consistent weighted sampling over TF-IDF word shingles."""

from __future__ import annotations

import math
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varvelake.llm.banding import LshBanding
from varvelake.llm.components import connected_components, with_component
from varvelake.llm.frames import (
    find_duplicate_ids,
    unwrap_row,
    deduplicate_rows,
    wrap_row,
)
from varvelake.llm.linking import FEATURES_PER_BLOCK, with_cluster_min_doc_id
from varvelake.llm.ragged import counts_to_offsets, run_start_mask, to_binary, to_lists
from varvelake.llm.tally import with_corpus_totals
from varvelake.llm.tasks import Columns, stored
from varvelake.llm.words import GOLDEN_GAMMA, Words, mix64, salt_hashes
from varvelake.operators.joins import lookup_join

_WEIGHTED_SET_SCHEMA = (
    "doc_id bigint, digest binary, bands array<bigint>, features binary, weights binary, "
    "total double"
)

# Small enough for all intermediate sampling arrays to fit in the CPU cache.
_SHINGLE_BATCH_SIZE = 128


def _uniform(bits: np.ndarray) -> np.ndarray:
    return (bits.astype(np.float32) + np.float32(0.5)) * np.float32(2**-16)


def consistent_weighted_samples(
    features: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Draw hashed samples from a weighted set using Ioffe's improved scheme (ICWS, ICDM 2010).

    The probability that two sets match on a sample equals their weighted Jaccard similarity.
    Random variables are derived by hashing each (feature, sample) pair, so no table is needed.
    """
    seeds = np.arange(1, num_samples + 1, dtype=np.uint64) * GOLDEN_GAMMA
    sample_idx = np.arange(num_samples)
    min_scores = np.full(num_samples, np.inf, np.float32)
    signature = np.zeros(num_samples, np.uint64)
    for start in range(0, len(features), _SHINGLE_BATCH_SIZE):
        batch = slice(start, start + _SHINGLE_BATCH_SIZE)
        hashes = mix64(seeds[:, None] + features[batch])
        u = [_uniform(hashes.view(np.uint16)[:, lane::4]) for lane in range(4)]
        offset = _uniform((hashes * GOLDEN_GAMMA).view(np.uint16)[:, 3::4])
        step = -np.log(u[0] * u[1])
        cost = -np.log(u[2] * u[3])
        level = np.floor(np.log(weights[batch]) / step + offset)
        log_score = np.log(cost) - step * (level - offset + 1)
        min_idx = log_score.argmin(axis=1)
        is_new_min = log_score[sample_idx, min_idx] < min_scores
        min_scores[is_new_min] = log_score[sample_idx, min_idx][is_new_min]
        signature[is_new_min] = salt_hashes(
            features[batch][min_idx], level[sample_idx, min_idx].astype(np.int64)
        )[is_new_min]
    return signature


class _Shingles:
    """Sorted, distinct shingle hashes (``keys``) and their counts for each document in a block."""

    def __init__(self, shingle_size: int, block: pa.Table):
        words = Words(pc.utf8_lower(block["text"]))
        hashes, doc_indices, _ = words.text_windows(
            np.clip(np.diff(words.offsets), 1, shingle_size)
        )
        is_doc_start = run_start_mask(doc_indices)
        for doc_hashes in np.split(hashes, np.flatnonzero(is_doc_start)):
            doc_hashes.sort()
        run_starts = np.flatnonzero(is_doc_start | run_start_mask(hashes))
        self.doc_ids = block["doc_id"].to_numpy()
        self.keys = hashes[run_starts]
        self.owners = doc_indices[run_starts]
        self.counts = np.diff(run_starts, append=len(hashes))
        self.values = np.ones(len(run_starts), np.int64)


def _compute_weighted_signatures(
    shingles: _Shingles,
    doc_frequencies: np.ndarray,
    *,
    corpus_size: int,
    idf_floor: float,
    threshold: float,
    banding: LshBanding,
) -> Columns:
    idf = 1 - np.log(doc_frequencies) / math.log(corpus_size + 1)
    weights = (shingles.counts * (idf_floor + (1 - idf_floor) * idf)).astype(np.float32)
    sum_by_doc = partial(np.bincount, shingles.owners, minlength=len(shingles.doc_ids))
    is_shared = doc_frequencies > 1
    totals = sum_by_doc(weights)
    # A document's similarity to any other is at most the fraction of its weight in shared shingles.
    is_candidate = (totals > 0) & (
        sum_by_doc(weights * is_shared) >= (threshold - 1e-9) * totals
    )

    offsets = counts_to_offsets(sum_by_doc())
    signatures = np.empty((is_candidate.sum(), banding.samples), np.uint64)
    digests = []
    for row, doc_idx in enumerate(np.flatnonzero(is_candidate)):
        span = slice(offsets[doc_idx], offsets[doc_idx + 1])
        signatures[row] = consistent_weighted_samples(
            shingles.keys[span], weights[span], banding.samples
        )
        digests.append(
            sha256(shingles.keys[span].tobytes() + weights[span].tobytes()).digest()
        )
    band_keys = banding.keys(signatures).view(np.int64).ravel()

    output_mask = is_shared & is_candidate[shingles.owners]
    output_offsets = counts_to_offsets(sum_by_doc(output_mask)[is_candidate])
    return (
        shingles.doc_ids[is_candidate],
        digests,
        to_lists(band_keys, np.arange(len(signatures) + 1) * banding.bands),
        to_binary(shingles.keys[output_mask], output_offsets),
        to_binary(weights[output_mask], output_offsets),
        totals[is_candidate],
    )


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    idf_floor: float = 0.5,
    recall: float = 0.9999,
    max_samples: int = 128,
    block_size: int = FEATURES_PER_BLOCK,
) -> DataFrame:
    """Cluster near-duplicate documents and return one row per ``doc_id``.

    ``class_id`` is the smallest id in the cluster, and ``kept`` is true for that document.

    Two texts are linked if the weighted Jaccard similarity of their lowercased word shingles is
    at least ``threshold``; clusters are the connected components. LSH banding finds a pair at the
    threshold with probability ``recall``, and every link is verified against the full texts.

    A shingle's weight is its term frequency times the IDF ``1 - log(df) / log(N + 1)``, where
    ``df`` is its document frequency and ``N`` is the corpus size. This down-weights boilerplate.
    The IDF is rescaled to start at ``idf_floor``. Without a floor, the text shared by a very large
    group of duplicates would have negligible weight relative to their edits, splitting the cluster.

    A text with fewer than ``shingle_size`` words forms a single shingle. Null or blank texts match
    nothing. Duplicate rows count once, including in the weights, and an id with several texts gets
    the links of all of them. Rows with a null id are dropped, and columns other than ``doc_id``
    and ``text`` are ignored. Empty input produces an empty result.
    """
    texts_df = deduplicate_rows(
        documents.select(
            F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
        )
    )
    compute_signatures = partial(
        _compute_weighted_signatures,
        corpus_size=texts_df.count(),
        idf_floor=idf_floor,
        threshold=threshold,
        banding=LshBanding.tuned(threshold, recall, max_samples),
    )
    extract_shingles = partial(_Shingles, shingle_size)
    signatures_df = with_corpus_totals(
        texts_df,
        "text",
        extract_shingles,
        np.add,
        compute_signatures,
        _WEIGHTED_SET_SCHEMA,
        key_bytes=6,
    )
    items_df = stored(signatures_df.withColumn("item", F.monotonically_increasing_id()))
    edges_df = with_cluster_min_doc_id(items_df, threshold, block_size).toDF(
        "node", "target"
    )
    components_df = connected_components(stored(edges_df.filter("node != target")))
    return with_component(
        texts_df.select("doc_id").distinct(), components_df, "doc_id"
    ).select(
        "doc_id",
        F.col("component").alias("class_id"),
        (F.col("doc_id") == F.col("component")).alias("kept"),
    )


def keep_one_per_class(documents: DataFrame, clusters_df: DataFrame) -> DataFrame:
    """Deduplicate documents using the output of ``cluster_near_duplicates``, keeping all columns.

    Among rows with the same id, keep one whose text sorts first. Rows with a null id are all kept.
    """
    wrapped_df = wrap_row(documents).withColumn(
        "doc_id", F.col("row.doc_id").cast("bigint")
    )
    near_duplicates_df = stored(clusters_df.filter("not kept").select("doc_id"))
    retained_df = wrapped_df.join(near_duplicates_df.hint("merge"), "doc_id", "anti")
    duplicate_ids_df = find_duplicate_ids(wrapped_df)
    if duplicate_ids_df.isEmpty():
        return unwrap_row(retained_df)
    min_text_row = F.min_by("row", F.struct("row.text")).alias("row")
    deduped_df = (
        lookup_join(retained_df, duplicate_ids_df, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(min_text_row)
    )
    return unwrap_row(
        lookup_join(retained_df, duplicate_ids_df, "doc_id", "anti").unionByName(
            deduped_df
        )
    )
