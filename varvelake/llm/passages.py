"""Deduplicate long passages across documents.

Paragraphs are bucketed with MinHash LSH. Candidates are verified by exact Jaccard similarity and
clustered, and each cluster is kept only in the document with the smallest id.

A passage copied into the middle of a paragraph, or across several short ones, does not reach the
paragraph similarity threshold, so an exact-match pass follows. Each sliding window of the minimum
passage length gets a single MinHash. Adjacent windows usually share it, which leaves few keys to
count. Windows whose MinHash collides are then compared by their full-window hash.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varvelake.llm.banding import LshBanding
from varvelake.llm.frames import unwrap_row, deduplicate_rows, wrap_row
from varvelake.llm.linking import FEATURES_PER_BLOCK, with_cluster_min_doc_id
from varvelake.llm.ragged import (
    from_binary,
    counts_to_offsets,
    concat_ranges,
    counts_to_row_indices,
    run_start_mask,
    to_binary,
)
from varvelake.llm.tally import with_corpus_totals
from varvelake.llm.tasks import Columns, stored, with_computed_columns
from varvelake.llm.words import Words, mix64

# A span of words in a text. The hash distinguishes different texts that share an id.
_SPAN_SCHEMA = "doc_id bigint, text_hash bigint, first_word int, end_word int"
_SPAN_COLUMNS = ("doc_id", "text_hash", "first_word", "end_word")
_CANDIDATE_SCHEMA = f"{_SPAN_SCHEMA}, features binary, bands array<bigint>"
_REMOVAL_SCHEMA = "remainder string, removed array<struct<start: bigint, end: bigint>>, n_removed_words bigint"


def _compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute ``num_hashes`` MinHash values for each non-empty row of shingles."""
    multipliers = mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    shingles32 = shingles.astype(np.uint32)
    return np.stack(
        [
            np.minimum.reduceat(shingles32 * multiplier, offsets[:-1])
            for multiplier in multipliers
        ],
        axis=1,
    )


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of ``values[i : i + width]`` for each ``i``."""
    minima, covered = values.copy(), 1
    while covered < width:
        step = min(covered, width - covered)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima


def _get_run_offsets(positions: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive ``positions`` within the same row."""
    is_start = run_start_mask(positions - np.arange(len(positions))) | run_start_mask(
        row_indices
    )
    return np.append(np.flatnonzero(is_start), len(positions))


class _Sketches:
    """The LSH band keys of a block's paragraphs, followed by the MinHashes of its windows."""

    def __init__(
        self, min_words: int, shingle_words: int, banding: LshBanding, block: pa.Table
    ):
        self._block, self._min_words = block, min_words
        self._words = words = Words(block["text"])

        line_offsets = words.line_offsets()
        is_paragraph = np.diff(line_offsets) >= min_words
        self._firsts = line_offsets[:-1][is_paragraph]
        self._ends = line_offsets[1:][is_paragraph]
        self._shingles = words.windows(self._firsts, self._ends, shingle_words).hashes
        self._offsets = counts_to_offsets(self._ends - self._firsts - shingle_words + 1)
        self._bands = banding.keys(
            _compute_minhashes(self._shingles, self._offsets, banding.samples)
        )

        # Half-window shingles rarely repeat by chance but are still shared by adjacent windows.
        half_width = (min_words + 1) // 2
        half_windows = words.text_windows(half_width)
        in_bounds = (
            half_windows.firsts + min_words <= words.offsets[1:][half_windows.owners]
        )
        minhashes = _sliding_min(half_windows.hashes, min_words - half_width + 1)[
            in_bounds
        ]
        run_starts = np.flatnonzero(run_start_mask(minhashes))
        self._windows = half_windows.firsts[in_bounds]
        self._repeats = np.diff(run_starts, append=len(minhashes))

        self.keys = np.concatenate([self._bands.ravel(), mix64(minhashes[run_starts])])
        self.values = np.ones(len(self.keys), np.int64)

    def suspects(self, counts: np.ndarray) -> Columns:
        """Return candidate paragraphs with their shingles, and candidate window runs with null bands."""
        band_counts, window_counts = np.split(counts, [self._bands.size])
        colliding = np.flatnonzero(
            (band_counts.reshape(self._bands.shape) > 1).any(axis=1)
        )
        shingle_sets = []
        for paragraph in colliding:
            shingles = np.sort(
                self._shingles[self._offsets[paragraph] : self._offsets[paragraph + 1]]
            )
            shingle_sets.append(shingles[run_start_mask(shingles)].tobytes())

        windows = self._windows[np.repeat(window_counts > 1, self._repeats)]
        runs = _get_run_offsets(windows, self._words.text_of(windows))
        hashes = to_binary(
            self._words.hash_runs(windows, windows + self._min_words), runs
        )

        starts = np.concatenate([self._firsts[colliding], windows[runs[:-1]]])
        ends = np.concatenate(
            [self._ends[colliding], windows[runs[1:] - 1] + self._min_words]
        )
        text_indices = self._words.text_of(starts)
        return (
            self._block["doc_id"].take(text_indices),
            self._block["text_hash"].take(text_indices),
            starts - self._words.offsets[text_indices],
            ends - self._words.offsets[text_indices],
            pa.concat_arrays([pa.array(shingle_sets, hashes.type), hashes]),
            [*self._bands[colliding].view(np.int64), *[None] * len(hashes)],
        )


class _CandidateWindows:
    """The full-window hashes in a block of candidates, each paired with its document id."""

    def __init__(self, min_words: int, block: pa.Table):
        self._block, self._min_words = block, min_words
        self.keys, offsets = from_binary(block["features"], np.uint64)
        self._rows = counts_to_row_indices(np.diff(offsets))
        self._firsts = concat_ranges(block["first_word"].to_numpy(), np.diff(offsets))
        self.values = block["doc_id"].to_numpy()[self._rows]

    def repeated(self, min_doc_ids: np.ndarray) -> Columns:
        is_duplicate = min_doc_ids < self.values
        starts = self._firsts[is_duplicate]
        row_indices = self._rows[is_duplicate]
        runs = _get_run_offsets(starts, row_indices)
        text_keys = self._block.select(["doc_id", "text_hash"]).take(
            row_indices[runs[:-1]]
        )
        return (
            *text_keys.columns,
            starts[runs[:-1]],
            starts[runs[1:] - 1] + self._min_words,
        )


def _find_duplicate_paragraphs(
    paragraphs: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    shingle_sets = paragraphs.withColumns(
        {
            "digest": F.unhex(F.sha2("features", 256)),
            "weights": F.lit(None).cast("binary"),
            "total": F.octet_length("features") / 8,
        }
    )
    clustered = with_cluster_min_doc_id(
        shingle_sets, threshold, block_size, "text_hash", "first_word", "end_word"
    )
    return clustered.filter("doc_id > first_id").select(*_SPAN_COLUMNS)


def _merge_spans(spans: list[dict[str, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted((span["first_word"], span["end_word"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _remove_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray, spans: list[list[int]]
) -> tuple[bytes, list[tuple[int, int]]]:
    """Return ``text`` without the given word spans, and the removed ranges in code points."""
    parts = []
    removed = []
    copy_from = 0
    byte_offset = 0
    char_offset = 0
    for first_word, end_word in spans:
        start = starts[first_word]
        stop = ends[end_word - 1]
        char_start = char_offset + len(text[byte_offset:start].decode(errors="replace"))
        byte_offset = stop
        char_offset = char_start + len(text[start:stop].decode(errors="replace"))
        removed.append((char_start, char_offset))

        gap_start = ends[first_word - 1] if first_word else 0
        gap_end = starts[end_word] if end_word < len(starts) else len(text)
        parts.append(text[copy_from:gap_start])
        if first_word and end_word < len(starts):
            gaps = text[gap_start:start], text[stop:gap_end]
            parts.append(max(gaps, key=lambda gap: gap.count(b"\n")))
        copy_from = gap_end
    return b"".join([*parts, text[copy_from:]]), removed


def _remove_spans_batch(texts: pa.Array, span_lists: pa.Array) -> Columns:
    words = Words(texts)
    remainders = [None] * len(texts)
    removals = [[]] * len(texts)
    word_counts = [0] * len(texts)
    for row, spans in enumerate(span_lists.to_pylist()):
        if spans:
            merged, base = _merge_spans(spans), words.byte_offsets[row]
            word_slice = slice(words.offsets[row], words.offsets[row + 1])
            text = words.data[base : words.byte_offsets[row + 1]].tobytes()
            bounds = words.starts[word_slice] - base, words.ends[word_slice] - base
            remainders[row], removals[row] = _remove_spans(text, *bounds, merged)
            word_counts[row] = sum(end - start for start, end in merged)
    return pa.array(remainders, pa.binary()).view(pa.string()), removals, word_counts


def remove_duplicate_passages(
    documents: DataFrame,
    min_words: int = 50,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    max_samples: int = 128,
    block_size: int = FEATURES_PER_BLOCK,
) -> DataFrame:
    """Remove passages from each ``text`` that also occur in a document with a smaller ``doc_id``.

    A paragraph is a line of at least ``min_words`` words. Paragraphs match if their word shingles
    have a Jaccard similarity of at least ``threshold``, and a paragraph is removed if it matches
    one in an earlier document, directly or transitively. LSH finds a pair at the threshold with
    probability ``recall``. Any other run of ``min_words`` words is removed if an earlier document
    contains the same words, ignoring differences in whitespace.

    All rows and other columns are preserved. Adds or replaces ``removed`` (zero-based, half-open
    code point ranges in the original text) and ``n_removed_words``. Of the whitespace before and
    after a removed span, the side with more line breaks is kept.

    Duplicates within a document, or across rows with the same id, are kept. Null or empty texts
    and rows with a null id are unchanged. Empty input returns an empty result.
    """
    if not 1 <= shingle_words <= min_words:
        raise ValueError("a shingle must have between one word and min_words")
    rows = wrap_row(documents).withColumns(
        {
            "doc_id": F.col("row.doc_id").cast("bigint"),
            "text_hash": F.xxhash64("row.text"),
        }
    )
    texts = deduplicate_rows(rows.select("doc_id", "text_hash", "row.text"))
    banding = LshBanding.tuned(threshold, recall, max_samples)
    build_sketches = partial(_Sketches, min_words, shingle_words, banding)
    collisions = with_corpus_totals(
        texts, "text", build_sketches, np.add, _Sketches.suspects, _CANDIDATE_SCHEMA, 6
    )
    candidates = stored(collisions.withColumn("item", F.monotonically_increasing_id()))

    near_duplicates = _find_duplicate_paragraphs(
        candidates.filter("bands is not null"), threshold, block_size
    )
    exact_duplicates = with_corpus_totals(
        candidates.filter("bands is null").select(*_SPAN_COLUMNS, "features"),
        "features",
        partial(_CandidateWindows, min_words),
        np.minimum,
        _CandidateWindows.repeated,
        _SPAN_SCHEMA,
    )
    spans = F.collect_set(F.struct("first_word", "end_word")).alias("spans")
    duplicate_spans = stored(
        near_duplicates.union(exact_duplicates)
        .groupBy("doc_id", "text_hash")
        .agg(spans)
    )

    rows_with_spans = rows.join(
        duplicate_spans.hint("merge"), ["doc_id", "text_hash"], "left"
    )
    affected_text = F.when(F.col("spans").isNotNull(), F.col("row.text"))
    deduplicated = with_computed_columns(
        rows_with_spans, _remove_spans_batch, _REMOVAL_SCHEMA, affected_text, "spans"
    )
    return unwrap_row(
        deduplicated,
        "removed",
        "n_removed_words",
        text=F.coalesce("remainder", "row.text"),
    )
