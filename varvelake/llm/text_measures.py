"""Count-based metrics that indicate how closely a text resembles prose."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from varvelake.llm.ragged import run_start_mask
from varvelake.llm.tasks import Columns, with_computed_columns
from varvelake.llm.words import Words, salt_hashes

TEXT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 3

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _count_between(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(positions, offsets))


def _repeated_word_indices(words: Words) -> np.ndarray:
    """Return the indices of words in n-grams that occur more than once in the same text."""
    ngrams = words.text_windows(REPEAT_WINDOW_WORDS)
    keys = salt_hashes(ngrams.hashes, ngrams.owners)
    order = np.argsort(keys)
    duplicates = np.flatnonzero(~run_start_mask(keys[order]))
    ngram_starts = ngrams.firsts[order[np.concatenate([duplicates - 1, duplicates])]]
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[ngram_starts[:, None] + np.arange(REPEAT_WINDOW_WORDS)] = True
    return np.flatnonzero(is_repeated)


def _compute_metrics(texts: pa.Array) -> Columns:
    texts = texts.fill_null("")
    words = Words(texts)
    word_bytes = np.diff(
        np.append(0, np.cumsum(words.ends - words.starts))[words.offsets]
    )
    # Word separators are single-byte characters, so all UTF-8 continuation bytes are in words.
    continuation_bytes = np.diff(words.byte_offsets) - pc.utf8_length(texts).to_numpy()
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return (
        np.diff(words.offsets),
        word_bytes - continuation_bytes,
        _count_between(np.flatnonzero(_IS_SYMBOL[words.data]), words.byte_offsets),
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        _count_between(_repeated_word_indices(words), words.offsets),
        [len(lines) for lines in lines_per_text],
    )


def with_text_metrics(df: DataFrame, text_col: Column | str) -> DataFrame:
    """Add the ``TEXT_METRICS`` computed over each full text; all are 0 for null or blank text.

    ``word_chars`` counts the code points in words and ``n_symbols`` counts those in ``SYMBOLS``.
    ``n_lines`` counts non-blank lines and ``n_dup_lines`` counts those that duplicate an earlier
    line. ``n_repeat_words`` counts the words in any word trigram that occurs more than once.
    """
    return with_computed_columns(
        df,
        _compute_metrics,
        ", ".join(f"{name} bigint" for name in TEXT_METRICS),
        text_col,
    )
