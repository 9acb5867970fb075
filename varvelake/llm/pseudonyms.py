"""Replace PII in text with keyed, format-preserving pseudonyms."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varvelake.llm.feistel import FeistelPermuter
from varvelake.llm.frames import unwrap_row, wrap_row
from varvelake.llm.personal_formats import PII_FORMATS, PiiFormat
from varvelake.llm.tasks import Columns, with_computed_columns

# Spark redacts config values from its logs when the key contains "secret".
KEY_SETTING = "spark.varvelake.pseudonymSecret"
INSECURE_DEFAULT_KEY = "public key for trial runs"

_PII_PREFILTER_PATTERN = re.compile("[0-9@]")
_REWRITE_SCHEMA = "rewritten string, pseudonyms array<struct<kind: string, start: bigint, end: bigint>>"

_log = logging.getLogger(__name__)


def get_session_key(spark: SparkSession) -> bytes:
    """Return the key configured in ``KEY_SETTING``, or warn and fall back to the insecure default."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        _log.warning("%s is not set: anyone can undo these pseudonyms", KEY_SETTING)
    return (key or INSECURE_DEFAULT_KEY).encode()


def _find_replacements(
    line: str, formats: Sequence[PiiFormat], permuter: FeistelPermuter
) -> list[tuple[int, int, str, str]]:
    """Return ``(start, end, kind, pseudonym)`` for each valid match in a line, sorted by position."""
    replacements = []
    for pii_format in formats:
        masked_parts, copy_from, position = [], 0, 0
        while match := pii_format.pattern.search(line, position):
            (start, end), pseudonym = match.span(), pii_format.replace(match, permuter)
            if pseudonym is None:
                position = start + 1
                continue
            replacements.append((start, end, pii_format.kind, pseudonym))
            masked_parts += [line[copy_from:start], "\n" * (end - start)]
            copy_from = position = end
        line = "".join([*masked_parts, line[copy_from:]])
    return sorted(replacements)


def rewrite_text(
    text: str, permuter: FeistelPermuter, formats: Sequence[PiiFormat] = PII_FORMATS
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and the kind and span of each replacement."""
    parts = []
    spans = []
    line_start = 0
    copy_from = 0
    length_delta = 0
    for line in text.split("\n"):
        replacements = (
            _find_replacements(line, formats, permuter)
            if _PII_PREFILTER_PATTERN.search(line)
            else []
        )
        for start, end, kind, pseudonym in replacements:
            start, end = line_start + start, line_start + end
            parts += [text[copy_from:start], pseudonym]
            spans.append(
                (kind, start + length_delta, start + length_delta + len(pseudonym))
            )
            copy_from = end
            length_delta = length_delta + len(pseudonym) - (end - start)
        line_start += len(line) + 1
    return "".join([*parts, text[copy_from:]]), spans


def _rewrite(
    permuter: FeistelPermuter, formats: Sequence[PiiFormat], texts: pa.Array
) -> Columns:
    results = [
        rewrite_text(text or "", permuter, formats) for text in texts.to_pylist()
    ]
    return [text if spans else None for text, spans in results], [
        spans for _, spans in results
    ]


def pseudonymize(
    documents: DataFrame,
    key: bytes,
    formats: Sequence[PiiFormat] = PII_FORMATS,
    undo: bool = False,
) -> DataFrame:
    """Pseudonymize the PII in each ``text`` without a shuffle or lookup table.

    Valid card numbers, IBANs, SSNs, phone numbers, IP addresses, email addresses and dates are
    replaced with valid values of the same format. For a given ``key``, the mapping is one-to-one
    and consistent across documents, regardless of punctuation. With ``undo``, the same key restores
    the original values, although a date may gain or lose a leading zero or the suffix of "1er", or
    have its month spelled out.

    Adds or replaces ``pseudonyms``, which holds the kind of each replacement and its zero-based,
    half-open code point range in the new text. All rows and other columns are preserved. Texts
    without PII, including null or empty ones, are unchanged and get an empty list.
    """
    rewrite = partial(_rewrite, FeistelPermuter(key, undo), formats)
    candidate_text = F.when(
        F.col("row.text").rlike(_PII_PREFILTER_PATTERN.pattern),
        F.make_valid_utf8("row.text"),
    )
    rows = with_computed_columns(
        wrap_row(documents), rewrite, _REWRITE_SCHEMA, candidate_text
    )
    return unwrap_row(rows, "pseudonyms", text=F.coalesce("rewritten", "row.text"))
