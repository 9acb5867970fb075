"""License detection by Dice similarity to templates, using only Spark SQL functions.

The scan is a single projection with no shuffles, joins or Python UDFs. The templates are embedded
in the query plan as a literal.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varvelake.functions.arrays import prevent_inlining
from varvelake.llm.frames import unwrap_row, wrap_row
from varvelake.llm.license_templates import TEMPLATES
from varvelake.sources.scratch import create_small_df

# Patterns that split text into paragraphs, lines, and sentences within or across lines.
_PASSAGE_SPLIT_PATTERNS = (
    r"\n[^\p{L}\p{N}\n]*\n",
    r"\n",
    r"(?<=[.!?])\s+|\n",
    r"(?<=[.!?])\s+",
)
_BLOCK_SEPARATOR = "\0"
_WHITESPACE = " \t\r\n"

_COMPILED_TEMPLATES_TYPE = (
    "array<struct<license: string, bigrams: array<string>, fewest: int, most: int>>"
)
_MATCHES_TYPE = (
    "array<struct<shared: int, dice: double, license: string, passage: string>>"
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), body)[0]


def _extract_bigrams(text: Column) -> Column:
    """Extract word bigrams, ignoring case and punctuation and treating "licence" as "license"."""
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))

    def to_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.transform(
            next_words, lambda word, index: F.concat(words[index], F.lit(" "), word)
        )

    return _let(
        F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0), to_bigrams
    )


def _compile(
    spark: SparkSession, templates: Sequence[tuple[str, str]], threshold: float
) -> list[dict]:
    """Return each template's bigrams and the min and max bigram count of a matching passage."""
    records = [{"license": name, "text": text} for name, text in templates]
    templates_df = create_small_df(spark, records, "license string, text string")
    bigram_rows = templates_df.select(
        "license", F.array_distinct(_extract_bigrams(F.col("text")))
    ).collect()
    min_size_ratio = threshold / (2 - threshold)
    return [
        {
            "license": name,
            "bigrams": bigrams,
            "fewest": math.ceil(len(bigrams) * min_size_ratio - 1e-9),
            "most": math.floor(len(bigrams) / min_size_ratio + 1e-9),
        }
        for name, bigrams in bigram_rows
        if bigrams
    ]


def _select_prefilter_bigrams(compiled_templates: list[dict]) -> list[str]:
    """Select bigrams such that every matching passage contains at least one.

    A match shares at least ``fewest`` bigrams with its template, so any ``fewest - 1`` can be
    dropped safely. The shortest are dropped because they are the most common in unrelated text.
    """
    by_length = [
        (sorted(template["bigrams"], key=len), template["fewest"])
        for template in compiled_templates
    ]
    return sorted(
        {
            bigram
            for bigrams, min_overlap in by_length
            for bigram in bigrams[min_overlap - 1 :]
        }
    )


def _extract_license_blocks(text: Column, known_bigrams: list[str]) -> Column:
    """Extract blocks of consecutive lines that consist mostly of template bigrams.

    This separates a multi-paragraph license from the surrounding code or prose. Lines with fewer
    than two words do not end a block.
    """

    def is_license_like(bigrams: Column) -> Column:
        matched_bigrams = F.filter(bigrams, lambda bigram: bigram.isin(known_bigrams))
        return 2 * F.size(matched_bigrams) >= F.size(bigrams)

    def mask_unrelated_line(line: Column) -> Column:
        return F.when(_let(_extract_bigrams(line), is_license_like), line).otherwise(
            _BLOCK_SEPARATOR
        )

    return F.split(
        F.array_join(F.transform(F.split(text, "\n"), mask_unrelated_line), "\n"),
        _BLOCK_SEPARATOR,
    )


def _find_best_match(passage: Column, templates: Column) -> Column:
    def select_best_template(bigrams: Column) -> Column:
        bigram_count = F.size(bigrams)

        def score_template(template: Column) -> Column:
            return _let(
                F.size(F.array_intersect(bigrams, template["bigrams"])),
                lambda overlap: F.struct(
                    (2 * overlap / (bigram_count + F.size(template["bigrams"]))).alias(
                        "dice"
                    ),
                    overlap.alias("shared"),
                    template["license"].alias("license"),
                ),
            )

        candidates = F.filter(
            templates,
            lambda template: bigram_count.between(template["fewest"], template["most"]),
        )
        return F.array_max(F.transform(candidates, score_template))

    return _let(
        _let(F.array_distinct(_extract_bigrams(passage)), select_best_template),
        lambda best: F.struct(best["shared"], best["dice"], best["license"], passage),
    )


def scan_licenses(
    documents_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add columns describing the license statements found in each ``text``.

    Candidate passages are the full text and its paragraphs, lines, sentences and blocks of
    license-like lines. Each is compared with the templates, given as (license name, text) pairs,
    whose size allows a match. A passage matches the most similar template if the Dice coefficient
    of their word bigram sets is at least ``threshold``.

    ``matches`` lists the matching passages by descending ``shared`` bigram count, with ties broken
    by coefficient and then license name, both descending. ``license`` and ``dice`` come from the
    top match, and ``licenses`` holds the sorted distinct names. Text with no match, including null
    or empty text, gets nulls and empty arrays. All input rows and columns are preserved, except
    that columns with these names are overwritten.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the similarity threshold must be above 0 and at most 1")
    compiled_templates = _compile(documents_df.sparkSession, templates, threshold)
    templates_col = F.from_json(
        F.lit(json.dumps(compiled_templates)), _COMPILED_TEMPLATES_TYPE
    )
    prefilter_bigrams = _select_prefilter_bigrams(compiled_templates)
    known_bigrams = sorted(
        {bigram for template in compiled_templates for bigram in template["bigrams"]}
    )

    text = F.coalesce("row.text", F.lit(""))
    splits = [F.split(text, pattern) for pattern in _PASSAGE_SPLIT_PATTERNS]
    passages = F.concat(
        F.array(text), *splits, _extract_license_blocks(text, known_bigrams)
    )
    trimmed = F.transform(
        passages, lambda passage: F.btrim(passage, F.lit(_WHITESPACE))
    )
    best_matches = F.transform(
        F.array_distinct(trimmed),
        lambda passage: _find_best_match(passage, templates_col),
    )
    accepted_matches = F.filter(
        best_matches.cast(_MATCHES_TYPE), lambda match: match["dice"] >= threshold
    )
    passes_prefilter = F.exists(
        _extract_bigrams(text), lambda bigram: bigram.isin(prefilter_bigrams)
    )
    matches = F.when(
        passes_prefilter, F.sort_array(accepted_matches, asc=False)
    ).otherwise(F.array())

    scanned_df = wrap_row(documents_df).withColumn("matches", prevent_inlining(matches))
    return unwrap_row(
        scanned_df,
        license=F.get("matches", 0)["license"],
        dice=F.get("matches", 0)["dice"],
        licenses=F.array_sort(F.array_distinct("matches.license")),
        matches=F.col("matches"),
    )
