"""Quality rules with cutoffs calibrated to bound the false rejection rate.

``calibrate_cutoffs`` learns per-stratum cutoffs from a labelled holdout set; ``apply_rules``
evaluates documents against them in a single pass. Both apply two fixed base rules first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varvelake.functions.arrays import numeric_array_literal
from varvelake.functions.names import quoted_col
from varvelake.llm.frames import unwrap_row, wrap_row
from varvelake.llm.risk_control import choose_setting, min_sample_size
from varvelake.llm.tasks import Columns, stored, with_computed_columns
from varvelake.llm.text_measures import TEXT_METRICS, with_text_metrics
from varvelake.operators.joins import broadcast_if_small, lookup_join

MIN_WORDS = 50
MAX_REPEATED_PCT = 50
NUM_CUTOFF_LEVELS = 24

_CUTOFF_SCHEMA = (
    "cutoffs map<string, double>, n_good bigint, n_bad bigint, good_rejected bigint, "
    "bad_rejected bigint, false_rejection_bound double"
)


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects a text based on the ratio of two of its ``TEXT_METRICS``.

    Candidate cutoffs range from ``lenient`` to ``strict``, which must both be positive. The rule
    rejects high ratios if ``strict < lenient``, and low ratios otherwise.
    """

    name: str
    count: str
    per: str
    lenient: float
    strict: float

    def ladder(self) -> list[float]:
        return np.geomspace(self.lenient, self.strict, NUM_CUTOFF_LEVELS).tolist()

    def rejects(self, cutoff: Column) -> Column:
        ratio = F.try_divide(self.count, self.per)
        return ratio > cutoff if self.strict < self.lenient else ratio < cutoff


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", lenient=1.0, strict=0.05),
    QualityRule("long_words", "word_chars", "n_words", lenient=20.0, strict=7.0),
    QualityRule("short_words", "word_chars", "n_words", lenient=1.5, strict=3.5),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", lenient=0.9, strict=0.3),
    QualityRule("repeated_words", "n_repeat_words", "n_words", lenient=0.5, strict=0.3),
)


def _fails_base_rules() -> Column:
    word_count = F.col("n_words")
    return (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * word_count
    )


def _build_rule_chains(rules: Sequence[QualityRule]) -> list[Sequence[QualityRule]]:
    """Return the rule subsets to tighten together: single rules, leave-one-out, and all rules."""
    singletons = [(rule,) for rule in rules]
    leave_one_out = [tuple(other for other in rules if other != rule) for rule in rules]
    return list(
        dict.fromkeys(filter(None, [*singletons, *leave_one_out, tuple(rules)]))
    )


def _first_rejecting_level(rule: QualityRule) -> Column:
    cutoff_grid = numeric_array_literal(rule.ladder(), "double")
    return F.size(F.filter(cutoff_grid, lambda cutoff: ~rule.rejects(cutoff)))


def _select_cutoffs(
    chains: list[Sequence[QualityRule]],
    max_rate: float,
    alpha: float,
    histograms: pa.Array,
) -> Columns:
    results = []
    for histogram in histograms.to_pylist():
        counts = np.zeros((2, len(chains), NUM_CUTOFF_LEVELS + 1), np.int64)
        for bucket in histogram:
            counts[int(bucket["is_good"]), bucket["chain"], bucket["level"]] = bucket[
                "count"
            ]
        bad_rejected, good_rejected = counts.cumsum(axis=2)
        totals = int(good_rejected[0, -1]), int(bad_rejected[0, -1])
        setting = choose_setting(
            good_rejected[:, :-1], bad_rejected[:, :-1], totals[0], max_rate, alpha
        )
        if setting is None:
            results.append(([], *totals, 0, 0, 0.0))
        else:
            index = setting.chain, setting.level
            cutoffs = [
                (rule.name, rule.ladder()[setting.level])
                for rule in chains[setting.chain]
            ]
            results.append(
                (
                    cutoffs,
                    *totals,
                    good_rejected[index],
                    bad_rejected[index],
                    setting.bound,
                )
            )
    return list(zip(*results))


def calibrate_cutoffs(
    documents: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return a materialized table of per-stratum ``cutoffs`` by rule name, with calibration stats.

    With probability ``confidence``, simultaneously across all strata, the combined rules reject
    at most a fraction ``max_false_rejection`` of the good documents that pass the base rules.
    This assumes the labelled documents are a random sample. A stratum with too few good examples
    to certify the bound gets no cutoffs: the defaults require 106 for one stratum and 151 each
    for ten. Strata too small to certify it even on their own are excluded from the stratum count
    (Tarone's correction).

    ``labels`` has columns ``doc_id`` and ``quality`` (1 for good, 0 for bad); all rows are used.
    Null labels are ignored, and a document with conflicting labels counts as good. Duplicate
    documents count as one example. Null is treated as a regular stratum.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError(
            "the false rejection rate and the confidence must be between 0 and 1"
        )
    doc_labels = labels.filter("quality is not null").groupBy("doc_id")
    doc_labels = stored(doc_labels.agg((F.max("quality") > 0).alias("is_good")))
    texts = documents.select(
        "doc_id", "text", quoted_col(stratum_col).cast("string").alias("stratum")
    )
    examples = (
        with_text_metrics(texts.join(broadcast_if_small(doc_labels), "doc_id"), "text")
        .filter(~_fails_base_rules())
        .select(
            "doc_id", "stratum", "is_good", F.array(*map(_first_rejecting_level, rules))
        )
        .toDF("doc_id", "stratum", "is_good", "levels")
        .distinct()
    )
    chains = _build_rule_chains(rules)
    chain_levels = [
        F.array_min(F.array(*[F.col("levels")[rules.index(rule)] for rule in chain]))
        for chain in chains
    ]
    histogram = F.collect_list(F.struct("is_good", "chain", "level", "count"))
    trials = F.sum(F.when(F.col("is_good") & (F.col("chain") == 0), F.col("count")))
    histograms = stored(
        examples.select(
            "*", F.posexplode(F.array(*chain_levels)).alias("chain", "level")
        )
        .groupBy("stratum", "is_good", "chain", "level")
        .count()
        .groupBy("stratum")
        .agg(histogram.alias("histogram"), trials.alias("trials"))
    )
    min_trials = min_sample_size(max_false_rejection, (1 - confidence) / len(chains))
    stratum_alpha = (1 - confidence) / max(
        1, histograms.filter(F.col("trials") >= min_trials).count()
    )
    select_fn = partial(_select_cutoffs, chains, max_false_rejection, stratum_alpha)
    cutoffs = with_computed_columns(histograms, select_fn, _CUTOFF_SCHEMA, "histogram")
    return stored(cutoffs.drop("histogram", "trials"))


def apply_rules(
    documents: DataFrame,
    cutoffs: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Add the ``TEXT_METRICS`` and quality rule results for each row's ``text``.

    ``base_failed`` is true if the text has fewer than ``MIN_WORDS`` words, or if more than
    ``MAX_REPEATED_PCT`` percent of them are repeated. ``failed_rules`` lists the rules whose
    cutoff it violates; a ratio equal to the cutoff passes. ``kept`` is true if no rule fails.

    Null or blank text fails the base rules. Only the base rules apply to a stratum without
    cutoffs. All rows and columns are preserved, except columns overwritten by the added ones.
    """
    stratum_key = F.col("row").getField(stratum_col).cast("string")
    wrapped = wrap_row(documents).withColumn("stratum", stratum_key)
    with_cutoffs = lookup_join(wrapped, cutoffs.select("stratum", "cutoffs"), "stratum")
    failures = [
        F.when(rule.rejects(F.try_element_at("cutoffs", F.lit(rule.name))), rule.name)
        for rule in rules
    ]
    failed_rules = F.array_compact(F.array(*failures))
    return unwrap_row(
        with_text_metrics(with_cutoffs, "row.text"),
        *TEXT_METRICS,
        base_failed=_fails_base_rules(),
        failed_rules=failed_rules,
        kept=~_fails_base_rules() & (F.size(failed_rules) == 0),
    )
