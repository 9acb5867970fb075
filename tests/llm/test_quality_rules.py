from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    TEXT_SCHEMA,
    index_by_id,
    create_df,
    random_words,
    random_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal
from varvelake.llm.quality_rules import apply_rules, calibrate_cutoffs
from varvelake.llm.queries import quality_verdicts
from varvelake.llm.risk_control import (
    binomial_cdf,
    choose_setting,
    min_sample_size,
    clopper_pearson_upper_bound,
)
from varvelake.llm.text_measures import TEXT_METRICS

DOCUMENTS = f"{TEXT_SCHEMA}, lang string"
LABELS = "doc_id bigint, quality int"


def compute_reference_metrics(text: str | None) -> tuple[int, ...]:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    duplicate_line_count = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        duplicate_line_count,
        len(repeated_indices),
        len(lines),
    )


def test_binomial_bounds_are_exact():
    expected_cdf = sum(math.comb(40, k) * 0.1**k * 0.9 ** (40 - k) for k in range(4))
    assert binomial_cdf(3, 40, 0.1) == pytest.approx(expected_cdf)
    assert clopper_pearson_upper_bound(0, 100, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 100)
    )
    assert clopper_pearson_upper_bound(5, 5, 0.05) == 1
    min_size = min_sample_size(0.05, 0.01)
    assert (
        clopper_pearson_upper_bound(0, min_size, 0.01)
        <= 0.05
        < clopper_pearson_upper_bound(0, min_size - 1, 0.01)
    )


def test_selected_setting_rarely_exceeds_max_false_rejection_rate():
    """Stricter levels always score better here, so only the hypothesis test limits the selection."""
    rng = np.random.default_rng(0)
    rates = np.linspace(0.01, 0.2, 20)
    true_rejections = np.tile(np.arange(1, 21) * 1000, (5, 1))
    selected_rates = []
    for _ in range(400):
        false_rejections = (rng.random((5, 300, 1)) < rates).sum(axis=1)
        setting = choose_setting(false_rejections, true_rejections, 300, 0.095, 0.1)
        assert setting.bound <= 0.095
        selected_rates.append(rates[setting.level])
    assert (
        np.mean(np.array(selected_rates) > 0.095) <= 0.1
        and np.median(selected_rates) >= 0.05
    )


def test_cutoffs_are_calibrated_per_stratum(spark):
    def generate_text(seed: int, symbols_per_word: float) -> str:
        words = random_words(60, seed)
        return " ".join([*words, "#" * round(61 * symbols_per_word)])

    specs = [
        ("prose", 0.0, 1, 200),
        ("prose", 0.3, 0, 20),
        (None, 0.3, 1, 200),
        (None, 1.5, 0, 20),
        ("rare", 0.0, 1, 20),
        ("rare", 1.5, 0, 20),
    ]
    examples = [spec[:3] for spec in specs for _ in range(spec[3])]
    rows = [
        (n, generate_text(n, symbol_ratio), lang)
        for n, (lang, symbol_ratio, _) in enumerate(examples)
    ]
    labels = [(n, quality) for n, (_, _, quality) in enumerate(examples)]
    labels += [(0, 0), (1, None), (10**6, 1)]
    docs_df = create_df(spark, rows, DOCUMENTS)
    cutoffs_df = calibrate_cutoffs(
        docs_df.union(docs_df), create_df(spark, labels, LABELS)
    )

    calibration = index_by_id(cutoffs_df, "stratum")
    assert [calibration[stratum]["n_good"] for stratum in ("prose", None, "rare")] == [
        200,
        200,
        20,
    ]
    symbol_cutoffs = [
        dict(calibration[stratum]["cutoffs"]).get("symbols")
        for stratum in ("prose", None, "rare")
    ]
    assert (
        symbol_cutoffs[0] < 0.29 < symbol_cutoffs[1] < 1.5 and symbol_cutoffs[2] is None
    )
    assert all(row["false_rejection_bound"] <= 0.05 for row in calibration.values())
    expected = [
        (n, quality == 1 or lang == "rare")
        for n, (lang, _, quality) in enumerate(examples)
    ]
    assert_rows_equal(
        apply_rules(docs_df, cutoffs_df).select("doc_id", "kept"), expected
    )


def test_strata_below_min_sample_size_do_not_affect_other_strata(spark):
    good_doc_langs = (
        ["enough"] * 106 + ["one short"] * 105 + [f"tiny {n}" for n in range(50)]
    )
    rows = [(n, random_text(60, n), lang) for n, lang in enumerate(good_doc_langs)]
    rows += [
        (-1 - n, f"{random_text(60, n)} {'#' * 40}", lang)
        for n, lang in enumerate(set(good_doc_langs))
    ]
    labels_df = create_df(spark, [(n, int(n >= 0)) for n, _, _ in rows], LABELS)
    cutoffs_df = calibrate_cutoffs(create_df(spark, rows, DOCUMENTS), labels_df)
    assert_rows_equal(
        cutoffs_df.filter("size(cutoffs) > 0").select("stratum", "n_good"),
        [("enough", 106)],
    )


def test_edge_case_rows_and_empty_tables(spark):
    half_repeated = (
        f"{random_text(15, 'a')} {random_text(30, 'b')} {random_text(15, 'a')}"
    )
    cases = [
        (None, False),
        ("", False),
        (" \n\t\n \n", False),
        ("a a a a\r\na a a a\r\n\n\n<é 語>\x1c\x0b|", False),
        (random_text(49, 0), False),
        (random_text(50, 0), True),
        (random_text(50, 0), True),
        (half_repeated, True),
        (f"{half_repeated} {random_text(15, 'a')}", False),
        (random_text(250_000, "long"), True),
    ]
    empty_cutoffs_df = calibrate_cutoffs(
        create_df(spark, [], DOCUMENTS), create_df(spark, [], LABELS)
    )
    schema = f"{DOCUMENTS}, stratum int, cutoffs int, kept int"
    df = create_df(spark, [(None, text, None, 1, 2, 3) for text, _ in cases], schema)
    result_df = apply_rules(df, empty_cutoffs_df).select(
        "stratum", "cutoffs", "kept", *TEXT_METRICS
    )
    assert_rows_equal(
        result_df,
        [(1, 2, is_kept, *compute_reference_metrics(text)) for text, is_kept in cases],
    )
    assert_rows_equal(
        apply_rules(create_df(spark, [], DOCUMENTS), empty_cutoffs_df), []
    )


def test_verdict_query_rejects_low_quality_and_keeps_good_documents(
    spark, larger_sample_dir
):
    actual = index_by_id(quality_verdicts(spark, larger_sample_dir))
    for document in read_sample_rows(larger_sample_dir, "documents"):
        row = actual[document["doc_id"]]
        assert (
            tuple(row[name] for name in TEXT_METRICS[:5])
            == compute_reference_metrics(document["text"])[:5]
        )
    labels = read_sample_rows(larger_sample_dir, "labels")
    labeled_rows = [(label["quality"], actual[label["doc_id"]]) for label in labels]
    outcomes = Counter(
        (quality, row["kept"])
        for quality, row in labeled_rows
        if not row["base_failed"]
    )
    assert outcomes[0, False] > 0 and outcomes[1, False] <= 0.05 * outcomes[1, True]
