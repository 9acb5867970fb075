from __future__ import annotations

import random
import re

import pytest

from tests.llm.support import (
    TEXT_SCHEMA,
    index_by_id,
    replace_random_words,
    create_df,
    random_text,
)
from tests.support import assert_rows_equal, get_physical_plan
from varvelake.llm import license_templates as wordings
from varvelake.llm.licenses import scan_licenses
from varvelake.llm.queries import document_licenses
from varvelake.llm.tables import read_corpus_table


def bigrams(text: str) -> set[tuple[str, str]]:
    words = re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))
    return set(zip(words, words[1:]))


def test_pruning_has_no_false_negatives(spark):
    rng = random.Random(0)
    template_bigrams = [bigrams(text) for _, text in wordings.TEMPLATES]
    texts = []
    for doc_id, (_, license_text) in enumerate(
        [*wordings.TEMPLATES, *wordings.TEMPLATES[:15] * 8]
    ):
        words = re.findall(r"\w+", license_text)
        truncated = words[: round(len(words) * rng.uniform(0.6, 1.2))]
        padding = random_text(round(len(words) * rng.choice([0, 0, 0.2, 0.5])), doc_id)
        texts.append(
            f"{replace_random_words(truncated, len(words) // rng.randint(9, 40), doc_id)} {padding}"
        )
    actual = index_by_id(scan_licenses(create_df(spark, enumerate(texts))))

    best_scores = [
        max(
            2 * len(doc & template) / (len(doc) + len(template))
            for template in template_bigrams
        )
        for doc in map(bigrams, texts)
    ]
    assert 0.25 < sum(dice >= 0.8 for dice in best_scores) / len(best_scores) < 0.9
    for doc_id, dice in enumerate(best_scores):
        assert actual[doc_id]["dice"] == (pytest.approx(dice) if dice >= 0.8 else None)


def test_detects_license_statements_at_any_position(spark):
    filler = random_text(300, "filler")
    mit_header = "\n".join(f"# {line}" for line in wordings.MIT.splitlines())
    bsd = [wordings.BSD_TWO_CLAUSES, wordings.BSD_THIRD_CLAUSE, wordings.BSD_DISCLAIMER]
    reserved = "LicenseRef-All-Rights-Reserved"
    cases = [
        (f"{filler}\nRELEASED under the MIT licence!\n{filler}", "MIT", ["MIT"]),
        (
            f"{filler}. Licensed under CC BY-NC 4.0. {filler}",
            "CC-BY-NC-4.0",
            ["CC-BY-NC-4.0"],
        ),
        (
            "Hi. Licensed under the Apache\nLicense, Version 2.0.",
            "Apache-2.0",
            ["Apache-2.0"],
        ),
        (f"{mit_header}\n\n{filler}", "MIT", ["MIT"]),
        (
            "\n\n".join(["All rights reserved.", *bsd]),
            "BSD-3-Clause",
            ["BSD-3-Clause", reserved],
        ),
        ("\n\n".join(bsd[::2]), "BSD-2-Clause", ["BSD-2-Clause"]),
        (
            f"{random_text(100_000, 'long')}\n// SPDX-License-Identifier: GPL-2.0",
            "GPL-2.0",
            ["GPL-2.0"],
        ),
        (
            "She was released under the terms of her bail, and reserved all rights.",
            None,
            [],
        ),
        ("", None, []),
        ("", None, []),
        (None, None, []),
    ]
    schema = f"{TEXT_SCHEMA}, matches int, license int"
    df = create_df(spark, [(None, text, 1, 2) for text, _, _ in cases], schema)
    assert_rows_equal(scan_licenses(df).select("text", "license", "licenses"), cases)
    assert_rows_equal(scan_licenses(create_df(spark, [])), [])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_detects_multi_paragraph_license_in_source_file(spark, line_end):
    code = [random_text(8, line) for line in range(60)]
    license_text = f"{wordings.BSD_TWO_CLAUSES}\n\n{wordings.BSD_DISCLAIMER}"
    header = [f" * {line}" for line in license_text.splitlines()]
    files = [["/*", *header, " */", *code], [*code[:30], *header, *code[30:]]]
    actual = scan_licenses(create_df(spark, enumerate(map(line_end.join, files))))
    assert_rows_equal(actual.select("licenses", "dice"), [(["BSD-2-Clause"], 1.0)] * 2)


def test_license_scan_avoids_python_udfs_and_shuffles(spark, larger_sample_dir):
    scan_df = scan_licenses(read_corpus_table(spark, larger_sample_dir, "documents"))
    assert not re.search("Python|Arrow|Exchange|Join", get_physical_plan(scan_df))
    result = document_licenses(spark, larger_sample_dir)
    assert not re.search("Python|Arrow|Join", get_physical_plan(result))
    assert {"MIT", "Apache-2.0", "GPL-3.0"} < {
        row["license"] for row in index_by_id(result).values()
    }
