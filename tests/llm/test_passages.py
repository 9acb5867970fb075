from __future__ import annotations

import re
from itertools import combinations

import pytest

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
from varvelake.llm.passages import remove_duplicate_passages


def brute_force_removals(texts: dict[int, str]) -> dict[int, set[int]]:
    """Return the indices of the words to remove from each document."""
    removed = {doc_id: set() for doc_id in texts}
    first_doc_by_window = {}
    paragraphs = {}
    for doc_id, text in sorted(texts.items()):
        words, position = text.split(), 0
        for i in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(tuple(words[i : i + 50]), doc_id)
                < doc_id
            ):
                removed[doc_id].update(range(i, i + 50))
        for line in map(str.split, text.split("\n")):
            if len(line) >= 50:
                shingles = {tuple(line[i : i + 5]) for i in range(len(line) - 4)}
                paragraphs[doc_id, position, position + len(line)] = shingles
            position += len(line)
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(paragraphs.items(), 2)
        if len(left & right) / len(left | right) >= 0.8
    ]
    for (doc_id, start, end), (first_doc_id, _, _) in brute_force_components(
        paragraphs, edges
    ).items():
        if first_doc_id < doc_id:
            removed[doc_id].update(range(start, end))
    return removed


@pytest.mark.parametrize("block_size", [1_000_000, 800], ids=["whole", "in blocks"])
def test_removals_match_brute_force(spark, block_size):
    paragraph = random_words(98, "paragraph")
    quotation = random_words(120, "quotation")
    texts = {}
    for i in range(90):
        lines = [
            random_text(10 + 7 * (i % 9), (i, line_index)) for line_index in range(3)
        ]
        if i % 3 == 0:
            lines.insert(i % 4, replace_random_words(paragraph, i % 4, i))
        if i % 3 == 1:
            excerpt = quotation[i % 50 :][: 45 + i % 11]
            lines[1] += (
                " " + " ".join(excerpt[:20]) + "\n" + " ".join(excerpt[20:]) + " end."
            )
        texts[(37 * i) % 101 - 50] = "\n".join(lines)
    expected = brute_force_removals(texts)
    assert 25 < sum(map(bool, expected.values())) < 55

    actual = index_by_id(
        remove_duplicate_passages(
            create_df(spark, texts.items()), block_size=block_size
        )
    )
    for doc_id, text in texts.items():
        row, words = actual[doc_id], list(re.finditer(r"\S+", text))
        expected_words = [
            word[0] for i, word in enumerate(words) if i not in expected[doc_id]
        ]
        removed_indices = {
            i
            for i, word in enumerate(words)
            for span in row["removed"]
            if span["start"] <= word.start() and word.end() <= span["end"]
        }
        assert (
            row["text"].split() == expected_words
            and removed_indices == expected[doc_id]
        )
        assert row["n_removed_words"] == len(removed_indices) and (
            removed_indices or row["text"] == text
        )


def test_removal_boundaries_and_edge_case_rows(spark):
    text_50 = random_text(50, "fifty")
    text_49 = random_text(49, "short")
    long_text = random_text(50_000, "long")
    self_repeating = "\n".join([random_text(60, "own")] * 2)
    suffix = random_text(20, 2)
    remainder = random_text(20, 3)
    cases = [
        (1, f"{text_50}\n{text_49}", f"{text_50}\n{text_49}"),
        (2, f"before {text_50} {suffix}", f"before {suffix}"),
        (2, f"before {text_50} {suffix}", f"before {suffix}"),
        (2, "another text under the same id", "another text under the same id"),
        (3, f"é\n\n{text_50} {remainder}", f"é\n\n{remainder}"),
        (4, f" nearly {text_50}\n", ""),
        (5, f"x {text_49} y", f"x {text_49} y"),
        (6, self_repeating, self_repeating),
        (7, None, None),
        (8, "", ""),
        (9, long_text, long_text),
        (10, f"title\n{long_text}\nfooter", "title\nfooter"),
        (None, text_50, text_50),
    ]
    schema = f"{TEXT_SCHEMA}, spans int, text_hash int, removed int"
    df = create_df(
        spark, [(doc_id, text, 1, 2, 3) for doc_id, text, _ in cases], schema
    )
    result_df = remove_duplicate_passages(df).select(
        "doc_id", "text", "spans", "text_hash"
    )
    assert_rows_equal(result_df, [(doc_id, text, 1, 2) for doc_id, _, text in cases])


def test_duplicate_rows_are_processed_once_and_all_updated(spark, monkeypatch):
    passage = random_text(60, "passage")
    unique_text = random_text(30, "own")
    limit_partition_rows(monkeypatch, 100)
    rows = [(1, passage), *[(2, f"{unique_text}\n{passage}")] * 500]
    result_df = remove_duplicate_passages(create_df(spark, rows))
    assert_rows_equal(
        result_df.select("doc_id", "text"), [(1, passage), *[(2, unique_text)] * 500]
    )


def test_empty_table(spark):
    assert_rows_equal(remove_duplicate_passages(create_df(spark, [])), [])
