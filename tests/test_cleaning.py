from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from varvelake.errors import DiscardLimitExceededError
from varvelake.operators.cleaning import (
    Deduplicate,
    Discard,
    Rewrite,
    clean_with_audit,
    cached_audit,
    apply_cleaning_steps,
    label_discards,
)
from varvelake.operators.dedup import keep_first, keep_latest, deduplicate
from varvelake.operators.quality import (
    step_row_counts,
    discard_log,
    enforce_discard_limit,
    quality_summary,
)


@pytest.fixture
def rows(spark):
    values = [("a", 0.0), ("a", 2.0), ("a", 4.0), ("A", 5.0), (None, None), (None, 1.0)]
    numbered_rows = [(n, *value) for n, value in enumerate(values, start=1)]
    return spark.createDataFrame(numbered_rows, "n int, key string, x double")


@pytest.fixture
def steps(spark):
    """Order-dependent cleaning steps: without the first discard, the rewrite divides by zero."""
    return [
        Discard("zero", F.col("x") == 0),
        Deduplicate("repeat", keep_first(["key"], ["n"])),
        Rewrite({"key": F.upper("key"), "x": 1 / F.col("x")}),
        Discard("negative", F.col("x") < 0),
        Deduplicate("spelling", keep_latest(["key"], ["n"])),
    ]


def test_cleaned_rows_audit_counts_and_discard_labels_are_consistent(rows, steps):
    expected_rows = [(4, "A", 0.2), (5, None, None)]
    assert_rows_equal(apply_cleaning_steps(rows, steps), expected_rows)
    with cached_audit(rows, steps) as audit:
        assert_rows_equal(audit.rows, expected_rows)
        assert_rows_equal(
            step_row_counts(audit).drop("dropped_pct"),
            [
                (1, "zero", 6, 5, 1),
                (2, "repeat", 5, 3, 2),
                (3, "negative", 3, 3, 0),
                (4, "spelling", 3, 2, 1),
            ],
        )
        assert_rows_equal(
            discard_log(audit),
            [(1, "zero", 1, 16.67), (2, "repeat", 2, 33.33), (4, "spelling", 1, 16.67)],
        )
    assert_rows_equal(
        label_discards(rows, steps, "reason"),
        [
            (1, "a", 0.0, "zero"),
            (2, "A", 0.5, "spelling"),
            (3, "a", 4.0, "repeat"),
            (6, None, 1.0, "repeat"),
            *[(*row, None) for row in expected_rows],
        ],
    )


def test_cleaning_without_steps_discards_nothing(rows):
    assert_rows_equal(
        quality_summary(clean_with_audit(rows, [])), [(6, 6, 0, 0.0, 30, "APROVADO")]
    )
    assert discard_log(clean_with_audit(rows, [])).isEmpty()


def test_rejects_duplicate_discard_reasons(rows, steps):
    with pytest.raises(ValueError, match="reason of its own"):
        clean_with_audit(rows, steps + steps)


@pytest.mark.parametrize(
    ("total", "discarded", "passes"),
    [
        (100, 30, True),
        (100, 31, False),
        (100_000, 30_005, True),
        (100_000, 30_006, False),
        (0, 0, False),
    ],
)
def test_discard_limit_uses_rounded_percentage(spark, total, discarded, passes):
    audit = clean_with_audit(
        spark.range(total), [Discard("low", F.col("id") < discarded)]
    )
    summary = quality_summary(audit).first()
    if passes:
        enforce_discard_limit(summary)
    else:
        with pytest.raises(DiscardLimitExceededError, match="limit: 30%"):
            enforce_discard_limit(summary)


def test_deduplicate_breaks_ties_by_content_regardless_of_partitioning(spark):
    duplicates = [("k", 1, name) for name in "cadb"]
    tied_df = spark.createDataFrame(duplicates, "key string, n int, name string")
    for num_partitions in (1, 3):
        latest_df = deduplicate(
            tied_df.repartition(num_partitions), keep_latest(["key"], ["n"]), "copies"
        )
        assert_rows_equal(latest_df, [("k", 1, "d", 4)])
