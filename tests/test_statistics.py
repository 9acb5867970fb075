"""Test exact statistics against NumPy and approximate statistics against their error bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    frame,
    measure_peak_task_usage,
    get_physical_plan,
    run_sql,
    to_tuples,
)
from varvelake.operators import dictionary, quantiles, statistics
from varvelake.operators.dictionary import exact_profile
from varvelake.operators.sketches import sketched_quantiles
from varvelake.queries import dashboard, features, mart


def create_amounts_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "valor double")


@pytest.mark.parametrize("size", [1, 2, 5, 2_000, 30_001])
@pytest.mark.usefixtures("as_if_huge")
def test_describe_is_exact(spark, size):
    rng = np.random.default_rng(size)
    values = np.where(rng.random(size) < 1 / 3, 1.0, rng.lognormal(size=size))
    summary_df = statistics.describe(
        create_amounts_df(spark, [*values.tolist(), None, NAN])
    )
    stddev = values.std(ddof=1) if size > 1 else None
    expected_quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1]).tolist()
    assert_rows_equal(
        summary_df,
        [("valor", size + 2, 1, size, values.mean(), stddev, *expected_quantiles)],
    )


def test_quantiles_are_exact_for_large_and_sparse_columns(spark):
    size = 1_000_001
    probabilities = [0, 0.001, 0.25, 0.5, 1]
    df = spark.range(size).selectExpr(
        "double(id * id % 99991) AS dense",
        "double(if(id IN (5, 8), id, NULL)) AS sparse",
    )
    actual = quantiles.exact_quantiles(df, {"dense": size, "sparse": 2}, probabilities)
    assert actual == {
        "dense": pytest.approx(
            np.quantile(np.arange(size) ** 2 % 99991, probabilities), rel=1e-12
        ),
        "sparse": pytest.approx(np.quantile([5, 8], probabilities), rel=1e-12),
    }


def test_profile_supports_wide_tables_with_mixed_types(spark):
    int_exprs = [f"int(id % {modulus}) AS c{modulus}" for modulus in range(1, 101)]
    df = spark.range(200).selectExpr(
        *int_exprs, "id > 0 AS flag", "DATE '2024-02-29' AS day"
    )
    expected = [
        (f"c{n}", "int", 200, 0, n, 0.0, n - 1.0, None, None) for n in range(1, 101)
    ]
    expected.append(("flag", "boolean", 200, 0, 2, None, None, "false", "true"))
    expected.append(("day", "date", 200, 0, 1, None, None, "2024-02-29", "2024-02-29"))
    assert_rows_equal(exact_profile(df), expected)


def test_profile_task_memory_is_bounded_as_cardinality_grows(spark):
    def measure_peak_memory(size: int) -> int:
        keys_df = spark.range(size, numPartitions=1)
        expected = [("id", "bigint", size, 0, size, 0.0, size - 1.0, None, None)]
        return measure_peak_task_usage(
            spark, lambda: assert_rows_equal(exact_profile(keys_df), expected)
        )[0]

    assert measure_peak_memory(8_000_000) <= 1.5 * measure_peak_memory(2_500_000)


def test_profile_avoids_task_skew_on_frequent_values(spark, monkeypatch):
    monkeypatch.setattr(dictionary, "_TASK_BYTES", 200_000)
    monkeypatch.setattr(dictionary, "_SAMPLE_BYTES", 50_000)
    df = spark.range(90_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN 7 END AS id"
    )
    expected = [("id", "bigint", 90_000, 30_000, 30_001, 0.0, 89_997.0, None, None)]
    _, max_task_rows = measure_peak_task_usage(
        spark, lambda: assert_rows_equal(exact_profile(df), expected)
    )
    assert max_task_rows < 3_000


@pytest.mark.parametrize(
    ("task_bytes", "sample_bytes"), [(10**9, 10**8), (5_000, 2_000), (5_000, 0)]
)
def test_profile_is_independent_of_task_and_sample_size(
    spark, monkeypatch, task_bytes, sample_bytes
):
    monkeypatch.setattr(dictionary, "_TASK_BYTES", task_bytes)
    monkeypatch.setattr(dictionary, "_SAMPLE_BYTES", sample_bytes)
    df = spark.range(200).selectExpr(
        "double(array('-0.0', '0.0', 'NaN', 'Infinity', NULL)[id % 5]) AS value",
        "array('', 'a', 'A', 'a ', NULL)[id % 5] AS `a.b`",
        "array(id % 2, NULL) AS count",
        "if(id < 100, 'a', string(id)) AS place",
        "string(NULL) AS empty",
        "NULL AS untyped",
    )
    assert to_tuples(exact_profile(df)) == [
        ("value", "double", 200, 80, 2, 0.0, INF, None, None),
        ("a.b", "string", 200, 40, 4, None, None, "", "a "),
        ("count", "array<bigint>", 200, 0, 2, None, None, "[0, null]", "[1, null]"),
        ("place", "string", 200, 0, 101, None, None, "100", "a"),
        ("empty", "string", 200, 200, 0, None, None, None, None),
        ("untyped", "void", 200, 200, 0, None, None, None, None),
    ]


def test_median_is_exact_when_estimated_bounds_are_wrong(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "_brackets", lambda *_: {"valor": [(10.0, 20.0)]})
    assert (
        statistics.exact_median(
            create_amounts_df(spark, map(float, range(100))), "valor"
        )
        == 49.5
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1.0, 4.0, NAN, None], [(1.0, False), (4.0, False), (2.5, True), (2.5, True)]),
        ([INF, INF, None], [(INF, False), (INF, False), (INF, True)]),
        ([NAN, None], [(None, False), (None, False)]),
    ],
)
def test_imputes_missing_values_with_median(spark, values, expected):
    assert_rows_equal(
        statistics.fill_with_median(
            create_amounts_df(spark, values), "valor", "filled"
        ),
        expected,
    )


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approximate_quartiles_are_within_rank_error_bound(spark, data_dir):
    amounts_by_year = dict(to_tuples(run_sql(dashboard.YEARLY_AMOUNTS_SQL, data_dir)))
    estimates = dashboard.report_quartiles_approx(spark, data_dir).collect()
    assert sorted(row.ano for row in estimates) == sorted(amounts_by_year)
    for row in estimates:
        values = np.array(amounts_by_year[row.ano])
        count = len(amounts_by_year[row.ano])
        assert (row.value_count, row.min_value, row.max_value) == (
            count,
            min(values),
            max(values),
        )
        for name, probability in statistics.QUARTILES.items():
            assert (values < row[name]).sum() <= (probability + 0.001) * count + 1
            assert (values <= row[name]).sum() >= (probability - 0.001) * count - 1


def test_sketches_merge_across_partitions_within_error_bound(spark):
    df = spark.range(2_000_000, numPartitions=50)
    quantiles_df = sketched_quantiles(df, [], F.col("id"), [0.1, 0.5, 0.999], 0.001)
    assert quantiles_df.first().quantiles == pytest.approx(
        [200_000, 1_000_000, 1_998_000], abs=2000
    )
    assert "Coalesce" not in get_physical_plan(quantiles_df)


def test_sketches_handle_infinities_missing_values_and_empty_input(spark):
    values = [("a", value) for value in (-INF, 2.0, INF, NAN, None)] + [(None, NAN)]
    df = frame(spark, values, "group string, value double")
    result_df = sketched_quantiles(df, ["group"], F.col("value"), [0.0, 0.5, 1.0], 0.01)
    assert_rows_equal(
        result_df,
        [("a", 3, 1, -INF, INF, [-INF, 2.0, INF]), (None, 0, 1, None, None, None)],
    )
    empty_input_result_df = sketched_quantiles(
        df.limit(0), [], F.col("value"), [0.5], 0.01
    )
    assert_rows_equal(empty_input_result_df, [(0, 0, None, None, None)])


def test_approximate_ranks_are_monotonic_and_within_error_bound(spark, data_dir):
    exact = dict(to_tuples(run_sql(features.EXACT_RANKS_SQL, data_dir)))
    estimates = features.value_rank_approx(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    pairs = sorted({(exact[row.record_id], row.rank_estimate) for row in estimates})
    exact_ranks, approx_ranks = np.array(pairs).T
    assert len(pairs) == len(set(exact_ranks)), "equal values must get equal estimates"
    assert (
        (np.diff(approx_ranks) >= 0).all()
        and 1 <= approx_ranks[0]
        and approx_ranks[-1] <= len(exact)
    )
    assert np.abs(approx_ranks - exact_ranks).max() <= 0.002 * len(exact) + 1


def test_approximate_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = {
        row[:2]: row[3:6]
        for row in to_tuples(run_sql(mart.COLUMN_PROFILE_SQL, data_dir))
    }
    estimates = to_tuples(mart.dictionary_distinct_approx(spark, data_dir))
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    for table, column, row_count, missing_count, estimate in estimates:
        assert (row_count, missing_count) == exact[table, column][:2]
        assert estimate == pytest.approx(exact[table, column][2], rel=0.05)
        assert estimate <= row_count - missing_count
