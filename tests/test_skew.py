"""Check that skew-aware operators match their naive versions and spread hot keys across tasks."""

from __future__ import annotations

import bisect
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import INF, NAN, assert_rows_equal, get_physical_plan
from varvelake import settings
from varvelake.operators.features import (
    nulls_last,
    temporal_columns,
    with_temporal_features,
)
from varvelake.operators.joins import lookup_join, measure_bytes
from varvelake.operators.ranking import with_global_rank, with_running_totals
from varvelake.operators.search import with_count_at_most
from varvelake.operators.skew import IS_CONTEXT, SLICE, assign_slices, hot_key_condition
from varvelake.sources.scratch import materialize


@pytest.fixture(scope="module")
def skewed(spark):
    """Build skewed rows: about 1/3 share key 1 and its text, 1/6 have null keys, 1/3 tie on value."""
    rng = random.Random(0)
    rows = []
    for row_id in range(3_000):
        key = rng.choice([1, 1, None, *rng.sample(range(2, 400), 3)])
        text = "same" if key == 1 else rng.choice([None, "", 'a"\\', "é", "📦"])
        timestamp = datetime(2024, 1, 1) + timedelta(microseconds=rng.randint(0, 2_000))
        value = rng.choice(
            [5.0, rng.random(), rng.choice([None, NAN, INF, -INF, 0.0, -0.0])]
        )
        rows.append((row_id, key, text, timestamp, value))
    schema = "n int, key int, text string, moment timestamp_ntz, value double"
    return materialize(spark.createDataFrame(rows, schema))


@pytest.mark.parametrize("length", [0, 1, 7, 8, 9, 5_000])
def test_binary_search_matches_bisect_right(spark, length):
    sorted_values = [index // 2 * 2 for index in range(length)]
    result_df = with_count_at_most(
        spark.range(-1, length + 1), "id", list(map(str, sorted_values)), "n"
    )
    expected = [
        (probe, bisect.bisect_right(sorted_values, probe))
        for probe in range(-1, length + 1)
    ]
    assert_rows_equal(result_df.filter("n >= 0"), expected)


@pytest.mark.parametrize("shuffle_width", [8, 40, 400])
@pytest.mark.usefixtures("as_if_huge")
def test_sliced_windows_match_unsliced_window(skewed, configure, shuffle_width):
    configure("spark.sql.shuffle.partitions", shuffle_width)
    configure(settings.MIN_SLICE_ROWS, 1)
    order_by = [*nulls_last(F.col("text")), "moment", "n"]
    window = Window.partitionBy("key").orderBy(*order_by)
    expected_df = skewed.withColumns(temporal_columns(window, ["key"], "n"))
    assert_rows_equal(
        with_temporal_features(skewed, ["key"], order_by, "n"), expected_df
    )


def test_hot_key_is_split_into_balanced_slices_with_low_overlap(spark, configure):
    configure(settings.MIN_SLICE_ROWS, 1)
    row_count = 300_000
    df = spark.range(row_count).selectExpr("id", "if(id % 3 = 0, -1, id div 30) AS key")
    sliced_df = assign_slices(df, ["key"], ["id"], overlap=7)
    max_slice_rows = (
        sliced_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
    )
    assert (
        max_slice_rows
        < 1.5 * settings.get_rows_per_slice(spark, row_count)
        < row_count / 20
    )
    assert 0 < sliced_df.filter(IS_CONTEXT).count() < row_count / 50

    hot_key_df = with_temporal_features(df, ["key"], ["id"], "id").filter(
        "key = -1 AND id >= 21"
    )
    assert (
        hot_key_df.filter("lag_7d = id - 21 AND media_movel_7d = id - 9").count()
        == row_count / 3 - 7
    )


@pytest.mark.usefixtures("as_if_huge")
def test_hot_key_condition_matches_only_hot_keys(skewed):
    is_hot = hot_key_condition(skewed, "key")
    assert_rows_equal(skewed.filter(is_hot).select("key").distinct(), [(1,), (None,)])
    assert skewed.filter(is_hot.isNull()).isEmpty()
    assert hot_key_condition(skewed, "n") is None


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.usefixtures("as_if_huge")
def test_large_lookup_join_broadcasts_hot_keys_and_shuffles_the_rest(
    spark, skewed, how
):
    lookup_df = spark.range(1, 200).selectExpr(
        "int(id) AS key", "repeat('x', id) AS name"
    )
    joined_df = lookup_join(skewed, lookup_df, "key", how)
    assert "SortMergeJoin" in get_physical_plan(
        joined_df
    ) and "BroadcastHashJoin" in get_physical_plan(joined_df)
    assert_rows_equal(
        joined_df, skewed.join(lookup_df, "key", how).select(joined_df.columns)
    )


@pytest.mark.usefixtures("as_if_huge")
def test_shuffled_lookup_join_distributes_identical_rows_across_partitions(
    spark, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(0, 90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 7, id) AS key"
    )
    joined_df = lookup_join(
        df, spark.range(90_000).selectExpr("id AS key", "-id AS found"), "key"
    )
    assert joined_df.filter("found = -key").count() == 90_000
    partition_ids_df = joined_df.select("key", F.spark_partition_id().alias("task"))
    row_counts = [
        row[1]
        for row in partition_ids_df.filter("key = 7").groupBy("task").count().collect()
    ]
    assert len(row_counts) > 3 and max(row_counts) < sum(row_counts) / 2


def test_lookup_join_rejects_mismatched_key_types(spark, skewed):
    with pytest.raises(TypeError, match="same types for key"):
        lookup_join(skewed, spark.range(3).toDF("key"), "key")


def test_measure_bytes_returns_uncompressed_size(spark):
    lookup_df = materialize(
        spark.range(100).selectExpr("id", "repeat('é', 5000) AS text", "array(id)")
    )
    assert 1_000_000 < measure_bytes(lookup_df) < 1_010_000


@pytest.mark.usefixtures("as_if_huge")
def test_running_totals_match_global_window(skewed):
    totals_df = with_running_totals(
        skewed, ["key", "n"], {"place": F.lit(1), "total": F.col("n")}
    )
    assert (
        len(totals_df.inputFiles()) > 1
    ), "the rows must have been split into several ranges"
    global_window = Window.orderBy("key", "n")
    expected_df = skewed.select(
        "*", F.row_number().over(global_window), F.sum("n").over(global_window)
    )
    assert_rows_equal(totals_df, expected_df)


@pytest.mark.parametrize("condition", ["true", "value = 5", "value IS NULL", "false"])
@pytest.mark.usefixtures("as_if_huge")
def test_global_rank_matches_global_window(skewed, condition):
    df = skewed.filter(condition)
    expected_df = df.select(
        "*", F.rank().over(Window.orderBy(F.desc_nulls_last("value")))
    )
    assert_rows_equal(with_global_rank(df, "value", "rank"), expected_df)
