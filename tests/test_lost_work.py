"""Test that results remain correct after task failures or executor loss."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_rows_equal
from varvelake.queries import features, incremental, quality, trusted
from varvelake.sources.feeds import read_feed
from varvelake.sources.snapshots import land_loads, read_snapshots


def simulate_executor_loss(spark) -> int:
    """Drop the only executor's cached blocks and shuffle outputs; return the cached RDD count."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    cached_rdd_ids = list(java_context.getPersistentRDDs().keys())
    for rdd_id in cached_rdd_ids:
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    return len(cached_rdd_ids)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (trusted.transform_audited, trusted.PUBLISHED_ORDERS_SQL),
        (quality.orders_quarantine_split, quality.ORDER_ROUTING_SQL),
        (features.raw_to_feature_store, features.HISTORY_FEATURES_SQL),
        (incremental.features_incremental_refresh, incremental.REFRESHED_FEATURES_SQL),
    ],
    ids=["transform", "quarantine", "features", "merge"],
)
@pytest.mark.usefixtures("as_if_huge")
def test_recovers_from_executor_loss_before_every_write(
    spark, awkward_dir, monkeypatch, query, statement
):
    original_write = DataFrameWriter.parquet
    lost_rdd_counts = []

    def write_after_executor_loss(*args, **kwargs):
        lost_rdd_counts.append(simulate_executor_loss(spark))
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    assert assert_matches_sql(query(spark, awkward_dir), statement, awkward_dir) > 0
    assert len(lost_rdd_counts) > 1 and any(lost_rdd_counts) == (
        query is not features.raw_to_feature_store
    )


def test_task_retry_does_not_write_duplicate_rows(spark, awkward_dir, lake):
    @F.udf("bigint")
    def fail_on_first_attempt(row_id):
        if row_id == 300 and TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up read error")
        return row_id

    records_df = read_feed(spark, awkward_dir, "raw_records")
    land_loads(
        records_df.withColumn("row_id", fail_on_first_attempt("row_id")),
        lake.raw,
        "dataset",
    )
    snapshots_df = read_snapshots(spark, lake.raw, "dataset", records_df.schema)
    assert_rows_equal(snapshots_df.drop("snapshot"), records_df)
