"""Test that merge reads, shuffles and rewrites scale with batch size rather than table size."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, data_files, measure_task_metric
from tests.test_incremental import load, create_order_load, rebuild_table
from varvelake.operators.dedup import keep_latest
from varvelake.operators.survivor_log import DedupLog
from varvelake.plans.incremental import HistoryFeatures, HistoryMart, LatestFeatures
from varvelake.sources.feeds import stream_feed
from varvelake.streaming.monitors import QualityMonitor


def corrupt_data_files(directory: str, pattern: str) -> None:
    """Corrupt the matching data files so that any job that reads them fails."""
    files = list(Path(directory).glob(f"{pattern}/part-*"))
    assert files
    for file in files:
        file.write_bytes(b"not Parquet")


def test_single_month_batch_reads_only_its_partition(spark, lake):
    mart = HistoryMart(spark, lake)
    mart.merge(load(spark, 1, *[(1, 1.0, f"2024-0{month}-01") for month in (1, 2, 3)]))
    corrupt_data_files(lake.state, "**/slot=2024_[13]")
    corrupt_data_files(lake.mart, "**/mes=[13]")
    mart.merge(load(spark, 2, (1, 5.0, "2024-02-01"), (2, 2.0, "2024-02-01")))
    totals_df = mart.totals.read().selectExpr("month(data)", "valor", "registros")
    assert_rows_equal(totals_df, [(1, 1.0, 1), (2, 7.0, 2), (3, 1.0, 1)])


@pytest.mark.usefixtures("as_if_huge")
def test_batch_too_large_to_broadcast_does_not_shuffle_stored_state(spark, lake):
    def open_log() -> DedupLog:
        return DedupLog(spark, lake.state, keep_latest(["id"], ["version"]))

    open_log().record(spark.range(50_000).withColumn("version", F.lit(1)))
    batch_df = spark.range(49_900, 50_100).withColumn("version", F.lit(2))
    assert (
        200
        < measure_task_metric(
            spark, "shuffleWriteRecords", lambda: open_log().record(batch_df)
        )
        < 1_000
    )
    assert_rows_equal(
        open_log().current().groupBy("version").count(), [(1, 49_900), (2, 200)]
    )
    assert not [
        table for table in spark.catalog.listTables() if "varvelake" in table.name
    ]


def test_backdated_correction_rewrites_only_partitions_within_seven_row_window(
    spark, lake
):
    days = [
        f"2024-{month:02d}-{day:02d}" for month in range(1, 13) for day in (1, 11, 21)
    ]
    history_df = load(spark, 1, *[(1, float(n), day) for n, day in enumerate(days)])
    correction_df = load(spark, 2, (1, None, "2024-02-21"))
    table = HistoryFeatures(spark, lake)
    table.merge(history_df)
    files_before = data_files(lake.features)
    table.merge(correction_df)
    changed_files = files_before.items() ^ data_files(lake.features).items()
    assert {name.split("/")[1] for name, _ in changed_files} == {
        "mes=2",
        "mes=3",
        "mes=4",
        "mes=5",
    }
    assert_rows_equal(
        table.read(),
        rebuild_table(spark, HistoryFeatures, history_df.union(correction_df)),
    )


def test_small_batches_append_to_latest_features_until_compaction(
    spark, lake, monkeypatch
):
    def create_records(start: int, end: int):
        return spark.range(start, end).selectExpr(
            "id AS record_id",
            "id % 500 AS id",
            "double(id) AS valor",
            "'2024-01-01' AS data",
        )

    monkeypatch.setattr(LatestFeatures, "MAX_VERSIONS", 3)
    table = LatestFeatures(spark, lake)
    table.merge(create_records(0, 1000))
    initial_files = data_files(lake.features)
    table.merge(create_records(1000, 1060))
    table.merge(create_records(1530, 1570))
    assert initial_files.items() < data_files(lake.features).items()
    assert table.table.read().count() == 600
    latest_df = (
        table.read().filter("id IN (0, 40, 499)").select("id", "valor", "lag_1d")
    )
    assert_rows_equal(
        latest_df, [(0, 1e3, 500.0), (40, 1540.0, 1040.0), (499, 999.0, 499.0)]
    )
    table.merge(create_records(2000, 2001))
    assert table.table.read().count() == table.read().count() == 500


def test_quality_monitor_updates_incrementally_and_cleans_up_checkpoint_files(
    spark, tmp_path, lake
):
    def ingest_and_get_metrics(day: int, *order_ids: str):
        create_order_load(spark, day, *order_ids).coalesce(1).write.parquet(
            input_path, mode="append"
        )
        stream_df = stream_feed(spark, str(tmp_path), "raw_orders")
        metrics_df = QualityMonitor(spark, lake).catch_up(stream_df)
        return metrics_df.selectExpr(
            "day(loaded_at)", "total_descartado", "pct_acumulado", "alert"
        )

    input_path = f"{tmp_path}/raw_orders.parquet"
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.iterdir())
    assert_rows_equal(ingest_and_get_metrics(2, "A", "B"), [(2, 0, 0.0, False)])
    assert_rows_equal(
        ingest_and_get_metrics(1, "B", "C"), [(1, 0, 0.0, False), (2, 1, 25.0, True)]
    )
    assert set(checkpoint_dir.iterdir()) == files_before
