"""Test that incremental merges match a full rebuild despite reordering, replays or interruptions."""

from __future__ import annotations

import random
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, data_files, frame, to_tuples
from varvelake.errors import RunStopped
from varvelake.operators.dedup import keep_latest
from varvelake.operators.survivor_log import SIGN, DedupLog
from varvelake.plans.incremental import (
    HistoryFeatures,
    HistoryMart,
    LatestFeatures,
    LatestRecords,
    TrustedOrders,
)
from varvelake.plans.lake import Lake
from varvelake.plans.model import read_mart
from varvelake.plans.serving import dashboard_rows
from varvelake.sources.feeds import FEED_SCHEMAS, read_feed
from varvelake.sources.tables import PartitionedTable

parametrize_tables = pytest.mark.parametrize(
    ("kind", "feed"),
    [
        (LatestRecords, "raw_records"),
        (TrustedOrders, "raw_orders"),
        (HistoryMart, "raw_records"),
        (HistoryFeatures, "raw_records"),
        (LatestFeatures, "trusted_series"),
    ],
)


def load(spark, month, *records):
    loaded_at = datetime(2025, month, 1)
    rows = [
        (100 * month + n, loaded_at, *record, None, None)
        for n, record in enumerate(records)
    ]
    return frame(spark, rows, FEED_SCHEMAS["raw_records"])


def create_order_load(spark, day, *order_ids):
    """Create a batch of valid orders for one month, with the amount set to the load day."""
    loaded_at = datetime(2025, 1, day)
    order_values = (2024, 10, "x", None, float(day), None, None)
    rows = [
        (100 * day + n, loaded_at, order_id, *order_values)
        for n, order_id in enumerate(order_ids)
    ]
    return frame(spark, rows, FEED_SCHEMAS["raw_orders"])


def rebuild_table(spark, table_cls, df):
    table = table_cls(spark, Lake.temporary(spark))
    table.merge(df)
    return table.read()


@pytest.mark.parametrize("keep", [1, 3])
def test_dedup_log_retains_latest_rows_across_batches(spark, lake, keep):
    rng = random.Random(keep)
    all_rows = [(rng.choice(["a", "a", "b", None, str(n)]), n) for n in range(60)]
    seen = set()
    for _ in range(6):
        batch = rng.sample(all_rows, 15)
        seen.update(batch)
        log = DedupLog(
            spark, lake.state, keep_latest(["key"], ["n"], keep), base_every=2
        )
        log.record(frame(spark, batch, "key string, n int"))
        expected = [
            (key, n)
            for key, n in seen
            if sum(k == key and m > n for k, m in seen) < keep
        ]
        assert_rows_equal(log.current(), expected)
        assert log.entries().agg(F.sum(SIGN)).first()[0] == len(expected)
    assert not any("changes-000004" in file for file in log.entries().inputFiles())


@parametrize_tables
def test_replayed_merge_leaves_data_files_unchanged(
    spark, awkward_dir, lake, kind, feed
):
    df = read_feed(spark, awkward_dir, feed)
    table = kind(spark, lake)
    table.merge(df)
    files_before = data_files(table.table.path)
    kind(spark, lake).merge(df)
    assert data_files(table.table.path) == files_before != {}


@parametrize_tables
def test_next_merge_recovers_from_interrupted_merge(
    spark, awkward_dir, lake, monkeypatch, kind, feed
):
    df = read_feed(spark, awkward_dir, feed)
    first_df, second_df, third_df = (
        df.filter(F.col(df.columns[0]) % 3 == i) for i in range(3)
    )
    kind(spark, lake).merge(first_df)
    replace_partitions = PartitionedTable.replace_partitions

    def drop_partitions_and_fail(table, new_rows, expected=()):
        replace_partitions(table, new_rows.limit(0), expected)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "replace_partitions", drop_partitions_and_fail)
        kind(spark, lake).merge(second_df)
    reopened_table = kind(spark, lake)
    reopened_table.merge(third_df)
    assert_rows_equal(reopened_table.read(), rebuild_table(spark, kind, df))


@parametrize_tables
def test_merge_deduplicates_rows_within_batch(spark, awkward_dir, lake, kind, feed):
    df = read_feed(spark, awkward_dir, feed)
    table = kind(spark, lake)
    table.merge(df.union(df))
    assert_rows_equal(table.read(), rebuild_table(spark, kind, df))


def test_alternating_writers_see_each_others_merges(spark, lake):
    stream_writer = TrustedOrders(spark, lake)
    batch_writer = TrustedOrders(spark, lake)
    stream_writer.merge(create_order_load(spark, 1, "A"))
    batch_writer.merge(create_order_load(spark, 2, "B"))
    stream_writer.merge(create_order_load(spark, 3, "B", "C"))
    assert_rows_equal(
        stream_writer.read().select("id_pedido", "valor"),
        [("A", 1.0), ("B", 2.0), ("C", 3.0)],
    )


def test_merge_rejects_table_written_by_another_job(spark, lake):
    LatestRecords(spark, lake).merge(load(spark, 1, (1, 5.0, "2024-10-01")))
    files_before = data_files(lake.trusted)
    with pytest.raises(RunStopped, match="another job"):
        TrustedOrders(spark, lake).merge(create_order_load(spark, 1, "A"))
    assert data_files(lake.trusted) == files_before


def test_dashboard_reads_merged_mart(spark, lake):
    HistoryMart(spark, lake).merge(load(spark, 1, (1, 5.0, "2024-04-01")))
    dashboard_df = dashboard_rows(read_mart(spark, lake.mart))
    assert_rows_equal(dashboard_df, [(1, 5.0, date(2024, 4, 1), 2024, 4, 2)])


def test_failed_merge_leaves_table_readable(spark, lake):
    table = LatestRecords(spark, lake)
    table.merge(load(spark, 1, (1, 5.0, "2024-01-01")))
    rows_before = to_tuples(table.read())
    update_df = load(spark, 2, (1, 6.0, "2024-02-01"))
    with pytest.raises(PySparkException):
        table.merge(
            update_df.withColumn(
                "valor", F.expr("if(id > 0, raise_error('stop'), valor)")
            )
        )
    assert_rows_equal(table.read(), rows_before)
    changes_df = table.merge_and_compare(update_df)
    assert_rows_equal(
        changes_df, [(1, "updated", 6.0, "2024-02-01", 5.0, "2024-01-01")]
    )


def test_late_arriving_older_record_does_not_restore_deleted_id(spark, lake):
    table = LatestRecords(spark, lake)
    changes_df = table.merge_and_compare(load(spark, 1, (1, 5.0, "2024-01-01")))
    assert changes_df.first().action == "inserted"
    changes_df = table.merge_and_compare(load(spark, 2, (1, -1.0, "2024-03-01")))
    assert changes_df.first().action == "deleted"
    table.merge(load(spark, 3, (1, 7.0, "2024-02-01")))
    assert table.read().isEmpty()


def test_late_arriving_order_rewrites_only_its_month_partition(
    spark, awkward_dir, lake
):
    table = TrustedOrders(spark, lake)
    table.merge(read_feed(spark, awkward_dir, "raw_orders"))
    files_before = data_files(lake.trusted)
    late_orders = [
        (10_000, datetime(2026, 1, 1), "new", 2024, 10, "x", None, 1.0, None, None),
        (10_001, datetime(2026, 1, 1), "HOT", 2024, 12, "x", None, 1.0, None, None),
    ]
    table.merge(spark.createDataFrame(late_orders, FEED_SCHEMAS["raw_orders"]))
    changed_files = files_before.items() ^ data_files(lake.trusted).items()
    assert {name.rpartition("/")[0] for name, _ in changed_files} == {"ano=2024/mes=10"}


def test_new_orders_are_appended_until_compaction(spark, lake, monkeypatch):
    monkeypatch.setattr(TrustedOrders, "COMPACT_EVERY", 3)
    table = TrustedOrders(spark, lake)
    table.merge(create_order_load(spark, 1, "A"))
    initial_files = data_files(lake.trusted)
    table.merge(create_order_load(spark, 2, "A", "B"))
    assert initial_files.items() < data_files(lake.trusted).items()
    table.merge(create_order_load(spark, 3, "C"))
    assert len(data_files(lake.trusted)) == 1
    assert_rows_equal(
        table.read().select("id_pedido", "valor"), [("A", 1.0), ("B", 2.0), ("C", 3.0)]
    )


def test_retrying_unacknowledged_append_does_not_duplicate_rows(
    spark, lake, monkeypatch
):
    def raise_interrupted(_log):
        raise InterruptedError

    TrustedOrders(spark, lake).merge(create_order_load(spark, 1, "A"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DedupLog, "mark_published", raise_interrupted)
        TrustedOrders(spark, lake).merge(create_order_load(spark, 2, "B"))
    reopened_table = TrustedOrders(spark, lake)
    reopened_table.merge(create_order_load(spark, 2, "B"))
    assert_rows_equal(reopened_table.read().select("id_pedido"), [("A",), ("B",)])


def test_late_arriving_earlier_load_replaces_stored_order(spark, lake):
    table = TrustedOrders(spark, lake)
    table.merge(create_order_load(spark, 2, "A", "B"))
    table.merge(create_order_load(spark, 1, "A"))
    assert_rows_equal(
        table.read().select("id_pedido", "valor"), [("A", 1.0), ("B", 2.0)]
    )


def test_date_with_no_remaining_facts_is_removed_from_totals_and_dimension(spark, lake):
    mart = HistoryMart(spark, lake)
    mart.merge(load(spark, 1, (1, 5.0, "2023-01-01"), (1, 6.0, "2024-01-07")))
    mart.merge(load(spark, 2, (1, None, "2023-01-01T10:00:00")))
    assert_rows_equal(mart.totals.read(), [(date(2024, 1, 7), 6.0, 1, 2024)])
    assert_rows_equal(mart.time_dimension(), [(date(2024, 1, 7), 2024, 1, 1, 0)])


def test_correction_rewrites_features_only_from_its_month_onward(spark, lake):
    history_df = load(
        spark, 1, *[(1, float(month), f"2024-0{month}-01") for month in range(1, 6)]
    )
    correction_df = load(spark, 2, (1, 40.0, "2024-04-01"))
    table = HistoryFeatures(spark, lake)
    table.merge(history_df)
    files_before = data_files(lake.features)
    table.merge(correction_df)
    changed_files = files_before.items() ^ data_files(lake.features).items()
    assert {name.rpartition("/")[0] for name, _ in changed_files} == {
        "ano=2024/mes=4",
        "ano=2024/mes=5",
    }
    assert_rows_equal(
        table.read(),
        rebuild_table(spark, HistoryFeatures, history_df.union(correction_df)),
    )
