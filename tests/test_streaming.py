"""Test that stream output is independent of input order, batch boundaries, restarts and replays."""

from __future__ import annotations

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows_equal, run_sql, to_tuples, write_files
from varvelake.plans.incremental import LatestFeatures, LatestRecords, TrustedOrders
from varvelake.plans.records import RECORD_CONTRACT, RECORD_FIELDS
from varvelake.queries import streams
from varvelake.sources.feeds import feed_path, stream_feed
from varvelake.streaming.monitors import ContractMonitor, DailySeries, QualityMonitor
from varvelake.streaming.tables import MergeStream, RawFileStream


def merge_stream_factory(table_cls):
    return lambda spark, lake: MergeStream(lake, table_cls(spark, lake))


record_files = partial(RawFileStream, fields=RECORD_FIELDS)
create_record_monitor = partial(ContractMonitor, contract=RECORD_CONTRACT)

JOBS = {
    "files": (record_files, "record_files", streams.INGESTED_RECORDS_SQL),
    "records": (
        merge_stream_factory(LatestRecords),
        "raw_records",
        streams.LATEST_RECORDS_SQL,
    ),
    "orders": (
        merge_stream_factory(TrustedOrders),
        "raw_orders",
        streams.TRUSTED_ORDERS_SQL,
    ),
    "features": (
        merge_stream_factory(LatestFeatures),
        "trusted_series",
        streams.LATEST_FEATURES_SQL,
    ),
    "contract": (create_record_monitor, "raw_records", streams.LOAD_VIOLATIONS_SQL),
    "quality": (QualityMonitor, "raw_orders", streams.LOAD_DISCARDS_SQL),
    "series": (DailySeries, "trusted_series", streams.DAILY_TOTALS_SQL),
}


def delete_last_commit(lake) -> None:
    """Delete the last checkpoint commit to simulate a crash between the sink write and commit."""
    (commits_dir,) = Path(lake.state).glob("streams/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_stream_handles_out_of_order_input_restart_and_replay(
    spark, awkward_dir, tmp_path, lake, name
):
    job_factory, feed, expected_sql = JOBS[name]
    source = pq.read_table(feed_path(awkward_dir, feed))
    shuffled_indices = random.Random(0).sample(range(len(source)), len(source))
    input_dir = Path(feed_path(str(tmp_path), feed))
    input_dir.mkdir()

    def write_parts_and_run(*parts):
        for part in parts:
            pq.write_table(
                source.take(shuffled_indices[part::3]), input_dir / f"{part}.parquet"
            )
        if feed == "record_files":
            job = job_factory(spark, lake, inbox=str(input_dir))
            return job.catch_up(job.arrivals(max_files_per_batch=1))
        stream_df = stream_feed(spark, str(tmp_path), feed, max_files_per_batch=1)
        return job_factory(spark, lake).catch_up(stream_df)

    assert not write_parts_and_run(0, 1).isEmpty()
    delete_last_commit(lake)
    expected = run_sql(expected_sql, awkward_dir)
    assert_rows_equal(
        write_parts_and_run(2).select(expected.column_names), to_tuples(expected)
    )


def test_running_stream_ingests_new_files_and_reports_rejected_files(
    spark, tmp_path, lake
):
    # Both the valid and the malformed snapshots are synthetic test data.
    input_dir = tmp_path / "inbox"
    snapshot = '[{"id": "1"}]'
    write_files(
        input_dir,
        {"a.json": snapshot, "cut.json": snapshot[:-1], "old/a.json": snapshot},
    )
    job = RawFileStream(spark, lake, {"id": "bigint"}, str(input_dir))
    query = job.start(job.arrivals(), every="100 milliseconds")
    try:
        query.processAllAvailable()
        write_files(
            input_dir,
            {"b.json.tmp": snapshot, "no bytes.json": "", "_c.json": snapshot},
        )
        (input_dir / "b.json.tmp").rename(input_dir / "b.json")
        query.processAllAvailable()
    finally:
        query.stop()
    stored_df = job.catch_up(job.arrivals())
    assert_rows_equal(stored_df, [("a.json", 1, 1), ("b.json", 1, 1)])
    rejected_df = job.rejected_files().select("file_path")
    assert_rows_equal(rejected_df, [("cut.json",), ("no bytes.json",), ("_c.json",)])
