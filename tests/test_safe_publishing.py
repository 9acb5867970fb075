"""Tests for atomic writes: a failure at any step leaves exactly the old rows or the new rows."""

from __future__ import annotations

import itertools
import shutil
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from tests.support import assert_rows_equal, data_files, frame, to_tuples
from tests.test_incremental import load
from varvelake.cli import main
from varvelake.plans.compaction import compact_table
from varvelake.plans.incremental import LatestRecords
from varvelake.plans.lake import Lake
from varvelake.plans.order_gates import gate_loads
from varvelake.sources import staging, tables
from varvelake.sources.feeds import FEED_SCHEMAS
from varvelake.sources.storage import Folder

SCHEMA = "name string, mes int"
OLD_ROWS = [("a", 1), ("b", 2), ("c", 3)]
NEW_ROWS = [("a", 2), ("x", 4)]


def inject_failure_at_step(patch, step: int, for_good: bool) -> None:
    """Fail one write or rename; with ``for_good``, fail all later ones to simulate a killed job."""
    call_counter = itertools.count()

    def wrap_with_failure(func: Callable) -> Callable:
        def wrapper(*args, **kwargs):
            call_index = next(call_counter)
            if call_index == step or (for_good and call_index > step):
                raise InterruptedError
            return func(*args, **kwargs)

        return wrapper

    for cls, name in [
        (Folder, "rename"),
        (Folder, "write_text"),
        (DataFrameWriter, "parquet"),
    ]:
        patch.setattr(cls, name, wrap_with_failure(getattr(cls, name)))


def iter_failure_states(
    monkeypatch, template_dir: str, operation: Callable[[str], object], for_good: bool
):
    """Yield a copy of ``template_dir`` for each step, after ``operation`` fails at that step."""
    for step in itertools.count():
        copy_dir = shutil.copytree(template_dir, f"{template_dir}-{step}")
        with monkeypatch.context() as patch:
            inject_failure_at_step(patch, step, for_good)
            try:
                operation(copy_dir)
                return
            except InterruptedError:
                pass
        yield copy_dir


@pytest.mark.parametrize("killed", [False, True], ids=["error", "killed"])
@pytest.mark.parametrize(
    ("write", "options", "expected"),
    [
        (tables.write_table, {}, NEW_ROWS),
        (tables.replace_partitions, {"expected": [(1,)]}, [*NEW_ROWS, ("c", 3)]),
        (tables.append_to_table, {}, OLD_ROWS + NEW_ROWS),
    ],
    ids=["overwrite", "partitions", "append"],
)
def test_write_modes_are_atomic(
    spark, lake, monkeypatch, write, options, expected, killed
):
    def write_new_rows(root: str) -> None:
        write(frame(spark, NEW_ROWS, SCHEMA), Lake(root).trusted, ["mes"], **options)

    tables.write_table(frame(spark, OLD_ROWS, SCHEMA), lake.trusted, ["mes"])
    outcomes = set()
    for root in iter_failure_states(monkeypatch, lake.root, write_new_rows, killed):
        if killed:
            tables.read_table(spark, Lake(root).trusted, SCHEMA)
        outcomes.add(tuple(sorted(to_tuples(pq.read_table(Lake(root).trusted)))))
    assert outcomes == {tuple(OLD_ROWS), tuple(sorted(expected))}


def test_failed_upsert_across_partitions_does_not_duplicate_key(
    spark, lake, monkeypatch
):
    def merge(root: str, month: int = 2) -> None:
        LatestRecords(spark, Lake(root)).merge(
            load(spark, month, (1, 5.0, f"2024-0{month}-01"))
        )

    def read_months(root: str) -> list[int]:
        return pq.read_table(Lake(root).trusted)["mes"].to_pylist()

    merge(lake.root, month=1)
    failed_roots = list(
        iter_failure_states(monkeypatch, lake.root, merge, for_good=False)
    )
    assert {tuple(read_months(root)) for root in failed_roots} == {(1,), (2,)}
    last_uncommitted_root = [root for root in failed_roots if read_months(root) == [1]][
        -1
    ]
    merge(last_uncommitted_root)
    assert read_months(last_uncommitted_root) == [2]


def test_task_failure_preserves_table_and_cleans_up_staging_files(spark, lake):
    tables.write_table(spark.range(3), lake.trusted)
    with pytest.raises(PySparkException):
        tables.write_table(
            spark.sql("SELECT long(raise_error('stop')) AS id"), lake.trusted
        )
    assert_rows_equal(spark.read.parquet(lake.trusted), [(0,), (1,), (2,)])
    assert [path.name for path in Path(lake.root).iterdir()] == ["trusted"]


def test_cleanup_removes_only_replaced_files_from_current_application(
    spark, lake, monkeypatch
):
    tables.write_table(spark.range(1), lake.trusted)
    monkeypatch.setattr(staging, "_own_writes", set())
    for row_count in (2, 3):
        tables.write_table(spark.range(row_count), lake.trusted)
    (previous_run_dir,) = Path(lake.root).glob("_trusted.*")
    assert to_tuples(pq.read_table(previous_run_dir / "rows")) == [(0,)]


def test_quality_gate_preserves_previously_approved_loads(spark, lake):
    def run_gate(day: int, *orders: tuple[str | None, int]) -> str:
        loaded_at = datetime(2025, 1, day)
        other_fields = ("x", None, 1.0, 1, None)
        rows = [
            (n, loaded_at, key, 2024, month, *other_fields)
            for n, (key, month) in enumerate(orders)
        ]
        orders_df = frame(spark, rows, FEED_SCHEMAS["raw_orders"])
        return (
            gate_loads(orders_df, lake.trusted, f"{lake.reports}/verdicts")
            .first()
            .veredicto
        )

    verdicts = [
        run_gate(1, ("A", 1)),
        run_gate(2, (None, 1)),
        run_gate(3, ("B", 1), ("C", 2)),
    ]
    verdicts += [run_gate(3, ("B", 3)), run_gate(1, (None, 1))]
    assert verdicts == ["APROVADO", "CONTRATO", "APROVADO", "APROVADO", "CONTRATO"]
    assert_rows_equal(
        spark.read.parquet(lake.trusted).select("id_pedido", "mes"),
        [("A", 1), ("B", 3)],
    )
    verdicts_df = spark.read.parquet(f"{lake.reports}/verdicts")
    expected = [(1, "APROVADO", 1), (2, "CONTRATO", 0), (3, "APROVADO", 1)]
    assert_rows_equal(
        verdicts_df.selectExpr("day(loaded_at)", "veredicto", "published_rows"),
        expected,
    )


def test_compaction_preserves_rows_and_skips_already_compact_partitions(
    spark, lake, monkeypatch
):
    df = spark.range(9000).selectExpr(
        "sha2(string(id % 8000), 256) AS text",
        "if(id < 10, 0, id % 6) AS load",
        "CASE WHEN id < 10 THEN 'tidy' WHEN id < 40 THEN NULL ELSE '01: large' END AS kind",
    )
    tables.append_to_table(df, lake.trusted, ["kind"], file_per="load")
    files_before = data_files(lake.trusted)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_at_step(patch, 1, for_good=True)
        compact_table(spark, lake.trusted)
    assert data_files(lake.trusted) == files_before

    report = {
        row.kind: row for row in compact_table(spark, lake.trusted, 120_000).collect()
    }
    stats = {
        kind: (r.files_before, r.files_after, r.compacted) for kind, r in report.items()
    }
    assert stats == {
        "tidy": (1, 1, False),
        None: (6, 1, True),
        "01: large": (6, 3, True),
    }
    files_after = data_files(lake.trusted)
    (unchanged_file,) = dict(files_before.items() & files_after.items())
    assert (
        report["tidy"].bytes_before == Path(lake.trusted, unchanged_file).stat().st_size
    )
    assert len(files_after) == 5 and all(
        Path(lake.trusted, n).stat().st_size < 240_000 for n in files_after
    )
    assert main(["compact", lake.trusted]) == 0 and len(data_files(lake.trusted)) == 3
    assert_rows_equal(spark.read.parquet(lake.trusted), df)
