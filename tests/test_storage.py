from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support import assert_rows_equal, data_files, to_tuples
from varvelake.errors import MissingInput
from varvelake.sources import tables
from varvelake.sources.scratch import cached, materialize, create_work_folder

SCHEMA = "name string, ano int, mes int"
PARTITION_COLUMNS = ["ano", "mes"]


@pytest.fixture
def three_months(spark, lake):
    rows = [("a", 2024, 1), ("b", 2024, 2), ("c", 2024, 2), ("d", 2025, 1)]
    return tables.write_table(
        spark.createDataFrame(rows, SCHEMA), lake.trusted, PARTITION_COLUMNS
    )


def test_file_statistics_match_files_on_disk(lake, three_months):
    expected = []
    for path in Path(lake.trusted).glob("ano=*/mes=*/*.parquet"):
        footer = pq.read_metadata(path)
        assert footer.row_group(0).column(0).compression == "ZSTD"
        year, month = (int(part.partition("=")[2]) for part in path.parts[-3:-1])
        expected.append((year, month, footer.num_rows, 1, path.stat().st_size))
    assert_rows_equal(
        tables.compute_file_statistics(three_months, PARTITION_COLUMNS), expected
    )


@pytest.mark.usefixtures("three_months")
def test_replace_partitions_overwrites_or_clears_only_target_partitions(spark, lake):
    untouched_files = data_files(f"{lake.trusted}/ano=2025")
    updates_df = spark.createDataFrame([("x", 2024, 1)], SCHEMA)
    stored_df = tables.replace_partitions(
        updates_df, lake.trusted, PARTITION_COLUMNS, expected=[(2024, 1), (2024, 2)]
    )
    assert_rows_equal(stored_df, [("x", 2024, 1), ("d", 2025, 1)])
    assert data_files(f"{lake.trusted}/ano=2025") == untouched_files


def test_failed_partition_overwrite_leaves_table_unchanged(lake, three_months):
    files_before = data_files(lake.trusted)
    failing_df = three_months.selectExpr(
        "if(name = 'd', raise_error('stop'), name) AS name", *PARTITION_COLUMNS
    )
    with pytest.raises(PySparkException):
        tables.replace_partitions(failing_df, lake.trusted, PARTITION_COLUMNS)
    assert data_files(lake.trusted) == files_before


def test_append_does_not_commit_orphaned_task_output(spark, lake, three_months):
    orphaned_dir = Path(
        lake.trusted, "_temporary/0/task_202401010000_0001_m_000000/ano=2025"
    )
    shutil.copytree(f"{lake.trusted}/ano=2024", orphaned_dir)
    expected = [*to_tuples(three_months), ("x", 2024, 1)]
    table = tables.PartitionedTable(spark, lake.trusted, SCHEMA, PARTITION_COLUMNS)
    table.append(spark.createDataFrame(expected[-1:], SCHEMA))
    assert_rows_equal(table.read(), expected)


def test_partition_filter_selects_only_requested_partitions(three_months):
    filtered_df = three_months.filter(
        tables.in_partitions(PARTITION_COLUMNS, [(2024, 2), (2025, 1)])
    )
    assert_rows_equal(filtered_df.select("name"), [("b",), ("c",), ("d",)])
    assert three_months.filter(tables.in_partitions(PARTITION_COLUMNS, [])).isEmpty()


def test_register_table_replaces_external_but_not_managed_tables(
    spark, lake, three_months
):
    for _ in range(2):
        tables.register_table(three_months, lake.trusted, "months", "naming")
    assert_rows_equal(spark.table("naming.months"), three_months)

    spark.range(3).write.saveAsTable("naming.managed")
    with pytest.raises(ValueError, match="not an external table"):
        tables.register_table(three_months, lake.trusted, "managed", "naming")
    assert spark.table("naming.managed").count() == 3


def test_reading_missing_table_raises_missing_input_error(spark, lake):
    with pytest.raises(MissingInput, match="no table at"):
        tables.read_table(spark, lake.trusted)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(10)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_work_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_work_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_cached_unpersists_on_error(spark):
    with pytest.raises(InterruptedError), cached(spark.range(10)) as df:
        assert df.storageLevel.useDisk
        raise InterruptedError
    assert not df.storageLevel.useDisk
