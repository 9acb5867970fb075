"""Read and write the Parquet tables of the trusted, mart and feature layers.

Every table write is atomic (see ``staging``) and may read from the table that it modifies.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varvelake.errors import MissingInput
from varvelake.functions.names import quoted_cols
from varvelake.sources.staging import (
    WHOLE_TABLE,
    StagingArea,
    recover_pending_commit,
    staging_for,
)
from varvelake.sources.storage import Folder

logger = logging.getLogger(__name__)

# The values of a table's integer partition columns that identify one partition.
Partition = tuple[int, ...]

# By default a file stream skips files that are a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "36500d"

_FILE_KEY = "_file_key"


def table_exists(spark: SparkSession, path: str) -> bool:
    recover_pending_commit(spark, path)
    return Folder(spark, path).exists()


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet file, folder or partitioned folder.

    Pass ``schema`` for partitioned tables: an empty one has no file to infer it from.
    """
    if not table_exists(spark, path):
        raise MissingInput(
            f"there is no table at {path}; run the stage that writes it first"
        )
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)


def stream_table(
    spark: SparkSession, path: str, schema: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file, or a folder of incoming files, as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # The file source rejects the literal path of a single file, but accepts a glob matching it.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.option("maxFileAge", UNLIMITED_FILE_AGE).parquet(
        f"{parent}{separator}{{{name}}}"
    )


def rebalance(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance by ``columns`` to reduce the output file count; skewed partitions are split."""
    return rows.hint("rebalance", *quoted_cols(columns)) if columns else rows


def write_files(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write zstd-compressed Parquet to a new folder that has no readers yet."""
    rows.write.partitionBy(*partition_by).parquet(path, compression="zstd")


def read_back(rows: DataFrame, path: str) -> DataFrame:
    """Read the table at ``path`` with the schema and column order of the ``rows`` written to it."""
    df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return df if df.columns == rows.columns else df.select(quoted_cols(rows.columns))


@contextmanager
def _stage_write(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> Iterator[StagingArea]:
    with staging_for(rows.sparkSession, path) as staging:
        write_files(rows, staging.files.path, partition_by)
        staging.claim_files()
        if logger.isEnabledFor(logging.INFO):
            file_count = sum(1 for _ in staging.files.data_files())
            size = staging.files.size_bytes()
            logger.info(
                "wrote %d files (%.2f MB) for %s", file_count, size / 2**20, path
            )
        yield staging


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    approve: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Overwrite the whole table with ``rows`` and return the stored table.

    ``approve`` validates the staged table before it is published and can raise to abort the commit.
    """
    with _stage_write(rebalance(rows, partition_by), path, partition_by) as staging:
        if approve:
            approve(read_back(rows, staging.files.path))
        staging.switch([WHOLE_TABLE], {WHOLE_TABLE: WHOLE_TABLE})
    return read_back(rows, path)


def commit_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    expected: Collection[Partition] = (),
) -> None:
    """Like ``replace_partitions``, but without rebalancing: each task writes its own files."""
    with _stage_write(rows, path, partition_by) as staging:
        if partition_by and Folder(rows.sparkSession, path).exists():
            staged_dirs = set(map(dirname, staging.files.data_files()))
            expected_dirs = {
                "/".join(map("{}={}".format, partition_by, values))
                for values in expected
            }
        else:
            staged_dirs, expected_dirs = {WHOLE_TABLE}, set()
        staging.switch(
            sorted(staged_dirs | expected_dirs),
            {name: name for name in sorted(staged_dirs)},
        )


def replace_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    expected: Collection[Partition] = (),
) -> DataFrame:
    """Overwrite the partitions present in ``rows`` and return the whole stored table.

    All other partitions are untouched, except that a partition listed in ``expected`` is dropped
    if it receives no rows.
    """
    commit_partitions(rebalance(rows, partition_by), path, partition_by, expected)
    return read_back(rows, path)


def append_to_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_per: str | None = None,
) -> None:
    """Append ``rows`` as new files. Unlike overwriting partitions, this is not idempotent.

    Each value of the ``file_per`` column gets its own files, as if it were appended separately.
    """
    if file_per:
        rows = rows.withColumn(_FILE_KEY, F.hex(F.xxhash64(*quoted_cols([file_per]))))
    partition_cols = [*partition_by, _FILE_KEY] if file_per else partition_by

    def to_target_path(staged_path: str) -> str:
        partition, separator, suffix = staged_path.rpartition(f"{_FILE_KEY}=")
        return (
            f"{partition}part-{suffix.replace('/part', '')}"
            if separator
            else staged_path
        )

    with _stage_write(rebalance(rows, partition_cols), path, partition_cols) as staging:
        moves = {name: to_target_path(name) for name in staging.files.data_files()}
        commit_per_file = (file_per and moves) or Folder(
            rows.sparkSession, path
        ).exists()
        staging.switch([], moves if commit_per_file else {WHOLE_TABLE: WHOLE_TABLE})


class PartitionedTable:
    """A partitioned table with a declared schema, for jobs that update it incrementally."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.schema = StructType.fromDDL(schema)
        self.columns = self.schema.fieldNames()

    def exists(self) -> bool:
        return table_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        paths = [self.path] if self.exists() else []
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(quoted_cols(self.columns))
        )

    def replace_partitions(
        self, rows: DataFrame, expected: Collection[Partition] = ()
    ) -> None:
        rebalanced_df = rebalance(
            rows.select(quoted_cols(self.columns)), self.partition_by
        )
        commit_partitions(rebalanced_df, self.path, self.partition_by, expected)

    def append(self, rows: DataFrame) -> None:
        append_to_table(
            rows.select(quoted_cols(self.columns)), self.path, self.partition_by
        )


def in_partitions(
    partition_by: Sequence[str], partitions: Collection[Partition]
) -> Column:
    """Return a predicate that matches rows in the given partitions."""
    partition_keys = ["/".join(map(str, values)) for values in partitions]
    condition = F.concat_ws("/", *partition_by).isin(partition_keys)
    # These predicates are implied by the one above, but enable Parquet row group skipping.
    for column, values in zip(partition_by, zip(*partitions)):
        condition = F.col(column).isin(sorted(set(values))) & condition
    return condition


def compute_file_statistics(
    table_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count, file count and size of a stored table, in total or per partition."""
    per_file_df = table_df.groupBy(
        *group_by, "_metadata.file_path", "_metadata.file_size"
    ).count()
    return per_file_df.groupBy(*group_by).agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
        F.count("*").alias("file_count"),
        F.coalesce(F.sum("file_size"), F.lit(0)).alias("size_bytes"),
    )


def register_table(
    table_df: DataFrame, path: str, name: str, database: str | None = None
) -> None:
    """Register the table at ``path`` as ``name`` for SQL, replacing any existing registration.

    With ``database``, creates an external catalog table visible to other sessions; otherwise, a
    session-scoped temporary view. No data is copied or deleted in either case.
    """
    if database is None:
        table_df.createOrReplaceTempView(name)
        return
    spark = table_df.sparkSession
    full_name = f"{database}.{name}"
    if spark.catalog.tableExists(full_name):
        if spark.catalog.getTable(full_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{full_name} is not an external table; replacing it would lose data"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": full_name})
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    spark.catalog.createTable(
        full_name, Folder(spark, path).qualified_path(), "parquet"
    )
    if any(column.isPartition for column in spark.catalog.listColumns(full_name)):
        spark.catalog.recoverPartitions(full_name)
