"""Caching and materialization of intermediate results that tolerate executor loss."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from varvelake.sources.storage import Folder
from varvelake.sources.tables import read_back, write_files

# The folder of the innermost ``work_scope``, if there is one.
_scope: ContextVar[str | None] = ContextVar("work_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="varvelake-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession) -> str:
    """A fresh folder under ``spark.checkpoint.dir``; it is removed when the application exits."""
    return Folder(spark, _get_checkpoint_dir(spark)).make_temporary(
        f"varvelake-{uuid.uuid4().hex}"
    )


@contextmanager
def work_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized within the ``with`` block when it exits.

    Use for repeated work in a long-running application, such as a micro-batch.
    """
    parent_dir, _, name = create_work_folder(spark).rpartition("/")
    token = _scope.set(f"{parent_dir}/{name}")
    try:
        yield
    finally:
        _scope.reset(token)
        Folder(spark, parent_dir).remove(name)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary table in shared storage and return that table.

    Use for results that are read several times and outlive the call that created them.
    """
    path = f"{_scope.get() or create_work_folder(df.sparkSession)}/{uuid.uuid4().hex}"
    write_files(df, path)
    return read_back(df, path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Lost blocks are recomputed from their lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, such as a report line.

    Unlike ``createDataFrame`` on a list, reading it does not start a Python worker.
    """
    array_type = (
        f"array<struct<{schema}>>" if isinstance(schema, str) else ArrayType(schema)
    )
    rows_array = F.from_json(F.lit(json.dumps(list(rows), default=str)), array_type)
    return spark.range(1, numPartitions=1).select(F.inline(rows_array))
