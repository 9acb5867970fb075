"""Helpers for running NumPy code on Spark in batches of bounded size.

A function passed to these helpers returns its output columns in the order of the declared schema,
each as an Arrow array, a NumPy array or a list. It must be deterministic, so that a task retried
after an executor failure produces the same rows.
"""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import varvelake
from varvelake.llm.ragged import iter_batch_slices
from varvelake.settings import shuffle_width
from varvelake.sources.scratch import materialize, create_work_folder
from varvelake.sources.storage import Folder

PART = "part"

Columns = Sequence[object]

_BATCH_BYTES = 1 << 20
_PACKAGE_ARCHIVE = "varvelake-modules.zip"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so executors can import it even where it is not installed."""
    sc = spark.sparkContext
    root = Path(varvelake.__file__).parent
    if not root.is_dir() or any(
        path.endswith(_PACKAGE_ARCHIVE) for path in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in root.rglob("*.py"):
            archive.writestr(
                module.relative_to(root.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, create_work_folder(spark))
    folder.write_bytes(_PACKAGE_ARCHIVE, buffer.getvalue())
    sc.addPyFile(f"{folder.qualified_path()}/{_PACKAGE_ARCHIVE}")


@contextmanager
def freeing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query ends instead of at a later GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage so that it survives executor loss."""
    with freeing_shuffle_files(df.sparkSession):
        return materialize(df)


def _as_arrays(columns: Columns, schema: pa.Schema) -> list[pa.Array]:
    def as_array(values, dtype: pa.DataType) -> pa.Array:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return [
        as_array(values, dtype)
        for values, dtype in zip(columns, schema.types, strict=True)
    ]


def with_computed_columns(
    df: DataFrame, func: Callable[..., Columns], schema: str, *input_cols: Column | str
) -> DataFrame:
    """Add the columns in ``schema``, computed row-wise by ``func`` from ``input_cols``.

    Each call receives about a megabyte of the first input column, or a single larger row.
    """
    ship_package(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def compute(*columns: pa.Array) -> pa.Array:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(columns[0].type)
            else pc.binary_length
        )
        results = [pa.array([], pa.struct(arrow_schema))]
        for batch_slice in iter_batch_slices(
            length_fn(columns[0]).fill_null(0).to_numpy(), _BATCH_BYTES
        ):
            computed = _as_arrays(
                func(*(column[batch_slice] for column in columns)), arrow_schema
            )
            results.append(
                pa.StructArray.from_arrays(computed, fields=list(arrow_schema))
            )
        return pa.concat_arrays(results)

    # The generator stops Spark from duplicating the UDF call into every filter on its result.
    return df.select(
        "*", F.inline(F.array(F.arrow_udf(compute, return_type)(*input_cols)))
    )


def estimate_partition_count(
    df: DataFrame, row_size: Column, max_partition_size: int
) -> int:
    """Estimate the partition count that keeps each partition within ``max_partition_size``.

    The count is a multiple of the shuffle partition count, so every task gets the same number.
    """
    shuffle_partitions = shuffle_width(df.sparkSession)
    total_size = df.agg(F.sum(row_size)).first()[0] or 1
    return shuffle_partitions * math.ceil(
        total_size / (max_partition_size * shuffle_partitions)
    )


def hash_partition_id(partition_count: int, *columns: Column | str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(partition_count)).cast("int").alias(PART)


def _group_by_partition(df: DataFrame) -> GroupedData:
    return df.repartitionById(shuffle_width(df.sparkSession), PART).groupBy(PART)


def map_parts(
    df: DataFrame, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group ``df`` by the integer column ``PART`` and apply ``func`` to each group."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(partition: pa.Table) -> pa.Table:
        return pa.table(_as_arrays(func(partition), arrow_schema), schema=arrow_schema)

    return _group_by_partition(df).applyInArrow(apply, schema)


def cogroup_partitions(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``PART`` and apply ``func`` to each pair of groups."""
    ship_package(left.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(left_partition: pa.Table, right_partition: pa.Table) -> pa.Table:
        return pa.table(
            _as_arrays(func(left_partition, right_partition), arrow_schema),
            schema=arrow_schema,
        )

    return (
        _group_by_partition(left)
        .cogroup(_group_by_partition(right))
        .applyInArrow(apply, schema)
    )
