"""Small-file compaction for partitioned tables."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varvelake.errors import MissingInput
from varvelake.functions.names import quoted_cols, quoted_col
from varvelake.operators.joins import lookup_join
from varvelake.sources.folders import BINARY_FILE_SCHEMA
from varvelake.sources.scratch import create_small_df
from varvelake.sources.storage import Folder
from varvelake.sources.tables import commit_partitions, table_exists

TARGET_FILE_BYTES = 128 * 1024 * 1024


def _with_string_partition_keys(schema: StructType, keys: Sequence[str]) -> StructType:
    """Type the partition keys as strings so that rewritten partitions keep their directory names."""
    result_schema = StructType([field for field in schema if field.name not in keys])
    for key in keys:
        result_schema.add(key, "string")
    return result_schema


def _rewrite_partitions(
    path: str, keys: Sequence[str], plan_df: DataFrame, file_count: int
) -> None:
    """Spread each planned partition's rows evenly over its own tasks, writing one file per task."""
    spark = plan_df.sparkSession
    schema = _with_string_partition_keys(
        spark.read.parquet(path, mergeSchema=True).schema, keys
    )
    df = spark.read.schema(schema).parquet(path)
    partition_key = F.to_json(F.struct(F.lit(0), *quoted_cols(keys)))
    selected_df = df.filter(
        partition_key.isin([row[0] for row in plan_df.select(partition_key).collect()])
    )
    hashed_df = selected_df.withColumns(
        {
            "_partition": partition_key,
            "_row": F.xxhash64("_metadata.file_name", "_metadata.row_index"),
        }
    )
    tasks_df = plan_df.select(partition_key, "first_task", "allowance").toDF(
        "_partition", "_first", "_count"
    )
    task_id = (F.col("_first") + F.pmod("_row", F.col("_count"))).cast("int")
    repartitioned_df = lookup_join(hashed_df, tasks_df, "_partition").repartitionById(
        file_count, task_id
    )
    commit_partitions(repartitioned_df.select(quoted_cols(df.columns)), path, keys)


def compact_table(
    spark: SparkSession,
    path: str,
    target_bytes: int = TARGET_FILE_BYTES,
    partition_by: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compact partitions that have more files than needed for a file size of ``target_bytes``.

    Row values and other partitions are unchanged, and a failure neither loses nor duplicates rows.
    Returns each partition's ``files_before``, ``bytes_before`` and ``files_after`` as listed from
    storage, and whether it was ``compacted``. ``partition_by`` maps the partition columns to
    their types; by default they are inferred from the directory names.
    """
    if not table_exists(spark, path):
        raise MissingInput(f"there is no table at {path}")
    listing_schema = StructType.fromDDL(BINARY_FILE_SCHEMA)
    key_types = partition_by or dict(
        spark.read.load(path, "binaryFile").dtypes[len(listing_schema) :]
    )
    keys = list(key_types)

    def get_partition_stats() -> dict[tuple, tuple[int, int]]:
        if not any(Folder(spark, path).data_files()):
            return {}
        schema = _with_string_partition_keys(listing_schema, keys)
        files_by_partition = spark.read.load(path, "binaryFile", schema).groupBy(
            *quoted_cols(keys)
        )
        stats = files_by_partition.agg(F.count("*"), F.sum("length")).collect()
        return {tuple(row[:-2]): row[-2:] for row in stats if row[-2]}

    plans, task_count = {}, 0
    for partition_values, (file_count, total_bytes) in get_partition_stats().items():
        target_file_count = math.ceil(total_bytes / target_bytes)
        plans[partition_values] = dict(zip(keys, partition_values)) | {
            "files_before": file_count,
            "bytes_before": total_bytes,
            "compacted": file_count > target_file_count,
            "allowance": target_file_count,
            "first_task": task_count,
        }
        task_count += target_file_count if file_count > target_file_count else 0

    def create_plan_df(fields_ddl: str) -> DataFrame:
        schema = _with_string_partition_keys(StructType.fromDDL(fields_ddl), keys)
        return create_small_df(spark, list(plans.values()), schema)

    if task_count:
        plan_df = create_plan_df(
            "compacted boolean, allowance bigint, first_task bigint"
        )
        _rewrite_partitions(path, keys, plan_df.filter("compacted"), task_count)
    for partition_values, (file_count, _) in get_partition_stats().items():
        plans[partition_values]["files_after"] = file_count
    report_df = create_plan_df(
        "files_before long, bytes_before long, files_after long, compacted boolean"
    )
    typed_keys = [
        quoted_col(key).cast(dtype).alias(key) for key, dtype in key_types.items()
    ]
    return report_df.select(*typed_keys, *report_df.drop(*keys).columns)
