"""Bucketed tables, which avoid a shuffle when joined on the bucket column.

Spark tracks bucketing only in its catalog, so these tables are temporarily registered as
external tables while they are written or opened.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from varvelake.settings import shuffle_width
from varvelake.sources.staging import WHOLE_TABLE, staging_for
from varvelake.sources.storage import Folder

_BUCKET_COUNT = "_buckets"


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"varvelake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    df: DataFrame, path: str, bucket_col: str, sort_by: Sequence[str]
) -> None:
    """Overwrite the table at ``path``, writing one bucket and file per shuffle partition."""
    spark = df.sparkSession
    num_buckets = shuffle_width(spark)
    writer = (
        df.repartition(num_buckets, bucket_col)
        .write.bucketBy(num_buckets, bucket_col)
        .sortBy(*sort_by)
    )
    with staging_for(spark, path) as staging:
        with _temp_catalog_table(spark) as table_name:
            location = staging.files.qualified_path()
            writer.saveAsTable(table_name, "parquet", path=location, compression="zstd")
        staging.files.write_text(_BUCKET_COUNT, str(num_buckets))
        staging.switch([WHOLE_TABLE], {WHOLE_TABLE: WHOLE_TABLE})


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, bucket_col: str
) -> DataFrame | None:
    """Read the table at ``path``, or return None if it was not written by ``write_bucketed``."""
    folder = Folder(spark, path)
    num_buckets = folder.read_text(_BUCKET_COUNT)
    if not num_buckets:
        return None
    location = folder.qualified_path().replace("\\", "\\\\").replace("'", "\\'")
    with _temp_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({bucket_col}) INTO {int(num_buckets)} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)
