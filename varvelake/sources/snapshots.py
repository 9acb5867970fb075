"""The raw layer: source data stored as immutable, write-once snapshots."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Collection, Sequence
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from varvelake.errors import IngestConflictError, MalformedRawDataError, MissingInput
from varvelake.functions.dates import LOSSLESS_JSON_TIMES, load_stamp
from varvelake.functions.names import quoted_col
from varvelake.sources.storage import Folder

logger = logging.getLogger(__name__)

# Snapshot formats, by file extension. JSON Lines can be read with any tool; Parquet is
# several times smaller and faster to read.
JSON_LINES, PARQUET = "jsonl", "parquet"

# Below this many rows per file, writing small files costs more than a shuffle to compact them.
_MIN_FILE_ROWS = 50_000

# More distinct load times than this implies per-row timestamps; each would become a folder.
MAX_LOADS_PER_LANDING = 100_000


class _LoadStats(NamedTuple):
    """Row count, digest and Spark partition count (``pieces``) of one snapshot."""

    second: int | None
    stamp: str | None
    rows: int
    digest: str
    pieces: int


def _to_timestamp_ntz(column: str) -> Column:
    return F.col(column).cast("timestamp_ntz")


def _timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a wall-clock literal. A plain literal would be shifted by the system time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def _snapshot_sort_key(loaded_at_col: str) -> Column:
    """Return a numeric snapshot key, which the writer sorts by much faster than by a string.

    ``timestamp_diff`` would convert through the session time zone and shift times in a DST gap.
    """
    return (
        _to_timestamp_ntz(loaded_at_col) - _timestamp_ntz_literal(datetime.min)
    ).cast("bigint")


def _row_digest(df: DataFrame) -> Column:
    """Return a row hash that can be summed into an order-independent digest of a load."""
    hash_inputs = []
    for field in df.schema:
        value = quoted_col(field.name)
        is_atomic = isinstance(field.dataType, AtomicType)
        hash_inputs += [
            value.isNull(),
            value if is_atomic else F.to_json(value, LOSSLESS_JSON_TIMES),
        ]
    return F.xxhash64(*hash_inputs).cast("decimal(20)")


def _collect_load_stats(
    df: DataFrame, loaded_at_col: str, with_digest: bool
) -> list[_LoadStats]:
    digest = F.sum(_row_digest(df) if with_digest else F.lit(0)).alias("_digest")
    by_partition = df.withColumn("_piece", F.spark_partition_id()).groupBy(
        loaded_at_col, "_piece"
    )
    stats_df = (
        by_partition.agg(F.count("*").alias("_rows"), digest)
        .groupBy(_snapshot_sort_key(loaded_at_col), load_stamp(F.col(loaded_at_col)))
        .agg(F.sum("_rows"), F.sum("_digest").cast("string"), F.count("*"))
    )
    loads = [_LoadStats(*row) for row in stats_df.take(MAX_LOADS_PER_LANDING + 1)]
    if len(loads) > MAX_LOADS_PER_LANDING:
        raise MalformedRawDataError(
            f"{loaded_at_col} names over {MAX_LOADS_PER_LANDING} different loads"
        )
    for load in loads:
        if load.second is None:
            raise MalformedRawDataError(f"{load.rows} records have no {loaded_at_col}")
    return loads


def _writer(
    df: DataFrame, loaded_at_col: str, loads: Sequence[_LoadStats]
) -> DataFrameWriter:
    """Return a writer that writes each of ``loads`` to its own partition folder in a single job."""
    # The first filter is implied by the second, but lets the scan skip the files of older loads.
    earliest = datetime.min + timedelta(seconds=min(load.second for load in loads))
    filtered_df = (
        df.filter(_to_timestamp_ntz(loaded_at_col) >= _timestamp_ntz_literal(earliest))
        .withColumn("_second", _snapshot_sort_key(loaded_at_col))
        .filter(F.col("_second").isin([load.second for load in loads]))
    )
    row_count = sum(load.rows for load in loads)
    file_count = sum(load.pieces for load in loads)
    if file_count > max(2 * len(loads), row_count // _MIN_FILE_ROWS):
        filtered_df = filtered_df.hint("rebalance", "_second")
    return filtered_df.write.partitionBy("_second")


def _list_snapshots(folder: Folder, dataset: str) -> dict[str, str]:
    """Map the load timestamp of each existing snapshot of ``dataset`` to its path."""
    pattern = re.compile(
        rf"{re.escape(dataset)}_(\d{{8}}_\d{{6}})\.(?:{JSON_LINES}|{PARQUET})"
    )
    matches = filter(None, map(pattern.fullmatch, folder.names()))
    return {match[1]: f"{folder.path}/{match[0]}" for match in matches}


def _read(
    spark: SparkSession, paths: Collection[str], dataset: str, schema: StructType | str
) -> DataFrame:
    def read_format(file_format: str, reader: DataFrameReader) -> DataFrame:
        df = reader.schema(schema).load(
            [path for path in paths if path.endswith(file_format)]
        )
        # Extract only the timestamp, because the dataset name is URL-encoded in the path.
        timestamp = F.substring_index(
            F.substring_index("_metadata.file_path", "_", -2), ".", 1
        )
        return df.withColumn("snapshot", F.concat(F.lit(f"{dataset}_"), timestamp))

    json_df = read_format(
        JSON_LINES, spark.read.format("json").option("mode", "FAILFAST")
    )
    return json_df.unionByName(read_format(PARQUET, spark.read.format("parquet")))


def _require_matching_snapshots(
    loads: Sequence[_LoadStats], snapshots_df: DataFrame, loaded_at_col: str
) -> None:
    """Raise unless each load has exactly the rows of the snapshot with the same timestamp."""
    existing = {
        load._replace(pieces=0)
        for load in _collect_load_stats(snapshots_df, loaded_at_col, True)
    }
    conflicts = sorted(
        load.stamp for load in loads if load._replace(pieces=0) not in existing
    )
    if conflicts:
        raise IngestConflictError(
            f"other rows have been landed for {', '.join(conflicts)}; snapshots never change, "
            f"so deliver the new rows under a {loaded_at_col} of their own"
        )


def land_loads(
    df: DataFrame,
    raw_dir: str,
    dataset: str,
    file_format: str = JSON_LINES,
    loaded_at_col: str = "loaded_at",
) -> int:
    """Write each load as a snapshot ``<dataset>_<YYYYmmdd_HHMMSS>``; return the written row count.

    A snapshot is a folder of files, so a load of any size is written and read in parallel. New
    loads are written to a hidden staging folder and renamed into place only once complete.
    A load that matches its existing snapshot is skipped, so reruns and restarts are idempotent.
    A load that differs from it raises ``IngestConflictError`` before anything is written.
    If the ``loaded_at_col`` column is missing, all records form one load with the current time.
    """
    if file_format not in (JSON_LINES, PARQUET):
        raise ValueError(f"snapshots are {JSON_LINES} or {PARQUET}, not {file_format}")
    folder = Folder(df.sparkSession, raw_dir)
    if loaded_at_col not in df.columns:
        df = df.withColumn(
            loaded_at_col, _timestamp_ntz_literal(datetime.now(timezone.utc))
        )
    existing_snapshots = _list_snapshots(folder, dataset)
    loads = _collect_load_stats(df, loaded_at_col, with_digest=bool(existing_snapshots))
    new_loads = sorted(load for load in loads if load.stamp not in existing_snapshots)
    replayed_loads = [load for load in loads if load.stamp in existing_snapshots]
    if replayed_loads:
        paths = [existing_snapshots[load.stamp] for load in replayed_loads]
        snapshots_df = _read(df.sparkSession, paths, dataset, df.schema)
        _require_matching_snapshots(
            replayed_loads, snapshots_df.drop("snapshot"), loaded_at_col
        )

    staging = f"_landing-{uuid.uuid4().hex}"
    if new_loads:
        writer = _writer(df, loaded_at_col, new_loads)
        path = f"{folder.make_temporary(staging)}/loads"
        if file_format == PARQUET:
            writer.parquet(path, compression="zstd")
        else:
            writer.options(**LOSSLESS_JSON_TIMES).json(path)
    for load in new_loads:
        snapshot_name = f"{dataset}_{load.stamp}.{file_format}"
        folder.rename(f"{staging}/loads/_second={load.second}", snapshot_name)
    folder.mark(f"_{dataset}.ingested")

    row_count = sum(load.rows for load in new_loads)
    logger.info(
        "landed %d records in %d new snapshots in %s",
        row_count,
        len(new_loads),
        raw_dir,
    )
    return row_count


def read_snapshots(
    spark: SparkSession, raw_dir: str, dataset: str, schema: StructType | str
) -> DataFrame:
    """Read all snapshots of a dataset, in either format, adding a ``snapshot`` name column."""
    folder = Folder(spark, raw_dir)
    paths = _list_snapshots(folder, dataset).values()
    if not paths and not folder.exists(f"_{dataset}.ingested"):
        raise MissingInput(
            f"{raw_dir} holds no snapshot of '{dataset}'; run the ingest first"
        )
    return _read(spark, paths, dataset, schema)
