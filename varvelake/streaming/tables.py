"""Streaming jobs that ingest raw files and merge micro-batches into incremental tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from varvelake.functions.names import quoted
from varvelake.plans.incremental import IncrementalTable
from varvelake.plans.lake import Lake
from varvelake.sources.folders import TOP_LEVEL_JSON, find_skipped_files, stream_folder
from varvelake.sources.json_files import parse_json
from varvelake.sources.parsed import (
    REJECT_REASON,
    Fields,
    get_valid_records,
    get_rejects,
    cast_fields,
)
from varvelake.sources.tables import PartitionedTable
from varvelake.streaming.runner import StreamJob


class RawFileStream(StreamJob):
    """Appends typed records from the JSON files arriving in ``inbox`` to a table exactly once.

    Rejected files go to a partition of the same table, so one commit covers records and rejects.
    """

    def __init__(
        self,
        spark: SparkSession,
        lake: Lake,
        fields: Fields,
        inbox: str,
        pattern: str = TOP_LEVEL_JSON,
    ):
        super().__init__(lake, "raw_files")
        self._fields = fields
        self._inbox = (spark, inbox, pattern)
        fields_ddl = ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype in fields.items()
        )
        schema = (
            f"file_path string, record_position int, {fields_ddl}, "
            f"{REJECT_REASON} string, rejected int"
        )
        self._table = PartitionedTable(spark, lake.parsed, schema, ["rejected"])

    def arrivals(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Return the stream of inbox files to use as this job's source."""
        return stream_folder(*self._inbox, max_files_per_batch)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        parsed_df = cast_fields(parse_json(stream_df, self._fields), self._fields)
        return (
            parsed_df.withColumn(
                "rejected", F.col(REJECT_REASON).isNotNull().cast("int")
            )
            .writeStream.format("parquet")
            .partitionBy("rejected")
            .options(path=self._table.path, compression="zstd")
        )

    def read(self) -> DataFrame:
        return get_valid_records(
            self._table.read().filter("rejected = 0").drop("rejected")
        )

    def rejected_files(self) -> DataFrame:
        """Return the malformed files read so far and the inbox files that the stream skips."""
        malformed_df = get_rejects(self._table.read().filter("rejected = 1"))
        return malformed_df.unionByName(find_skipped_files(*self._inbox))


class MergeStream(StreamJob):
    """Merges every micro-batch into an incremental table, just as a batch job merges a load."""

    def __init__(self, lake: Lake, table: IncrementalTable):
        super().__init__(lake, table.name)
        self.table = table

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, _batch_id: self.table.merge(batch_df)
        )

    def read(self) -> DataFrame:
        return self.table.read()
