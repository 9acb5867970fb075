"""File ingestion: idempotent landing, parsing, and quarantine of malformed input."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from varvelake.errors import IngestConflictError, MalformedRawDataError
from varvelake.operators.joins import lookup_join
from varvelake.sources.csv_files import parse_csv, parse_csv_lines
from varvelake.sources.folders import PACKED_SCHEMA, is_packed, read_folder, read_lines
from varvelake.sources.json_files import parse_json
from varvelake.sources.parsed import (
    REJECT_REASON,
    Fields,
    get_valid_records,
    get_rejects,
    cast_fields,
)
from varvelake.sources.scratch import materialize
from varvelake.sources.tables import (
    append_to_table,
    read_table,
    table_exists,
    write_table,
)

logger = logging.getLogger(__name__)

_LANDED_SCHEMA = f"{PACKED_SCHEMA}, digest string"


def land_files(fetched_df: DataFrame, packed_raw_path: str) -> None:
    """Append fetched files unchanged to a packed raw folder, skipping paths already landed.

    Raises ``IngestConflictError`` without writing if a path was landed with different content.
    """
    spark = fetched_df.sparkSession
    files_df = fetched_df.withColumn("digest", F.sha2("file_text", 256))
    if table_exists(spark, packed_raw_path):
        landed_df = read_table(spark, packed_raw_path, _LANDED_SCHEMA)
        landed_df = landed_df.select(
            "file_path", F.col("digest").alias("landed_digest")
        )
        compared_df = materialize(
            files_df.drop("file_text").join(landed_df, "file_path", "left")
        )
        conflict = compared_df.filter("digest <> landed_digest").first()
        if conflict:
            raise IngestConflictError(
                f"another {conflict.file_path} has been landed already"
            )
        new_paths = compared_df.filter("landed_digest IS NULL").select("file_path")
        if new_paths.isEmpty():
            return
        files_df = lookup_join(files_df, new_paths, "file_path", "left_semi")
    append_to_table(files_df, packed_raw_path)


def land_distinct_files(fetched_df: DataFrame, packed_raw_path: str) -> DataFrame:
    """Append fetched files to a packed raw folder, skipping content already landed.

    Files are deduplicated by SHA-256 digest, keeping the path that sorts first. Returns one row
    per fetched file, with the path its content is stored under.
    """
    spark = fetched_df.sparkSession
    digests = materialize(
        fetched_df.select(
            "file_path",
            F.sha2("file_text", 256).alias("digest"),
            F.octet_length("file_text").cast("bigint").alias("size_bytes"),
        )
    )
    new_files = digests.groupBy("digest").agg(F.min("file_path").alias("file_path"))
    target_exists = table_exists(spark, packed_raw_path)
    if target_exists:
        new_files = new_files.join(
            read_table(spark, packed_raw_path, _LANDED_SCHEMA), "digest", "left_anti"
        )
    new_files = materialize(new_files)
    if not target_exists or not new_files.isEmpty():
        append_to_table(
            lookup_join(fetched_df, new_files, "file_path", "inner"), packed_raw_path
        )
    landed_paths = read_table(spark, packed_raw_path, _LANDED_SCHEMA).select(
        "digest", F.col("file_path").alias("landed_as")
    )
    is_landed = F.col("file_path") == F.col("landed_as")
    return lookup_join(digests, landed_paths, "digest").select(
        "file_path", is_landed.alias("landed"), "landed_as", "size_bytes"
    )


def parse_folder(
    spark: SparkSession, raw_folder: str, pattern: str, field_names: Iterable[str]
) -> DataFrame:
    """Parse matching files into records and rejects, as CSV for a ``.csv`` pattern, else JSON."""
    is_csv = pattern.endswith(".csv")
    if is_csv and not is_packed(raw_folder):
        return parse_csv_lines(read_lines(spark, raw_folder, pattern), field_names)
    parse = parse_csv if is_csv else parse_json
    return parse(read_folder(spark, raw_folder, pattern), field_names)


def quarantine_rejects(
    parsed_df: DataFrame,
    rejects_path: str,
    tolerate: bool = True,
    parsed_path: str | None = None,
) -> DataFrame:
    """Report malformed files and records to ``rejects_path`` and return the valid records.

    Raises ``MalformedRawDataError`` if there are rejects and ``tolerate`` is false. Parsing costs
    far more than reading Parquet, so the result is materialized once, to ``parsed_path`` if given
    or to scratch storage otherwise.
    """
    observation = Observation()
    observed_df = parsed_df.observe(
        observation, F.count(REJECT_REASON).alias("malformed")
    )
    materialized_df = (
        write_table(observed_df, parsed_path)
        if parsed_path
        else materialize(observed_df)
    )
    malformed_count = observation.get["malformed"]
    write_table(
        get_rejects(materialized_df if malformed_count else materialized_df.limit(0)),
        rejects_path,
    )
    if malformed_count:
        message = (
            f"{malformed_count} raw files or records are malformed; see {rejects_path}"
        )
        if not tolerate:
            raise MalformedRawDataError(message)
        logger.warning(message)
    return get_valid_records(materialized_df)


def write_parsed(
    parsed_df: DataFrame, fields: Fields, parsed_path: str, rejects_path: str
) -> DataFrame:
    """Write parsed data with its declared types, quarantine rejects, and return valid records."""
    return quarantine_rejects(
        cast_fields(parsed_df, fields), rejects_path, parsed_path=parsed_path
    )
