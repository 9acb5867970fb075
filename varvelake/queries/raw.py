"""Raw layer queries: ingest source data, read it, and validate the files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varvelake.functions.dates import load_time_in_path
from varvelake.plans.history import summarize_load_changes
from varvelake.plans.ingest import land_distinct_files, parse_folder, write_parsed
from varvelake.plans.lake import Lake
from varvelake.plans.medallion import RECORD_SNAPSHOTS
from varvelake.plans.orders import ORDER_FIELDS
from varvelake.plans.records import RECORD_FIELDS
from varvelake.plans.reports import REJECTS
from varvelake.queries import shared_sql as sql
from varvelake.sources.feeds import feed_path, read_feed
from varvelake.sources.folders import ALL_FILES, read_folder
from varvelake.sources.json_files import (
    profile_fields,
    build_file_inventory,
    parse_json,
)
from varvelake.sources.parsed import (
    FILE_ORDER,
    get_valid_records,
    get_rejects,
    cast_fields,
)
from varvelake.sources.snapshots import land_loads, read_snapshots


def ingest_raw_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each load as a JSON snapshot, rerun to exercise idempotency, and read the raw layer."""
    lake = Lake.temporary(spark)
    records = read_feed(spark, data_dir, "raw_records")
    land_loads(records, lake.raw, RECORD_SNAPSHOTS)
    land_loads(records, lake.raw, RECORD_SNAPSHOTS)
    snapshots = read_snapshots(spark, lake.raw, RECORD_SNAPSHOTS, records.schema)
    return snapshots.select(
        "row_id", "snapshot", "id", "valor", "data", "origem", "observacao"
    )


LANDED_RECORDS_SQL = """
SELECT row_id, 'dataset_' || strftime(loaded_at, '%Y%m%d_%H%M%S') AS snapshot,
    id, valor, data, origem, observacao
FROM raw_records
"""


def ingest_load_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, duplicate and corrected records per load, with the maximum arrival delay."""
    return summarize_load_changes(read_feed(spark, data_dir, "raw_records"))


LOAD_REDELIVERY_COUNTS_SQL = f"""
SELECT loaded_at, count(*) FILTER (delivery = 1) AS new_records,
    count(*) FILTER (delivery > 1 AND valor IS NOT DISTINCT FROM previous) AS repeats,
    count(*) FILTER (delivery > 1 AND valor IS DISTINCT FROM previous) AS corrections,
    (max(loaded_at::DATE - data) FILTER (delivery = 1))::INT AS max_delay_days
FROM (
    SELECT *, row_number() OVER arrivals AS delivery, lag(valor) OVER arrivals AS previous
    FROM ({sql.DATED_RECORDS}) WHERE id > 0 AND data IS NOT NULL
    WINDOW arrivals AS (PARTITION BY id, data ORDER BY loaded_at, row_id)
) GROUP BY loaded_at
"""


def ingest_skip_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land order files, deduplicated by content, and map each source file to its landed copy."""
    source_files = read_folder(
        spark, feed_path(data_dir, "order_files"), required=False
    )
    return land_distinct_files(
        source_files, f"{Lake.temporary(spark).raw}/order_files.parquet"
    )


LANDED_FILES_SQL = f"""
SELECT file_path, file_path = min(file_path) OVER same_text AS landed,
    min(file_path) OVER same_text AS landed_as, strlen(file_text) AS size_bytes
FROM order_files WHERE {sql.TOP_LEVEL_JSON}
WINDOW same_text AS (PARTITION BY file_text)
"""


def raw_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON snapshots into typed records with file lineage, and report malformed files."""
    fields = {**RECORD_FIELDS, "origem": "string", "observacao": "string"}
    lake = Lake.temporary(spark)
    files = read_folder(spark, feed_path(data_dir, "record_files"))
    timestamped_files = files.withColumn(
        "loaded_at", load_time_in_path(F.col("file_path"))
    )
    parsed = parse_json(timestamped_files, fields)
    records = write_parsed(parsed, fields, lake.parsed, f"{lake.reports}/{REJECTS}")
    return records.select(*FILE_ORDER, "loaded_at", *fields)


SNAPSHOT_RECORDS_SQL = sql.FILE_RECORDS


def raw_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in the raw folder with its status and size, as a pre-run check."""
    folder = feed_path(data_dir, "record_files")
    return build_file_inventory(read_folder(spark, folder, ALL_FILES, required=False))


FILE_INVENTORY_SQL = f"""
SELECT file_path,
    CASE WHEN NOT ({sql.TOP_LEVEL_JSON}) THEN 'ignored' WHEN records IS NULL THEN 'rejected'
        WHEN len(records) = 0 THEN 'empty' ELSE 'ok' END AS status,
    len(records) AS record_count, strlen(file_text) AS size_bytes, {sql.LOAD_TIME} AS loaded_at
FROM record_files LEFT JOIN ({sql.select_json_files("record_files")}) USING (file_path)
"""


def raw_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read order files with an evolving schema, matching fields by name."""
    fields = {**ORDER_FIELDS, "canal": "string", "observacao": "string"}
    files = read_folder(spark, feed_path(data_dir, "order_files"), required=False)
    return cast_fields(get_valid_records(parse_json(files, fields)), fields)


ORDER_FILE_RECORDS_SQL = sql.FILE_ORDERS


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile schema drift: each JSON field's observed types and the files they occur in."""

    def profile_folder(folder: str) -> DataFrame:
        files = read_folder(spark, feed_path(data_dir, folder), required=False)
        return profile_fields(files).select(F.lit(folder).alias("folder"), "*")

    return profile_folder("record_files").unionByName(profile_folder("order_files"))


FIELD_PROFILE_SQL = f"""
WITH records AS (
    SELECT 'record_files' AS folder, * FROM ({sql.select_json_records("record_files")})
    UNION ALL SELECT 'order_files', * FROM ({sql.select_json_records("order_files")})
)
SELECT folder, field.key AS field_name,
    CASE WHEN field.type = 'VARCHAR' THEN 'string'
        WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(field.type) END AS json_type,
    count(*) AS record_count, count(DISTINCT file_path) AS file_count,
    min(file_path) AS first_file, max(file_path) AS last_file
FROM records, json_each(record) AS field
GROUP BY ALL
"""


def _parse_csv_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_folder(
        spark, feed_path(data_dir, "csv_files"), "**/*.csv", ORDER_FIELDS
    )


def raw_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively read CSV files into typed orders, quarantining malformed records."""
    lake = Lake.temporary(spark)
    parsed = _parse_csv_orders(spark, data_dir)
    records = write_parsed(
        parsed, ORDER_FIELDS, lake.parsed, f"{lake.reports}/{REJECTS}"
    )
    return records.drop("record_position")


def raw_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed CSV records with their file, position, reject reason and raw text."""
    return get_rejects(_parse_csv_orders(spark, data_dir))
