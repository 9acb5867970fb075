"""Streaming queries. Each runs until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varvelake.plans.incremental import LatestFeatures, LatestRecords, TrustedOrders
from varvelake.plans.lake import Lake
from varvelake.plans.orders import ORDER_FIELDS
from varvelake.plans.records import RECORD_CONTRACT, RECORD_FIELDS
from varvelake.queries import shared_sql as sql
from varvelake.sources.feeds import feed_path, stream_feed
from varvelake.streaming.monitors import ContractMonitor, DailySeries, QualityMonitor
from varvelake.streaming.tables import MergeStream, RawFileStream


def stream_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append records from incoming JSON snapshots to a table, processing each file exactly once."""
    source_path = feed_path(data_dir, "record_files")
    job = RawFileStream(spark, Lake.temporary(spark), RECORD_FIELDS, source_path)
    return job.catch_up(job.arrivals())


INGESTED_RECORDS_SQL = f"""
SELECT file_path, record_position, id, valor, data FROM ({sql.FILE_RECORDS})
"""


def stream_trusted_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw record stream into the trusted table of latest records."""
    lake = Lake.temporary(spark)
    job = MergeStream(lake, LatestRecords(spark, lake))
    return job.catch_up(stream_feed(spark, data_dir, "raw_records")).drop("ano", "mes")


LATEST_RECORDS_SQL = f"SELECT id, row_id, valor, data FROM ({sql.latest_records()})"


def stream_orders_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge cleaned orders into the trusted table, deduplicating regardless of arrival delay."""
    lake = Lake.temporary(spark)
    job = MergeStream(lake, TrustedOrders(spark, lake))
    return job.catch_up(stream_feed(spark, data_dir, "raw_orders")).select(
        *ORDER_FIELDS
    )


TRUSTED_ORDERS_SQL = f"""
SELECT id_pedido, ano, mes, categoria, regiao, valor FROM ({sql.TRUSTED_ORDERS})
"""


def stream_contract_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming records that violate the record contract, per load."""
    job = ContractMonitor(spark, Lake.temporary(spark), RECORD_CONTRACT)
    return job.catch_up(stream_feed(spark, data_dir, "raw_records"))


LOAD_VIOLATIONS_SQL = f"""
SELECT loaded_at, count(*) AS checked_rows, count(*) FILTER (wrong_id) AS bad_id,
    count(*) FILTER (wrong_valor) AS bad_valor, count(*) - count(data) AS bad_data,
    count(*) FILTER (wrong_id OR wrong_valor OR data IS NULL) AS failed_rows,
    failed_rows = 0 AS passed
FROM (
    SELECT *, coalesce(id, 0) < 1 AS wrong_id, NOT {sql.VALID_AMOUNT} AS wrong_valor
    FROM raw_records
) GROUP BY loaded_at
"""


def stream_quality_guardrail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track per-load and cumulative order discard rates, and flag loads above the threshold."""
    job = QualityMonitor(spark, Lake.temporary(spark))
    return job.catch_up(stream_feed(spark, data_dir, "raw_orders"))


LOAD_DISCARDS_SQL = f"""
SELECT *, {sql.percent("total_descartado", "total_inicial")} AS pct_descartado,
    {sql.percent("sum(total_descartado) OVER so_far", "sum(total_inicial) OVER so_far")}
        AS pct_acumulado,
    pct_descartado > 30 AS alert
FROM (
    SELECT loaded_at, count(*) AS total_inicial, count(step) AS total_descartado
    FROM ({sql.AUDITED_ORDERS}) GROUP BY loaded_at
) WINDOW so_far AS (ORDER BY loaded_at)
"""


def stream_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the dashboard's daily totals from the trusted record stream."""
    job = DailySeries(spark, Lake.temporary(spark))
    return job.catch_up(stream_feed(spark, data_dir, "trusted_series"))


DAILY_TOTALS_SQL = f"""
SELECT data, count(*) AS registros, coalesce(sum(amount), 0) AS valor, avg(amount) AS media
FROM (SELECT data, {sql.AMOUNT_OR_NULL} AS amount FROM ({sql.FACTS}))
WHERE data IS NOT NULL GROUP BY data
"""


def stream_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest feature values per id for scoring, handling out-of-order records."""
    lake = Lake.temporary(spark)
    job = MergeStream(lake, LatestFeatures(spark, lake))
    return job.catch_up(stream_feed(spark, data_dir, "trusted_series"))


LATEST_FEATURES_SQL = f"""
SELECT id, record_id, day AS data, valor, {sql.MOVING_AVERAGE}, {sql.LAGS}
FROM ({sql.SERIES_WITH_DAY}) AS trusted WHERE day IS NOT NULL AND NOT isnan(valor)
WINDOW series AS (PARTITION BY id ORDER BY trusted.data, record_id)
QUALIFY lead(record_id) OVER series IS NULL
"""
