"""Data quality queries: contract validation, discard audits, guardrails and quarantine."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varvelake.errors import DiscardLimitExceededError
from varvelake.operators.cleaning import Audit, clean_with_audit, cached_audit
from varvelake.operators.contract import find_domain_violations
from varvelake.operators.quality import (
    DEFAULT_LIMIT_PCT,
    step_row_counts,
    discard_log,
    materialize_audit,
    quality_summary,
)
from varvelake.plans import orders, records
from varvelake.plans.audited_transform import export_if_approved, write_quality_report
from varvelake.plans.lake import Lake
from varvelake.plans.order_gates import gate_loads, split_into_quarantine
from varvelake.queries import shared_sql as sql
from varvelake.sources.feeds import LOAD_ORDER, feed_path, read_feed
from varvelake.sources.folders import read_folder
from varvelake.sources.json_files import check_columns
from varvelake.sources.scratch import create_small_df
from varvelake.sources.tables import PartitionedTable

logger = logging.getLogger(__name__)

STRICT_LIMIT_PCT = 10


def contract_failure_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract violation in the raw records with the offending numeric value."""
    raw_df = read_feed(spark, data_dir, "raw_records")
    has_value = F.col("check_name") != "not_nullable"
    return records.RECORD_CONTRACT.failure_cases(raw_df, ["row_id"]).withColumn(
        "failure_case", F.when(has_value, F.col("failure_case").cast("double"))
    )


RECORD_FAILURES_SQL = """
SELECT row_id, 'id' AS column_name, 'greater_than' AS check_name, id::DOUBLE AS failure_case
FROM raw_records WHERE id <= 0
UNION ALL SELECT row_id, 'valor', 'greater_than_or_equal_to', valor FROM raw_records WHERE valor < 0
UNION ALL SELECT row_id, 'id', 'not_nullable', NULL FROM raw_records WHERE id IS NULL
UNION ALL SELECT row_id, 'data', 'not_nullable', NULL FROM raw_records WHERE data IS NULL
UNION ALL SELECT row_id, 'valor', 'not_nullable', NULL FROM raw_records
    WHERE valor IS NULL OR isnan(valor)
"""


def contract_coercion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contract violations in manually entered orders, including type coercion failures."""
    manual_orders_df = read_feed(spark, data_dir, "loose_orders")
    raw_text = F.when(F.col("column_name").isin("mes", "valor"), F.col("failure_case"))
    return orders.MANUAL_ENTRY_ORDER_CONTRACT.failure_cases(
        manual_orders_df, ["row_id"]
    ).select("row_id", "column_name", "check_name", raw_text.alias("raw_text"))


MANUAL_ENTRY_FAILURES_SQL = f"""
WITH converted AS (
    SELECT *, try_cast(round_even(ano, 0) AS INT) AS year,
        try_cast(round({sql.number("mes")}) AS INT) AS month, {sql.number("valor")} AS amount
    FROM loose_orders
)
SELECT * FROM (
    SELECT row_id, 'mes' AS column_name, CASE WHEN mes IS NULL OR mes = 'NaN' THEN 'not_nullable'
        WHEN month IS NULL THEN 'coerce' WHEN month NOT BETWEEN 1 AND 12 THEN 'isin'
        END AS check_name, mes AS raw_text FROM converted
    UNION ALL SELECT row_id, 'ano', CASE WHEN ano IS NULL OR isnan(ano) THEN 'not_nullable'
        WHEN year IS NULL THEN 'coerce' WHEN year NOT BETWEEN 2020 AND 2025 THEN 'isin'
        END, NULL FROM converted
    UNION ALL SELECT row_id, 'valor', CASE WHEN valor <> 'NaN' AND amount IS NULL THEN 'coerce'
        WHEN amount < 0 THEN 'greater_than_or_equal_to' END, valor FROM converted
    UNION ALL SELECT row_id, 'id_pedido', 'not_nullable', NULL FROM converted WHERE id_pedido ISNULL
    UNION ALL SELECT row_id, 'categoria', 'not_nullable', NULL FROM converted WHERE categoria ISNULL
) WHERE check_name IS NOT NULL
"""


def contract_first_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per order contract rule and flag the first rule that would fail a run."""
    return orders.ORDER_CONTRACT.rule_summary(read_feed(spark, data_dir, "raw_orders"))


ORDER_RULE_SUMMARY_SQL = """
WITH rules AS (
    SELECT unnest(range(1, 9))::INT AS rule_number,
        unnest(['id_pedido_not_null', 'ano_not_null', 'ano_in_domain', 'mes_not_null',
            'mes_in_domain', 'categoria_not_null', 'valor_not_negative', 'table_not_empty'
        ]) AS rule_name,
        count(*) AS checked_rows,
        unnest([count(*) - count(id_pedido), count(*) - count(ano),
            count(*) FILTER (ano NOT BETWEEN 2020 AND 2025), count(*) - count(mes),
            count(*) FILTER (mes NOT BETWEEN 1 AND 12), count(*) - count(categoria),
            count(*) FILTER (valor < 0), (count(*) = 0)::BIGINT]) AS violations
    FROM raw_orders
)
SELECT *, rule_number IS NOT DISTINCT FROM (
    SELECT min(rule_number) FROM rules WHERE violations > 0) AS stops_run
FROM rules
"""


def contract_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each order file's missing and extra columns relative to the contract."""
    files_df = read_folder(spark, feed_path(data_dir, "order_files"), required=False)
    return check_columns(files_df, orders.ORDER_CONTRACT.column_names)


FILE_COLUMNS_SQL = f"""
SELECT file_path, record_count,
    coalesce(array_to_string([name FOR name IN required IF name NOT IN present], ','), '')
        AS missing_columns,
    coalesce(array_to_string([name FOR name IN present IF name NOT IN required], ','), '')
        AS extra_columns,
    record_count > 0 AND list_has_all(present, required) AS passed
FROM (
    SELECT file_path, len(records) AS record_count,
        list_sort(list_distinct(flatten([json_keys(record) FOR record IN records]))) AS present,
        list_sort(['id_pedido', 'ano', 'mes', 'categoria', 'regiao', 'valor']) AS required
    FROM ({sql.select_json_files("order_files")})
)
"""


def contract_product_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw order rows that reference a product missing from the catalogue."""
    raw_df = read_feed(spark, data_dir, "raw_orders").select(
        "row_id", "id_pedido", "id_produto"
    )
    return find_domain_violations(
        raw_df, read_feed(spark, data_dir, "raw_products"), "id_produto"
    )


UNKNOWN_PRODUCTS_SQL = """
SELECT row_id, id_pedido, id_produto FROM raw_orders ANTI JOIN raw_products USING (id_produto)
WHERE id_produto IS NOT NULL
"""


def load_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each order load independently, publish those that pass, and return all results."""
    lake = Lake.temporary(spark)
    raw_df = read_feed(spark, data_dir, "raw_orders")
    return gate_loads(raw_df, lake.trusted, f"{lake.reports}/load_verdicts")


LOAD_VALIDATION_RESULTS_SQL = f"""
WITH counted AS (
    SELECT loaded_at, row_id,
        id_pedido IS NULL OR categoria IS NULL OR coalesce(mes, 0) NOT BETWEEN 1 AND 12
            OR valor < 0 AS invalid,
        row_number() OVER (PARTITION BY loaded_at, id_pedido ORDER BY row_id) = 1
            AND {sql.VALID_AMOUNT} AS remains
    FROM raw_orders WHERE ano BETWEEN 2020 AND 2025
), loads AS (
    SELECT loaded_at, count(row_id) AS total_inicial, count(*) FILTER (invalid) AS invalid_rows,
        count(*) FILTER (remains) AS kept
    FROM (SELECT DISTINCT loaded_at FROM raw_orders) LEFT JOIN counted USING (loaded_at)
    GROUP BY loaded_at
)
SELECT loaded_at, total_inicial, invalid_rows,
    CASE WHEN invalid_rows = 0 THEN {sql.percent("total_inicial - kept", "total_inicial")}
        END AS pct_descartado,
    CASE WHEN pct_descartado IS NULL THEN 'CONTRATO' WHEN pct_descartado > 30 THEN 'REPROVADO'
        ELSE 'APROVADO' END AS veredicto,
    CASE WHEN veredicto = 'APROVADO' THEN kept ELSE 0 END AS published_rows
FROM loads
"""


def orders_quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid orders, quarantine the rest, and return every row with its destination."""
    lake = Lake.temporary(spark)
    raw_df = read_feed(spark, data_dir, "raw_orders")
    trusted_df, quarantine_df = split_into_quarantine(
        raw_df, lake.trusted, lake.quarantine
    )
    return (
        trusted_df.withColumn("destino", F.lit("trusted"))
        .unionByName(quarantine_df.withColumn("destino", F.lit("quarantine")), True)
        .select("row_id", "destino", "motivo", *orders.ORDER_FIELDS)
    )


ORDER_ROUTING_SQL = f"""
WITH judged AS (
    SELECT *, CASE WHEN coalesce(ano, 0) NOT BETWEEN 2020 AND 2025 THEN 'ano invalido'
        WHEN id_pedido IS NULL THEN 'id_pedido nulo'
        WHEN row_number() OVER (PARTITION BY id_pedido, ano BETWEEN 2020 AND 2025
            ORDER BY loaded_at, row_id) > 1 THEN 'duplicata por id_pedido'
        WHEN coalesce(mes, 0) NOT BETWEEN 1 AND 12 THEN 'mes invalido'
        WHEN categoria IS NULL THEN 'categoria nula'
        WHEN NOT {sql.VALID_AMOUNT} THEN 'valor negativo (corrompido)' END AS motivo
    FROM raw_orders
)
SELECT row_id, if(motivo IS NULL, 'trusted', 'quarantine') AS destino, motivo, id_pedido, ano, mes,
    if(motivo IS NULL, {sql.CATEGORY}, categoria) AS categoria,
    if(motivo IS NULL, {sql.REGION}, regiao) AS regiao, valor
FROM judged
"""


def _read_in_scope_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = read_feed(spark, data_dir, "raw_orders")
    return orders.filter_business_years(raw_df).select(
        *orders.ORDER_FIELDS, *LOAD_ORDER
    )


def quality_discard_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of input orders discarded by each cleaning step."""
    return discard_log(orders.count_discards(_read_in_scope_orders(spark, data_dir)))


DISCARD_LOG_SQL = f"""
WITH audited AS ({sql.AUDITED_ORDERS})
SELECT step AS step_number,
    ['duplicata por id_pedido', 'categoria nula', 'valor negativo (corrompido)'][step] AS motivo,
    count(*) AS registros_descartados,
    {sql.percent("count(*)", "(SELECT count(*) FROM audited)")} AS percentual
FROM audited WHERE step IS NOT NULL GROUP BY step
"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order quality report and return its totals and pass/fail status."""
    audit = orders.count_discards(_read_in_scope_orders(spark, data_dir))
    return write_quality_report(audit, Lake.temporary(spark).reports).drop("gerado_em")


QUALITY_SUMMARY_SQL = f"""
SELECT count(*) AS total_inicial, count(*) - count(step) AS total_final,
    count(step) AS total_descartado, {sql.percent("count(step)", "count(*)")} AS pct_descartado,
    30 AS limite_pct, if(pct_descartado <= 30, 'APROVADO', 'REPROVADO') AS veredicto
FROM ({sql.AUDITED_ORDERS})
"""


def _attempt_export(
    spark: SparkSession, audit: Audit, limit_pct: int
) -> dict[str, object]:
    """Export to an empty directory if within the discard limit, then count the published rows."""
    contract = orders.ORDER_CONTRACT
    partition_cols = orders.ORDER_PARTITIONS
    table = PartitionedTable(
        spark, Lake.temporary(spark).trusted, contract.schema, partition_cols
    )
    summary = quality_summary(audit, limit_pct).first()
    stopped = False
    try:
        export_if_approved(
            audit.rows.select(table.columns), summary, table.path, partition_cols
        )
    except DiscardLimitExceededError as exc:
        logger.error("nothing was published: %s", exc)
        stopped = True
    return {
        **summary.asDict(),
        "stopped": stopped,
        "published_rows": table.read().count(),
    }


def quality_guardrail_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to publish the cleaned orders under the strict and default discard limits."""
    limits = (STRICT_LIMIT_PCT, DEFAULT_LIMIT_PCT)
    with cached_audit(
        _read_in_scope_orders(spark, data_dir), orders.audit_steps()
    ) as audit:
        materialized_audit = materialize_audit(audit)
        attempts = [
            _attempt_export(spark, materialized_audit, limit_pct)
            for limit_pct in limits
        ]
    schema = (
        "limite_pct int, pct_descartado double, stopped boolean, published_rows bigint"
    )
    return create_small_df(spark, attempts, schema)


GUARDRAIL_ATTEMPTS_SQL = f"""
SELECT limite_pct, pct_descartado, coalesce(pct_descartado > limite_pct, true) AS stopped,
    if(stopped, 0, total_final) AS published_rows
FROM (
    SELECT unnest([10, 30]) AS limite_pct, pct_descartado, total_final FROM ({QUALITY_SUMMARY_SQL})
)
"""


def quality_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count discarded orders by month and reason. Null or invalid months are grouped as month 0."""
    month = F.when(F.col("mes").between(1, 12), F.col("mes")).otherwise(0)
    orders_df = _read_in_scope_orders(spark, data_dir).withColumn("mes", month)
    audit = orders.count_discards(orders_df, by=orders.ORDER_PARTITIONS)
    reason_cols = ["duplicatas", "categoria_nula", "valor_invalido"]
    return quality_summary(audit, step_columns=reason_cols).drop(
        "total_descartado", "limite_pct"
    )


MONTHLY_QUALITY_SQL = f"""
SELECT ano, if(mes BETWEEN 1 AND 12, mes, 0) AS mes, count(*) AS total_inicial,
    count(*) FILTER (step = 1) AS duplicatas, count(*) FILTER (step = 2) AS categoria_nula,
    count(*) FILTER (step = 3) AS valor_invalido, count(*) - count(step) AS total_final,
    {sql.percent("count(step)", "count(*)")} AS pct_descartado,
    if(pct_descartado > 30, 'REPROVADO', 'APROVADO') AS veredicto
FROM ({sql.AUDITED_ORDERS}) GROUP BY 1, 2
"""


def basic_clean_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts before and after each basic cleaning step."""
    raw_df = read_feed(spark, data_dir, "raw_records").select(
        *records.RECORD_FIELDS, *LOAD_ORDER
    )
    return step_row_counts(
        clean_with_audit(raw_df, records.latest_record_steps())
    ).drop("dropped_pct")


RECORD_ATTRITION_SQL = f"""
WITH latest AS (
    SELECT * FROM raw_records
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {sql.NEWEST_FIRST}) = 1
), steps AS (
    SELECT unnest([1, 2, 3, 4]) AS step_number,
        unnest(['latest_per_id', 'id_not_null', 'valor_not_negative', 'valor_not_missing'])
            AS step_name,
        [(SELECT count(*) FROM raw_records), count(*), count(id), count(id) FILTER (valor >= 0),
            count(id) FILTER ({sql.VALID_AMOUNT})] AS remaining
    FROM latest
)
SELECT step_number, step_name, remaining[step_number] AS rows_before,
    remaining[step_number + 1] AS rows_after, rows_before - rows_after AS rows_dropped
FROM steps
"""
