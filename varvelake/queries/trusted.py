"""Trusted layer queries: type casting, deduplication, cleaning and publishing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varvelake.errors import DataValidationError
from varvelake.operators.cleaning import apply_cleaning_steps
from varvelake.operators.dedup import find_conflicting_keys, deduplicate
from varvelake.operators.statistics import fill_with_median
from varvelake.plans import orders, records
from varvelake.plans.audited_transform import order_dataset, run_audited_transform
from varvelake.plans.basic_transform import transform_files
from varvelake.plans.compaction import compact_table
from varvelake.plans.lake import Lake
from varvelake.queries import shared_sql as sql
from varvelake.sources.feeds import LOAD_ORDER, feed_path, read_feed
from varvelake.sources.scratch import create_small_df
from varvelake.sources.tables import (
    append_to_table,
    compute_file_statistics,
    read_table,
    write_table,
)

logger = logging.getLogger(__name__)


def transform_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest JSON snapshot record per id. Return no rows if validation fails."""
    lake = Lake.temporary(spark)
    raw_folder = feed_path(data_dir, "record_files")
    try:
        return transform_files(spark, raw_folder, lake.trusted, lake.reports)
    except DataValidationError as exc:
        logger.error("nothing was published: %s", exc)
        return create_small_df(spark, [], records.RECORD_CONTRACT.schema)


PUBLISHED_RECORDS_SQL = f"""
WITH cleaned AS (
    SELECT id, valor, data FROM ({sql.FILE_RECORDS}) WHERE id IS NOT NULL
    QUALIFY valor >= 0 AND row_number() OVER (
        PARTITION BY id ORDER BY data DESC NULLS LAST, file_path DESC, record_position DESC) = 1
)
SELECT * FROM cleaned WHERE NOT EXISTS (FROM cleaned WHERE id <= 0 OR data IS NULL)
"""


def transform_audited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and publish the order files. Return no rows if a contract or guardrail check fails."""
    lake = Lake.temporary(spark)
    folder = feed_path(data_dir, "order_files")
    try:
        table = run_audited_transform(
            spark, order_dataset(), folder, lake.trusted, lake.reports
        )
    except DataValidationError as exc:
        logger.error("nothing was published: %s", exc)
        return create_small_df(spark, [], orders.ORDER_CONTRACT.schema)
    return table.select(*orders.ORDER_FIELDS)


PUBLISHED_ORDERS_SQL = f"""
WITH {sql.AUDITED_FILES}
SELECT id_pedido, ano, mes, {sql.CATEGORY} AS categoria, {sql.REGION} AS regiao, valor
FROM cleaned WHERE (SELECT discarded_pct <= 30 FROM outcome)
"""


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast manually entered orders within the business years; unparseable values become null."""
    manual_orders = orders.filter_business_years(
        read_feed(spark, data_dir, "loose_orders")
    )
    return orders.MANUAL_ENTRY_ORDER_CONTRACT.coerce(manual_orders)


TYPED_ORDERS_SQL = f"""
SELECT row_id, id_pedido, round_even(ano, 0)::INT AS ano,
    try_cast(round({sql.number("mes")}) AS INT) AS mes,
    categoria, regiao, {sql.number("valor")} AS valor
FROM loose_orders WHERE ano BETWEEN 2020 AND 2025
"""


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record per id, valid or not, with its version count."""
    records_with_id = read_feed(spark, data_dir, "raw_records").dropna(subset="id")
    latest = deduplicate(
        records_with_id, records.latest_record_rule(), count_as="versions"
    )
    return latest.select("id", *latest.drop("id").columns)


LATEST_RAW_RECORDS_SQL = f"""
SELECT id, * EXCLUDE (id), count(*) OVER (PARTITION BY id) AS versions
FROM raw_records WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {sql.NEWEST_FIRST}) = 1
"""


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row loaded per order key, valid or not, with its delivery count."""
    raw_orders = read_feed(spark, data_dir, "raw_orders").select(
        "row_id", "id_pedido", "loaded_at", *orders.ORDER_CONTENT
    )
    return deduplicate(raw_orders, orders.ORDER_DEDUP_RULE, count_as="deliveries")


FIRST_DELIVERIES_SQL = """
SELECT row_id, id_pedido, loaded_at, ano, mes, categoria, regiao, valor,
    count(*) OVER (PARTITION BY id_pedido) AS deliveries
FROM raw_orders
QUALIFY row_number() OVER (PARTITION BY id_pedido ORDER BY loaded_at, row_id) = 1
"""


def duplicate_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order keys with conflicting duplicates and compare their first and last versions."""
    keyed = read_feed(spark, data_dir, "raw_orders").dropna(subset="id_pedido")
    return find_conflicting_keys(
        keyed, orders.ORDER_DEDUP_RULE, orders.ORDER_CONTENT
    ).selectExpr(
        "id_pedido",
        "deliveries",
        "variants",
        "first.row_id AS first_row_id",
        "last.row_id AS last_row_id",
        "first.valor AS first_valor",
        "last.valor AS last_valor",
    )


ORDER_CONFLICTS_SQL = """
SELECT id_pedido, count(*) AS deliveries,
    count(DISTINCT (ano, mes, categoria, regiao, valor)) AS variants,
    first(row_id ORDER BY loaded_at, row_id) AS first_row_id,
    last(row_id ORDER BY loaded_at, row_id) AS last_row_id,
    first(valor ORDER BY loaded_at, row_id) AS first_valor,
    last(valor ORDER BY loaded_at, row_id) AS last_valor
FROM raw_orders WHERE id_pedido IS NOT NULL
GROUP BY id_pedido HAVING variants > 1
"""


def clean_latest_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest valid record per id, so a newer invalid record does not drop the id."""
    raw = read_feed(spark, data_dir, "raw_records").select(
        *records.RECORD_FIELDS, *LOAD_ORDER
    )
    latest = apply_cleaning_steps(raw, records.latest_valid_record_steps()).select(
        "id", "row_id", "valor", "data"
    )
    return write_table(latest, Lake.temporary(spark).trusted)


LATEST_VALID_RECORDS_SQL = f"""
SELECT id, row_id, valor, data FROM raw_records
WHERE id > 0 AND {sql.DAY} IS NOT NULL AND {sql.VALID_AMOUNT}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {sql.NEWEST_FIRST}) = 1
"""


def normalize_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the category and region of every raw order."""
    raw = read_feed(spark, data_dir, "raw_orders").select(
        "row_id", "categoria", "regiao"
    )
    return raw.withColumns(orders.standardized_name_columns())


STANDARDIZED_NAMES_SQL = f"""
SELECT row_id, {sql.CATEGORY} AS categoria, {sql.REGION} AS regiao FROM raw_orders
"""


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing amounts in the raw records with the exact median of all amounts."""
    raw = read_feed(spark, data_dir, "raw_records").select(
        "row_id", "id", "data", "valor"
    )
    return fill_with_median(raw, "valor", flag="imputed")


MEDIAN_IMPUTED_SQL = f"""
WITH present AS (SELECT * REPLACE ({sql.AMOUNT_OR_NULL} AS valor) FROM raw_records)
SELECT row_id, id, data, coalesce(valor, (SELECT median(valor) FROM present)) AS valor,
    valor IS NULL AND (SELECT count(valor) > 0 FROM present) AS imputed
FROM present
"""


def partitioned_export_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean orders by year and month; report rows, files and bytes per partition."""
    cleaned = orders.clean_orders(read_feed(spark, data_dir, "raw_orders"))
    table = write_table(cleaned, Lake.temporary(spark).trusted, orders.ORDER_PARTITIONS)
    return compute_file_statistics(table, orders.ORDER_PARTITIONS)


PARTITION_ROW_COUNTS_SQL = f"""
SELECT ano, mes, count(*) AS row_count FROM ({sql.clean_orders()}) GROUP BY ALL
"""


def trusted_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean orders per load, compact them, and report monthly totals and file counts."""
    path = Lake.temporary(spark).trusted
    partition_cols = list(orders.ORDER_PARTITIONS)
    cleaned = apply_cleaning_steps(
        read_feed(spark, data_dir, "raw_orders"), orders.tolerant_steps()
    )
    append_to_table(cleaned, path, partition_cols, file_per="loaded_at")
    file_stats = compact_table(
        spark, path, partition_by=dict.fromkeys(partition_cols, "int")
    )
    load_totals = orders.order_totals(
        read_table(spark, path, cleaned.schema), [*partition_cols, "loaded_at"]
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("pedidos", "valor")]
    return (
        load_totals.groupBy(partition_cols)
        .agg(*sum_exprs, F.count("*").alias("loads"))
        .join(file_stats, partition_cols)
    )


LOADS_PER_MONTH_SQL = f"""
SELECT ano, mes, count(*) AS pedidos, sum(valor) AS valor, count(DISTINCT loaded_at) AS loads,
    loads AS files_before, 1::BIGINT AS files_after, loads > 1 AS compacted
FROM ({sql.clean_orders()}) GROUP BY ano, mes
"""


def partition_pruned_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all trusted orders, then aggregate Q4 2024, reading only its three partitions."""
    trusted = orders.trusted_orders(read_feed(spark, data_dir, "raw_orders"))
    table = write_table(trusted, Lake.temporary(spark).trusted, orders.ORDER_PARTITIONS)
    q4_orders = table.filter("ano = 2024 AND mes BETWEEN 10 AND 12")
    return orders.order_totals(q4_orders, ["ano", "mes", "categoria", "regiao"])


QUARTER_TOTALS_SQL = f"""
SELECT ano, mes, categoria, regiao, count(*) AS pedidos, sum(valor) AS valor
FROM ({sql.TRUSTED_ORDERS}) WHERE ano = 2024 AND mes BETWEEN 10 AND 12
GROUP BY ALL
"""
