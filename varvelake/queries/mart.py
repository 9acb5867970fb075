"""Data mart queries: star schemas, dimensions, data dictionaries and end-to-end pipeline runs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from varvelake.errors import DataValidationError, RunStopped
from varvelake.operators.dictionary import (
    approximate_profile,
    data_dictionary,
    exact_profile,
)
from varvelake.operators.joins import lookup_join
from varvelake.operators.quality import DEFAULT_LIMIT_PCT
from varvelake.plans import model, order_mart, orders
from varvelake.plans.history import HISTORY_LAYOUT, publish_history, reconcile_layers
from varvelake.plans.lake import Lake, run_stages
from varvelake.plans.medallion import MONTHLY_ORDERS, order_file_stages, record_stages
from varvelake.plans.records import RECORD_SNAPSHOTS
from varvelake.plans.reports import DASHBOARD_SERIES, QUALITY_SUMMARY
from varvelake.queries import shared_sql as sql
from varvelake.queries.quality import STRICT_LIMIT_PCT
from varvelake.sources.feeds import feed_path, read_feed
from varvelake.sources.scratch import materialize, create_small_df
from varvelake.sources.snapshots import PARQUET, land_loads, read_snapshots
from varvelake.sources.tables import read_table, table_exists, write_table

logger = logging.getLogger(__name__)

_PROFILED_FEEDS = ("raw_records", "raw_orders", "trusted_series")


def model_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, register its tables for SQL, and return the stored fact table."""
    trusted_path = feed_path(data_dir, "trusted_series")
    return model.build_star_schema(spark, trusted_path, Lake.temporary(spark).mart).fact


FACT_TABLE_SQL = sql.FACTS


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the time dimension: year, month, quarter and weekday per date in the trusted table."""
    fact_df = model.build_fact_rows(read_feed(spark, data_dir, "trusted_series"))
    return model.write_time_dimension(fact_df, Lake.temporary(spark).mart)


TIME_DIMENSION_SQL = f"""
SELECT DISTINCT data, year(data) AS ano, month(data) AS mes, quarter(data) AS trimestre,
    dayofweek(data) AS dia_semana
FROM ({sql.FACTS}) WHERE data IS NOT NULL
"""


def model_stage_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full model stage and return the data dictionary for its tables."""
    lake = Lake.temporary(spark)
    trusted_path = feed_path(data_dir, "trusted_series")
    return model.run_model(spark, trusted_path, lake.mart, lake.features, lake.reports)


MODEL_DICTIONARY_SQL = f"""
SELECT table_name, unnest(names) AS column_name,
    generate_subscripts(names, 1)::INT AS column_position, unnest(types) AS column_type, row_count
FROM (VALUES
    ('trusted', ['record_id', 'id', 'valor', 'data'], ['bigint', 'bigint', 'double', 'string'],
        (SELECT count(*) FROM trusted_series)),
    ('fato_principal', ['record_id', 'id', 'valor', 'data'], ['bigint', 'bigint', 'double', 'date'],
        (SELECT count(*) FROM trusted_series)),
    ('dim_tempo', ['data', 'ano', 'mes', 'trimestre', 'dia_semana'],
        ['date', 'bigint', 'bigint', 'bigint', 'bigint'],
        (SELECT count(*) FROM ({TIME_DIMENSION_SQL})))
) AS tables (table_name, names, types, row_count)
"""


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product dimension: each product's current version, with a stable surrogate key."""
    products_df = read_feed(spark, data_dir, "raw_products")
    return order_mart.write_product_dimension(products_df, Lake.temporary(spark).mart)


CURRENT_PRODUCTS_SQL = """
SELECT * FROM raw_products WHERE id_produto IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_produto
    ORDER BY atualizado_em DESC NULLS LAST, nome DESC NULLS LAST, descricao DESC NULLS LAST) = 1
"""


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the region dimension from free-text order regions, with a stable surrogate key."""
    raw_df = read_feed(spark, data_dir, "raw_orders")
    return order_mart.write_region_dimension(raw_df, Lake.temporary(spark).mart)


REGIONS_SQL = f"""
SELECT region AS regiao, count(DISTINCT spelling) AS spellings, count(*) AS row_count
FROM (SELECT {sql.REGION} AS region, regiao AS spelling FROM raw_orders) GROUP BY region
"""


def orders_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a star schema from trusted orders and return the facts joined to their dimensions."""
    lake = Lake.temporary(spark)
    cleaned_df = orders.trusted_orders(
        read_feed(spark, data_dir, "raw_orders"), "id_produto"
    )
    trusted_df = write_table(cleaned_df, lake.trusted, orders.ORDER_PARTITIONS)
    products_df = read_feed(spark, data_dir, "raw_products")
    joined_df = order_mart.build_order_star(
        trusted_df, products_df, lake.mart
    ).flattened()
    region_cols = ["regiao_sk", "regiao"]
    product_cols = ["id_produto", "produto_sk", "nome"]
    return joined_df.select(
        "id_pedido", "valor", "data", "trimestre", *region_cols, *product_cols
    )


ORDER_FACTS_SQL = f"""
SELECT id_pedido, valor, make_date(ano, mes, 1) AS data, quarter(data) AS trimestre, regiao,
    id_produto, nome
FROM ({sql.TRUSTED_ORDERS}) LEFT JOIN ({CURRENT_PRODUCTS_SQL}) USING (id_produto)
"""


def orders_product_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 product history and join each order as of the start of its month."""
    mart_dir = Lake.temporary(spark).mart
    history_df = order_mart.write_product_history(
        read_feed(spark, data_dir, "raw_products"), mart_dir
    )
    cleaned_df = orders.clean_orders(
        read_feed(spark, data_dir, "raw_orders"), "id_produto"
    )
    fact_df = order_mart.write_versioned_fact(
        materialize(cleaned_df), history_df, mart_dir
    )
    return lookup_join(
        fact_df,
        history_df.select("versao_sk", "nome", "valid_from", "valid_to"),
        "versao_sk",
    )


ORDERS_WITH_VERSION_SQL = f"""
WITH versions AS (
    SELECT id_produto AS product, max(nome) AS nome, atualizado_em AS valid_from,
        lead(atualizado_em) OVER (PARTITION BY id_produto ORDER BY atualizado_em NULLS FIRST)
            AS valid_to
    FROM raw_products GROUP BY id_produto, atualizado_em
)
SELECT id_pedido, id_produto, valor, data, nome, valid_from, valid_to
FROM (SELECT *, make_date(ano, mes, 1) AS data FROM ({sql.clean_orders()}))
LEFT JOIN versions ON product = id_produto
    AND coalesce(valid_from <= data, true) AND coalesce(data < valid_to, true)
"""


def data_dictionary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the main feeds' columns: type, missing count, exact distinct count and range."""
    feeds = {name: read_feed(spark, data_dir, name) for name in _PROFILED_FEEDS}
    path = f"{Lake.temporary(spark).reports}/data_profile"
    return write_table(data_dictionary(feeds, exact_profile), path)


COLUMN_PROFILE_SQL = """
WITH cells AS ({}), present AS (
    SELECT table_name, column_name,
        MAP {{'BIGINT': 'bigint', 'INTEGER': 'int', 'DOUBLE': 'double', 'VARCHAR': 'string',
            'TIMESTAMP': 'timestamp_ntz'}}[cell.type] AS column_type,
        CASE WHEN cell.type <> 'DOUBLE' THEN cell.text WHEN cell.text = '-0.0' THEN '0.0'
            WHEN cell.text NOT LIKE '%nan' THEN cell.text END AS value,
        CASE WHEN cell.type IN ('BIGINT', 'INTEGER', 'DOUBLE') THEN value::DOUBLE END AS number,
        CASE cell.type WHEN 'VARCHAR' THEN value WHEN 'TIMESTAMP' THEN value[:19] END AS text
    FROM cells
)
SELECT table_name, column_name, column_type, count(*) AS row_count,
    count(*) - count(value) AS missing_count, count(DISTINCT value) AS distinct_count,
    min(number) AS min_number, max(number) AS max_number,
    min(text) AS min_text, max(text) AS max_text
FROM present GROUP BY ALL
""".format(
    " UNION ALL ".join(
        f"""SELECT '{feed}' AS table_name, * FROM (
            UNPIVOT (SELECT {{'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::TEXT}} FROM {feed})
            ON COLUMNS(*) INTO NAME column_name VALUE cell)"""
        for feed in _PROFILED_FEEDS
    )
)


def dictionary_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the main feeds cheaply, with exact missing counts and approximate distinct counts."""
    feeds = {name: read_feed(spark, data_dir, name) for name in _PROFILED_FEEDS}
    return data_dictionary(feeds, approximate_profile)


def medallion_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return the dashboard series, or no rows if validation fails."""
    lake = Lake.temporary(spark)
    source_df = read_feed(spark, data_dir, "raw_records")
    schema = "data date, ano long, mes long, trimestre long, valor double, registros_dia long"
    try:
        run_stages(spark, lake, record_stages(spark, lake, source_df))
        series_df = read_table(spark, f"{lake.reports}/{DASHBOARD_SERIES}", schema)
    except DataValidationError as exc:
        logger.error("the run stopped: %s", exc)
        series_df = create_small_df(spark, [], schema)
    return series_df.withColumnRenamed("registros_dia", "registros")


LATEST_RECORD_SERIES_SQL = f"""
WITH trusted AS ({sql.latest_records()})
SELECT day AS data, year(day) AS ano, month(day) AS mes, quarter(day) AS trimestre,
    sum(valor) AS valor, count(*) AS registros
FROM (SELECT valor, {sql.DAY} AS day FROM trusted)
WHERE day IS NOT NULL AND NOT EXISTS (FROM trusted WHERE id < 1 OR data IS NULL)
GROUP BY day
"""


def orders_audited_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order file pipeline in one lake with the default, then the strict discard limit.

    Return each run's quality status with the mart's monthly totals, or zeros if no mart exists.
    """
    lake = Lake.temporary(spark)
    source_dir = feed_path(data_dir, "order_files")
    rows = []
    monthly_path = f"{lake.mart}/{MONTHLY_ORDERS}"
    for limit_pct in (DEFAULT_LIMIT_PCT, STRICT_LIMIT_PCT):
        try:
            run_stages(
                spark, lake, order_file_stages(spark, lake, source_dir, limit_pct)
            )
        except RunStopped as exc:
            logger.error("the run stopped: %s", exc)
        summary = (
            read_table(spark, f"{lake.reports}/{QUALITY_SUMMARY}").first().asDict()
        )
        monthly_totals = [{"ano": 0, "mes": 0, "pedidos": 0, "valor": 0.0}]
        if table_exists(spark, monthly_path):
            monthly_totals = [
                row.asDict() for row in read_table(spark, monthly_path).collect()
            ]
        rows += [summary | totals for totals in monthly_totals]
    summary_schema = "limite_pct int, veredicto string, pct_descartado double"
    return create_small_df(
        spark, rows, f"{summary_schema}, ano int, mes int, pedidos bigint, valor double"
    )


MART_AFTER_EACH_RUN_SQL = f"""
WITH {sql.AUDITED_FILES}, months AS (
    SELECT ano, mes, count(*) AS pedidos, sum(valor) AS valor FROM cleaned
    WHERE (SELECT discarded_pct <= 30 FROM outcome) GROUP BY ALL
)
SELECT limite_pct, CASE WHEN discarded_pct <= limite_pct THEN 'APROVADO'
        WHEN discarded_pct > limite_pct THEN 'REPROVADO' ELSE 'CONTRATO' END AS veredicto,
    discarded_pct AS pct_descartado, coalesce(ano, 0) AS ano, coalesce(mes, 0) AS mes,
    coalesce(pedidos, 0) AS pedidos, coalesce(valor, 0) AS valor
FROM (SELECT unnest([30, 10]) AS limite_pct, * FROM outcome) LEFT JOIN months ON true
"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw, trusted, fact and feature layers, then reconcile them by month."""
    lake = Lake.temporary(spark)
    source_df = read_feed(spark, data_dir, "raw_records")
    land_loads(source_df, lake.raw, RECORD_SNAPSHOTS, PARQUET)
    raw_df = read_snapshots(spark, lake.raw, RECORD_SNAPSHOTS, source_df.schema)
    trusted_df = publish_history(raw_df, lake)
    fact_df = model.write_fact(trusted_df, lake.mart, HISTORY_LAYOUT)
    features_df = model.build_feature_store(trusted_df, lake.features, HISTORY_LAYOUT)
    return reconcile_layers(raw_df, trusted_df, fact_df, features_df)


LAYER_RECONCILIATION_SQL = f"""
WITH raw AS (
    SELECT coalesce(strftime(data, '%Y-%m'), 'sem data') AS periodo, count(*) AS raw_rows
    FROM ({sql.DATED_RECORDS}) GROUP BY ALL
), history AS (
    SELECT strftime(data, '%Y-%m') AS periodo, valor,
        data > min(data) OVER (PARTITION BY id) AS has_predecessor
    FROM ({sql.HISTORY})
)
SELECT periodo, raw_rows, count(valor) AS trusted_rows, count(valor) AS fact_rows,
    count(*) FILTER (has_predecessor) AS feature_rows, coalesce(sum(valor), 0) AS trusted_valor,
    coalesce(sum(valor), 0) AS fact_valor, true AS balanced
FROM raw LEFT JOIN history USING (periodo) GROUP BY periodo, raw_rows
"""
