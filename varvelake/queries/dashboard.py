"""KPI, time series and statistics queries for the dashboard and report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varvelake.functions.dates import calendar_attributes
from varvelake.operators.kpis import (
    daily_totals,
    get_filter_options,
    compute_kpis,
    period_totals,
)
from varvelake.operators.statistics import approximate_quartiles
from varvelake.plans import model, orders, serving
from varvelake.plans.lake import Lake
from varvelake.queries import shared_sql as sql
from varvelake.sources.feeds import read_feed

RECENT_YEARS = (2024, 2025)

SAVED_SELECTIONS = {
    "all": {},
    "recent": {"ano": RECENT_YEARS},
    "segment": {
        "ano": RECENT_YEARS,
        "categoria": ("Eletrônicos", "Casa E Jardim"),
        "regiao": ("SUL", "NÃO INFORMADA"),
    },
    "none": {"ano": ()},
}


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.build_fact_rows(read_feed(spark, data_dir, "trusted_series"))


def dashboard_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facts with year, month and quarter from the time dimension, sorted by date."""
    facts = _read_facts(spark, data_dir)
    time_dim = model.write_time_dimension(facts, Lake.temporary(spark).mart)
    return serving.dashboard_rows(model.Mart(facts, time_dim))


FACTS_WITH_CALENDAR_SQL = f"""
SELECT *, year(data) AS ano, month(data) AS mes, quarter(data) AS trimestre
FROM ({sql.FACTS}) ORDER BY data NULLS LAST
"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart, then return its daily series and KPIs for all years."""
    mart_dir = Lake.temporary(spark).mart
    model.write_mart(read_feed(spark, data_dir, "trusted_series"), mart_dir)
    series = serving.refresh_dashboard(spark, mart_dir)
    return series.select("data", "valor", "total_acumulado", "media", "registros")


DAILY_SERIES_WITH_KPIS_SQL = f"""
SELECT data, coalesce(sum(amount), 0) AS valor,
    coalesce(sum(sum(amount)) OVER (), 0) AS total_acumulado,
    sum(sum(amount)) OVER () / sum(count(amount)) OVER () AS media,
    sum(count(*)) OVER ()::BIGINT AS registros
FROM (SELECT data, {sql.AMOUNT_OR_NULL} AS amount FROM ({sql.FACTS}))
WHERE data IS NOT NULL GROUP BY data ORDER BY data
"""


def orders_dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mart from the clean orders and return its dashboard series for recent years.

    Orders have a monthly grain, so the series has one point per month.
    """
    mart_dir = Lake.temporary(spark).mart
    layout = model.SeriesLayout(record_key=("id_pedido",), entity=())
    cleaned = orders.clean_orders(read_feed(spark, data_dir, "raw_orders"))
    model.write_mart(cleaned.select("*", orders.month_start()), mart_dir, layout)
    return serving.refresh_dashboard(spark, mart_dir, RECENT_YEARS, layout)


RECENT_ORDER_SERIES_SQL = f"""
SELECT data, year(data) AS ano, month(data) AS mes, quarter(data) AS trimestre,
    sum(amount) AS valor, count(*) AS registros_dia, sum(sum(amount)) OVER () AS total_acumulado,
    sum(sum(amount)) OVER () / sum(count(*)) OVER () AS media,
    sum(count(*)) OVER ()::BIGINT AS registros
FROM (
    SELECT make_date(ano, mes, 1) AS data, valor AS amount
    FROM ({sql.clean_orders()}) WHERE ano IN (2024, 2025)
) GROUP BY data ORDER BY data
"""


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted options for the year, category and region filters, with order counts."""
    trusted = orders.trusted_orders(read_feed(spark, data_dir, "raw_orders"))
    return get_filter_options(
        trusted, ["ano", "categoria", "regiao"], count_as="pedidos"
    )


FILTER_OPTIONS_SQL = f"""
SELECT filter_name, option_value,
    row_number() OVER (PARTITION BY filter_name ORDER BY option_value)::INT AS option_position,
    count(*) AS pedidos
FROM (
    SELECT unnest(['ano', 'categoria', 'regiao']) AS filter_name,
        unnest([ano::TEXT, categoria, regiao]) AS option_value
    FROM ({sql.TRUSTED_ORDERS})
) GROUP BY filter_name, option_value
"""


def dashboard_filtered_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total, mean and count of trusted orders for each saved selection."""
    trusted = orders.trusted_orders(read_feed(spark, data_dir, "raw_orders"))
    return compute_kpis(trusted, "valor", SAVED_SELECTIONS)


SELECTION_KPIS_SQL = f"""
WITH chosen AS (
    SELECT valor, unnest(['all', if(ano >= 2024, 'recent', NULL),
        if(ano >= 2024 AND categoria IN ('Eletrônicos', 'Casa E Jardim')
            AND regiao IN ('SUL', 'NÃO INFORMADA'), 'segment', NULL)]) AS selection
    FROM ({sql.TRUSTED_ORDERS})
)
SELECT selection, coalesce(sum(valor), 0) AS total_acumulado, avg(valor) AS media,
    count(valor) AS registros
FROM (VALUES ('all'), ('recent'), ('segment'), ('none')) AS selections (selection)
LEFT JOIN chosen USING (selection) GROUP BY selection
"""


def mart_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fact count, total and mean by year, and by quarter, month and weekday per year."""
    daily = daily_totals(_read_facts(spark, data_dir), "data", "valor")
    daily_with_calendar = daily.withColumns(calendar_attributes(F.col("data")))
    return period_totals(daily_with_calendar, "ano", ["trimestre", "mes", "dia_semana"])


PERIOD_TOTALS_SQL = f"""
SELECT nivel, ano, periodo, count(*) AS registros, coalesce(sum(amount), 0) AS total,
    avg(amount) AS media
FROM (
    SELECT unnest(['ano', 'trimestre', 'mes', 'dia_semana']) AS nivel, year(data) AS ano,
        unnest([0, quarter(data), month(data), dayofweek(data)]) AS periodo,
        {sql.AMOUNT_OR_NULL} AS amount
    FROM ({sql.FACTS}) WHERE data IS NOT NULL
) GROUP BY ALL
"""


def report_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 1,000 facts for the report."""
    return serving.report_extract(_read_facts(spark, data_dir))


REPORT_EXTRACT_SQL = f"{sql.FACTS} ORDER BY record_id LIMIT 1000"


def report_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table and its report, and return exact statistics for each column."""
    lake = Lake.temporary(spark)
    model.write_fact(read_feed(spark, data_dir, "trusted_series"), lake.mart)
    return serving.write_report(spark, lake.mart, lake.reports)


FACT_STATISTICS_SQL = f"""
WITH cells AS (
    SELECT unnest(['record_id', 'id', 'valor', 'data']) AS column_name,
        unnest([record_id, id, {sql.AMOUNT_OR_NULL}, data - DATE '1970-01-01']) AS x
    FROM ({sql.FACTS})
)
SELECT column_name, (SELECT count(*) FROM trusted_series) AS total_rows, 4 AS total_columns,
    count(x) AS value_count, avg(x) AS mean_value,
    CASE WHEN column_name <> 'data' THEN stddev_samp(x) END AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
    max(x) AS max_value
FROM (VALUES ('record_id'), ('id'), ('valor'), ('data')) AS names (column_name)
LEFT JOIN cells USING (column_name) GROUP BY column_name
"""


def report_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the amount per year in a single scan."""
    yearly_amounts = _read_facts(spark, data_dir).select(
        F.year("data").cast("bigint").alias("ano"), "valor"
    )
    return approximate_quartiles(yearly_amounts, ["ano"], "valor").dropna(subset="ano")


YEARLY_AMOUNTS_SQL = f"""
SELECT year(data) AS ano, list(valor) AS amounts FROM ({sql.FACTS})
WHERE data IS NOT NULL AND NOT isnan(valor) GROUP BY ano
"""
