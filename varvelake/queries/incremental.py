"""Incremental queries: write an initial load, then apply later changes to the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varvelake.operators.joins import lookup_join
from varvelake.plans.history import HISTORY_LAYOUT, publish_history
from varvelake.plans.incremental import (
    HistoryFeatures,
    HistoryMart,
    LatestRecords,
    TrustedOrders,
)
from varvelake.plans.lake import Lake
from varvelake.plans.model import write_mart
from varvelake.plans.orders import ORDER_CONTENT, ORDER_PARTITIONS, clean_orders
from varvelake.plans.records import RECORD_SNAPSHOTS
from varvelake.plans.retraction import (
    find_loads_with_invalid_amounts,
    read_active_records,
    retract_loads,
)
from varvelake.queries import shared_sql as sql
from varvelake.sources.feeds import read_feed
from varvelake.sources.scratch import materialize
from varvelake.sources.snapshots import PARQUET, land_loads
from varvelake.sources.tables import replace_partitions

# A load is retracted when its percentage of invalid amounts exceeds this threshold.
RETRACTION_THRESHOLD_PCT = 30

INCREMENTAL_LOAD_START = "2025-01-01"
_INITIAL_LOAD_FILTER = f"loaded_at < '{INCREMENTAL_LOAD_START}'"


def _is_incremental_load() -> Column:
    return F.col("loaded_at") >= F.lit(INCREMENTAL_LOAD_START).cast("timestamp_ntz")


def _split_initial_and_incremental(
    spark: SparkSession, data_dir: str, feed: str
) -> tuple[DataFrame, DataFrame]:
    df = read_feed(spark, data_dir, feed)
    return df.filter(~_is_incremental_load()), df.filter(_is_incremental_load())


def partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two batches to one table; the second overwrites only its own month partitions."""
    path = Lake.temporary(spark).trusted
    for run_number, batch_df in enumerate(
        _split_initial_and_incremental(spark, data_dir, "raw_orders"), start=1
    ):
        cleaned_df = clean_orders(batch_df).withColumn("run_number", F.lit(run_number))
        trusted_df = replace_partitions(cleaned_df, path, ORDER_PARTITIONS)
    return trusted_df.select("id_pedido", "run_number", *ORDER_CONTENT)


OVERWRITTEN_ORDERS_SQL = f"""
WITH first_run AS ({sql.clean_orders(_INITIAL_LOAD_FILTER)}),
    second_run AS ({sql.clean_orders(f"NOT {_INITIAL_LOAD_FILTER}")})
SELECT id_pedido, 1 AS run_number, ano, mes, categoria, regiao, valor
FROM first_run ANTI JOIN second_run USING (ano, mes)
UNION ALL SELECT id_pedido, 2, ano, mes, categoria, regiao, valor FROM second_run
"""


def trusted_upsert_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incremental loads into the latest-records table and return each id's change type."""
    initial_df, incremental_df = _split_initial_and_incremental(
        spark, data_dir, "raw_records"
    )
    table = LatestRecords(spark, Lake.temporary(spark))
    table.merge(initial_df)
    return table.merge_and_compare(incremental_df)


RECORD_CHANGES_SQL = f"""
SELECT id, CASE WHEN old.id IS NULL THEN 'inserted' WHEN new.id IS NULL THEN 'deleted'
        WHEN new.valor = old.valor AND new.data IS NOT DISTINCT FROM old.data THEN 'unchanged'
        ELSE 'updated' END AS action,
    new.valor, new.data, old.valor AS old_valor, old.data AS old_data
FROM ({sql.latest_records()}) AS new FULL JOIN ({sql.latest_records(_INITIAL_LOAD_FILTER)}) AS old USING (id)
"""


def orders_merge_new_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new orders into the trusted table, leaving previously seen keys unchanged."""
    initial_df, incremental_df = _split_initial_and_incremental(
        spark, data_dir, "raw_orders"
    )
    table = TrustedOrders(spark, Lake.temporary(spark))
    table.merge(initial_df)
    table.merge(incremental_df)
    return table.read().withColumn("inserted", _is_incremental_load()).drop("loaded_at")


MERGED_ORDERS_SQL = f"""
SELECT id_pedido, ano, mes, categoria, regiao, valor, NOT {_INITIAL_LOAD_FILTER} AS inserted
FROM ({sql.TRUSTED_ORDERS})
"""


def _flag_refreshed(df: DataFrame, changes_df: DataFrame, join_key: str) -> DataFrame:
    keys_df = materialize(
        changes_df.select(join_key, F.lit(True).alias("refreshed")).distinct()
    )
    return lookup_join(df, keys_df, join_key).fillna(False, "refreshed")


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving records and corrections into the mart and return its daily totals."""
    initial_df, incremental_df = _split_initial_and_incremental(
        spark, data_dir, "raw_records"
    )
    mart = HistoryMart(spark, Lake.temporary(spark))
    initial_merge = mart.merge(initial_df)
    mart.merge(incremental_df)
    daily_totals_df = (
        mart.time_dimension()
        .select("data", "dia_semana")
        .join(mart.totals.read(), "data")
    )
    return _flag_refreshed(
        daily_totals_df.drop("ano"), mart.log.changes(since=initial_merge), "data"
    )


REFRESHED_DAILY_TOTALS_SQL = f"""
SELECT data, dayofweek(data) AS dia_semana, sum(valor) AS valor, count(*) AS registros,
    data IN (SELECT data FROM ({sql.DATED_RECORDS})
        WHERE id > 0 AND data IS NOT NULL AND NOT {_INITIAL_LOAD_FILTER}) AS refreshed
FROM ({sql.HISTORY}) GROUP BY data
"""


def features_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incremental loads into the feature table, recomputing only the affected ids."""
    initial_df, incremental_df = _split_initial_and_incremental(
        spark, data_dir, "raw_records"
    )
    table = HistoryFeatures(spark, Lake.temporary(spark))
    initial_merge = table.merge(initial_df)
    table.merge(incremental_df)
    features_df = table.read().drop("ano", "mes")
    return _flag_refreshed(features_df, table.log.changes(since=initial_merge), "id")


REFRESHED_FEATURES_SQL = f"""
SELECT *, {sql.MOVING_AVERAGE}, {sql.LAGS},
    id IN (SELECT id FROM raw_records WHERE id IS NOT NULL AND NOT {_INITIAL_LOAD_FILTER}) AS refreshed
FROM ({sql.HISTORY})
WINDOW series AS (PARTITION BY id ORDER BY data) QUALIFY lag_1d IS NOT NULL
"""


def load_retraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all loads, retract those with too many invalid amounts, and return changed rows."""
    lake = Lake.temporary(spark)
    land_loads(
        read_feed(spark, data_dir, "raw_records"), lake.raw, RECORD_SNAPSHOTS, PARQUET
    )
    active_df = read_active_records(spark, lake)
    write_mart(publish_history(active_df, lake), lake.mart, HISTORY_LAYOUT)
    return retract_loads(
        spark,
        lake,
        find_loads_with_invalid_amounts(active_df, RETRACTION_THRESHOLD_PCT),
    )


RETRACTED_ROWS_SQL = f"""
WITH sound AS (
    SELECT loaded_at FROM raw_records GROUP BY loaded_at
    HAVING 100 * count(*) FILTER (NOT {sql.VALID_AMOUNT}) <= {RETRACTION_THRESHOLD_PCT} * count(*)
)
SELECT id, data, CASE WHEN new.row_id IS NULL THEN 'removed' WHEN old.row_id IS NULL THEN 'restored'
        ELSE 'reverted' END AS action,
    new.row_id, new.valor, old.row_id AS old_row_id, old.valor AS old_valor
FROM ({sql.history()}) AS old
FULL JOIN ({sql.history("loaded_at IN (FROM sound)")}) AS new USING (id, data)
WHERE new.row_id IS DISTINCT FROM old.row_id
"""
