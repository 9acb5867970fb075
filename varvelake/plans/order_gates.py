"""Row-level and load-level quality gates that publish valid orders without failing the run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varvelake.functions.numbers import percentage
from varvelake.operators.cleaning import apply_cleaning_steps, label_discards
from varvelake.operators.contract import Contract
from varvelake.operators.dedup import keep_latest, deduplicate
from varvelake.operators.joins import lookup_join
from varvelake.operators.quality import (
    APPROVED,
    CONTRACT_BROKEN,
    DEFAULT_LIMIT_PCT,
    quality_status,
)
from varvelake.plans.orders import (
    ORDER_CONTRACT,
    ORDER_FIELDS,
    ORDER_PARTITIONS,
    audit_steps,
    filter_business_years,
    is_business_year,
    standardized_name_columns,
    tolerant_steps,
)
from varvelake.sources.feeds import LOAD_ORDER
from varvelake.sources.scratch import cached, materialize
from varvelake.sources.tables import PartitionedTable, in_partitions, write_table


def split_into_quarantine(
    orders: DataFrame, trusted_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the trusted table with valid orders and the quarantine table with the rest.

    Quarantined rows keep their original values, with the first matching discard reason in
    ``motivo``. Returns both tables as written.
    """
    row_contract = Contract(ORDER_CONTRACT.fields)
    with cached(label_discards(orders, tolerant_steps(), "motivo")) as labelled:
        accepted = row_contract.enforce(
            labelled.filter("motivo IS NULL").drop("motivo")
        )
        return (
            write_table(
                accepted.withColumns(standardized_name_columns()),
                trusted_path,
                ORDER_PARTITIONS,
            ),
            write_table(labelled.filter("motivo IS NOT NULL"), quarantine_path),
        )


def _check_loads(orders: DataFrame) -> DataFrame:
    """Count total and invalid business-year rows per load, including loads that have none."""
    flagged = orders.withColumn("_counts", is_business_year())
    failures = ORDER_CONTRACT.failure_counts(flagged, ["loaded_at", "_counts"])

    def sum_in_business_years(count_column: str) -> Column:
        return F.sum(F.when(F.col("_counts"), F.col(count_column)).otherwise(0))

    return failures.groupBy("loaded_at").agg(
        sum_in_business_years("checked_rows").alias("total_inicial"),
        sum_in_business_years("failed_rows").alias("invalid_rows"),
    )


def _filter_by_loads(
    df: DataFrame, loads: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return lookup_join(df, loads.select("loaded_at"), "loaded_at", how)


def _publish_loads(df: DataFrame, loads: DataFrame, trusted_path: str) -> None:
    """Write ``df`` to the trusted table, replacing any existing rows from ``loads``."""
    table = PartitionedTable(
        df.sparkSession, trusted_path, df.schema.toDDL(), ORDER_PARTITIONS
    )
    stale_rows = _filter_by_loads(table.read(), loads)
    if stale_rows.isEmpty():
        table.append(df)
        return
    partitions = (
        stale_rows.unionByName(df).select(*ORDER_PARTITIONS).distinct().collect()
    )
    existing_rows = table.read().filter(in_partitions(ORDER_PARTITIONS, partitions))
    table.replace_partitions(
        _filter_by_loads(existing_rows, loads, "left_anti").unionByName(df), partitions
    )


def _upsert_load_statuses(statuses: DataFrame, path: str) -> None:
    """Upsert each load's latest status. Approvals take precedence, as their rows stay published."""
    table = PartitionedTable(statuses.sparkSession, path, statuses.schema.toDDL(), ())
    existing = table.read().withColumn("_age", F.lit(-1))
    updates = statuses.withColumn("_age", F.lit(0))
    combined = existing.union(updates).withColumn(
        "_approved", F.col("veredicto") == APPROVED
    )
    table.replace_partitions(
        deduplicate(combined, keep_latest(["loaded_at"], ["_approved", "_age"]))
    )


def gate_loads(
    orders: DataFrame,
    trusted_path: str,
    status_path: str,
    limit_pct: float = DEFAULT_LIMIT_PCT,
) -> DataFrame:
    """Validate loads independently, publish the approved ones and return each load's status.

    A load must satisfy the contract and stay within the discard limit during cleaning. The number
    of Spark jobs does not grow with the number of loads. Previously published rows and statuses
    of other loads are preserved. Statuses are written after the data.
    """
    meets_contract = (F.col("invalid_rows") == 0) & (F.col("total_inicial") > 0)
    clean_count = F.coalesce("count", F.lit(0))
    discard_pct = percentage(
        F.col("total_inicial") - clean_count, F.col("total_inicial")
    )
    status = F.when(meets_contract, quality_status(discard_pct, limit_pct)).otherwise(
        CONTRACT_BROKEN
    )
    status_columns = {
        "pct_descartado": F.when(meets_contract, discard_pct),
        "veredicto": status,
        "published_rows": F.when(status == APPROVED, clean_count).otherwise(0),
    }

    candidates = filter_business_years(orders).select(*ORDER_FIELDS, *LOAD_ORDER)
    per_load_steps = audit_steps(arrival=["row_id"], key=["id_pedido", "loaded_at"])
    load_checks = materialize(_check_loads(orders))
    validated = _filter_by_loads(candidates, load_checks.filter(meets_contract))
    with cached(apply_cleaning_steps(validated, per_load_steps)) as cleaned:
        load_counts = load_checks.join(
            cleaned.groupBy("loaded_at").count(), "loaded_at", "left"
        )
        statuses = materialize(load_counts.withColumns(status_columns).drop("count"))
        approved = statuses.filter(F.col("veredicto") == APPROVED)
        _publish_loads(_filter_by_loads(cleaned, approved), approved, trusted_path)
    _upsert_load_statuses(statuses, status_path)
    return statuses
