"""Retract published loads from the record history.

The raw layer is immutable. A state table in the lake tracks retracted loads, and later runs read
the raw layer through ``read_active_records``, which filters them out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varvelake.functions.numbers import is_valid_amount
from varvelake.operators.joins import lookup_join
from varvelake.plans.history import HISTORY_LAYOUT
from varvelake.plans.lake import Lake
from varvelake.plans.model import SeriesLayout, build_feature_store, write_mart
from varvelake.plans.records import (
    RECORD_SNAPSHOTS,
    parse_record_dates,
    deduplicate_dated_records,
)
from varvelake.plans.reports import RETRACTIONS
from varvelake.sources.feeds import FEED_SCHEMAS
from varvelake.sources.scratch import materialize
from varvelake.sources.snapshots import read_snapshots
from varvelake.sources.tables import (
    PartitionedTable,
    read_table,
    replace_partitions,
    table_exists,
    write_table,
)


def _retracted_loads_table(spark: SparkSession, lake: Lake) -> PartitionedTable:
    schema = "loaded_at timestamp_ntz, repaired boolean"
    return PartitionedTable(spark, f"{lake.state}/withdrawn_loads", schema, ())


def _read_raw_records(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_snapshots(
        spark, lake.raw, RECORD_SNAPSHOTS, FEED_SCHEMAS["raw_records"]
    )


def read_active_records(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the raw records, excluding retracted loads."""
    raw_records = _read_raw_records(spark, lake)
    state_table = _retracted_loads_table(spark, lake)
    if not state_table.exists():
        return raw_records
    return lookup_join(raw_records, state_table.read(), "loaded_at", "left_anti")


def find_loads_with_invalid_amounts(records: DataFrame, limit_pct: float) -> DataFrame:
    """Return the ``loaded_at`` of loads with more than ``limit_pct`` percent invalid amounts."""
    invalid_count = F.count_if(~is_valid_amount(F.col("valor")))
    exceeds_limit = (100 * invalid_count > limit_pct * F.count("*")).alias("is_bad")
    return (
        records.groupBy("loaded_at").agg(exceeds_limit).filter("is_bad").drop("is_bad")
    )


def _diff_records(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    old_values = old.select(*key, "row_id", "valor").toDF(
        *key, "old_row_id", "old_valor"
    )
    combined = new.select(*key, "row_id", "valor").unionByName(
        old_values, allowMissingColumns=True
    )
    value_columns = combined.drop(*key).columns
    action = (
        F.when(F.col("row_id").isNull(), "removed")
        .when(F.col("old_row_id").isNull(), "restored")
        .otherwise("reverted")
    )
    return (
        combined.groupBy(*key)
        .agg(*[F.max(name).alias(name) for name in value_columns])
        .filter("NOT row_id <=> old_row_id")
        .select(*key, action.alias("action"), *value_columns)
    )


def retract_loads(
    spark: SparkSession,
    lake: Lake,
    loads: DataFrame,
    layout: SeriesLayout = HISTORY_LAYOUT,
) -> DataFrame:
    """Roll back ``loads``, identified by ``loaded_at``, from the trusted table, mart and features.

    Only record keys present in those loads are recomputed. Returns a change log, also saved as a
    report, with one row per record that was 'removed', 'restored' or 'reverted' to another version.

    Each table is updated atomically. After a failure, the next call completes the repair.
    Retracting an already retracted load is a no-op.
    """
    state_table = _retracted_loads_table(spark, lake)
    key = layout.record_key
    trusted = read_table(spark, lake.trusted)
    retractions = state_table.read().union(loads.select("loaded_at", F.lit(False)))
    retractions = materialize(
        retractions.groupBy("loaded_at").agg(F.max("repaired").alias("repaired"))
    )
    pending = retractions.filter("NOT repaired").drop("repaired")
    if pending.isEmpty():
        return materialize(_diff_records(trusted.limit(0), trusted.limit(0), key))
    state_table.replace_partitions(retractions)

    retracted_records = lookup_join(
        _read_raw_records(spark, lake), pending, "loaded_at", "left_semi"
    )
    affected_keys = materialize(
        parse_record_dates(retracted_records, trusted.columns).select(*key).distinct()
    )
    active_records = parse_record_dates(
        read_active_records(spark, lake), trusted.columns
    )
    recomputed = materialize(
        deduplicate_dated_records(
            lookup_join(active_records, affected_keys, key, "left_semi"), key
        )
    )
    changes = materialize(
        _diff_records(
            lookup_join(trusted, affected_keys, key, "left_semi"), recomputed, key
        )
    )

    if not changes.isEmpty():
        # A retry gets the same partition value, so it overwrites the failed attempt's change log.
        change_log = changes.withColumn("loads_withdrawn", F.lit(retractions.count()))
        replace_partitions(
            change_log, f"{lake.reports}/{RETRACTIONS}", ["loads_withdrawn"]
        )
        unaffected = lookup_join(trusted, affected_keys, key, "left_anti")
        trusted = write_table(unaffected.unionByName(recomputed), lake.trusted)
    write_mart(trusted, lake.mart, layout)
    if table_exists(spark, lake.features):
        build_feature_store(trusted, lake.features, layout)
    state_table.replace_partitions(retractions.withColumn("repaired", F.lit(True)))
    return changes
