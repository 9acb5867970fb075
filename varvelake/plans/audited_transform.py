"""Audited raw-to-trusted transform: contract, discard log, discard limit and partitioned export."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from varvelake.errors import DiscardLimitExceededError, RunStopped
from varvelake.functions.names import quoted
from varvelake.functions.numbers import parse_double
from varvelake.operators.cleaning import Audit, Step, cached_audit
from varvelake.operators.contract import Contract
from varvelake.operators.quality import (
    APPROVED,
    CONTRACT_BROKEN,
    DEFAULT_LIMIT_PCT,
    FAILED,
    REJECTED,
    discard_log,
    enforce_discard_limit,
    materialize_audit,
    quality_summary,
)
from varvelake.plans import orders
from varvelake.plans.ingest import parse_folder, quarantine_rejects
from varvelake.plans.reports import QUALITY_DISCARDS, QUALITY_SUMMARY, REJECTS
from varvelake.sources.folders import TOP_LEVEL_JSON
from varvelake.sources.parsed import FILE_ORDER
from varvelake.sources.scratch import materialize, create_small_df
from varvelake.sources.snapshots import read_snapshots
from varvelake.sources.tables import replace_partitions, write_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DatasetConfig:
    """Per-dataset configuration for the audited transform.

    Attributes:
        pattern: Glob of the raw files. They are read as CSV if it ends in .csv, else as JSON.
        contract: Columns, types and checks. Also casts the strings returned by the readers.
        steps: The named cleaning steps. They can order rows by ``FILE_ORDER``.
        partition_by: Partition columns of the trusted table.
        limit_pct: Maximum percentage of the loaded rows that the steps may discard.
        source_fields: Fields to read from the files; defaults to the contract's columns.
        projection: Renames, derives and filters the raw fields before rows are counted.
        skip_malformed: Quarantine unparseable files and records instead of failing.
        validate_after_cleaning: Check the contract on the cleaned rather than the loaded rows.
        replace_whole_table: Also drop the partitions for which this run has no rows.
    """

    pattern: str
    contract: Contract
    steps: Sequence[Step]
    partition_by: Sequence[str] = ()
    limit_pct: float = DEFAULT_LIMIT_PCT
    source_fields: Sequence[str] = ()
    projection: Callable[[DataFrame], DataFrame] = lambda df: df
    skip_malformed: bool = False
    validate_after_cleaning: bool = False
    replace_whole_table: bool = False


def order_dataset() -> DatasetConfig:
    """Return the dataset configuration for orders delivered as JSON files."""

    def filter_by_year(df: DataFrame) -> DataFrame:
        # Unparseable years cannot be range-checked, so keep them for contract validation.
        year = parse_double(F.col("ano").cast("string"))
        in_range = year.between(orders.FIRST_YEAR, orders.LAST_YEAR)
        return df.filter(F.coalesce(in_range, F.col("ano").isNotNull()))

    return DatasetConfig(
        TOP_LEVEL_JSON,
        orders.ORDER_CONTRACT,
        orders.audit_steps(FILE_ORDER),
        orders.ORDER_PARTITIONS,
        projection=filter_by_year,
    )


def _write_report_tables(
    audit: Audit, summary_df: DataFrame, report_dir: str
) -> DataFrame:
    write_table(discard_log(audit), f"{report_dir}/{QUALITY_DISCARDS}")
    timestamped_df = summary_df.withColumn("gerado_em", F.current_timestamp())
    return write_table(timestamped_df, f"{report_dir}/{QUALITY_SUMMARY}")


def write_quality_report(
    audit: Audit, report_dir: str, limit_pct: float = DEFAULT_LIMIT_PCT
) -> DataFrame:
    """Write the summary and the discards by reason, regardless of outcome; return the summary."""
    materialized_audit = materialize_audit(audit)
    return _write_report_tables(
        materialized_audit, quality_summary(materialized_audit, limit_pct), report_dir
    )


def export_if_approved(
    df: DataFrame, summary: Row, trusted_path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite the partitions in ``df``; raise ``DiscardLimitExceededError`` if over the limit."""
    enforce_discard_limit(summary)
    return replace_partitions(df, trusted_path, partition_by)


def _empty_audit(spark: SparkSession) -> Audit:
    return Audit(
        spark.range(0), create_small_df(spark, [{}], "remaining array<bigint>"), ()
    )


def publish_audited(
    spark: SparkSession,
    load_records: Callable[[], DataFrame],
    config: DatasetConfig,
    trusted_path: str,
    report_dir: str,
) -> DataFrame:
    """Load, validate, clean and publish raw records; return the trusted table.

    Any failed check raises a ``RunStopped`` before trusted data is written. The quality report
    always records the outcome, and the run is approved only after the table has been published.
    """
    contract = config.contract
    defer_validation = config.validate_after_cleaning
    write_fn = write_table if config.replace_whole_table else replace_partitions
    materialized_audit, outcome = None, FAILED
    try:
        loaded_df = config.projection(load_records())
        typed_df = (
            contract.coerce(loaded_df)
            if defer_validation
            else contract.enforce(loaded_df)
        )
        with cached_audit(typed_df, config.steps) as audit:
            materialized_audit = materialize_audit(audit)
            cleaned_df = (
                contract.enforce(audit.rows) if defer_validation else audit.rows
            )
            totals = quality_summary(materialized_audit, config.limit_pct).first()
            enforce_discard_limit(totals)
            trusted_df = write_fn(cleaned_df, trusted_path, config.partition_by)
        outcome = APPROVED
        logger.info("published %d of %d rows", totals.total_final, totals.total_inicial)
        return trusted_df
    except RunStopped as exc:
        outcome = (
            REJECTED if isinstance(exc, DiscardLimitExceededError) else CONTRACT_BROKEN
        )
        raise
    finally:
        materialized_audit = materialized_audit or _empty_audit(spark)
        summary_df = quality_summary(materialized_audit, config.limit_pct)
        _write_report_tables(
            materialized_audit,
            summary_df.withColumn("veredicto", F.lit(outcome)),
            report_dir,
        )


def run_audited_transform(
    spark: SparkSession,
    config: DatasetConfig,
    raw_folder: str,
    trusted_path: str,
    report_dir: str,
) -> DataFrame:
    """Run ``publish_audited`` on a folder of raw files, parsing them only once.

    Published rows retain their source file and position.
    """

    def load_file_records() -> DataFrame:
        field_names = config.source_fields or config.contract.column_names
        parsed = parse_folder(spark, raw_folder, config.pattern, field_names)
        return quarantine_rejects(
            parsed, f"{report_dir}/{REJECTS}", config.skip_malformed
        )

    return publish_audited(spark, load_file_records, config, trusted_path, report_dir)


def audit_snapshots(
    spark: SparkSession,
    config: DatasetConfig,
    raw_dir: str,
    trusted_path: str,
    report_dir: str,
    dataset_name: str,
) -> DataFrame:
    """Run ``publish_audited`` on ingested snapshots, each ordered by ``row_id``.

    Fields are read with their contract type, or as strings if they are not in the contract.
    """
    types = config.contract.column_types
    field_names = config.source_fields or types
    field_ddls = [
        "row_id bigint",
        *(f"{quoted(name)} {types.get(name, 'string')}" for name in field_names),
    ]

    def load_snapshot_records() -> DataFrame:
        snapshots_df = read_snapshots(
            spark, raw_dir, dataset_name, ", ".join(field_ddls)
        )
        return materialize(
            snapshots_df.withColumnsRenamed(
                dict(zip(["snapshot", "row_id"], FILE_ORDER))
            )
        )

    return publish_audited(
        spark, load_snapshot_records, config, trusted_path, report_dir
    )
