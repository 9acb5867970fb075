"""Basic raw-to-trusted transform: publish the latest record per id if the contract is satisfied."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from varvelake.operators.cleaning import apply_cleaning_steps
from varvelake.operators.contract import Contract
from varvelake.plans.ingest import quarantine_rejects
from varvelake.plans.records import (
    RECORD_CONTRACT,
    RECORD_FIELDS,
    latest_record_steps,
    latest_valid_record_steps,
)
from varvelake.plans.reports import FAILURE_CASES, REJECTS
from varvelake.sources.feeds import FEED_SCHEMAS, LOAD_ORDER
from varvelake.sources.folders import TOP_LEVEL_JSON, read_folder
from varvelake.sources.json_files import parse_json
from varvelake.sources.parsed import FILE_ORDER, cast_fields
from varvelake.sources.snapshots import read_snapshots
from varvelake.sources.tables import write_table


def publish_records(
    cleaned_df: DataFrame,
    trusted_path: str,
    report_dir: str,
    contract: Contract = RECORD_CONTRACT,
) -> DataFrame:
    """Validate cleaned records and overwrite the trusted table with them.

    If validation fails, all failure cases are written under ``report_dir`` and
    ``ContractViolationError`` is raised before the table is modified.
    """
    typed_df = contract.coerce(cleaned_df)

    def validate(written_df: DataFrame) -> None:
        # The written files are cheaper to validate, but lack the original values of cast columns.
        df_to_validate = (
            written_df if typed_df.dtypes == cleaned_df.dtypes else cleaned_df
        )
        contract.enforce_all(df_to_validate, ["id"], f"{report_dir}/{FAILURE_CASES}")

    return write_table(typed_df, trusted_path, approve=validate)


def _get_latest_records(
    df: DataFrame, arrival_cols: Sequence[str], filter_first: bool
) -> DataFrame:
    steps = (
        latest_valid_record_steps(arrival_cols)
        if filter_first
        else latest_record_steps(arrival_cols)
    )
    return apply_cleaning_steps(df.select(*RECORD_FIELDS, *arrival_cols), steps).select(
        *RECORD_FIELDS
    )


def transform_files(
    spark: SparkSession,
    raw_folder: str,
    trusted_path: str,
    report_dir: str,
    pattern: str = TOP_LEVEL_JSON,
    filter_first: bool = False,
) -> DataFrame:
    """Publish the latest record for each id from a folder of JSON files.

    Malformed files are skipped and listed under ``report_dir``. An id whose latest record is
    invalid is dropped. With ``filter_first``, its latest valid record is used instead.
    """
    files = read_folder(spark, raw_folder, pattern)
    parsed = cast_fields(parse_json(files, RECORD_FIELDS), RECORD_FIELDS)
    records_df = quarantine_rejects(parsed, f"{report_dir}/{REJECTS}")
    return publish_records(
        _get_latest_records(records_df, FILE_ORDER, filter_first),
        trusted_path,
        report_dir,
    )


def transform_snapshots(
    spark: SparkSession,
    raw_dir: str,
    trusted_path: str,
    report_dir: str,
    dataset_name: str,
    filter_first: bool = False,
) -> DataFrame:
    """Publish the latest record for each id from the ingested snapshots of ``dataset_name``."""
    snapshots_df = read_snapshots(
        spark, raw_dir, dataset_name, FEED_SCHEMAS["raw_records"]
    )
    return publish_records(
        _get_latest_records(snapshots_df, LOAD_ORDER, filter_first),
        trusted_path,
        report_dir,
    )
