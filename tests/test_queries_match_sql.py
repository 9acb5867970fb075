"""Check that each query expressible in SQL matches its reference SQL in schema and rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_feeds import write_feeds
from tests.support import LARGE_SCALE_CONF, assert_matches_sql
from varvelake.errors import MissingInput
from varvelake.queries import (
    dashboard,
    features,
    incremental,
    mart,
    quality,
    raw,
    streams,
    trusted,
)

REFERENCE_SQL = {
    raw.ingest_raw_snapshots: raw.LANDED_RECORDS_SQL,
    raw.ingest_load_novelty: raw.LOAD_REDELIVERY_COUNTS_SQL,
    raw.ingest_skip_repeats: raw.LANDED_FILES_SQL,
    raw.raw_json_scan: raw.SNAPSHOT_RECORDS_SQL,
    raw.raw_file_inventory: raw.FILE_INVENTORY_SQL,
    raw.raw_union_by_name: raw.ORDER_FILE_RECORDS_SQL,
    raw.raw_schema_drift: raw.FIELD_PROFILE_SQL,
    trusted.transform_basic: trusted.PUBLISHED_RECORDS_SQL,
    trusted.transform_audited: trusted.PUBLISHED_ORDERS_SQL,
    trusted.typed_projection: trusted.TYPED_ORDERS_SQL,
    trusted.dedup_latest: trusted.LATEST_RAW_RECORDS_SQL,
    trusted.dedup_first: trusted.FIRST_DELIVERIES_SQL,
    trusted.duplicate_order_conflicts: trusted.ORDER_CONFLICTS_SQL,
    trusted.clean_latest_valid: trusted.LATEST_VALID_RECORDS_SQL,
    trusted.normalize_strings: trusted.STANDARDIZED_NAMES_SQL,
    trusted.impute_median: trusted.MEDIAN_IMPUTED_SQL,
    trusted.partition_pruned_read: trusted.QUARTER_TOTALS_SQL,
    quality.contract_failure_cases: quality.RECORD_FAILURES_SQL,
    quality.contract_coercion_failures: quality.MANUAL_ENTRY_FAILURES_SQL,
    quality.contract_first_failure: quality.ORDER_RULE_SUMMARY_SQL,
    quality.contract_required_columns: quality.FILE_COLUMNS_SQL,
    quality.contract_product_domain: quality.UNKNOWN_PRODUCTS_SQL,
    quality.load_quality_gate: quality.LOAD_VALIDATION_RESULTS_SQL,
    quality.orders_quarantine_split: quality.ORDER_ROUTING_SQL,
    quality.quality_discard_log: quality.DISCARD_LOG_SQL,
    quality.quality_report: quality.QUALITY_SUMMARY_SQL,
    quality.quality_guardrail_stop: quality.GUARDRAIL_ATTEMPTS_SQL,
    quality.quality_by_partition: quality.MONTHLY_QUALITY_SQL,
    quality.basic_clean_attrition: quality.RECORD_ATTRITION_SQL,
    mart.model_star_schema: mart.FACT_TABLE_SQL,
    mart.dim_date: mart.TIME_DIMENSION_SQL,
    mart.model_stage_dictionary: mart.MODEL_DICTIONARY_SQL,
    mart.data_dictionary_profile: mart.COLUMN_PROFILE_SQL,
    mart.medallion_full_run: mart.LATEST_RECORD_SERIES_SQL,
    mart.layer_reconciliation: mart.LAYER_RECONCILIATION_SQL,
    dashboard.dashboard_dataset: dashboard.FACTS_WITH_CALENDAR_SQL,
    dashboard.dashboard_refresh: dashboard.DAILY_SERIES_WITH_KPIS_SQL,
    dashboard.orders_dashboard_series: dashboard.RECENT_ORDER_SERIES_SQL,
    dashboard.dashboard_filter_options: dashboard.FILTER_OPTIONS_SQL,
    dashboard.dashboard_filtered_kpis: dashboard.SELECTION_KPIS_SQL,
    dashboard.mart_period_totals: dashboard.PERIOD_TOTALS_SQL,
    dashboard.report_sample: dashboard.REPORT_EXTRACT_SQL,
    dashboard.report_statistics: dashboard.FACT_STATISTICS_SQL,
    features.model_feature_store: features.FEATURE_TABLE_SQL,
    features.moving_average_7: features.RAW_MOVING_AVERAGE_SQL,
    features.lag_features: features.RAW_LAGS_SQL,
    features.global_value_rank: features.VALUE_RANK_SQL,
    features.raw_to_feature_store: features.HISTORY_FEATURES_SQL,
    features.features_by_segment: features.SEGMENT_FEATURES_SQL,
    features.features_calendar_days: features.CALENDAR_FEATURES_SQL,
    features.series_coverage: features.CALENDAR_COVERAGE_SQL,
    features.outlier_discard_rounds: features.CLIPPED_OUTLIERS_SQL,
    features.forecast_feature_rollout: features.RECURSIVE_FORECAST_SQL,
    incremental.partition_overwrite: incremental.OVERWRITTEN_ORDERS_SQL,
    incremental.trusted_upsert_loads: incremental.RECORD_CHANGES_SQL,
    incremental.orders_merge_new_loads: incremental.MERGED_ORDERS_SQL,
    incremental.mart_incremental_refresh: incremental.REFRESHED_DAILY_TOTALS_SQL,
    incremental.features_incremental_refresh: incremental.REFRESHED_FEATURES_SQL,
    streams.stream_raw_files: streams.INGESTED_RECORDS_SQL,
    streams.stream_trusted_latest: streams.LATEST_RECORDS_SQL,
    streams.stream_orders_trusted: streams.TRUSTED_ORDERS_SQL,
    streams.stream_contract_monitor: streams.LOAD_VIOLATIONS_SQL,
    streams.stream_quality_guardrail: streams.LOAD_DISCARDS_SQL,
    streams.stream_daily_series: streams.DAILY_TOTALS_SQL,
    streams.stream_latest_features: streams.LATEST_FEATURES_SQL,
    mart.orders_audited_run: mart.MART_AFTER_EACH_RUN_SQL,
    incremental.load_retraction: incremental.RETRACTED_ROWS_SQL,
    mart.orders_product_as_of: mart.ORDERS_WITH_VERSION_SQL,
    trusted.trusted_compaction: trusted.LOADS_PER_MONTH_SQL,
    trusted.partitioned_export_stats: trusted.PARTITION_ROW_COUNTS_SQL,
    mart.dim_product: mart.CURRENT_PRODUCTS_SQL,
    mart.dim_region: mart.REGIONS_SQL,
    mart.orders_star_schema: mart.ORDER_FACTS_SQL,
}

# Columns that depend on hashing or file layout. Other tests check their properties.
NON_SQL_COLUMNS = {
    trusted.partitioned_export_stats: ["file_count", "size_bytes"],
    trusted.trusted_compaction: ["bytes_before"],
    mart.orders_product_as_of: ["versao_sk"],
    mart.dim_product: ["produto_sk"],
    mart.dim_region: ["regiao_sk"],
    mart.orders_star_schema: ["regiao_sk", "produto_sk"],
}
RAW_FILE_QUERIES = (
    raw.raw_json_scan,
    trusted.transform_basic,
    trusted.transform_audited,
)


def assert_query_matches_sql(spark, query, statement, data_dir) -> int:
    result_df = query(spark, data_dir).drop(*NON_SQL_COLUMNS.get(query, ()))
    return assert_matches_sql(result_df, statement, data_dir)


def check_with_rows(spark, query, statement, data_dir) -> None:
    assert assert_query_matches_sql(spark, query, statement, data_dir) > 0


def check_without_rows(spark, query, statement, empty_dir) -> None:
    if query in RAW_FILE_QUERIES:
        with pytest.raises(MissingInput, match="no raw file"):
            query(spark, empty_dir)
    elif query is mart.data_dictionary_profile:
        # The reference SQL discovers columns by unpivoting rows, so it finds none in empty input.
        profile = query(spark, empty_dir).collect()
        assert [row[3:] for row in profile] == [(0, 0, 0, None, None, None, None)] * 21
    else:
        assert_query_matches_sql(spark, query, statement, empty_dir)


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, awkward_dir, tmp_path_factory):
    """Run the checks for all selected tests concurrently, since each uses only about one core."""
    stress_session = spark.newSession()
    for name, value in {
        **LARGE_SCALE_CONF,
        "spark.sql.session.timeZone": "America/New_York",
    }.items():
        stress_session.conf.set(name, value)
    scenarios = {
        "sample": (check_with_rows, spark, sample_dir),
        "awkward": (check_with_rows, stress_session, awkward_dir),
        "empty": (
            check_without_rows,
            spark,
            write_feeds(tmp_path_factory.mktemp("empty"), {}),
        ),
    }
    pool, futures = ThreadPoolExecutor(4), {}
    for test in request.session.items:
        if request.fixturename in test.fixturenames:
            data = test.callspec.params["data"]
            query = test.callspec.params["query"]
            check, session, data_dir = scenarios[data]
            futures[data, query] = pool.submit(
                check, session, query, REFERENCE_SQL[query], data_dir
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(checks, data, query):
    checks[data, query].result()


@pytest.mark.parametrize(
    "altered",
    [
        "* REPLACE (valor + 0.001 AS valor) FROM ({})",
        "* FROM ({}) OFFSET 1",
        "id FROM ({})",
    ],
)
def test_sql_comparison_detects_mismatches(spark, sample_dir, altered):
    statement = "SELECT " + altered.format(trusted.LATEST_RAW_RECORDS_SQL)
    with pytest.raises(AssertionError):
        assert_query_matches_sql(spark, trusted.dedup_latest, statement, sample_dir)
