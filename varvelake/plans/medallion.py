"""End-to-end medallion pipelines. Pass their stages to ``run_stages`` to execute them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timezone
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from varvelake.errors import MissingInput
from varvelake.operators.cleaning import Rewrite
from varvelake.operators.quality import DEFAULT_LIMIT_PCT
from varvelake.plans import orders
from varvelake.plans.audited_transform import (
    order_dataset,
    publish_audited,
    run_audited_transform,
)
from varvelake.plans.basic_transform import transform_snapshots
from varvelake.plans.history import HISTORY_LAYOUT, publish_history, reconcile_layers
from varvelake.plans.ingest import land_files
from varvelake.plans.lake import Lake, Stages
from varvelake.plans.model import FACT, TRUSTED, SeriesLayout, run_model, write_mart
from varvelake.plans.records import RECORD_SNAPSHOTS
from varvelake.plans.reports import (
    PAST_RUNS,
    QUALITY_DISCARDS,
    QUALITY_SUMMARY,
    RECONCILIATION,
)
from varvelake.plans.retraction import read_active_records
from varvelake.plans.serving import serve_dashboard, write_report
from varvelake.sources.feeds import FEED_SCHEMAS, LOAD_ORDER
from varvelake.sources.folders import read_folder
from varvelake.sources.snapshots import JSON_LINES, land_loads, read_snapshots
from varvelake.sources.storage import HIDDEN_FILE_PREFIXES, Folder
from varvelake.sources.tables import (
    register_table,
    read_table,
    table_exists,
    write_table,
)

# Names of the raw order snapshots and of the mart table of monthly order totals.
ORDER_SNAPSHOTS = "vendas"
MONTHLY_ORDERS = "pedidos_mensais"

ONE_ROW_PER_ID = SeriesLayout(record_key=("id",))
ORDER_LAYOUT = SeriesLayout(
    ("id_pedido",), entity=(), attributes=("categoria", "regiao")
)

Source = TypeVar("Source")


def register_lake_tables(
    spark: SparkSession, lake: Lake, database: str | None = None
) -> list[str]:
    """Register the lake's trusted, mart and feature tables in Spark SQL and return their names.

    Registration is session-scoped by default, or persisted in the catalog if ``database`` is set.
    """
    entries = Folder(spark, lake.mart).names()
    mart_paths = {
        name: f"{lake.mart}/{name}"
        for name in entries
        if not name.startswith(HIDDEN_FILE_PREFIXES)
    }
    paths = {TRUSTED: lake.trusted, **mart_paths, "features": lake.features}
    table_names = [name for name, path in paths.items() if table_exists(spark, path)]
    for name in table_names:
        register_table(read_table(spark, paths[name]), paths[name], name, database)
    return table_names


def _require_source(source: Source | None) -> Source:
    if source is None:
        raise MissingInput("the ingest stage needs a source")
    return source


def _serving_stages(spark: SparkSession, lake: Lake, layout: SeriesLayout) -> Stages:
    return {
        "dashboard": lambda: serve_dashboard(spark, lake.mart, layout=layout).store(
            lake.reports
        ),
        "report": lambda: write_report(spark, lake.mart, lake.reports, layout),
    }


def _run_record_model(spark: SparkSession, lake: Lake, layout: SeriesLayout) -> None:
    run_model(spark, lake.trusted, lake.mart, lake.features, lake.reports, layout)


def record_stages(
    spark: SparkSession,
    lake: Lake,
    source: DataFrame | None = None,
    raw_format: str = JSON_LINES,
) -> Stages:
    """Build the record pipeline, which keeps the latest record per id.

    Each stage reads only the persisted output of upstream stages, so it can run on its own.
    """

    def transform() -> None:
        transform_snapshots(
            spark, lake.raw, lake.trusted, lake.reports, RECORD_SNAPSHOTS
        )

    return {
        "ingest": lambda: land_loads(
            _require_source(source), lake.raw, RECORD_SNAPSHOTS, raw_format
        ),
        "transform": transform,
        "model": lambda: _run_record_model(spark, lake, ONE_ROW_PER_ID),
        **_serving_stages(spark, lake, ONE_ROW_PER_ID),
    }


def history_stages(
    spark: SparkSession,
    lake: Lake,
    source: DataFrame | None = None,
    raw_format: str = JSON_LINES,
    layout: SeriesLayout = HISTORY_LAYOUT,
) -> Stages:
    """Build the full-history record pipeline, which ends with a reconciliation stage.

    Each id's daily history is kept because the features need it. Retracted loads are excluded.
    """

    def reconcile() -> None:
        paths = (lake.trusted, f"{lake.mart}/{FACT}", lake.features)
        tables = [read_table(spark, path) for path in paths]
        reconciliation_df = reconcile_layers(read_active_records(spark, lake), *tables)
        write_table(reconciliation_df, f"{lake.reports}/{RECONCILIATION}")

    return {
        "ingest": lambda: land_loads(
            _require_source(source), lake.raw, RECORD_SNAPSHOTS, raw_format
        ),
        "transform": lambda: publish_history(
            read_active_records(spark, lake), lake, layout
        ),
        "model": lambda: _run_record_model(spark, lake, layout),
        **_serving_stages(spark, lake, layout),
        "reconcile": reconcile,
    }


def _order_stages(
    spark: SparkSession,
    lake: Lake,
    ingest: Callable[[], object],
    audited_transform: Callable[[], object],
) -> Stages:
    def transform() -> None:
        archive_dir = (
            f"{lake.reports}/{PAST_RUNS}/{datetime.now(timezone.utc):%Y%m%d_%H%M%S_%f}"
        )
        try:
            audited_transform()
        finally:
            for name in (QUALITY_SUMMARY, QUALITY_DISCARDS):
                write_table(
                    read_table(spark, f"{lake.reports}/{name}"), f"{archive_dir}/{name}"
                )

    def build_mart() -> None:
        trusted = read_table(spark, lake.trusted, orders.ORDER_CONTRACT.schema)
        monthly_totals = orders.order_totals(trusted, orders.ORDER_PARTITIONS)
        write_table(monthly_totals, f"{lake.mart}/{MONTHLY_ORDERS}")
        write_mart(trusted.select("*", orders.month_start()), lake.mart, ORDER_LAYOUT)

    stages = {"ingest": ingest, "transform": transform, "model": build_mart}
    return {**stages, **_serving_stages(spark, lake, ORDER_LAYOUT)}


def order_stages(
    spark: SparkSession,
    lake: Lake,
    source: DataFrame | None = None,
    raw_format: str = JSON_LINES,
    limit_pct: float = DEFAULT_LIMIT_PCT,
) -> Stages:
    """Build the order pipeline for a DataFrame of loaded rows, using the audited transform.

    Rows that violate the contract are discarded and count towards ``limit_pct``. Above that limit
    the run fails and the published tables are unchanged. Every run's quality report is archived.
    """
    columns = [*orders.ORDER_FIELDS, "id_produto", *LOAD_ORDER]
    dataset = replace(
        order_dataset(),
        steps=[*orders.tolerant_steps(), Rewrite(orders.standardized_name_columns())],
        projection=lambda df: orders.filter_business_years(df).select(columns),
        limit_pct=limit_pct,
        validate_after_cleaning=True,
        replace_whole_table=True,
    )

    def read_raw_orders() -> DataFrame:
        return read_snapshots(
            spark, lake.raw, ORDER_SNAPSHOTS, FEED_SCHEMAS["raw_orders"]
        )

    return _order_stages(
        spark,
        lake,
        lambda: land_loads(
            _require_source(source), lake.raw, ORDER_SNAPSHOTS, raw_format
        ),
        lambda: publish_audited(
            spark, read_raw_orders, dataset, lake.trusted, lake.reports
        ),
    )


def order_file_stages(
    spark: SparkSession,
    lake: Lake,
    source_dir: str | None = None,
    limit_pct: float = DEFAULT_LIMIT_PCT,
) -> Stages:
    """Build the order pipeline for the JSON files in ``source_dir``, landing each once, unchanged.

    The run fails on a malformed file, any contract violation, or a discard rate above ``limit_pct``.
    """
    packed_raw_path = f"{lake.raw}/{ORDER_SNAPSHOTS}.parquet"
    dataset = replace(order_dataset(), limit_pct=limit_pct, replace_whole_table=True)
    return _order_stages(
        spark,
        lake,
        lambda: land_files(
            read_folder(spark, _require_source(source_dir), required=False),
            packed_raw_path,
        ),
        lambda: run_audited_transform(
            spark, dataset, packed_raw_path, lake.trusted, lake.reports
        ),
    )
