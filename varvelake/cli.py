"""Run data lake jobs. On a pipeline error, log the reason and exit with status 1."""

from __future__ import annotations

import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from varvelake.errors import RunStopped
from varvelake.operators.dictionary import approximate_profile, exact_profile
from varvelake.operators.quality import DEFAULT_LIMIT_PCT
from varvelake.plans import incremental, learning, medallion, serving
from varvelake.plans.audited_transform import audit_snapshots, run_audited_transform
from varvelake.plans.basic_transform import transform_files, transform_snapshots
from varvelake.plans.compaction import TARGET_FILE_BYTES, compact_table
from varvelake.plans.history import HISTORY_LAYOUT
from varvelake.plans.ingest import land_distinct_files
from varvelake.plans.lake import Lake, run_stages
from varvelake.plans.model import SeriesLayout, run_model
from varvelake.plans.order_gates import gate_loads, split_into_quarantine
from varvelake.plans.order_mart import build_order_star
from varvelake.plans.records import RECORD_CONTRACT, RECORD_FIELDS, RECORD_SNAPSHOTS
from varvelake.plans.reports import QUALITY_SUMMARY, write_documents
from varvelake.plans.retraction import retract_loads
from varvelake.session import build_session
from varvelake.sources.feeds import FEED_SCHEMAS
from varvelake.sources.folders import (
    ALL_FILES,
    TOP_LEVEL_JSON,
    read_folder,
    require_no_hidden_files,
)
from varvelake.sources.json_files import build_file_inventory
from varvelake.sources.scratch import create_small_df
from varvelake.sources.snapshots import JSON_LINES, PARQUET, land_loads
from varvelake.sources.tables import read_table, stream_table, write_table
from varvelake.streaming.monitors import ContractMonitor, DailySeries, QualityMonitor
from varvelake.streaming.tables import MergeStream, RawFileStream

logger = logging.getLogger(__name__)

_Handler = Callable[[SparkSession, Namespace], DataFrame | None]
_Option = tuple[str, dict[str, Any]]

# Map each incremental table or monitor to its factory and the feed that defines its source schema.
_TABLES = {
    "latest-records": (incremental.LatestRecords, "raw_records"),
    "history-mart": (incremental.HistoryMart, "raw_records"),
    "history-features": (incremental.HistoryFeatures, "raw_records"),
    "trusted-orders": (incremental.TrustedOrders, "raw_orders"),
    "latest-features": (incremental.LatestFeatures, "trusted_series"),
}
_MONITORS = {
    "contract-monitor": (
        partial(ContractMonitor, contract=RECORD_CONTRACT),
        "raw_records",
    ),
    "quality-monitor": (QualityMonitor, "raw_orders"),
    "daily-series": (DailySeries, "trusted_series"),
}

_PARSER = ArgumentParser(prog="varvelake", description=__doc__)
_COMMANDS = _PARSER.add_subparsers(required=True, metavar="command")


def _option(flag: str, help: str, **kwargs: Any) -> _Option:
    return flag, {"help": help, **kwargs}


def _register_command(*arguments: str | _Option) -> Callable[[_Handler], _Handler]:
    """Register the decorated function as a subcommand, using its docstring as the help text.

    The subcommand is named after the function. Plain strings define positional path arguments.
    """

    def register(handler: _Handler) -> _Handler:
        name = handler.__name__.lstrip("_")
        help_text = handler.__doc__
        parser = _COMMANDS.add_parser(name, help=help_text, description=help_text)
        parser.set_defaults(handler=handler)
        for argument in arguments:
            flag, kwargs = (argument, {}) if isinstance(argument, str) else argument
            parser.add_argument(flag, **kwargs)
        return handler

    return register


_PATTERN_OPTION = _option(
    "--pattern", "glob of the files to read", default=TOP_LEVEL_JSON
)
_SNAPSHOTS_OPTION = _option(
    "--snapshots", "read what ingest landed under this name", metavar="DATASET"
)
_RAW_FORMAT_OPTION = _option(
    "--raw-format",
    "the format of new snapshots",
    choices=[JSON_LINES, PARQUET],
    default=JSON_LINES,
)
_DISCARD_LIMIT_OPTION = _option(
    "--limit-pct", "greatest share to discard", type=float, default=DEFAULT_LIMIT_PCT
)
_DATABASE_OPTION = _option("--database", "catalog database to register the tables in")


def _build_key_options(default_layout: SeriesLayout) -> list[_Option]:
    return [
        _option(
            "--record-key",
            "what identifies a row",
            nargs="+",
            default=default_layout.record_key,
        ),
        _option(
            "--entity",
            "what identifies a series",
            nargs="+",
            default=default_layout.entity,
        ),
        _option(
            "--attributes", "further columns that facts keep", nargs="+", default=()
        ),
    ]


_LAYOUT_OPTIONS = [
    *_build_key_options(medallion.ONE_ROW_PER_ID),
    _option("--value", "the amount column", default="valor"),
    _option("--date", "the date column", default="data"),
]


def _keys(args: Namespace) -> SeriesLayout:
    return SeriesLayout(args.record_key, args.entity, attributes=args.attributes)


def _layout_from_args(args: Namespace) -> SeriesLayout:
    return replace(_keys(args), value=args.value, date=args.date)


def _show(df: DataFrame) -> None:
    """Print all rows. Commands return only summaries: at most one row per day, partition or column."""
    df.show(df.count(), truncate=False)


def _read_with_feed_schema(spark: SparkSession, path: str, feed: str) -> DataFrame:
    return read_table(spark, path, FEED_SCHEMAS[feed])


@_register_command(
    "source",
    "raw",
    _option("--dataset", "what snapshot names start with", default=RECORD_SNAPSHOTS),
    _RAW_FORMAT_OPTION,
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """ingest loads from a Parquet source as immutable snapshots"""
    land_loads(read_table(spark, args.source), args.raw, args.dataset, args.raw_format)


@_register_command("fetched", "packed", _PATTERN_OPTION)
def _pack(spark: SparkSession, args: Namespace) -> DataFrame:
    """add fetched files to a packed raw folder, deduplicating by content"""
    fetches_df = land_distinct_files(
        read_folder(spark, args.fetched, args.pattern), args.packed
    )
    return fetches_df.groupBy("landed").count()


@_register_command("raw", _PATTERN_OPTION)
def _inventory(spark: SparkSession, args: Namespace) -> DataFrame:
    """count the valid, empty, malformed and ignored files in a raw folder"""
    require_no_hidden_files(spark, args.raw, args.pattern)
    inventory_df = build_file_inventory(
        read_folder(spark, args.raw, ALL_FILES), args.pattern
    )
    return inventory_df.groupBy("status").agg(
        {"*": "count", "record_count": "sum", "size_bytes": "sum"}
    )


@_register_command(
    "raw",
    "trusted",
    "reports",
    _PATTERN_OPTION,
    _SNAPSHOTS_OPTION,
    _option(
        "--filter-first", "take each id's latest valid record", action="store_true"
    ),
)
def _transform(spark: SparkSession, args: Namespace) -> None:
    """publish the latest record per id if contract validation passes"""
    paths = (args.raw, args.trusted, args.reports)
    if args.snapshots:
        transform_snapshots(spark, *paths, args.snapshots, args.filter_first)
    else:
        transform_files(spark, *paths, args.pattern, args.filter_first)


@_register_command(
    "raw",
    "trusted",
    "reports",
    _option("--pattern", "glob of the files to read; by default the dataset's"),
    _SNAPSHOTS_OPTION,
    _option(
        "--limit-pct", "greatest share to discard; by default the dataset's", type=float
    ),
    _option(
        "--dataset",
        "a function that returns the Dataset; by default that of the orders",
        default="varvelake.plans.audited_transform:order_dataset",
        metavar="MODULE:FUNCTION",
    ),
)
def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """publish a dataset after contract validation, audited cleaning and a discard limit check"""
    cli_options = {"pattern": args.pattern, "limit_pct": args.limit_pct}
    overrides = {
        name: value for name, value in cli_options.items() if value is not None
    }
    dataset = replace(pkgutil.resolve_name(args.dataset)(), **overrides)
    paths = (args.raw, args.trusted, args.reports)
    if args.snapshots:
        audit_snapshots(spark, dataset, *paths, args.snapshots)
    else:
        run_audited_transform(spark, dataset, *paths)
    return read_table(spark, f"{args.reports}/{QUALITY_SUMMARY}")


@_register_command("source", "trusted", "quarantine")
def _quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """publish valid orders and quarantine all other rows with a rejection reason"""
    orders_df = _read_with_feed_schema(spark, args.source, "raw_orders")
    _, quarantine_df = split_into_quarantine(orders_df, args.trusted, args.quarantine)
    return quarantine_df.groupBy("motivo").count()


@_register_command("source", "trusted", "verdicts", _DISCARD_LIMIT_OPTION)
def _gate(spark: SparkSession, args: Namespace) -> DataFrame:
    """validate each order load independently and publish the approved loads"""
    orders_df = _read_with_feed_schema(spark, args.source, "raw_orders")
    verdicts_df = gate_loads(orders_df, args.trusted, args.verdicts, args.limit_pct)
    return verdicts_df.groupBy("veredicto").count()


@_register_command(
    "table",
    _option(
        "--target-bytes",
        "the size to aim for per file",
        type=int,
        default=TARGET_FILE_BYTES,
    ),
)
def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """compact small files in a partitioned table without changing its rows"""
    return compact_table(spark, args.table, args.target_bytes)


@_register_command(
    "lake",
    _option(
        "loaded_at", "the times of the loads", nargs="+", type=datetime.fromisoformat
    ),
    *_build_key_options(HISTORY_LAYOUT),
)
def _withdraw(spark: SparkSession, args: Namespace) -> DataFrame:
    """retract loads from a history lake's published tables and exclude them from future runs"""
    loads_df = create_small_df(
        spark,
        [{"at": timestamp.isoformat()} for timestamp in args.loaded_at],
        "at string",
    )
    loads_df = loads_df.selectExpr("CAST(at AS timestamp_ntz) AS loaded_at")
    return (
        retract_loads(spark, Lake(args.lake), loads_df, _keys(args))
        .groupBy("action")
        .count()
    )


@_register_command(
    "trusted", "mart", "features", "reports", *_LAYOUT_OPTIONS, _DATABASE_OPTION
)
def _model(spark: SparkSession, args: Namespace) -> DataFrame:
    """build the star schema, the feature table and the data dictionary"""
    paths = (args.trusted, args.mart, args.features, args.reports)
    return run_model(spark, *paths, _layout_from_args(args), args.database)


@_register_command("trusted", "catalogue", "mart")
def _star(spark: SparkSession, args: Namespace) -> None:
    """build a star schema from trusted orders with time, region and product dimensions"""
    trusted_df = _read_with_feed_schema(spark, args.trusted, "raw_orders")
    build_order_star(
        trusted_df,
        _read_with_feed_schema(spark, args.catalogue, "raw_products"),
        args.mart,
    )


@_register_command(
    "table",
    "output",
    _option("--approximate", "estimate the counts", action="store_true"),
)
def _profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """count the missing and distinct values in each column of a Parquet table"""
    profile_fn = approximate_profile if args.approximate else exact_profile
    return write_table(profile_fn(read_table(spark, args.table)), args.output)


@_register_command(
    "mart",
    *_LAYOUT_OPTIONS,
    _option("--years", "the years to select; by default all", nargs="*", type=int),
    _option(
        "--filter",
        "a column and its allowed values; may be repeated",
        nargs="+",
        action="append",
        default=[],
        metavar=("COLUMN", "VALUE"),
    ),
    _option("--output", "also store the figures and the series in this folder"),
)
def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """compute KPIs and the full daily time series from the mart"""
    filters = {"ano": args.years} | {column: values for column, *values in args.filter}
    dashboard = serving.serve_dashboard(
        spark, args.mart, filters, _layout_from_args(args)
    )
    if args.output:
        dashboard.store(args.output)
    _show(dashboard.headline_table())
    return dashboard.series


@_register_command("mart", *_LAYOUT_OPTIONS)
def _choices(spark: SparkSession, args: Namespace) -> DataFrame:
    """list the available dashboard filter options"""
    options_df = serving.get_dashboard_filter_options(
        spark, args.mart, _layout_from_args(args)
    )
    return options_df.orderBy("filter_name", "option_position")


@_register_command("mart", "reports", *_LAYOUT_OPTIONS)
def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """write the report's summary statistics and daily totals"""
    return serving.write_report(spark, args.mart, args.reports, _layout_from_args(args))


@_register_command("reports")
def _document(spark: SparkSession, args: Namespace) -> None:
    """render the stored quality report, data dictionary and statistics as Markdown"""
    logger.info("wrote %s", ", ".join(write_documents(spark, args.reports)))


@_register_command("series", "output")
def _outliers(spark: SparkSession, args: Namespace) -> None:
    """write the outliers detected for each id by iterative three-sigma clipping"""
    learning.write_outliers(
        _read_with_feed_schema(spark, args.series, "trusted_series"), args.output
    )


@_register_command(
    "series",
    "model",
    "scores",
    _option(
        "--holdout-start", "the first day to score", required=True, metavar="YYYY-MM-DD"
    ),
)
def _forecast(spark: SparkSession, args: Namespace) -> None:
    """train a forecast model on data before the holdout start and score the holdout period"""
    series_df = _read_with_feed_schema(spark, args.series, "trusted_series")
    learning.score_holdout(series_df, args.holdout_start, args.model, args.scores)


@_register_command(
    "lake",
    _option(
        "--source", "what the ingest stage lands: a Parquet table, unless --order-files"
    ),
    _RAW_FORMAT_OPTION,
    _option("--orders", "the source holds orders, not records", action="store_true"),
    _option(
        "--order-files",
        "the source is a folder of JSON order files",
        action="store_true",
    ),
    _DISCARD_LIMIT_OPTION,
    _option(
        "--history",
        "keep every day of each record id, by these keys:",
        action="store_true",
    ),
    *_build_key_options(HISTORY_LAYOUT),
    _DATABASE_OPTION,
    _option("--only", "run just this stage", metavar="STAGE"),
    _option("--run-id", "give the id of a stopped run to resume it"),
)
def _run(spark: SparkSession, args: Namespace) -> None:
    """run the full pipeline or a single stage in a lake folder"""
    lake = Lake(args.lake)
    source_df = (
        read_table(spark, args.source) if args.source and not args.order_files else None
    )
    if args.order_files:
        stages = medallion.order_file_stages(spark, lake, args.source, args.limit_pct)
    elif args.orders:
        stages = medallion.order_stages(
            spark, lake, source_df, args.raw_format, args.limit_pct
        )
    elif args.history:
        stages = medallion.history_stages(
            spark, lake, source_df, args.raw_format, _keys(args)
        )
    else:
        stages = medallion.record_stages(spark, lake, source_df, args.raw_format)
    run_stages(spark, lake, stages, args.run_id, args.only)
    if args.database:
        medallion.register_lake_tables(spark, lake, args.database)


@_register_command(
    "source",
    "lake",
    _option("--table", "the table to feed", required=True, choices=_TABLES),
)
def _merge(spark: SparkSession, args: Namespace) -> None:
    """merge new loads into an incremental table"""
    table_cls, feed = _TABLES[args.table]
    table_cls(spark, Lake(args.lake)).merge(
        _read_with_feed_schema(spark, args.source, feed)
    )


@_register_command(
    "source",
    "lake",
    _option(
        "--job",
        "what to keep",
        required=True,
        choices=["raw-files", *_TABLES, *_MONITORS],
    ),
    _option("--every", "keep running, e.g. '5 minutes'; by default catch up once"),
    _option("--max-files", "greatest number of files per micro-batch", type=int),
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """stream new files from a folder into a table or monitor"""
    lake = Lake(args.lake)
    if args.job == "raw-files":
        job = RawFileStream(spark, lake, RECORD_FIELDS, args.source)
        stream_df = job.arrivals(args.max_files)
    else:
        factory, feed = {**_TABLES, **_MONITORS}[args.job]
        job = (
            MergeStream(lake, factory(spark, lake))
            if args.job in _TABLES
            else factory(spark, lake)
        )
        stream_df = stream_table(spark, args.source, FEED_SCHEMAS[feed], args.max_files)
    job.start(stream_df, args.every).awaitTermination()


def main(argv: Sequence[str] | None = None) -> int:
    args = _PARSER.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("varvelake").setLevel(logging.INFO)
    try:
        result_df = args.handler(
            SparkSession.getActiveSession() or build_session(), args
        )
    except RunStopped as exc:
        logger.error("stopped: %s", exc)
        return 1
    if result_df is not None:
        _show(result_df)
    return 0
