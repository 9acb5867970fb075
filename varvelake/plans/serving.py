"""Serving layer for the dashboard and report. All access to the mart is read-only."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varvelake.functions.names import quoted_cols, quoted_col
from varvelake.operators.joins import lookup_join
from varvelake.operators.kpis import (
    Selection,
    daily_totals,
    get_filter_options,
    roll_up,
    build_selection_filter,
    subtotals,
)
from varvelake.operators.skew import with_bounded_fan_in
from varvelake.operators.statistics import describe
from varvelake.plans.model import DEFAULT_LAYOUT, FACT, Mart, SeriesLayout, read_mart
from varvelake.plans.reports import (
    DAILY_SUMS,
    DASHBOARD_HEADLINE,
    DASHBOARD_SERIES,
    STATISTICS,
)
from varvelake.sources.scratch import materialize, create_small_df
from varvelake.sources.tables import read_table, table_exists, write_table

EXTRACT_ROWS = 1_000

_CALENDAR = ("ano", "mes", "trimestre")
_HEADLINE_TYPES = {
    "total_acumulado": "double",
    "media": "double",
    "registros": "bigint",
}


def with_calendar(
    df: DataFrame, time_dim: DataFrame, date_column: str = "data"
) -> DataFrame:
    """Add year, month and quarter from the time dimension; null for rows without a date."""
    return lookup_join(
        df.drop(*_CALENDAR),
        time_dim.select(quoted_col(date_column), *_CALENDAR),
        date_column,
    )


def dashboard_rows(mart: Mart, date_column: str = "data") -> DataFrame:
    """Return all facts with calendar attributes, sorted by ascending date with nulls last.

    The other columns break ties so that the sort can split a skewed date across partitions.
    """
    sort_columns = quoted_col(date_column).asc_nulls_last(), *quoted_cols(
        mart.fact.drop(date_column).columns
    )
    return with_calendar(mart.fact, mart.time, date_column).orderBy(*sort_columns)


class DashboardKpis(NamedTuple):
    """Sum, mean and count of the selected facts; 0, None and 0 if no facts match."""

    total_acumulado: float
    media: float | None
    registros: int


class Dashboard(NamedTuple):
    """Result of a dashboard request. ``series`` has one row per day, sorted by date, with
    calendar attributes, the daily sum, ``registros_dia`` and ``media_dia``.
    """

    headline: DashboardKpis
    series: DataFrame

    def headline_table(self) -> DataFrame:
        schema = ", ".join(map(" ".join, _HEADLINE_TYPES.items()))
        return create_small_df(
            self.series.sparkSession, [self.headline._asdict()], schema
        )

    def store(self, report_dir: str) -> None:
        write_table(self.series, f"{report_dir}/{DASHBOARD_SERIES}")
        write_table(self.headline_table(), f"{report_dir}/{DASHBOARD_HEADLINE}")


def filter_facts(
    mart: Mart, selection: Selection, date_column: str = "data"
) -> DataFrame:
    """Apply the year filter and any filters on fact table columns.

    Years are converted to date ranges so that Parquet predicate pushdown skips other years' files.
    """
    facts = mart.fact.filter(build_selection_filter(mart.fact, selection))
    if "ano" not in mart.time.columns or selection.get("ano") is None:
        return facts
    years = map(int, selection["ano"])
    year_filters = [
        quoted_col(date_column).between(date(year, 1, 1), date(year, 12, 31))
        for year in years
    ]
    return facts.filter(reduce(or_, year_filters, F.lit(False)))


def serve_dashboard(
    spark: SparkSession,
    mart_dir: str,
    selection: Selection | None = None,
    layout: SeriesLayout = DEFAULT_LAYOUT,
) -> Dashboard:
    """Compute KPIs and the daily series, with optional filters on any column of the stored mart.

    The year filter is always applied and defaults to all years, which excludes facts with a null
    date. Filters on missing columns are ignored. If the mart has no amount column, the total and
    mean are 0 and the series is empty. Facts are scanned once and aggregated by day before the
    join to the time dimension.
    """
    mart = read_mart(spark, mart_dir)
    date_column = layout.date
    value_column = layout.value
    selection = {"ano": None, **(selection or {})}
    facts = filter_facts(mart, selection, date_column)
    has_amounts = value_column in mart.fact.columns
    amounts = facts if has_amounts else facts.withColumn(value_column, F.lit(0.0))
    sums = subtotals(amounts, [quoted_col(date_column)], value_column)
    daily = materialize(
        lookup_join(sums, mart.time, date_column).filter(
            build_selection_filter(mart.time, selection)
        )
    )

    overall = roll_up(daily, []).first()
    mean = overall.media if has_amounts else 0.0
    series = daily.filter(
        quoted_col(date_column).isNotNull() & F.lit(has_amounts)
    ).select(
        quoted_col(date_column),
        *[name for name in _CALENDAR if name in daily.columns],
        F.col("total").alias(value_column),
        F.col("registros").alias("registros_dia"),
        F.col("media").alias("media_dia"),
    )
    kpis = DashboardKpis(overall.total or 0.0, mean, overall.registros or 0)
    return Dashboard(kpis, series.orderBy(quoted_col(date_column)))


def refresh_dashboard(
    spark: SparkSession,
    mart_dir: str,
    years: Collection[int] | None = None,
    layout: SeriesLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return the daily series for ``years`` (default: all), with the KPIs repeated on each row."""
    kpis, series = serve_dashboard(spark, mart_dir, {"ano": years}, layout)
    kpi_values = kpis._asdict()
    return series.drop("media_dia").withColumns(
        {
            name: F.lit(kpi_values[name]).cast(dtype)
            for name, dtype in _HEADLINE_TYPES.items()
        }
    )


def get_dashboard_filter_options(
    spark: SparkSession, mart_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the sorted options for the year and attribute filters, with their fact counts."""
    facts = with_calendar(*read_mart(spark, mart_dir), layout.date)
    available_attributes = [name for name in layout.attributes if name in facts.columns]
    return get_filter_options(
        facts, ["ano", *available_attributes], count_as="registros"
    )


def report_extract(
    fact: DataFrame, max_rows: int = EXTRACT_ROWS, layout: SeriesLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return a deterministic sample: the first ``max_rows`` facts ordered by record key."""
    return (
        with_bounded_fan_in(fact)
        .orderBy(*quoted_cols(layout.record_key))
        .limit(max_rows)
    )


def write_report(
    spark: SparkSession,
    mart_dir: str,
    report_dir: str,
    layout: SeriesLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Write daily sums and statistics for the full fact table, and return the statistics.

    If the amount or date column is missing, only statistics for the other columns are computed.
    """
    fact = read_table(spark, f"{mart_dir}/{FACT}")
    sums_path = f"{report_dir}/{DAILY_SUMS}"
    if {layout.date, layout.value} <= set(fact.columns):
        daily = daily_totals(fact, layout.date, layout.value)
        write_table(
            daily.select(quoted_col(layout.date), F.col("total").alias(layout.value)),
            sums_path,
        )
    elif table_exists(spark, sums_path):
        # Truncate stale sums from a previous mart so they are not mistaken for current results.
        write_table(read_table(spark, sums_path).limit(0), sums_path)
    return write_table(describe(fact), f"{report_dir}/{STATISTICS}")
