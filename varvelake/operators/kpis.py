"""Dashboard filters, KPIs and time series."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varvelake.functions.names import quoted_cols, quoted_col, quoted
from varvelake.functions.numbers import nan_to_null, sum_or_zero
from varvelake.operators.ranking import with_running_totals

# The allowed values of each filtered column. None selects all non-null values.
Selection = Mapping[str, Collection[object] | None]


def build_selection_filter(df: DataFrame, selection: Selection) -> Column:
    """Build a predicate for ``selection``, ignoring filters on columns missing from ``df``."""
    conditions = [
        (
            quoted_col(name).isNotNull()
            if allowed is None
            else quoted_col(name).isin(list(allowed))
        )
        for name, allowed in selection.items()
        if name in df.columns
    ]
    return reduce(and_, conditions, F.lit(True))


def compute_kpis(
    df: DataFrame, value: str, selections: Mapping[str, Selection]
) -> DataFrame:
    """Compute the total, mean and row count for each named ``selection`` in a single scan.

    Missing values are skipped; if no values remain, the total is 0 and the mean is null. If the
    ``value`` column is absent, both are 0.
    """

    def build_kpi_struct(name: str, condition: Column) -> Column:
        total = mean = F.lit(0.0)
        if value in df.columns:
            selected_value = F.when(condition, quoted_col(value))
            total = sum_or_zero(selected_value)
            mean = F.avg(nan_to_null(selected_value))
        return F.struct(
            F.lit(name).alias("selection"),
            total.alias("total_acumulado"),
            mean.alias("media"),
            F.count_if(condition).alias("registros"),
        )

    kpi_structs = [
        build_kpi_struct(name, build_selection_filter(df, selection))
        for name, selection in selections.items()
    ]
    return df.agg(F.array(*kpi_structs).alias("figures")).select(F.inline("figures"))


def subtotals(
    df: DataFrame, group_cols: Sequence[Column | str], value: str
) -> DataFrame:
    """Compute each group's row count (``registros``) and the count (``valores``), ``total`` and
    mean (``media``) of its non-missing values. These can be rolled up without the source rows.
    """
    value_col = quoted_col(value)
    return _with_mean(
        df.groupBy(*group_cols).agg(
            F.count("*").alias("registros"),
            F.count(nan_to_null(value_col)).alias("valores"),
            sum_or_zero(value_col).alias("total"),
        )
    )


def roll_up(subtotals_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate ``subtotals`` to a coarser grain."""
    sums = [F.sum(name).alias(name) for name in ("registros", "valores", "total")]
    return _with_mean(subtotals_df.groupBy(*group_cols).agg(*sums))


def _with_mean(totals_df: DataFrame) -> DataFrame:
    return totals_df.withColumn("media", F.try_divide("total", "valores"))


def daily_totals(df: DataFrame, date_col: str, value: str) -> DataFrame:
    """Compute ``subtotals`` for each date in ``df``, excluding rows with a null date."""
    return subtotals(df, [quoted_col(date_col)], value).dropna(subset=quoted(date_col))


def period_totals(
    daily_df: DataFrame, year_col: str, levels: Sequence[str]
) -> DataFrame:
    """Roll up daily subtotals by year (period 0) and by each calendar level within the year."""
    periods = {
        year_col: F.lit(0).cast("bigint"),
        **{level: F.col(level) for level in levels},
    }
    map_args = [
        arg for name, period in periods.items() for arg in (F.lit(name), period)
    ]
    exploded_df = daily_df.select(
        "*", F.explode(F.create_map(*map_args)).alias("nivel", "periodo")
    )
    return roll_up(exploded_df, ["nivel", year_col, "periodo"]).drop("valores")


def get_filter_options(
    df: DataFrame, columns: Sequence[str], count_as: str
) -> DataFrame:
    """Return each filter column's distinct values as strings, with sort position and row count."""
    filter_cols = quoted_cols(columns)
    counts_df = df.groupingSets([[col] for col in filter_cols], *filter_cols).count()
    options_df = counts_df.toDF(*columns, count_as).dropna(
        "all", subset=list(map(quoted, columns))
    )
    # Each row holds an option for one filter; the other filter columns are null.
    indicators = {
        f"_{name}_place": quoted_col(name).isNotNull().cast("int") for name in columns
    }

    def build_option(name: str) -> Column:
        option_struct = F.struct(
            F.lit(name).alias("filter_name"),
            quoted_col(name).cast("string").alias("option_value"),
            quoted_col(f"_{name}_place").cast("int").alias("option_position"),
        )
        return F.when(quoted_col(name).isNotNull(), option_struct)

    return (
        with_running_totals(options_df, filter_cols, indicators)
        .select(F.coalesce(*map(build_option, columns)).alias("option"), count_as)
        .select("option.*", count_as)
    )
