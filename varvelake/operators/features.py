"""Moving average and lag features for per-entity time series."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from varvelake.functions.arrays import array_mean, array_tail
from varvelake.functions.names import quoted_cols, quoted_col
from varvelake.functions.numbers import is_missing
from varvelake.operators.skew import IS_CONTEXT, SLICE, assign_slices

# Lookback size for the features. Despite the column names, it is measured in rows, not days,
# except in calendar_features.
MOVING_AVERAGE_WINDOW = 7
MOVING_AVERAGE = "media_movel_7d"
SHORT_LAG = "lag_1d"
LONG_LAG = "lag_7d"

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


def nulls_last(value: Column) -> list[Column]:
    """Return ascending sort keys that order nulls last."""
    return [value.isNull(), value]


def with_trailing_window(
    df: DataFrame,
    entity: Sequence[str],
    order_by: Sequence[Column | str],
    build_columns: WindowColumns,
    reach: int = MOVING_AVERAGE_WINDOW,
    row_count: int | None = None,
) -> DataFrame:
    """Add window columns that look at most ``reach`` rows back within each entity.

    Equivalent to a plain window, with the same single shuffle. To handle skew, long series are
    split into overlapping slices, so an entity with a third of all rows is spread across tasks.
    """
    sliced_df = assign_slices(df, entity, order_by, reach, row_count)
    window = Window.partitionBy(*quoted_cols(entity), SLICE).orderBy(*order_by)
    return (
        sliced_df.withColumns(dict(build_columns(window)))
        .filter(~F.col(IS_CONTEXT))
        .drop(SLICE, IS_CONTEXT)
    )


def temporal_columns(
    window: WindowSpec, entity: Sequence[str], value: str
) -> dict[str, Column]:
    """Build the moving average and lag columns. Lags are null if any entity key is null."""
    has_entity_key = reduce(
        and_, (quoted_col(name).isNotNull() for name in entity), F.lit(True)
    )
    value_col = quoted_col(value)
    return {
        MOVING_AVERAGE: F.avg(value_col).over(
            window.rowsBetween(1 - MOVING_AVERAGE_WINDOW, 0)
        ),
        SHORT_LAG: F.when(has_entity_key, F.lag(value_col, 1).over(window)),
        LONG_LAG: F.when(
            has_entity_key, F.lag(value_col, MOVING_AVERAGE_WINDOW).over(window)
        ),
    }


def with_temporal_features(
    df: DataFrame,
    entity: Sequence[str],
    order_by: Sequence[Column | str],
    value: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add the moving average and both lags to series of any length."""
    build_columns = partial(temporal_columns, entity=entity, value=value)
    return with_trailing_window(
        df, entity, order_by, build_columns, row_count=row_count
    )


def with_periodic_features(
    df: DataFrame, entity: Sequence[str], date_col: str, value: str
) -> DataFrame:
    """Add the moving average and both lags to series with at most one row per date.

    The date range bounds the length of such a series, so it needs no slicing.
    """
    window = Window.partitionBy(*quoted_cols(entity)).orderBy(
        quoted_col(date_col).asc_nulls_last()
    )
    return df.withColumns(temporal_columns(window, entity, value))


def filter_known_lag(features_df: DataFrame) -> DataFrame:
    """Drop rows whose previous value is missing, since a model cannot use them."""
    return features_df.filter(~is_missing(F.col(SHORT_LAG)))


def calendar_features(
    df: DataFrame, entity: Sequence[str], date_col: str, value: str
) -> DataFrame:
    """Return daily sums per entity, with the moving average and lags measured in calendar days.

    Missing days are not zero-filled; ``days_present`` is the number of days the average covers.
    """
    daily_df = df.groupBy(*entity, date_col).agg(F.sum(value).alias(value))
    window = Window.partitionBy(*entity).orderBy("_day_number")
    trailing_window = window.rangeBetween(1 - MOVING_AVERAGE_WINDOW, 0)
    return daily_df.withColumn("_day_number", F.unix_date(date_col)).select(
        *daily_df.columns,
        F.avg(value).over(trailing_window).alias(MOVING_AVERAGE),
        F.count("*").over(trailing_window).cast("int").alias("days_present"),
        F.max(value).over(window.rangeBetween(-1, -1)).alias(SHORT_LAG),
        F.max(value)
        .over(window.rangeBetween(-MOVING_AVERAGE_WINDOW, -MOVING_AVERAGE_WINDOW))
        .alias(LONG_LAG),
    )


def calendar_coverage(df: DataFrame, entity: Sequence[str], date_col: str) -> DataFrame:
    """Return each entity's date range, gap statistics and number of days with multiple rows.

    Row-based features match calendar-based ones only if every day has exactly one row.
    """
    previous_date = F.lag(date_col).over(Window.partitionBy(*entity).orderBy(date_col))
    gap = F.coalesce(F.datediff(date_col, previous_date) - 1, F.lit(0))
    daily_df = (
        df.groupBy(*entity, date_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_gap", gap)
    )
    return daily_df.groupBy(*entity).agg(
        F.min(date_col).alias("first_day"),
        F.max(date_col).alias("last_day"),
        F.count("*").alias("days_present"),
        F.sum("_gap").alias("days_missing"),
        F.max("_gap").alias("longest_gap"),
        F.count_if(F.col("_rows") > 1).alias("crowded_days"),
    )


def collect_tails(
    recent_df: DataFrame, entity: Sequence[str], order_by: Sequence[str], value: str
) -> DataFrame:
    """Return each entity's latest row, with its recent values in order as a ``tail`` array.

    ``recent_df`` must hold only a few rows per entity: the output of a ``keep_latest`` rule.
    """
    sorted_rows = F.sort_array(F.collect_list(F.struct(*order_by, value)))
    return (
        recent_df.groupBy(*entity)
        .agg(sorted_rows.alias("_rows"))
        .withColumn("_newest", F.element_at("_rows", -1))
        .select(*entity, "_newest.*", F.col("_rows")[value].alias("tail"))
    )


def compute_latest_features(tails_df: DataFrame) -> DataFrame:
    """Compute each entity's latest features from its last ``MOVING_AVERAGE_WINDOW + 1`` values."""
    return tails_df.withColumns(
        {
            MOVING_AVERAGE: array_mean(
                array_tail(F.col("tail"), MOVING_AVERAGE_WINDOW)
            ),
            SHORT_LAG: F.try_element_at("tail", F.lit(-2)),
            LONG_LAG: F.try_element_at("tail", F.lit(-1 - MOVING_AVERAGE_WINDOW)),
        }
    ).drop("tail")
