"""Exact and approximate descriptive statistics, and median imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType

from varvelake.functions.names import quoted_cols, quoted_col
from varvelake.functions.numbers import is_missing, nan_to_null
from varvelake.operators.quantiles import exact_quantiles
from varvelake.operators.sketches import sketched_quantiles
from varvelake.sources.scratch import create_small_df

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

STATISTICS_SCHEMA = (
    "column_name string, total_rows bigint, total_columns int, value_count bigint, "
    "mean_value double, std_value double, min_value double, p25 double, p50 double, p75 double, "
    "max_value double"
)


def exact_median(df: DataFrame, column: str) -> float | None:
    """Return the column's median, ignoring null and NaN, or None if no values remain."""
    numeric_df = df.select(nan_to_null(quoted_col(column).cast("double")).alias(column))
    count = numeric_df.agg(F.count(quoted_col(column))).first()[0]
    return (
        exact_quantiles(numeric_df, {column: count}, [0.5])[column][0]
        if count
        else None
    )


def fill_with_median(df: DataFrame, column: str, flag: str) -> DataFrame:
    """Impute missing values with the column's exact median; ``flag`` marks the imputed rows."""
    median = exact_median(df, column)
    value_col = quoted_col(column)
    return df.withColumns(
        {
            column: F.coalesce(nan_to_null(value_col), F.lit(median)),
            flag: is_missing(value_col) & F.lit(median is not None),
        }
    )


def describe(df: DataFrame) -> DataFrame:
    """Return the table's shape and exact statistics for each numeric or date column.

    Null and NaN are ignored. Dates are converted to days since 1970-01-01 and get a null standard
    deviation. The table is scanned three times, regardless of the number of columns.
    """
    numeric_exprs, date_cols = {}, set()
    for field in df.schema:
        if isinstance(field.dataType, DateType):
            date_cols.add(field.name)
            numeric_exprs[field.name] = F.unix_date(quoted_col(field.name)).cast(
                "double"
            )
        elif isinstance(field.dataType, NumericType):
            numeric_exprs[field.name] = nan_to_null(
                quoted_col(field.name).cast("double")
            )
    numeric_df = df.withColumns(numeric_exprs)

    def build_stats(name: str) -> Column:
        value_col = quoted_col(name)
        return F.struct(
            F.count(value_col).alias("value_count"),
            F.avg(value_col).alias("mean_value"),
            (F.lit(None) if name in date_cols else F.stddev_samp(value_col)).alias(
                "std_value"
            ),
            F.min(value_col).alias("min_value"),
            F.max(value_col).alias("max_value"),
        )

    total_rows, *column_stats = numeric_df.agg(
        F.count("*"), *map(build_stats, numeric_exprs)
    ).first()
    counts = {
        name: stats.value_count for name, stats in zip(numeric_exprs, column_stats)
    }
    quartiles = exact_quantiles(numeric_df, counts, list(QUARTILES.values()))
    summary_rows = [
        {
            "column_name": name,
            "total_rows": total_rows,
            "total_columns": len(df.columns),
            **stats.asDict(),
            **dict(zip(QUARTILES, quartiles.get(name, ()))),
        }
        for name, stats in zip(numeric_exprs, column_stats)
    ]
    return create_small_df(df.sparkSession, summary_rows, STATISTICS_SCHEMA)


def approximate_quartiles(
    df: DataFrame, group_by: Sequence[str], value: str, relative_error: float = 0.0005
) -> DataFrame:
    """Return the exact count, min and max, and approximate quartiles for each group.

    ``relative_error`` bounds the normalized rank error. The input is scanned once, and only one
    small sketch per task and group is shuffled.
    """
    probabilities = list(QUARTILES.values())
    valid_df = df.filter(nan_to_null(quoted_col(value).cast("double")).isNotNull())
    return sketched_quantiles(
        valid_df, group_by, quoted_col(value), probabilities, relative_error
    ).select(
        *quoted_cols(group_by),
        "value_count",
        "min_value",
        *[F.col("quantiles")[i].alias(name) for i, name in enumerate(QUARTILES)],
        "max_value",
    )
