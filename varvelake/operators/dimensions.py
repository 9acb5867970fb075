"""Star schema dimensions, surrogate keys and fact-to-dimension joins."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varvelake.errors import SurrogateKeyCollisionError
from varvelake.functions.dates import calendar_attributes
from varvelake.functions.names import quoted_col, quoted
from varvelake.operators.joins import lookup_join


def time_dimension(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per distinct non-null date, with its calendar attributes."""
    dates_df = (
        df.select(quoted_col(date_col)).distinct().dropna(subset=quoted(date_col))
    )
    return dates_df.withColumns(calendar_attributes(quoted_col(date_col)))


def with_surrogate_key(
    dim_df: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Add a surrogate key hashed from the natural key, so it is stable across runs.

    The hash is collision-free for integers. For other natural keys, call ``require_unique``.
    """
    attribute_cols = dim_df.drop(natural_key).columns
    return dim_df.select(
        natural_key, F.xxhash64(natural_key).alias(surrogate_key), *attribute_cols
    )


def require_unique(dim_df: DataFrame, key: str) -> None:
    """Raise if ``key`` has duplicates, failing the run before any fact references them."""
    duplicate = (
        dim_df.groupBy(key)
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
        .first()
    )
    if duplicate:
        raise SurrogateKeyCollisionError(
            f"{duplicate.members} members have {key} = {duplicate[key]}"
        )


def join_dimensions(
    fact_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Left join the facts to ``dimensions``, a mapping of join key to dimension table.

    Fact rows are never dropped or duplicated; unmatched rows get nulls.
    """
    for join_key, dim_df in dimensions.items():
        fact_df = lookup_join(fact_df, dim_df, join_key)
    return fact_df
