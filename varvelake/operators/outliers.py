"""Per-entity outlier detection using iterative sigma clipping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varvelake.functions.numbers import is_finite
from varvelake.operators.joins import join_with_nulls
from varvelake.operators.skew import hot_key_condition
from varvelake.sources.scratch import cached, create_small_df

DISCARD_ROUND = "discard_round"


def _dispersion_aggregates(value: Column) -> dict[str, Column]:
    return {
        "_mean": F.avg(value),
        "_deviation": F.stddev_samp(value),
        "_least": F.min(value),
        "_greatest": F.max(value),
    }


def _with_outlier_bounds(stats_df: DataFrame, num_stddevs: float) -> DataFrame:
    """Add the ``_low`` and ``_high`` bounds and ``_clips``, true if any value is out of bounds."""
    margin_sql = f"{float(num_stddevs)}D * _deviation"
    # Requiring min < max keeps constant values from being clipped by rounding error in the mean.
    has_outliers_sql = "_least < _greatest AND (_least < _low OR _greatest > _high)"
    return stats_df.withColumns(
        {
            "_low": F.expr(f"_mean - {margin_sql}"),
            "_high": F.expr(f"_mean + {margin_sql}"),
        }
    ).withColumn("_clips", F.expr(has_outliers_sql))


def _clip_by_window(
    df: DataFrame, entity: str, value: str, num_stddevs: float, max_rounds: int
) -> DataFrame:
    """Run all rounds as windows over one shuffle, dropping an entity's inliers on convergence."""
    window = Window.partitionBy(entity)
    is_discarded = F.col(DISCARD_ROUND).isNotNull()
    remaining_value = F.when(~is_discarded, F.col(value))
    stats = {
        name: agg.over(window)
        for name, agg in _dispersion_aggregates(remaining_value).items()
    }
    out_of_bounds = ~F.col(value).between(F.col("_low"), F.col("_high"))
    columns = df.columns
    df = df.withColumn(DISCARD_ROUND, F.lit(None).cast("int"))
    for round_number in range(1, max_rounds + 1):
        discard_round = F.coalesce(DISCARD_ROUND, F.when(out_of_bounds, round_number))
        df = (
            _with_outlier_bounds(df.withColumns(stats), num_stddevs)
            .filter(is_discarded | F.col("_clips"))
            .select(*columns, discard_round.alias(DISCARD_ROUND))
        )
    return df.filter(is_discarded)


def _clip_by_aggregation(
    df: DataFrame, entity: str, value: str, num_stddevs: float, max_rounds: int
) -> DataFrame:
    """Clip the few hot entities with one aggregation per round, broadcasting only their bounds."""
    spark = df.sparkSession
    schema = (
        f"`{entity}` {dict(df.dtypes)[entity]}, {DISCARD_ROUND} int, "
        "_least double, _greatest double, _low double, _high double"
    )

    def join_bounds(input_df: DataFrame, bounds: list[dict]) -> DataFrame:
        """Join each row to the bounds of every round that included it."""
        bounds_df = F.broadcast(create_small_df(spark, bounds, schema))
        in_round = F.col(value).between(F.col("_least"), F.col("_greatest"))
        return join_with_nulls(input_df, bounds_df, [entity], "inner").filter(in_round)

    in_bounds = F.col(value).between(F.col("_low"), F.col("_high"))
    stats = [
        agg.alias(name) for name, agg in _dispersion_aggregates(F.col(value)).items()
    ]
    all_bounds = []
    with cached(df.select(entity, value)) as values_df:
        remaining_df = values_df
        for round_number in range(1, max_rounds + 1):
            round_bounds_df = _with_outlier_bounds(
                remaining_df.groupBy(entity).agg(*stats), num_stddevs
            )
            bounds = [
                {**row.asDict(), DISCARD_ROUND: round_number}
                for row in round_bounds_df.filter("_clips").collect()
            ]
            if not bounds:
                break
            all_bounds += bounds
            remaining_df = (
                join_bounds(values_df, bounds).filter(in_bounds).select(entity, value)
            )
    return (
        join_bounds(df, all_bounds)
        .filter(~in_bounds)
        .select(*df.columns, DISCARD_ROUND)
    )


def find_outliers(
    df: DataFrame, entity: str, value: str, num_stddevs: float = 3, max_rounds: int = 10
) -> DataFrame:
    """Return the rows discarded by sigma clipping, each with its 1-based ``discard_round``.

    Each round discards rows more than ``num_stddevs`` sample standard deviations from the
    mean of their entity's remaining rows. Only finite values are considered.
    """
    is_hot_key = hot_key_condition(df, entity)
    finite_df = df.filter(is_finite(F.col(value)))
    clip_args = (entity, value, num_stddevs, max_rounds)
    if is_hot_key is None:
        return _clip_by_window(finite_df, *clip_args)
    non_hot_outliers_df = _clip_by_window(finite_df.filter(~is_hot_key), *clip_args)
    return non_hot_outliers_df.unionByName(
        _clip_by_aggregation(finite_df.filter(is_hot_key), *clip_args)
    )
