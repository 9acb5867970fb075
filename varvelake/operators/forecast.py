"""Forecasts from each entity's recent values: a moving-average baseline and a trained model."""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varvelake.functions.arrays import (
    array_mean,
    array_tail,
    numeric_array_literal,
    sorted_array_median,
)
from varvelake.operators.features import MOVING_AVERAGE_WINDOW
from varvelake.sources.scratch import create_small_df
from varvelake.sources.tables import read_table, write_table

_RULE_SCHEMA = "situation int, level int, factor double"
# The situation column encodes a (pattern, weekday) pair; see with_model_inputs.
_WEEKDAYS, _PATTERNS = 7, 6
_SITUATIONS = range(_PATTERNS * _WEEKDAYS)
# Ratios use log-scale bins about 0.1% wide, so the histogram size is bounded by the
# range of a double rather than by the data volume.
_BINS_PER_LOG_UNIT = 1_000


def _clamp_non_negative_finite(value: Column) -> Column:
    return F.least(F.greatest(value, F.lit(0.0)), F.lit(sys.float_info.max))


def forecast_recursively(tails_df: DataFrame, horizon: int) -> DataFrame:
    """Expand each ``tail`` array into ``horizon`` rows, each with a ``forecast``.

    Each forecast is the current moving average and is appended to the series for the next step.
    """

    def append_forecast(acc: Column, _step: Column) -> Column:
        return F.array_append(acc, array_mean(array_tail(acc, MOVING_AVERAGE_WINDOW)))

    series = F.aggregate(F.array_repeat(F.lit(0), horizon), "tail", append_forecast)
    steps = F.posexplode(F.slice(series, -horizon, horizon)).alias(
        "horizon", "forecast"
    )
    return (
        tails_df.select("*", steps)
        .withColumn("horizon", F.col("horizon") + 1)
        .drop("tail")
    )


def with_model_inputs(
    df: DataFrame, date_col: str, history_col: str, is_same_day: Column
) -> DataFrame:
    """Add ``WeekdayModel`` features from ``history_col``, an array of prior values, latest first.

    ``levels`` holds the median and the latest value. The pattern in ``situation`` encodes whether
    the last two or all values are equal, and whether the latest is from the same day.
    """
    sorted_values = F.col("_ascending")
    latest = F.get(history_col, 0)
    all_equal = F.get(sorted_values, 0) == F.array_max(sorted_values)
    repetition = F.when(
        latest == F.get(history_col, 1), 1 + all_equal.cast("int")
    ).otherwise(0)
    pattern = repetition * 2 + is_same_day.cast("int")
    features = {
        "levels": F.array(sorted_array_median(sorted_values), latest),
        "situation": pattern * _WEEKDAYS + F.weekday(date_col),
    }
    sorted_history_df = df.withColumn("_ascending", F.sort_array(history_col))
    return sorted_history_df.withColumns(features).drop("_ascending", history_col)


def _fit_factors(train_df: DataFrame, value: str) -> DataFrame:
    """Find the ``factor`` that minimizes absolute ``error`` per ``situation`` and ``level``.

    The optimum is the median of value / level, weighted by level, estimated from a histogram.
    """
    candidates_df = train_df.select(
        "situation", value, F.posexplode("levels").alias("level", "weight")
    )
    weight = F.greatest("weight", F.lit(0.0))
    log_bin = F.rint(F.log(F.try_divide(value, weight)) * _BINS_PER_LOG_UNIT)
    ratio = _clamp_non_negative_finite(F.exp(log_bin / _BINS_PER_LOG_UNIT)).alias(
        "ratio"
    )
    histogram_df = candidates_df.groupBy("situation", "level", ratio).agg(
        F.sum(weight).alias("weight"), F.sum(value).alias("total")
    )

    window = Window.partitionBy("situation", "level")
    weighted_cdf = F.try_divide(
        F.sum("weight").over(window.orderBy("ratio")), F.sum("weight").over(window)
    )
    median = F.min(F.when(F.col("share") >= 0.5, F.col("ratio"))).over(window)
    error = F.abs(F.col("total") - F.col("factor") * F.col("weight"))
    return (
        histogram_df.withColumn("share", weighted_cdf)
        .withColumn("factor", F.coalesce(median, F.lit(1.0)))
        .groupBy("situation", "level", "factor")
        .agg(F.sum(error).alias("error"))
    )


@dataclass(frozen=True)
class WeekdayModel:
    """Predicts an entity's recent level multiplied by a learned weekday factor.

    The median of recent values tracks drift and is robust to spikes, but the latest value is the
    better level when values repeat consecutively. The model learns which to use for each pattern.
    ``levels`` and ``factors`` have one entry per (pattern, weekday) pair, shared by all entities.
    """

    levels: Sequence[int]
    factors: Sequence[float]

    @classmethod
    def fit(cls, train_df: DataFrame, value: str) -> WeekdayModel:
        """Minimize absolute error on ``train_df``. Unseen patterns fall back to the median."""
        factors, errors = {}, defaultdict(Counter)
        for row in _fit_factors(train_df, value).collect():
            factors[row.situation, row.level] = row.factor
            errors[row.situation // _WEEKDAYS][row.level] += row.error

        def select_best_level(pattern: int) -> int:
            return min(sorted(errors[pattern]), key=errors[pattern].get, default=0)

        levels = [
            select_best_level(situation // _WEEKDAYS) for situation in _SITUATIONS
        ]
        return cls(levels, [factors.get(key, 1.0) for key in enumerate(levels)])

    def prediction(self) -> Column:
        """Return the prediction, finite and non-negative for every row with a previous value."""
        level = F.get(
            "levels", F.get(numeric_array_literal(self.levels, "int"), "situation")
        )
        factor = F.get(numeric_array_literal(self.factors, "double"), "situation")
        return _clamp_non_negative_finite(level * factor)

    def save(self, spark: SparkSession, path: str) -> None:
        rules = [
            {"situation": situation, "level": level, "factor": factor}
            for situation, level, factor in zip(_SITUATIONS, self.levels, self.factors)
        ]
        write_table(create_small_df(spark, rules, _RULE_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WeekdayModel:
        rules = sorted(read_table(spark, path, _RULE_SCHEMA).collect())
        return cls([rule.level for rule in rules], [rule.factor for rule in rules])
