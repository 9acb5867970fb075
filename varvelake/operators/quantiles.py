"""Exact quantiles for columns of any size.

Spark's exact ``percentile`` collects all distinct values in one task. This module instead uses a
sample to estimate a narrow bracket around each quantile. One aggregation over all rows then counts
each distinct value inside the brackets, and each gap between them as a single bucket. A cumulative
sum of these counts locates the target ranks. The sample affects only performance: if a bracket
misses its quantile, the search is retried with unbounded brackets.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varvelake.functions.arrays import numeric_array_literal
from varvelake.functions.names import quoted_col
from varvelake.operators.ranking import with_running_totals
from varvelake.settings import get_rows_per_slice

Bracket = tuple[float, float]
_UNBOUNDED_BRACKETS = [(-math.inf, math.inf)]

_SAMPLE_VALUES = 250_000
_SKETCH_ACCURACY = 2_000
# Brackets cover a few percent of a column, so this many input slices reduce to about one slice.
_SLICES_PER_BRACKETED_SLICE = 20


def _probability_bounds(
    probabilities: Sequence[float], sample_size: float
) -> list[float]:
    """Return lower and upper confidence bounds for each probability, as a flat list."""
    # Five standard errors of a sampled median, plus the error of the sketch.
    margin = 5 * 0.5 / math.sqrt(sample_size) + 1 / _SKETCH_ACCURACY
    return [
        min(max(probability + sign * margin, 0.0), 1.0)
        for probability in probabilities
        for sign in (-1, 1)
    ]


def _brackets(
    df: DataFrame, counts: Mapping[str, int], probabilities: Sequence[float]
) -> dict[str, list[Bracket]]:
    """Estimate per-column value ranges that contain the target quantiles with high probability."""
    fraction = min(1.0, _SAMPLE_VALUES / max(counts.values()))
    sketches = [
        F.percentile_approx(
            quoted_col(name),
            _probability_bounds(probabilities, count * fraction),
            _SKETCH_ACCURACY,
        )
        for name, count in counts.items()
    ]
    bounds_row = df.sample(fraction, seed=0).agg(*sketches).first()
    return {
        name: sorted(zip(bounds[::2], bounds[1::2])) if bounds else _UNBOUNDED_BRACKETS
        for name, bounds in zip(counts, bounds_row)
    }


def _collapse_outside_brackets(value: Column, brackets: Sequence[Bracket]) -> Column:
    """Keep values inside a bracket and collapse each gap to a single representative value."""
    collapsed = F.when(value.isNull(), None)
    for low, high in brackets:
        gap_value = F.lit(math.nextafter(low, -math.inf))
        collapsed = collapsed.when(value <= high, F.greatest(value, gap_value))
    return collapsed.otherwise(math.nextafter(brackets[-1][1], math.inf))


def _values_at(
    df: DataFrame,
    ranks: Mapping[str, set[int]],
    brackets: Mapping[str, list[Bracket]],
    is_short: bool,
) -> dict[tuple[str, int], float]:
    """Return each column's values at zero-based ranks. Short columns are summed in one task."""
    names = list(ranks)
    collapsed = F.array(
        *[
            _collapse_outside_brackets(quoted_col(name), brackets[name])
            for name in names
        ]
    )
    values_df = df.select(F.posexplode(collapsed).alias("column", "value")).dropna()
    counts_df = values_df.groupBy("column", "value").agg(F.count("*").alias("ties"))
    if is_short:
        window = Window.partitionBy("column").orderBy("value")
        cumulative_df = counts_df.withColumn("end", F.sum("ties").over(window))
    else:
        column_counts = {
            f"end{i}": F.expr(f"if(column = {i}, ties, 0)") for i in range(len(names))
        }
        totals_df = with_running_totals(counts_df, ["column", "value"], column_counts)
        cumulative_df = totals_df.withColumn(
            "end", F.get(F.array(*column_counts), "column")
        )
    target_ranks = F.array(
        *[numeric_array_literal(sorted(ranks[name]), "bigint") for name in names]
    )
    matches_df = cumulative_df.withColumn(
        "position", F.explode(F.get(target_ranks, "column"))
    ).filter("end - ties <= position AND position < end")
    values_by_rank = {
        (names[row.column], row.position): row.value for row in matches_df.collect()
    }
    for (name, _), value in values_by_rank.items():
        if not any(low <= value <= high for low, high in brackets[name]):
            return _values_at(
                df, ranks, dict.fromkeys(names, _UNBOUNDED_BRACKETS), is_short=False
            )
    return values_by_rank


def exact_quantiles(
    df: DataFrame, counts: Mapping[str, int], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute linearly interpolated quantiles of double columns, which may hold null but not NaN.

    ``counts`` maps each column name to its non-null count. Columns with no values are omitted.
    """
    counts = {name: count for name, count in counts.items() if count}
    if not counts:
        return {}
    fractional_ranks = {
        name: [probability * (count - 1) for probability in probabilities]
        for name, count in counts.items()
    }
    adjacent_ranks = {
        name: {
            round_fn(rank)
            for rank in fractional_ranks[name]
            for round_fn in (math.floor, math.ceil)
        }
        for name in counts
    }
    max_single_task_rows = _SLICES_PER_BRACKETED_SLICE * get_rows_per_slice(
        df.sparkSession, 0
    )
    brackets = _brackets(df, counts, probabilities)
    values = _values_at(
        df, adjacent_ranks, brackets, max(counts.values()) <= max_single_task_rows
    )

    def interpolate(name: str, rank: float) -> float:
        low = values[name, math.floor(rank)]
        high = values[name, math.ceil(rank)]
        return low if low == high else low * (1 - rank % 1) + high * (rank % 1)

    return {
        name: [interpolate(name, rank) for rank in fractional_ranks[name]]
        for name in counts
    }
