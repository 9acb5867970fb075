"""Array literals and summary statistics for small arrays."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def numeric_array_literal(values: Sequence[float], dtype: str) -> Column:
    """Build an array literal of any length from one JSON string, which Spark constant-folds."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{dtype}>")


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive expression so that filters on its output column do not recompute it.

    Spark inlines an expression into every filter on its result, but not across a generator.
    """
    return F.explode(F.array(value))


def array_tail(values: Column, count: int) -> Column:
    """Return the last ``count`` elements of a non-empty array, or all if it has fewer."""
    return F.slice(values, -F.least(F.size(values), F.lit(count)), count)


def array_mean(values: Column) -> Column:
    """Return the mean of a non-empty array of doubles, exact when all elements are equal."""
    min_value = F.array_min(values)
    total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
    return F.when(min_value == F.array_max(values), min_value).otherwise(
        total / F.size(values)
    )


def sorted_array_median(sorted_values: Column) -> Column:
    """Return the median of a sorted array of doubles, or null if it is empty."""
    size = F.size(sorted_values)
    lower = F.shiftright(size - 1, 1)
    upper = F.shiftright(size, 1)
    return F.get(sorted_values, lower) / 2 + F.get(sorted_values, upper) / 2
