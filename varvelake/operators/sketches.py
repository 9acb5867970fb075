"""Single-scan approximate quantiles using KLL sketches merged in two stages.

Each file split produces a sketch. A very large table can have a million splits, and merging them
in one task would be slower than the scan, so they are first merged in ``SKETCH_GROUPS`` groups.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varvelake.functions.names import quoted_cols
from varvelake.functions.numbers import nan_to_null

SKETCH_GROUPS = 1_000

_MAX_SKETCH_SIZE = 65_535


def _sketch_size(relative_error: float) -> int:
    """Return the sketch size k, with a 2x margin on the 3 / k error bound (99% confidence)."""
    if not 6 / _MAX_SKETCH_SIZE <= relative_error <= 0.5:
        raise ValueError("the relative error must be from 0.0001 to 0.5")
    return math.ceil(6 / relative_error)


def sketched_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value: Column,
    probabilities: Sequence[float],
    relative_error: float,
) -> DataFrame:
    """Compute approximate quantiles and exact summary statistics per group.

    ``value_count``, ``nan_count``, ``min_value`` and ``max_value`` are exact. ``quantiles`` holds
    one of the group's values per probability, or is null if all values are null or NaN. With high
    probability, the normalized rank error is below ``relative_error``. Sketches are randomized,
    so estimates may differ between runs.
    """
    value_col = value.cast("double")
    sketch_size = _sketch_size(relative_error)
    keys = quoted_cols(group_by)
    non_nan_col = nan_to_null(value_col)
    partial_agg_df = df.groupBy(*keys, F.spark_partition_id() % SKETCH_GROUPS).agg(
        F.count(non_nan_col).alias("_numbers"),
        F.count_if(F.isnan(value_col)).alias("_nans"),
        F.min(non_nan_col).alias("_least"),
        F.max(non_nan_col).alias("_greatest"),
        F.kll_sketch_agg_double(non_nan_col, sketch_size).alias("_sketch"),
    )
    probabilities_sql = ", ".join(f"{probability}D" for probability in probabilities)
    merged_sketch = F.kll_merge_agg_double("_sketch", sketch_size)
    quantiles = F.kll_sketch_get_quantile_double(
        merged_sketch, F.expr(f"array({probabilities_sql})")
    )
    return partial_agg_df.groupBy(*keys).agg(
        F.coalesce(F.sum("_numbers"), F.lit(0)).alias("value_count"),
        F.coalesce(F.sum("_nans"), F.lit(0)).alias("nan_count"),
        F.min("_least").alias("min_value"),
        F.max("_greatest").alias("max_value"),
        F.when(F.sum("_numbers") > 0, quantiles).alias("quantiles"),
    )
