"""Data skew handling: detect hot keys and split them into ordered slices.

Both operations use a sample whose size is bounded by the number of shuffle partitions (see
``settings.get_rows_per_slice``). Sampling affects only load balancing, never results.
The input is counted and sampled before use, so it should be a materialized table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varvelake.functions.dates import LOSSLESS_JSON_TIMES
from varvelake.functions.names import quoted_cols
from varvelake.operators.search import with_count_at_most
from varvelake.settings import shuffle_width, get_rows_per_slice

SLICE = "_slice"
IS_CONTEXT = "_is_context"

# Sampled rows per slice. With 32, most slices are within 20% of the target size.
_SAMPLES_PER_SLICE = 32


def _sample(
    df: DataFrame, samples_per_slice: int, row_count: int | None = None
) -> tuple[DataFrame, int] | None:
    """Return a sample and the sampled rows per slice, or None if ``df`` fits in one slice."""
    total_rows = df.count() if row_count is None else row_count
    rows_per_slice = get_rows_per_slice(df.sparkSession, total_rows)
    if total_rows <= rows_per_slice:
        return None
    samples_per_slice = min(samples_per_slice, rows_per_slice)
    return df.sample(samples_per_slice / rows_per_slice, seed=0), samples_per_slice


def with_bounded_fan_in(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to at most the number of shuffle partitions, without a shuffle.

    A top-N query computes one result per partition and merges them in a single task. With the
    million file splits of a very large table, that task would take longer than the scan.
    """
    return df.coalesce(shuffle_width(df.sparkSession))


def key_hash(key_cols: Sequence[str]) -> Column:
    """Hash a key of any type, including null. Use only where collisions are harmless."""
    return F.xxhash64(*quoted_cols(key_cols))


def find_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> dict[int, int]:
    """Map the ``key_hash`` of each key larger than one slice to its estimated slice count."""
    sample_result = _sample(df.select(quoted_cols(key_cols)), _SAMPLES_PER_SLICE)
    if sample_result is None:
        return {}
    sample_df, samples_per_slice = sample_result
    hot_keys_df = (
        sample_df.groupBy(key_hash(key_cols))
        .count()
        .filter(F.col("count") > samples_per_slice)
    )
    return {
        hash_value: math.ceil(count / samples_per_slice)
        for hash_value, count in hot_keys_df.collect()
    }


def hot_key_condition(df: DataFrame, key_col: str) -> Column | None:
    """Return a predicate matching the hot keys in ``key_col``, or None if there are none."""
    hot_keys = find_hot_keys(df, [key_col])
    return key_hash([key_col]).isin(list(hot_keys)) if hot_keys else None


def _slice_boundaries(
    df: DataFrame,
    key_cols: Sequence[str],
    sort_key: Column,
    overlap: int,
    row_count: int | None,
) -> list[str]:
    """Return the JSON-encoded sort keys where slices and their context start, ascending."""
    sample_result = _sample(df, _SAMPLES_PER_SLICE * (overlap + 1), row_count)
    if sample_result is None:
        return []
    sample_df, samples_per_slice = sample_result
    window = Window.partitionBy(*quoted_cols(key_cols)).orderBy("_position")
    context_start = F.lag("_position", overlap).over(window)
    is_slice_start = (
        F.row_number().over(window) % max(samples_per_slice, overlap + 1) == 0
    )
    boundaries_df = (
        sample_df.select(*quoted_cols(key_cols), sort_key.alias("_position"))
        .select(
            F.array(context_start, "_position").alias("pair"),
            is_slice_start.alias("cut"),
        )
        .filter("cut")
        .select(F.explode("pair").alias("mark"))
    )
    sorted_boundaries = F.sort_array(F.collect_list("mark"))
    boundaries_json = F.transform(
        sorted_boundaries, lambda x: F.to_json(x, LOSSLESS_JSON_TIMES)
    )
    return boundaries_df.agg(boundaries_json).first()[0]


def assign_slices(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    overlap: int,
    row_count: int | None = None,
) -> DataFrame:
    """Assign slice IDs that bound the size of window partitions over (key, ``SLICE``).

    ``order_by`` sorts ascending with nulls first and must be unique within a key. Slice IDs
    increase with key and order; small keys are not split. Pass ``row_count`` to skip a count.

    Each slice also gets copies of at least ``overlap`` immediately preceding rows of the same
    key, flagged ``IS_CONTEXT``. This needs no extra pass: a slice starts at a sampled row, its
    context starts ``overlap`` sampled rows earlier, and every sampled row exists in the input.
    """
    sort_cols = quoted_cols(key_cols) + [
        F.col(col) if isinstance(col, str) else col for col in order_by
    ]
    sort_key = F.struct(*[col.alias(f"part{i}") for i, col in enumerate(sort_cols)])
    boundaries = _slice_boundaries(df, key_cols, sort_key, overlap, row_count)
    keyed_df = df.withColumn("_position", sort_key)
    # Boundaries alternate between context start and slice start, so a row with an odd number of
    # boundaries at or before it belongs to one slice and is context for the next.
    context_flags = F.expr(
        "explode(if(_passed % 2 = 1, array(false, true), array(false)))"
    )
    return (
        with_count_at_most(keyed_df, "_position", boundaries, "_passed")
        .withColumn(IS_CONTEXT, context_flags)
        .withColumn(SLICE, F.shiftright("_passed", 1) + F.col(IS_CONTEXT).cast("int"))
        .drop("_position", "_passed")
    )
