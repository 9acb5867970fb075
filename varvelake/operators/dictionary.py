"""Data dictionaries: one row per column of each table, with schema metadata and statistics."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from varvelake.functions.names import quoted_cols, quoted_col
from varvelake.functions.numbers import nan_to_null
from varvelake.operators.sketches import SKETCH_GROUPS
from varvelake.sources.scratch import materialize, create_small_df

# 2**14 registers give a standard error of 0.8 percent and take 16 kB per column.
_SKETCH_PRECISION = 14

_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)

# Size of one hash table entry, excluding variable-length data.
_ENTRY_BYTES = 48
# Target size of the entries that one task deduplicates.
_TASK_BYTES = 128 * 1024 * 1024
# Only values that repeat in the sample are broadcast, so the broadcast is at most half this size.
_SAMPLE_BYTES = 32 * 1024 * 1024

_COUNTS_SCHEMA = (
    "column_name string, column_type string, row_count bigint, missing_count bigint"
)


def data_dictionary(
    tables: Mapping[str, DataFrame], profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply one of this module's profiling functions to each table and union the results."""
    profiles = [
        profile_fn(table).select(F.lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def _aggregate_entries(
    rows: DataFrame, entries: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Evaluate all entries in a single aggregation and return one row per entry."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in entry.items()])
        for entry in entries
    ]
    return rows.agg(F.array(*structs).alias("entries")).select(F.inline("entries"))


def _missing_as_null(table: DataFrame) -> DataFrame:
    return table.withColumns(
        {name: nan_to_null(quoted_col(name), dtype) for name, dtype in table.dtypes}
    )


def column_types(table: DataFrame) -> DataFrame:
    """Return each column's position and type, along with the table's row count."""
    return _aggregate_entries(
        table,
        (
            {
                "column_name": name,
                "column_position": position,
                "column_type": dtype,
                "row_count": F.count("*"),
            }
            for position, (name, dtype) in enumerate(table.dtypes, start=1)
        ),
    )


def _size(field: StructField) -> Column:
    """Aggregate a column's non-null count (``present``) and hash table size (``bytes``)."""
    value = quoted_col(field.name)
    size = F.count(value) * _ENTRY_BYTES
    if not isinstance(field.dataType, _FIXED_WIDTH):
        size += F.coalesce(F.sum(F.octet_length(value.cast("string"))), F.lit(0))
    return F.struct(F.count(value).alias("present"), size.alias("bytes"))


def _unpivot_values(df: DataFrame) -> DataFrame:
    """Unpivot same-typed columns into rows of column index (``place``) and non-null ``value``."""
    exploded = F.posexplode(F.array(*quoted_cols(df.columns))).alias("place", "value")
    return df.select(exploded).filter(F.col("value").isNotNull())


def _distinct_column_values(df: DataFrame, size: int) -> DataFrame:
    """Return each column's distinct values, scaling the partition count to ``size`` in bytes.

    A plain ``distinct`` holds all values of a file split in one task, and Spark sizes post-shuffle
    partitions by compressed bytes, which greatly underestimates key columns. Large tables are
    therefore repartitioned first. Values that repeat in a sample are shuffled only once, so
    frequent values do not skew a partition. The result does not depend on the sample.
    """
    values_df = _unpivot_values(df)
    if size <= _TASK_BYTES:
        return values_df.distinct()
    sample_df = _unpivot_values(df.sample(_SAMPLE_BYTES / size, seed=0))
    # Materialize so the anti join removes exactly the values that the union adds back.
    frequent_df = materialize(
        sample_df.groupBy(values_df.columns).count().filter("count > 1").drop("count")
    )
    infrequent_df = values_df.join(
        F.broadcast(frequent_df), values_df.columns, "left_anti"
    )
    num_partitions = math.ceil(size / _TASK_BYTES)
    return (
        infrequent_df.unionByName(frequent_df)
        .repartition(num_partitions, *values_df.columns)
        .distinct()
    )


def _as_text(value: Column, dtype: DataType) -> Column:
    text = value.cast("string")
    is_timestamp = isinstance(dtype, (TimestampType, TimestampNTZType))
    return F.substring_index(text, ".", 1) if is_timestamp else text


def _min_max_aggregates(dtype: DataType) -> list[Column]:
    """Build min and max aggregates of ``value``: doubles for numeric types, otherwise strings."""
    numeric_aggs, text_aggs = [], []
    is_numeric = isinstance(dtype, NumericType)
    null = F.lit(None)
    for name, agg in (("min", F.min("value")), ("max", F.max("value"))):
        number, text = (agg, null) if is_numeric else (null, agg)
        numeric_aggs.append(number.cast("double").alias(f"{name}_number"))
        text_aggs.append(_as_text(text, dtype).alias(f"{name}_text"))
    return numeric_aggs + text_aggs


def exact_profile(table: DataFrame) -> DataFrame:
    """Return each column's type, missing count, exact distinct count, minimum and maximum.

    One scan computes counts and sizes, and a second deduplicates the values; a large table is also
    sampled in between. The number of tasks grows with the table, keeping task size bounded.
    """
    normalized_df = _missing_as_null(table)
    row_count, *size_stats = normalized_df.agg(
        F.count("*"), *map(_size, table.schema)
    ).first()
    sizes = dict(zip(table.columns, size_stats))

    def profile_columns_of_type(dtype: DataType) -> DataFrame:
        names = [field.name for field in table.schema if field.dataType == dtype]
        size = sum(sizes[name].bytes for name in names)
        distinct_df = _distinct_column_values(
            normalized_df.select(quoted_cols(names)), size
        )
        agg_df = distinct_df.groupBy("place").agg(
            F.count("*").alias("distinct_count"), *_min_max_aggregates(dtype)
        )
        return agg_df.withColumn("column_name", F.get(F.lit(names), "place")).drop(
            "place"
        )

    count_rows = [
        {
            "column_name": name,
            "column_type": dtype,
            "row_count": row_count,
            "missing_count": row_count - sizes[name].present,
        }
        for name, dtype in table.dtypes
    ]
    counts_df = create_small_df(table.sparkSession, count_rows, _COUNTS_SCHEMA)
    types = dict.fromkeys(field.dataType for field in table.schema)
    stats_df = reduce(DataFrame.unionByName, map(profile_columns_of_type, types))
    profile_df = counts_df.join(stats_df, "column_name", "left").fillna(
        {"distinct_count": 0}
    )
    position = F.array_position(F.lit(table.columns), F.col("column_name"))
    return profile_df.coalesce(1).sortWithinPartitions(position)


def approximate_profile(table: DataFrame) -> DataFrame:
    """Return each column's missing and approximate distinct counts. Only sketches are shuffled."""

    def build_partial_agg(index: int, name: str) -> Column:
        # Hash first so the sketch accepts any type and counts empty strings, which it would ignore.
        hashed = F.when(quoted_col(name).isNotNull(), F.xxhash64(quoted_col(name)))
        sketch = F.hll_sketch_agg(hashed, _SKETCH_PRECISION).alias("sketch")
        return F.struct(sketch, F.count(quoted_col(name)).alias("present")).alias(
            f"column{index}"
        )

    def build_final_aggs(index: int, name: str) -> dict[str, object]:
        partial_agg = F.col(f"column{index}")
        row_count, non_null_count = (
            F.coalesce(F.sum(count), F.lit(0))
            for count in ("rows", partial_agg.present)
        )
        estimate = F.hll_sketch_estimate(F.hll_union_agg(partial_agg.sketch))
        return {
            "column_name": name,
            "row_count": row_count,
            "missing_count": row_count - non_null_count,
            "distinct_estimate": F.least(estimate, non_null_count),
        }

    grouped = _missing_as_null(table).groupBy(F.spark_partition_id() % SKETCH_GROUPS)
    partial_df = grouped.agg(
        F.count("*").alias("rows"),
        *starmap(build_partial_agg, enumerate(table.columns)),
    )
    return _aggregate_entries(
        partial_df, starmap(build_final_aggs, enumerate(table.columns))
    )
