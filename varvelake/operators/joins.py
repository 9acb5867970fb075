"""Skew-aware joins against lookup tables of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from varvelake.functions.names import quoted_cols, quoted_col
from varvelake.operators.skew import find_hot_keys, key_hash
from varvelake.settings import get_max_broadcast_bytes
from varvelake.sources.scratch import create_small_df

_FIELD_BYTES = 8


def join_with_nulls(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe join on same-named columns, keeping the left side's join keys."""
    aliases = {name: f"_right_{name}" for name in on}
    condition = [
        quoted_col(name).eqNullSafe(quoted_col(alias))
        for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _variable_bytes(field: StructField) -> Column | None:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(quoted_col(field.name)), F.lit(0))
    if isinstance(field.dataType, AtomicType):
        return None
    return F.coalesce(F.octet_length(F.to_json(quoted_col(field.name))), F.lit(0))


def measure_bytes(df: DataFrame, row_count: int | None = None) -> int:
    """Estimate the in-memory size of ``df``, which compressed Parquet file sizes understate.

    Passing ``row_count`` skips the scan if all columns are fixed-width.
    """
    fixed_bytes = _FIELD_BYTES * (len(df.columns) + 1)
    variable_sizes = [
        size for size in map(_variable_bytes, df.schema.fields) if size is not None
    ]
    if row_count is not None and not variable_sizes:
        return row_count * fixed_bytes
    return df.agg(F.sum(sum(variable_sizes, F.lit(fixed_bytes)))).first()[0] or 0


def fits_broadcast(df: DataFrame, row_count: int | None = None) -> bool:
    """Measure ``df`` and return whether it is within the broadcast threshold."""
    return measure_bytes(df, row_count) <= get_max_broadcast_bytes(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint the right side of a non-skewed join: broadcast if it fits, otherwise sort-merge.

    Without a hint, Spark decides from compressed file sizes, or only after shuffling both sides.
    """
    return df.hint("broadcast" if fits_broadcast(df) else "merge")


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    hot_keys: Mapping[int, int],
) -> DataFrame:
    """Join with each hot key split into salt buckets and its lookup row replicated to each."""
    hot_key_rows = [
        {"_hash": hashed, "_shares": count} for hashed, count in hot_keys.items()
    ]
    hot_keys_df = F.broadcast(
        create_small_df(df.sparkSession, hot_key_rows, "_hash bigint, _shares int")
    )
    num_buckets = F.coalesce("_shares", F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.withColumn("_hash", key_hash(join_keys)).join(
            hot_keys_df, "_hash", "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_hash", "_shares")

    # Salting by partition ID spreads even identical rows and is stable across task retries.
    salted_df = add_salt(df, F.spark_partition_id() % num_buckets)
    replicated_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return join_with_nulls(
        salted_df, replicated_df.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: str | Sequence[str],
    how: str = "left",
    sample_from: DataFrame | None = None,
    lookup_row_count: int | None = None,
) -> DataFrame:
    """Null-safe join ``df`` to ``lookup_df``, which must have at most one row per join key.

    The lookup table is measured and broadcast if it fits. Otherwise both sides are shuffled, with
    hot keys salted. Hot keys are detected by sampling ``df``, or ``sample_from`` if ``df`` is
    expensive to compute. Pass ``lookup_row_count`` if it is already known.
    """
    join_keys = [join_keys] if isinstance(join_keys, str) else list(join_keys)
    if (
        df.select(quoted_cols(join_keys)).dtypes
        != lookup_df.select(quoted_cols(join_keys)).dtypes
    ):
        raise TypeError(
            f"both sides of a lookup need the same types for {', '.join(join_keys)}"
        )
    if fits_broadcast(lookup_df, lookup_row_count):
        return join_with_nulls(df, F.broadcast(lookup_df), join_keys, how)
    hot_keys = find_hot_keys(df if sample_from is None else sample_from, join_keys)
    if hot_keys:
        return _salted_join(df, lookup_df, join_keys, how, hot_keys)
    return join_with_nulls(df, lookup_df.hint("merge"), join_keys, how)
