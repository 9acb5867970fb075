"""Deduplication operators that keep the first or latest rows for each key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from varvelake.functions.names import quoted_cols, quoted
from varvelake.functions.numbers import INTEGER_TYPES
from varvelake.operators.joins import lookup_join
from varvelake.sources.scratch import materialize


@dataclass(frozen=True)
class DedupRule:
    """A rule that retains the first or latest ``count`` rows per ``key``, sorted by ``order``.

    Null keys are grouped together, and nulls sort lowest. The ordering must be unique within
    each key so that the result does not depend on how the input is partitioned.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]
    latest: bool
    count: int = 1

    @property
    def identity(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return [*self.key, *self.order]

    def window(self) -> WindowSpec:
        """Return a window partitioned by key, with the rows to retain sorted first."""
        direction = F.desc if self.latest else F.asc
        sort_exprs = map(direction, quoted_cols(self.order))
        return Window.partitionBy(*quoted_cols(self.key)).orderBy(*sort_exprs)


def keep_first(key_cols: Sequence[str], order_cols: Sequence[str]) -> DedupRule:
    return DedupRule(tuple(key_cols), tuple(order_cols), latest=False)


def keep_latest(
    key_cols: Sequence[str], order_cols: Sequence[str], count: int = 1
) -> DedupRule:
    return DedupRule(tuple(key_cols), tuple(order_cols), latest=True, count=count)


def _group_by(df: DataFrame, key_cols: Sequence[str]) -> GroupedData:
    """Group rows for an aggregation over structs, which Spark runs as a sort-based aggregate.

    The sort is fast only when keys differ in their eight-byte prefix. String and composite keys
    often share that prefix, so a hash is prepended to the grouping columns.
    """
    columns = quoted_cols(key_cols)
    if len(key_cols) == 1 and dict(df.dtypes)[key_cols[0]] in INTEGER_TYPES:
        return df.groupBy(*columns)
    return df.groupBy(F.hash(*columns).alias("_sort_prefix"), *columns)


def _top_n_per_key(df: DataFrame, rule: DedupRule) -> DataFrame:
    """Return the top ``rule.count`` rows per key, counting exact duplicates once.

    Spark also applies the rank limit before the shuffle.
    """
    ranked_df = df.withColumn("_place", F.dense_rank().over(rule.window()))
    is_first_in_rank = F.lag("_place", 1, 0).over(rule.window()) != F.col("_place")
    return (
        ranked_df.filter(F.col("_place") <= rule.count)
        .withColumn("_is_first_copy", is_first_in_rank)
        .filter("_is_first_copy")
        .drop("_place", "_is_first_copy")
    )


def deduplicate(
    df: DataFrame, rule: DedupRule, count_as: str | None = None
) -> DataFrame:
    """Deduplicate rows by ``rule``. ``count_as`` adds a column with each key's input row count.

    Map-side partial aggregation runs before the shuffle, so hot keys do not cause skew. All
    columns of ``df`` are shuffled, so select only the required ones first.
    """
    if rule.count > 1:
        if count_as:
            raise ValueError("count_as needs a rule that keeps one row per key")
        return _top_n_per_key(df, rule)
    # Structs compare field by field, so the leading order columns determine which row is selected.
    row_struct = F.struct(*quoted_cols([*rule.order, *df.drop(*rule.identity).columns]))
    retained_row = F.max(row_struct) if rule.latest else F.min(row_struct)
    return (
        _group_by(df, rule.key)
        .agg(retained_row.alias("_best"), F.count("*").alias("_rows"))
        .select(
            *[
                ("" if name in rule.key else "_best.") + quoted(name)
                for name in df.columns
            ],
            *([F.col("_rows").alias(count_as)] if count_as else []),
        )
    )


def flag_retained_rows(
    df: DataFrame, rule: DedupRule, is_eligible: Column, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true for rows that ``rule`` retains among those matching ``is_eligible``.

    The lookup table covers only duplicate keys. If it is small, the join does not shuffle the
    input. The rule must keep one row per key.
    """
    sort_key = F.struct(*quoted_cols(rule.order))
    identity_cols = quoted_cols(rule.identity)
    duplicate_keys_df = deduplicate(
        df.filter(is_eligible).select(identity_cols), rule, "_rows"
    ).filter("_rows > 1")
    retained_df = materialize(
        duplicate_keys_df.select(*quoted_cols(rule.key), sort_key.alias("_kept"))
    )
    is_retained = F.when(
        is_eligible, sort_key == F.coalesce("_kept", sort_key)
    ).otherwise(False)
    return (
        lookup_join(df, retained_df, rule.key)
        .withColumn(flag_col, is_retained)
        .drop("_kept")
    )


def find_conflicting_keys(
    df: DataFrame, rule: DedupRule, compare_cols: Sequence[str]
) -> DataFrame:
    """Return keys whose rows differ in ``compare_cols``; null equals null and NaN equals NaN.

    The result includes the row count (``deliveries``), the number of distinct ``variants``, and
    the order and comparison columns of the ``first`` and ``last`` rows as structs.
    """
    key_cols = quoted_cols(rule.key)
    sort_key = F.struct(*quoted_cols(rule.order))
    value_cols = quoted_cols(compare_cols)
    duplicate_keys_df = (
        df.groupBy(*key_cols).agg(F.count("*").alias("_rows")).filter("_rows > 1")
    )
    duplicates_df = lookup_join(
        df, materialize(duplicate_keys_df.drop("_rows")), rule.key, "left_semi"
    )
    variants_df = _group_by(duplicates_df, [*rule.key, *compare_cols]).agg(
        F.count("*").alias("_rows"),
        F.min(sort_key).alias("_first"),
        F.max(sort_key).alias("_last"),
    )
    return (
        variants_df.groupBy(*key_cols)
        .agg(
            F.sum("_rows").alias("deliveries"),
            F.count("*").alias("variants"),
            F.min(F.struct("_first.*", *value_cols)).alias("first"),
            F.max(F.struct("_last.*", *value_cols)).alias("last"),
        )
        .filter(F.col("variants") > 1)
    )
