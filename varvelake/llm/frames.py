"""DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varvelake.functions.names import quoted_cols
from varvelake.llm.tasks import stored
from varvelake.operators.joins import lookup_join
from varvelake.settings import shuffle_width


def wrap_row(rows: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with an operator's columns."""
    return rows.select(F.struct(*quoted_cols(rows.columns)).alias("row"))


def unwrap_row(rows: DataFrame, *col_names: str, **computed_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and add the given columns, replacing any with the same name."""
    added_cols = {name: F.col(name) for name in col_names} | computed_cols
    output_cols = {}
    for name in rows.schema["row"].dataType.fieldNames():
        output_cols[name.lower()] = F.col("row").getField(name).alias(name)
    output_cols |= {name: column.alias(name) for name, column in added_cols.items()}
    return rows.select(*output_cols.values())


def find_duplicate_ids(rows: DataFrame) -> DataFrame:
    """Return a materialized DataFrame of duplicate non-null ids, reading only ``doc_id``."""
    counts_df = rows.filter("doc_id is not null").groupBy("doc_id").count()
    return stored(counts_df.filter("count > 1").drop("count"))


def deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Return the distinct rows with a non-null ``doc_id``.

    Only rows with duplicate ids are compared. Identical rows are deduplicated map-side, so a
    heavily repeated row does not cause skew.
    """
    rows, duplicate_ids_df = rows.filter("doc_id is not null"), find_duplicate_ids(rows)
    if duplicate_ids_df.isEmpty():
        return rows
    deduped_df = stored(
        lookup_join(rows, duplicate_ids_df, "doc_id", "semi").distinct()
    )
    return lookup_join(rows, duplicate_ids_df, "doc_id", "anti").unionByName(deduped_df)


def with_group_aggregates(
    rows: DataFrame,
    group_col: str,
    salt_by: str,
    **aggregations: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add aggregates over each row's non-null ``group_col``, e.g. ``first=(F.min, "doc_id")``.

    The aggregate function must be ``F.min``, ``F.max`` or ``F.sum``. Unlike a plain window, this
    tolerates skewed groups: rows are salted by a hash of ``salt_by``, and only one partial
    aggregate per salt is combined for each group. ``rows`` is read twice.
    """
    salt = F.pmod(F.xxhash64(salt_by), F.lit(shuffle_width(rows.sparkSession)))
    salted_df = rows.withColumn("_salt", salt)
    group_window = Window.partitionBy(group_col)
    partial_aggs_df = salted_df.groupBy(group_col, "_salt").agg(
        *[
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregations.items()
        ]
    )
    final_aggs_df = partial_aggs_df.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregations.items()
        }
    )
    return salted_df.join(final_aggs_df.hint("merge"), [group_col, "_salt"]).drop(
        "_salt"
    )
