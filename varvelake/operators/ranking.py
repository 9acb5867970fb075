"""Global running totals and ranks that avoid shuffling the table into a single partition."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varvelake.functions.arrays import numeric_array_literal
from varvelake.functions.names import quoted_col
from varvelake.operators.joins import lookup_join
from varvelake.operators.search import with_count_at_most
from varvelake.operators.sketches import sketched_quantiles
from varvelake.sources.scratch import materialize

_RANGE = "_range"


def _running_totals(
    df: DataFrame, order_by: Sequence[Column | str], counts: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Return ``df`` with running totals added, and the grand total of each count.

    Rows are range-partitioned by ``order_by``. Each partition is summed independently and offset
    by the totals of the preceding partitions. Spark resamples the range boundaries on every
    action, so the partitioned data is materialized first.
    """
    ranged_df = materialize(
        df.repartitionByRange(*order_by).withColumn(_RANGE, F.spark_partition_id())
    )
    sum_exprs = [F.sum(count).alias(name) for name, count in counts.items()]
    totals = {
        row[_RANGE]: row for row in ranged_df.groupBy(_RANGE).agg(*sum_exprs).collect()
    }

    def get_offset(name: str) -> Column:
        subtotals = (
            totals[n][name] if n in totals else 0 for n in range(max(totals, default=0))
        )
        return F.get(
            numeric_array_literal(list(accumulate(subtotals, initial=0)), "bigint"),
            _RANGE,
        )

    window = (
        Window.partitionBy(_RANGE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: get_offset(name) + F.sum(count).over(window)
        for name, count in counts.items()
    }
    grand_totals = {
        name: sum(row[name] or 0 for row in totals.values()) for name in counts
    }
    return ranged_df.withColumns(running_totals).drop(_RANGE), grand_totals


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], counts: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each named count.

    ``order_by`` must order the rows without ties.
    """
    return _running_totals(df, order_by, counts)[0]


class Ranking(NamedTuple):
    """The rank of each distinct value in a column of the materialized table ``population``."""

    population: DataFrame
    value: str
    ranks: DataFrame
    value_count: int
    row_count: int

    @classmethod
    def of(cls, population: DataFrame, value: str) -> Ranking:
        value_col = quoted_col(value)
        value_counts_df = population.groupBy(value_col).agg(F.count("*").alias("_ties"))
        counts = {"_rows": F.col("_ties"), "_values": F.lit(1)}
        cumulative_df, totals = _running_totals(
            value_counts_df, [value_col.desc_nulls_last()], counts
        )
        ranks_df = cumulative_df.select(
            value_col, (F.col("_rows") - F.col("_ties") + 1).alias("_rank")
        )
        return cls(population, value, ranks_df, totals["_values"], totals["_rows"])

    def add_to(self, df: DataFrame, output_col: str) -> DataFrame:
        """Join the ranks onto ``df``, which must be derived from the population."""
        ranks_df = self.ranks.withColumnRenamed("_rank", output_col)
        return lookup_join(
            df, ranks_df, self.value, "left", self.population, self.value_count
        )


def with_global_rank(df: DataFrame, value: str, output_col: str) -> DataFrame:
    """Add a global SQL-style ``RANK``, ordering NaN first, then numbers descending, then nulls.

    Ranks are computed per distinct value and joined back, so ties add no cost. The input rows
    are not shuffled if the distinct values are small enough to broadcast.
    """
    return Ranking.of(df, value).add_to(df, output_col)


def with_approximate_rank(
    df: DataFrame, value: str, output_col: str, relative_error: float = 0.002
) -> DataFrame:
    """Estimate ``with_global_rank`` to within ``relative_error`` times the row count, plus 1.

    Builds a quantile grid in one pass and binary-searches it per row, without shuffling the rows.
    Equal values get equal ranks, and a larger value never gets a larger rank number.
    """
    grid_size = round(2 / relative_error)
    value_col = quoted_col(value).cast("double")
    midpoints = [(i + 0.5) / grid_size for i in range(grid_size)]
    quantiles_df = sketched_quantiles(df, [], value_col, midpoints, relative_error / 2)
    nan_count, value_count, grid = quantiles_df.select(
        "nan_count", "value_count", "quantiles"
    ).first()
    grid_json = [json.dumps(point) for point in grid or ()]
    binned_df = with_count_at_most(
        df.withColumn("_amount", value_col), "_amount", grid_json, "_below"
    )
    points_above = grid_size - F.col("_below")
    values_above = F.least(
        F.floor(points_above * (value_count / grid_size)), F.lit(value_count - 1)
    )
    preceding_count = (
        F.when(F.isnan(value_col), 0)
        .when(value_col.isNull(), nan_count + value_count)
        .otherwise(nan_count + values_above)
    )
    return binned_df.withColumn(output_col, (preceding_count + 1).cast("bigint")).drop(
        "_amount", "_below"
    )
