"""Full-history record pipeline, which keeps one row per id per day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from varvelake.operators.features import with_trailing_window
from varvelake.plans.basic_transform import publish_records
from varvelake.plans.lake import Lake
from varvelake.plans.model import SeriesLayout
from varvelake.plans.records import (
    DATED_RECORD_CONTRACT,
    parse_record_dates,
    build_record_history,
)
from varvelake.sources.feeds import LOAD_ORDER

HISTORY_LAYOUT = SeriesLayout(record_key=("id", "data"), entity=("id",))

# Period label for rows with a missing or unparseable date.
NO_PERIOD = "sem data"
_SUM_TOLERANCE = 1e-9


def publish_history(
    records: DataFrame, lake: Lake, layout: SeriesLayout = HISTORY_LAYOUT
) -> DataFrame:
    """Deduplicate by record key rather than by entity, validate, and overwrite the trusted table."""
    history = build_record_history(
        records, layout.record_key, [*layout.keys, *layout.attributes]
    )
    return publish_records(history, lake.trusted, lake.reports, DATED_RECORD_CONTRACT)


def summarize_load_changes(records: DataFrame) -> DataFrame:
    """Count the new, duplicate and corrected records in each load.

    A row is a correction if its amount differs from the previous version of the same record. The
    maximum arrival delay of new records shows how far back merging that load changes the history.
    """

    def compare_with_previous(window: WindowSpec) -> dict[str, Column]:
        return {
            "is_new": F.lag("row_id").over(window).isNull(),
            "is_same": F.lag("valor").over(window).eqNullSafe(F.col("valor")),
        }

    dated_df = parse_record_dates(records).dropna(subset="data")
    compared_df = with_trailing_window(
        dated_df, HISTORY_LAYOUT.record_key, LOAD_ORDER, compare_with_previous, reach=1
    )
    is_new = F.col("is_new")
    is_same = F.col("is_same")
    delay_days = F.datediff(F.col("loaded_at").cast("date"), "data")
    return compared_df.groupBy("loaded_at").agg(
        F.count_if(is_new).alias("new_records"),
        F.count_if(~is_new & is_same).alias("repeats"),
        F.count_if(~is_new & ~is_same).alias("corrections"),
        F.max(F.when(is_new, delay_days)).alias("max_delay_days"),
    )


def _daily_layer_totals(layer: str, df: DataFrame) -> DataFrame:
    return df.groupBy(HISTORY_LAYOUT.day(df).alias("day")).agg(
        F.count("*").alias(f"{layer}_rows"), F.sum("valor").alias(f"{layer}_valor")
    )


def reconcile_layers(
    raw: DataFrame, trusted: DataFrame, fact: DataFrame, features: DataFrame
) -> DataFrame:
    """Return monthly row counts for each layer and amount totals for trusted and fact.

    ``balanced`` is true if trusted and fact have equal row counts and their totals match within
    a rounding tolerance.
    """
    layers = {"raw": raw, "trusted": trusted, "fact": fact, "feature": features}
    daily_totals_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(_daily_layer_totals, layers, layers.values()),
    )
    period = F.coalesce(
        F.substring(F.col("day").cast("string"), 1, 7), F.lit(NO_PERIOD)
    )
    metric_cols = [
        *(f"{layer}_rows" for layer in layers),
        "trusted_valor",
        "fact_valor",
    ]
    expected = F.col("trusted_valor")
    actual = F.col("fact_valor")
    sums_match = (expected == actual) | (
        F.abs(expected - actual) <= _SUM_TOLERANCE * F.abs(expected)
    )
    return (
        daily_totals_df.groupBy(period.alias("periodo"))
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_cols])
        .withColumn(
            "balanced", (F.col("trusted_rows") == F.col("fact_rows")) & sums_match
        )
    )
