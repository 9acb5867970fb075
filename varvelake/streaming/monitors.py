"""Streaming monitors for contract violations, discard rates and daily totals."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from varvelake.functions.numbers import percentage
from varvelake.operators.cleaning import apply_cleaning_steps
from varvelake.operators.contract import Contract
from varvelake.operators.kpis import daily_totals
from varvelake.operators.quality import DEFAULT_LIMIT_PCT
from varvelake.operators.ranking import with_running_totals
from varvelake.operators.survivor_log import SIGN, DedupLog
from varvelake.plans.lake import Lake
from varvelake.plans.model import build_fact_rows
from varvelake.plans.orders import (
    ORDER_DEDUP_RULE,
    content_steps,
    filter_business_years,
)
from varvelake.sources.scratch import cached, work_scope
from varvelake.sources.tables import PartitionedTable
from varvelake.streaming.runner import StreamJob


class _AggregateStream(StreamJob):
    """A streaming aggregation with one row per load or day, fully rewritten each micro-batch."""

    def __init__(self, spark: SparkSession, lake: Lake, name: str, schema: str):
        super().__init__(lake, name)
        path = f"{lake.reports}/{name}"
        self._table = PartitionedTable(spark, path, f"{schema}, ano int", ["ano"])

    @abstractmethod
    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Return the aggregated metrics, including the year partition column ``ano``."""

    def _store(self, metrics_df: DataFrame, _batch_id: int) -> None:
        # Stateful streams cannot rebalance; repartition to avoid a file per year and state store.
        self._table.replace_partitions(metrics_df.repartition("ano"))

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self._aggregate(stream_df)
            .writeStream.outputMode("complete")
            .foreachBatch(self._store)
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("ano")


class ContractMonitor(_AggregateStream):
    """Counts the rows in each load that violate a data contract, in total and by column."""

    def __init__(self, spark: SparkSession, lake: Lake, contract: Contract):
        violation_columns_ddl = ", ".join(
            f"`bad_{name}` bigint" for name in contract.column_names
        )
        schema = (
            f"loaded_at timestamp_ntz, checked_rows bigint, {violation_columns_ddl}, "
            "failed_rows bigint, passed boolean"
        )
        super().__init__(spark, lake, "contract_monitor", schema)
        self._contract = contract

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        return self._contract.failure_counts(stream_df, ["loaded_at"]).withColumns(
            {"passed": F.col("failed_rows") == 0, "ano": F.year("loaded_at")}
        )


class DailySeries(_AggregateStream):
    """Maintains the daily count, sum and mean; late records count toward their event date."""

    def __init__(self, spark: SparkSession, lake: Lake):
        schema = "data date, registros bigint, valor double, media double"
        super().__init__(spark, lake, "daily_series", schema)

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        return daily_totals(build_fact_rows(stream_df), "data", "valor").withColumns(
            {"valor": F.col("total"), "ano": F.year("data")}
        )


class QualityMonitor(StreamJob):
    """Tracks the cleaning discard rate of each order load and flags loads over the threshold.

    Retained rows are counted from the deduplication log, because a late-arriving earlier record
    turns a previously retained row into a duplicate. Each micro-batch adds its input counts and
    signed changes to the stored metrics. The metrics record the last batch and merge IDs they
    include, which makes updates idempotent.
    """

    _FIGURES_SCHEMA = (
        "loaded_at timestamp_ntz, total_inicial bigint, total_descartado bigint, "
        "pct_descartado double, pct_acumulado double, alert boolean, "
        "last_batch bigint, last_merge int"
    )

    def __init__(
        self, spark: SparkSession, lake: Lake, limit_pct: float = DEFAULT_LIMIT_PCT
    ):
        super().__init__(lake, "quality_monitor")
        state_path = f"{lake.state}/quality_monitor"
        report_path = f"{lake.reports}/quality_monitor"
        self._limit_pct = limit_pct
        self._log = DedupLog(spark, f"{state_path}/first_orders", ORDER_DEDUP_RULE)
        self._figures = PartitionedTable(spark, report_path, self._FIGURES_SCHEMA, ())

    def _counts_per_load(
        self, stored_df: DataFrame, batch_df: DataFrame, last_merge_id: int
    ) -> DataFrame:
        """Update per-load counts; new rows count as discarded until logged as retained."""
        count_columns = ["total_inicial", "total_descartado"]
        valid_changes_df = apply_cleaning_steps(
            self._log.changes(since=last_merge_id), content_steps()
        )
        return (
            stored_df.select("loaded_at", *count_columns)
            .union(batch_df.select("loaded_at", F.lit(1), F.lit(1)))
            .union(valid_changes_df.select("loaded_at", F.lit(0), -F.col(SIGN)))
            .groupBy("loaded_at")
            .agg(*[F.sum(name).alias(name) for name in count_columns])
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_df = self._figures.read()
        last_batch_id, last_merge_id = stored_df.select(
            "last_batch", "last_merge"
        ).first() or (-1, 0)
        if batch_id <= last_batch_id:
            return
        merge_id = self._log.record(batch_df)

        input_count = F.col("total_inicial")
        discarded_count = F.col("total_descartado")
        metric_columns = {
            "pct_descartado": percentage(discarded_count, input_count),
            "pct_acumulado": percentage(
                F.col("discarded_so_far"), F.col("initial_so_far")
            ),
            "alert": percentage(discarded_count, input_count) > self._limit_pct,
            "last_batch": F.lit(batch_id).cast("bigint"),
            "last_merge": F.lit(merge_id),
        }
        counts_df = self._counts_per_load(stored_df, batch_df, last_merge_id)
        with work_scope(stored_df.sparkSession), cached(counts_df) as cached_df:
            running_totals_df = with_running_totals(
                cached_df,
                ["loaded_at"],
                {"initial_so_far": input_count, "discarded_so_far": discarded_count},
            )
            self._figures.replace_partitions(
                running_totals_df.withColumns(metric_columns)
            )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        orders_df = filter_business_years(stream_df).select(
            *ORDER_DEDUP_RULE.identity, "categoria", "valor"
        )
        return orders_df.writeStream.foreachBatch(self._update)

    def read(self) -> DataFrame:
        return self._figures.read().drop("last_batch", "last_merge")
