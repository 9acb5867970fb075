"""Tables updated incrementally by merging new loads, in batch or from a stream.

A merge has two phases. It first records its rows in a ``DedupLog``, then overwrites the table
partitions affected by the unpublished changes. Earlier raw rows are never reread. The result
matches a full rebuild regardless of arrival order. Merges are idempotent, and an interrupted
merge is completed by the next one.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varvelake.errors import IncompatibleTableError
from varvelake.functions.dates import day_of
from varvelake.functions.numbers import is_valid_amount
from varvelake.operators import features
from varvelake.operators.cleaning import apply_cleaning_steps
from varvelake.operators.dedup import DedupRule, keep_latest, deduplicate
from varvelake.operators.joins import broadcast_if_small, join_with_nulls
from varvelake.operators.kpis import daily_totals
from varvelake.operators.survivor_log import SIGN, DedupLog
from varvelake.plans import orders
from varvelake.plans.lake import Lake
from varvelake.plans.learning import SERIES_ORDER
from varvelake.plans.model import FACT, TIME_DIMENSION, write_time_dimension
from varvelake.plans.records import (
    RECORD_FIELDS,
    parse_record_dates,
    latest_record_rule,
)
from varvelake.sources.feeds import LOAD_ORDER
from varvelake.sources.scratch import cached
from varvelake.sources.storage import Folder
from varvelake.sources.tables import (
    Partition,
    PartitionedTable,
    in_partitions,
    read_table,
)

MONTH_PARTITIONS = ("ano", "mes")
DAILY_TOTALS = "totais_diarios"
_DAILY_DEDUP_RULE = keep_latest(["id", "data"], LOAD_ORDER)


def _month_partition_values(date_col: Column) -> dict[str, Column]:
    """Return the year and month partition values for a date, using 0 if it is null."""
    return {
        "ano": F.coalesce(F.year(date_col), F.lit(0)),
        "mes": F.coalesce(F.month(date_col), F.lit(0)),
    }


class IncrementalTable(ABC):
    """A partitioned Parquet table kept in sync with the deduplicated result of all merges."""

    def __init__(
        self,
        lake: Lake,
        name: str,
        table: PartitionedTable,
        rule: DedupRule,
        logged_partitions: Sequence[str] = MONTH_PARTITIONS,
    ):
        self.name, self.table = name, table
        log_path = f"{lake.state}/{name}"
        key_includes_date = "data" in rule.key
        self.log = DedupLog(
            table.spark, log_path, rule, logged_partitions, key_includes_date
        )

    @abstractmethod
    def _candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows to deduplicate, with the table's partition columns."""

    def _publishable(self, entries: DataFrame) -> DataFrame:
        """Return the log entries to publish. The rest still take part in deduplication."""
        return entries.filter(is_valid_amount(F.col("valor")))

    def _touched(self, changes: DataFrame) -> DataFrame:
        """Return rows covering every partition affected by the changes."""
        return self._publishable(changes)

    def _content(self, partitions: Sequence[Partition]) -> DataFrame:
        """Return the updated contents of the given partitions."""
        return self._publishable(self.log.current(partitions))

    def _publish(self, partitions: Sequence[Partition]) -> None:
        self.table.replace_partitions(self._content(partitions), partitions)

    def _is_one_merge_behind(self) -> bool:
        """Check that an incremental update is safe: the table exists and has no partial merge."""
        return self.log.merges > 1 and self.log.unpublished_merges == 1

    def merge(self, df: DataFrame) -> int:
        """Merge new rows into the table and return the merge's sequence number."""
        self.log.catch_up()
        if not self.log.merges and self.table.exists():
            raise IncompatibleTableError(
                f"another job wrote {self.table.path}; merge into a new lake"
            )
        merge_number = self.log.record(self._candidates(df))
        affected_df = self._touched(self.log.unpublished()).select(
            *self.table.partition_by
        )
        affected_partitions = [tuple(row) for row in affected_df.distinct().collect()]
        if affected_partitions or merge_number == 1:
            self._publish(affected_partitions)
        self.log.mark_published()
        return merge_number

    def read(self) -> DataFrame:
        return self.table.read()


class LatestRecords(IncrementalTable):
    """Trusted table of the latest record per id, partitioned by that record's month.

    Inactive ids remain in older partitions, which later merges do not need to rewrite.
    """

    SCHEMA = "id bigint, row_id bigint, valor double, data string, ano int, mes int"

    def __init__(self, spark: SparkSession, lake: Lake):
        table = PartitionedTable(spark, lake.trusted, self.SCHEMA, MONTH_PARTITIONS)
        super().__init__(lake, "latest_records", table, latest_record_rule())

    def _candidates(self, df: DataFrame) -> DataFrame:
        keyed_df = df.dropna(subset="id").select(*RECORD_FIELDS, *LOAD_ORDER)
        return keyed_df.withColumns(_month_partition_values(day_of(F.col("data"))))

    def merge_and_compare(self, df: DataFrame) -> DataFrame:
        """Merge rows and return the change type and before/after values of every old or new id."""
        self.log.catch_up()
        existing_df = (
            self._publishable(self.log.current()) if self.log.merges else self.read()
        )
        before_df = existing_df.selectExpr(
            "id", "valor AS old_valor", "data AS old_data"
        )
        self.merge(df)
        action = (
            F.when(F.col("old_valor").isNull(), "inserted")
            .when(F.col("valor").isNull(), "deleted")
            .when(F.expr("valor = old_valor AND data <=> old_data"), "unchanged")
            .otherwise("updated")
        )
        return (
            self.read()
            .join(before_df, "id", "full")
            .select(
                "id", action.alias("action"), "valor", "data", "old_valor", "old_data"
            )
        )


class TrustedOrders(IncrementalTable):
    """Trusted table of cleaned orders, partitioned by order month regardless of arrival time.

    Late-arriving orders affect nearly every month, so overwriting those partitions would rewrite
    the table. Insert-only merges, which occur when loads arrive in order, append instead.
    """

    SCHEMA = f"{orders.ORDER_CONTRACT.schema}, loaded_at timestamp_ntz"
    # Every Nth merge overwrites its affected partitions to compact the appended files.
    COMPACT_EVERY = 16

    def __init__(self, spark: SparkSession, lake: Lake):
        table = PartitionedTable(
            spark, lake.trusted, self.SCHEMA, orders.ORDER_PARTITIONS
        )
        super().__init__(lake, "first_orders", table, orders.ORDER_DEDUP_RULE)

    def _candidates(self, df: DataFrame) -> DataFrame:
        return apply_cleaning_steps(
            df.select(*orders.ORDER_FIELDS, *LOAD_ORDER), orders.pre_dedup_steps()
        )

    def _publishable(self, entries: DataFrame) -> DataFrame:
        return apply_cleaning_steps(entries, orders.post_dedup_steps())

    def _content(self, partitions: Sequence[Partition]) -> DataFrame:
        return (
            super()._content(partitions).withColumns(orders.standardized_name_columns())
        )

    def _publish(self, partitions: Sequence[Partition]) -> None:
        changes = self._publishable(self.log.unpublished())
        can_append = (
            self._is_one_merge_behind() and self.log.merges % self.COMPACT_EVERY != 0
        )
        if can_append and changes.filter(F.col(SIGN) < 0).isEmpty():
            self.table.append(changes.withColumns(orders.standardized_name_columns()))
        else:
            super()._publish(partitions)


class HistoryMart(IncrementalTable):
    """Fact table of each id's daily history, with its daily totals and time dimension."""

    SCHEMA = "id bigint, valor double, data date, ano int, mes int"
    TOTALS_SCHEMA = "data date, valor double, registros bigint, ano int"

    def __init__(self, spark: SparkSession, lake: Lake):
        table = PartitionedTable(
            spark, f"{lake.mart}/{FACT}", self.SCHEMA, MONTH_PARTITIONS
        )
        super().__init__(lake, "fact_history", table, _DAILY_DEDUP_RULE)
        totals_path = f"{lake.mart}/{DAILY_TOTALS}"
        self.totals = PartitionedTable(spark, totals_path, self.TOTALS_SCHEMA, ["ano"])
        self._mart_dir = lake.mart

    def _candidates(self, df: DataFrame) -> DataFrame:
        return (
            parse_record_dates(df)
            .dropna(subset="data")
            .withColumns(_month_partition_values(F.col("data")))
        )

    def _publish(self, partitions: Sequence[Partition]) -> None:
        super()._publish(partitions)
        years = {(year,) for year, _ in partitions}
        is_affected = in_partitions(MONTH_PARTITIONS, partitions)
        daily_df = daily_totals(self.read().filter(is_affected), "data", "valor")
        updated_df = daily_df.withColumns(
            {"valor": F.col("total"), "ano": F.year("data")}
        )
        existing_df = self.totals.read().withColumn("mes", F.month("data"))
        unchanged_df = existing_df.filter(
            in_partitions(["ano"], years) & ~is_affected
        ).drop("mes")
        self.totals.replace_partitions(
            unchanged_df.union(updated_df.select(unchanged_df.columns)), years
        )
        write_time_dimension(self.totals.read(), self._mart_dir)

    def time_dimension(self) -> DataFrame:
        return read_table(self.table.spark, f"{self._mart_dir}/{TIME_DIMENSION}")


class HistoryFeatures(IncrementalTable):
    """Moving average and lag features computed from each id's daily history in the dedup log.

    Only ids that received rows are recomputed. A month partition is rewritten only if it
    contains a changed date or one of the seven rows that follow it.
    """

    SCHEMA = (
        "id bigint, data date, valor double, media_movel_7d double, lag_1d double, lag_7d double, "
        "ano int, mes int"
    )

    def __init__(self, spark: SparkSession, lake: Lake):
        table = PartitionedTable(spark, lake.features, self.SCHEMA, MONTH_PARTITIONS)
        super().__init__(lake, "feature_history", table, _DAILY_DEDUP_RULE)

    def _candidates(self, df: DataFrame) -> DataFrame:
        return parse_record_dates(df).withColumns(
            _month_partition_values(F.col("data"))
        )

    def _touched(self, changes: DataFrame) -> DataFrame:
        changed_dates = changes.dropna(subset="data").select(
            "id", "data", *MONTH_PARTITIONS
        )
        if self.log.merges == 1:
            return changed_dates
        changed_ids = broadcast_if_small(changed_dates.select("id").distinct())
        history = self._publishable(self.log.current()).join(
            changed_ids, "id", "left_semi"
        )
        history_dates = history.dropna(subset="data").select(
            *changed_dates.columns, F.lit(1).alias("is_row")
        )
        running_window = Window.partitionBy("id").orderBy("data")
        last_change_position = F.max(F.when(F.col("is_row") == 0, F.col("place"))).over(
            running_window
        )
        return (
            history_dates.union(changed_dates.withColumn("is_row", F.lit(0)))
            .withColumn("place", F.sum("is_row").over(running_window))
            .withColumn("rows_since_change", F.col("place") - last_change_position)
            .filter(F.col("rows_since_change") <= features.MOVING_AVERAGE_WINDOW)
        )

    def _computed(self, history: DataFrame) -> DataFrame:
        series_df = self._publishable(history.dropna(subset="data"))
        features_df = features.with_periodic_features(
            series_df, ["id"], "data", "valor"
        )
        return features.filter_known_lag(features_df).select(self.table.columns)

    def _content(self, partitions: Sequence[Partition]) -> DataFrame:
        return self._computed(self.log.current()).filter(
            in_partitions(MONTH_PARTITIONS, partitions)
        )

    def _publish(self, partitions: Sequence[Partition]) -> None:
        if not self._is_one_merge_behind():
            super()._publish(partitions)
            return
        with cached(self.log.unpublished().select("id").distinct()) as ids:
            changed_ids = broadcast_if_small(ids)
            recomputed_df = self._computed(
                self.log.current().join(changed_ids, "id", "left_semi")
            )
            merged_df = (
                self.read()
                .join(changed_ids, "id", "left_anti")
                .unionByName(recomputed_df)
            )
            self.table.replace_partitions(
                merged_df.filter(in_partitions(MONTH_PARTITIONS, partitions)),
                partitions,
            )


class LatestFeatures(IncrementalTable):
    """One row per id with the features of its latest record, ready for scoring.

    The log keeps each id's last eight records, since late data older than that cannot affect the
    features. A batch contains ids from across the table, so a merge only writes their updated rows,
    to a new ``version`` partition. ``read`` returns the latest version of each id (merge-on-read).
    """

    SCHEMA = (
        "id bigint, record_id bigint, data date, valor double, media_movel_7d double, "
        "lag_1d double, lag_7d double, version int"
    )
    # Once this many versions exist, the next merge compacts them into one.
    MAX_VERSIONS = 16

    def __init__(self, spark: SparkSession, lake: Lake):
        table = PartitionedTable(spark, lake.features, self.SCHEMA, ["version"])
        rule = keep_latest(["id"], SERIES_ORDER, features.MOVING_AVERAGE_WINDOW + 1)
        super().__init__(lake, "series_tails", table, rule, logged_partitions=())

    def _versions(self) -> list[Partition]:
        names = Folder(self.table.spark, self.table.path).names()
        parts = [name.partition("=") for name in names]
        return sorted(
            (int(value),) for column, _, value in parts if column == "version"
        )

    def _candidates(self, df: DataFrame) -> DataFrame:
        valid_df = df.filter(day_of(F.col("data")).isNotNull()).dropna(subset="valor")
        return valid_df.select("id", *SERIES_ORDER, "valor")

    def _touched(self, changes: DataFrame) -> DataFrame:
        return changes.withColumn("version", F.lit(self.log.merges))

    def _publish(self, partitions: Sequence[Partition]) -> None:
        versions = self._versions() if self.table.exists() else []
        if 0 < len(versions) < self.MAX_VERSIONS:
            recent_df = self.log.current_of(self.log.unpublished())
            versions_to_replace = []
        else:
            recent_df = self.log.current()
            versions_to_replace = versions
        tails_df = features.collect_tails(recent_df, ["id"], SERIES_ORDER, "valor")
        latest_df = features.compute_latest_features(tails_df).withColumn(
            "data", day_of(F.col("data"))
        )
        self.table.replace_partitions(self._touched(latest_df), versions_to_replace)

    def read(self) -> DataFrame:
        df, versions = self.table.read(), self._versions()
        if len(versions) > 1:
            is_base_version = F.col("version") == versions[0][0]
            updates_df = deduplicate(
                df.filter(~is_base_version), keep_latest(["id"], ["version"])
            )
            updated_ids = broadcast_if_small(df.filter(~is_base_version).select("id"))
            unchanged_df = join_with_nulls(
                df.filter(is_base_version), updated_ids, ["id"], "left_anti"
            )
            df = unchanged_df.unionByName(updates_df)
        return df.drop("version")
