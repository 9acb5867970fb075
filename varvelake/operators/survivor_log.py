"""Incremental deduplication across runs, with state kept in an append-only Parquet changelog.

A survivor is a row that deduplication retains for its key. A published table cannot serve as the
state because it omits invalid survivors, so a late-arriving older row would reintroduce their
keys. The log keeps all survivors. Each merge appends only its changes: a row with sign +1 for each
new survivor and a retraction with sign -1 for each superseded one.

    changes-000007/             changes made by merge 7
    base-000016/                snapshot of all survivors after merge 16, where readers can start
    marks/000007.recorded       empty commit marker: a folder is visible only once it is marked
    marks/000007.published      all changes up to merge 7 are in the published tables

To keep merge cost proportional to batch size, a log uses one of two layouts. If the key determines
the partition, every folder is partitioned and a merge reads only the partitions in its batch.
Otherwise the first folder to read, which holds most of the data, is bucketed by key: a batch of
any size is shuffled to match the buckets, and only stored rows with matching keys are shuffled.

Data is never modified or deleted. A log supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varvelake.operators.dedup import DedupRule, deduplicate
from varvelake.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    join_with_nulls,
)
from varvelake.operators.skew import key_hash
from varvelake.sources.buckets import read_bucketed, write_bucketed
from varvelake.sources.scratch import cached
from varvelake.sources.storage import Folder
from varvelake.sources.tables import Partition, in_partitions, write_table

SIGN = "sign"

_KEY_HASH = "key_hash"
_SLOT = "slot"
_SCHEMA_FILE = "schema.json"


def _marker_path(event: str, merge_id: int) -> str:
    return f"marks/{merge_id:06d}.{event}"


class DedupLog:
    """Changelog of the rows that ``rule`` retains across all merges, regardless of arrival order.

    ``partition_by`` lists the integer partition columns of the published table.
    Set ``key_determines_partition`` if all rows with the same key have the same partition values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: DedupRule,
        partition_by: Sequence[str] = (),
        key_determines_partition: bool = False,
        base_every: int = 16,
    ):
        self.spark = spark
        self.rule = rule
        self.base_every = base_every
        self._partition_by = list(partition_by)
        self._is_split = key_determines_partition
        self._folder = Folder(spark, path)
        self._last = defaultdict(int)
        self.catch_up()

    def catch_up(self) -> None:
        """Refresh the log state to include merges committed by another job."""
        if not self._folder.exists(_marker_path("recorded", self.merges + 1)):
            return
        for marker in self._folder.names("marks"):
            merge_id, _, event = marker.partition(".")
            self._last[event] = max(self._last[event], int(merge_id))

    @property
    def merges(self) -> int:
        """The number of committed merges, which is also the latest merge ID."""
        return self._last["recorded"]

    @property
    def unpublished_merges(self) -> int:
        return self.merges - self._last["published"]

    def _mark(self, event: str, merge_id: int) -> None:
        self._folder.mark(_marker_path(event, merge_id))
        self._last[event] = merge_id

    def _changes_after(self, since: int) -> list[str]:
        return [
            f"changes-{merge_id:06d}" for merge_id in range(since + 1, self.merges + 1)
        ]

    def _live_folders(self) -> list[str]:
        base_id = self._last["based"]
        return ([f"base-{base_id:06d}"] if base_id else []) + self._changes_after(
            base_id
        )

    def _schema(self) -> StructType:
        """Return the saved schema, or infer it from the data files for legacy logs without one."""
        schema_json = self._folder.read_text(_SCHEMA_FILE)
        if schema_json:
            return StructType.fromJson(json.loads(schema_json))
        return self.spark.read.parquet(
            f"{self._folder.path}/{self._live_folders()[0]}"
        ).schema

    def _read(self, subpaths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self._schema()).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(
            *[f"{self._folder.path}/{subpath}" for subpath in subpaths]
        )

    def entries(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Return log entries for all or the given partitions. ``SIGN`` sums to the survivor count."""
        subpaths = self._live_folders()
        if partitions is None:
            return self._read(subpaths)
        if self._is_split:
            partition_dirs = {
                f"{_SLOT}={'_'.join(map(str, values))}" for values in partitions
            }
            subpaths = [
                f"{subpath}/{entry}"
                for subpath in subpaths
                for entry in self._folder.names(subpath)
                if entry in partition_dirs or entry.endswith(".parquet")
            ]
        return self._read(subpaths).filter(
            in_partitions(self._partition_by, partitions)
        )

    def changes(self, since: int) -> DataFrame:
        """Return the log entries of all merges after merge ID ``since``."""
        return self._read(self._changes_after(since))

    def unpublished(self) -> DataFrame:
        return self.changes(since=self._last["published"])

    def _standing(self, entries_df: DataFrame) -> DataFrame:
        added_df = entries_df.filter(F.col(SIGN) == 1).drop(SIGN)
        if len(self._live_folders()) == 1:
            return added_df
        retracted_df = entries_df.filter(F.col(SIGN) == -1).select(self.rule.identity)
        return join_with_nulls(
            added_df,
            broadcast_if_small(retracted_df),
            retracted_df.columns,
            "left_anti",
        )

    def current(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Return the current survivors for all or the given partitions."""
        return self._standing(self.entries(partitions))

    def current_of(self, df: DataFrame) -> DataFrame:
        """Return the current survivors for the keys in ``df``; a few other keys may be included."""
        return self._standing(self.rivals(df))

    def rivals(self, df: DataFrame) -> DataFrame:
        """Return all entries for at least the keys in ``df``, without shuffling the full log."""
        incoming_keys_df = df.select(key_hash(self.rule.key).alias(_KEY_HASH))
        affected_partitions_df = df.select(self._partition_by).distinct()
        partitions = affected_partitions_df.collect() if self._is_split else None

        def add_key_hash(entries_df: DataFrame) -> DataFrame:
            return entries_df.withColumn(_KEY_HASH, key_hash(self.rule.key))

        def filter_by_keys(entries_df: DataFrame, join_hint: str) -> DataFrame:
            return entries_df.join(
                incoming_keys_df.hint(join_hint), _KEY_HASH, "left_semi"
            ).drop(_KEY_HASH)

        if fits_broadcast(incoming_keys_df):
            return filter_by_keys(add_key_hash(self.entries(partitions)), "broadcast")
        base_dir, *change_dirs = self._live_folders()
        changes_df = add_key_hash(self._read(change_dirs))
        base_df = read_bucketed(
            self.spark, f"{self._folder.path}/{base_dir}", changes_df.schema, _KEY_HASH
        )
        if base_df is None:
            return self.entries(partitions)
        return filter_by_keys(base_df, "merge").unionByName(
            filter_by_keys(changes_df, "merge")
        )

    def _contest(self, incoming_df: DataFrame) -> DataFrame:
        """Rank incoming rows against existing entries and return the insertions and retractions.

        A key has only a few entries per merge since the base snapshot, so there are no hot keys.
        """
        rule, sign = self.rule, F.col(SIGN)
        # Ties in the window order are copies of one row, a current survivor if the signs sum to 1.
        is_current = F.sum(SIGN).over(rule.window().rangeBetween(0, 0)) == 1
        should_keep = F.dense_rank().over(rule.window()) <= rule.count
        new_sign = F.when((sign == 0) & should_keep & ~is_current, 1).when(
            (sign == 1) & is_current & ~should_keep, -1
        )
        candidates_df = self.rivals(incoming_df).unionByName(
            incoming_df.withColumn(SIGN, F.lit(0))
        )
        return candidates_df.withColumn(SIGN, new_sign).dropna(subset=SIGN)

    def _write(self, entries_df: DataFrame, subpath: str, is_bulk: bool) -> None:
        path = f"{self._folder.path}/{subpath}"
        if self._is_split:
            partition_key = F.concat_ws("_", *self._partition_by)
            write_table(entries_df.withColumn(_SLOT, partition_key), path, [_SLOT])
        elif is_bulk:
            hashed_df = entries_df.withColumn(_KEY_HASH, key_hash(self.rule.key))
            write_bucketed(hashed_df, path, _KEY_HASH, [*self._partition_by, _KEY_HASH])
        else:
            write_table(entries_df, path)

    def _write_base(self) -> None:
        base_df = self.current().withColumn(SIGN, F.lit(1))
        self._write(base_df, f"base-{self.merges:06d}", is_bulk=True)
        self._mark("based", self.merges)

    def _append(self, changes_df: DataFrame) -> None:
        merge_id = self.merges + 1
        if merge_id == 1:
            self._folder.write_text(_SCHEMA_FILE, changes_df.schema.json())
        self._write(changes_df, f"changes-{merge_id:06d}", is_bulk=merge_id == 1)
        self._mark("recorded", merge_id)

    def record(self, df: DataFrame) -> int:
        """Merge ``df`` into the log and return the merge ID. Replayed rows have no effect."""
        self.catch_up()
        if self.merges - self._last["based"] >= self.base_every:
            self._write_base()
        incoming_df = deduplicate(df, self.rule)
        if self.merges:
            with cached(incoming_df):
                self._append(self._contest(incoming_df))
        else:
            self._append(incoming_df.withColumn(SIGN, F.lit(1)))
        return self.merges

    def mark_published(self) -> None:
        self._mark("published", self.merges)
