"""Atomic table commits using a staging area and a write-ahead journal.

New files are staged next to the table. Once they are complete, a journal is published that lists
the renames needed to commit them. Until then the table is untouched; afterwards, if the writer
fails, the next job to open the table completes the renames. For a table ``sales``:

    _sales.<id>.new/        staged files
    _sales.journal          present while a commit is pending
    _sales.<id>.replaced/   files replaced by the commit

Replaced files are deleted if this application wrote them. Files from earlier runs are retained as
the table's previous version until their owner expires them.
"""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from varvelake.sources.storage import Folder

# The relative path of the table's root folder.
WHOLE_TABLE = ""

# Spark includes the same UUID in the name of every file from a single write.
_WRITE_ID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")
_own_writes: set[str] = set()


def _extract_write_id(file_name: str) -> str:
    match = _WRITE_ID.search(posixpath.basename(file_name))
    return match[0] if match else file_name


def _place(spark: SparkSession, path: str) -> tuple[Folder, str]:
    parent, name = posixpath.split(path.rstrip("/"))
    return Folder(spark, parent or "."), name


def recover_pending_commit(spark: SparkSession, path: str) -> None:
    """Replay the journal of the table at ``path``, if any, to complete an unfinished commit."""
    parent, table = _place(spark, path)
    journal = parent.read_text(f"_{table}.journal")
    if not journal:
        return
    plan = json.loads(journal)
    for source, target in plan["out"]:
        if not parent.exists(target):
            parent.rename(source, target)
    for source, target in plan["in"]:
        if parent.exists(source):
            parent.rename(source, target)
    parent.rename(f"_{table}.journal", plan["receipt"])
    spark.catalog.refreshByPath(path)


class StagingArea:
    """Stages new files for the table at ``path`` and commits them."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._parent, self._table = _place(spark, path)
        prefix = f"_{self._table}.{uuid.uuid4().hex}"
        self._new = f"{prefix}.new"
        self._replaced = f"{prefix}.replaced"
        self.files = Folder(spark, f"{self._parent.path}/{self._new}/rows")

    def switch(self, to_remove: Collection[str], to_add: Mapping[str, str]) -> None:
        """Commit by moving existing ``to_remove`` entries out and staged ones to their targets."""
        parent = self._parent
        archive_path = f"{self._replaced}/_journal"
        moves_in = [
            (f"{self._new}/rows/{src}", f"{self._table}/{to_add[src]}")
            for src in to_add
        ]
        moves_out = [
            (f"{self._table}/{name}", f"{self._replaced}/rows/{name}")
            for name in to_remove
            if parent.exists(f"{self._table}/{name}")
        ]
        if not moves_out and len(moves_in) <= 1:
            for move in moves_in:
                parent.rename(*move)
            return
        plan = {"out": moves_out, "in": moves_in, "receipt": archive_path}
        parent.write_text(archive_path, json.dumps(plan))
        try:
            parent.rename(archive_path, f"_{self._table}.journal")
            recover_pending_commit(self._spark, self._path)
        except BaseException:
            # Retry once so that readers unaware of the journal are not left with a partial commit.
            recover_pending_commit(self._spark, self._path)
            raise
        write_ids = (
            set(map(_extract_write_id, parent.data_files(dst.rstrip("/"))))
            for _, dst in moves_out
        )
        if all(ids and ids <= _own_writes for ids in write_ids):
            parent.remove(self._replaced)

    def claim_files(self) -> None:
        """Record that the staged files were written by this application."""
        first_file = next(self.files.data_files(), None)
        if first_file:
            _own_writes.add(_extract_write_id(first_file))

    def discard(self) -> None:
        if not self._parent.exists(f"_{self._table}.journal"):
            self._parent.remove(self._new)


@contextmanager
def staging_for(spark: SparkSession, path: str) -> Iterator[StagingArea]:
    """Yield a ``StagingArea`` whose files are discarded unless committed with ``switch``."""
    recover_pending_commit(spark, path)
    staging = StagingArea(spark, path)
    try:
        yield staging
    finally:
        staging.discard()
