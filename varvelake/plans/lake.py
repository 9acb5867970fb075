"""Data lake directory layout and sequential execution of pipeline stages."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from varvelake.errors import MissingInput
from varvelake.sources.scratch import create_work_folder
from varvelake.sources.storage import Folder

logger = logging.getLogger(__name__)

# Maps each stage name to the function that writes its layer, in execution order.
Stages = Mapping[str, Callable[[], object]]


@dataclass(frozen=True)
class Lake:
    """Standard data lake paths under a single root directory."""

    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in shared scratch storage for the lifetime of the application."""
        return cls(create_work_folder(spark))

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def parsed(self) -> str:
        """Path to the typed records parsed from raw files, before cleaning."""
        return f"{self.root}/parsed"

    @property
    def trusted(self) -> str:
        return f"{self.root}/trusted"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def mart(self) -> str:
        return f"{self.root}/mart"

    @property
    def features(self) -> str:
        return f"{self.root}/features"

    @property
    def models(self) -> str:
        return f"{self.root}/models"

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"

    @property
    def state(self) -> str:
        """Path to the state persisted between runs: stage progress, dedup logs, stream offsets."""
        return f"{self.root}/state"


def run_stages(
    spark: SparkSession,
    lake: Lake,
    stages: Stages,
    run_id: str | None = None,
    only: str | None = None,
) -> None:
    """Run all stages in order, or just the one named by ``only``, and checkpoint their progress.

    Reusing a ``run_id`` resumes that run and skips its completed stages. A stage starts only if
    the latest attempt of every upstream stage completed, so it never reads a partially written
    layer. Each stage must be idempotent.
    """
    if only is not None and only not in stages:
        raise ValueError(f"unknown stage '{only}'; the stages are {', '.join(stages)}")
    run_id = run_id or uuid.uuid4().hex
    progress = Folder(spark, f"{lake.state}/stages")
    for index, name in enumerate(stages):
        if only not in (None, name):
            continue
        if progress.read_text(name) == f"{run_id} complete":
            logger.info("run %s: stage %s is already complete", run_id, name)
            continue
        for upstream in list(stages)[:index]:
            if not progress.read_text(upstream).endswith(" complete"):
                raise MissingInput(
                    f"stage '{name}' needs stage '{upstream}' to complete first"
                )
        logger.info("run %s: starting stage %s", run_id, name)
        progress.write_text(name, f"{run_id} started")
        stages[name]()
        progress.write_text(name, f"{run_id} complete")
