"""Base class for streaming jobs that resume from a checkpoint."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from varvelake.plans.lake import Lake


class StreamJob(ABC):
    """Keeps one output table up to date from a stream.

    Checkpoints are stored in the lake under the job's name. Every sink is idempotent, so a
    restart neither loses nor duplicates data. Watermarks are not used because this domain
    requires every record to be counted, however late it arrives.
    """

    def __init__(self, lake: Lake, name: str):
        self._checkpoint = f"{lake.state}/streams/{name}"

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Transform the stream and return a writer configured for its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output table."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start with trigger interval ``every``; if unset, process the available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self._writer(stream_df)
            .trigger(**trigger)
            .start(checkpointLocation=self._checkpoint)
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all new data since the last run and return the output table."""
        self.start(stream_df).awaitTermination()
        return self.read()
