"""Base classes for checkpointed streaming jobs, whose micro-batches may be replayed after a crash."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakeferry.storage.location import Location
from lakeferry.storage.stored_table import StoredTable


class StreamingJob(ABC):
    """A streaming job that stores its checkpoint and state in ``folder`` and resumes from them on restart."""

    output_mode = "append"

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with the trigger interval ``every`` (e.g. "1 minute"), or with ``availableNow`` if unset."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", (self.folder / "checkpoint").path
        ).start()

    def drain(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams).awaitTermination()


class UpsertTable(StreamingJob):
    """A streaming job that upserts each micro-batch into a stored table.

    The table holds the job's state, so the state can exceed executor memory, and each micro-batch
    writes only the keys that it affects.
    """

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self.table = StoredTable(folder / "table", self.merge)

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Reduce any mix of prepared rows and previously merged rows to the table's rows."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""
        return self.table.read()
