"""Exactly-once landing of a stream as regular incremental loads."""

from __future__ import annotations

import json
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.ingest.load import load_batch
from lakeferry.model import INCREMENTAL, Run, TableSpec
from lakeferry.sources.base import FrameSource
from lakeferry.storage.lake import Lake
from lakeferry.storage.location import Location
from lakeferry.streaming.base import StreamingJob


class StreamLanding(StreamingJob):
    """Land every row of each micro-batch, tracking progress with the checkpoint instead of a watermark.

    The run ID identifies the query, the batch and the attempt. A batch replayed after a crash is
    skipped if it is already committed in the ledger, and otherwise lands under a new run ID.
    """

    def __init__(self, folder: Location, lake: Lake, spec: TableSpec) -> None:
        super().__init__(folder)
        self._lake = lake
        self._spec = replace(spec, load_type=INCREMENTAL)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        run_id_prefix = f"{self._stream_id()}-{batch_id}-"
        prior_commits_df = self._lake.ledger.commits(self._spec.name).where(
            F.col("run_id").startswith(run_id_prefix)
        )
        if batch_df.isEmpty() or not prior_commits_df.isEmpty():
            return
        run = Run(run_id_prefix + uuid.uuid4().hex[:8])
        load_batch(
            self._lake, FrameSource(batch_df), self._spec, run, lambda df, watermark: df
        )

    def _stream_id(self) -> str:
        """Return the streaming query ID. A new checkpoint restarts batch numbering and gets a new ID."""
        return json.loads((self.folder / "checkpoint" / "metadata").read_text())["id"]
