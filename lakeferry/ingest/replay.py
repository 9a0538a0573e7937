"""Replay loads for past dates from exported table histories into an isolated lake."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.model import Run, TableSpec
from lakeferry.operators.audit import add_audit_columns
from lakeferry.session import new_workspace
from lakeferry.sources.base import Source
from lakeferry.sources.history import HistorySource
from lakeferry.storage.lake import Lake, NoCommittedBatchesError


@dataclass(frozen=True)
class Replay:
    """A lake and the source that it is loaded from."""

    lake: Lake
    source: Source

    @classmethod
    def start(cls, spark: SparkSession, data_dir: str) -> Replay:
        """Create an empty lake in a new workspace, with the exports in ``data_dir`` as its source."""
        return cls(
            Lake.at(new_workspace(spark, "lake")), HistorySource(spark, data_dir)
        )

    def landed(self, spec: TableSpec, run_id: str | None = None) -> DataFrame:
        """Return the committed rows of a table, or of one of its runs.

        If there are none, return an empty DataFrame with the source schema plus the audit columns.
        """
        run_filter = (
            None
            if run_id is None
            else lambda commits_df: commits_df.where(F.col("run_id") == run_id)
        )
        try:
            return self.lake.read(spec.name, runs=run_filter)
        except NoCommittedBatchesError:
            run = Run()
            return add_audit_columns(self.source.read(spec, run), spec, run).limit(0)


def build_numbered_runs(start_times: Iterable[datetime]) -> list[Run]:
    """Build runs ``r1``, ``r2`` and so on, with the given start times."""
    return [
        Run(f"r{number}", start_time)
        for number, start_time in enumerate(start_times, start=1)
    ]
