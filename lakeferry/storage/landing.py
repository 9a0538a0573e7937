"""Write batches to the landing zone.

A batch is read from its source exactly once. Its row count and high watermark are observed during
the write, so they match the stored rows even if the source keeps changing. It is written to a staging
folder that readers ignore, then published just before (increments) or after (snapshots) its commit.
An empty batch leaves no files and replaces no data.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.types import StructType

from lakeferry.model import Run, TableSpec
from lakeferry.operators.watermark import batch_metrics
from lakeferry.storage.increments import IncrementStore, TimestampRange
from lakeferry.storage.lake import Lake
from lakeferry.storage.layout import batch_path
from lakeferry.storage.location import Location
from lakeferry.storage.snapshots import SnapshotCandidate, SnapshotStore


@dataclass
class StagedBatch:
    """The row count and high watermark of a batch written to the staging folder ``draft``, which is None for an empty batch."""

    rows: int
    high_watermark: datetime | None
    draft: Location | None

    def before_commit(self) -> None:
        """Hook called just before the SUCCESS row is written."""

    def after_commit(self) -> None:
        """Hook called after the SUCCESS row is written. Reads are correct even if it never runs."""

    def abandon(self) -> None:
        """Delete the staging folder. Only call this when the run is certain not to commit."""
        if self.draft:
            self.draft.delete()


@dataclass
class _StagedIncrement(StagedBatch):
    """A staged increment. Data and manifest are published together by a single rename before the commit."""

    increments: IncrementStore
    target: Location
    run_id: str
    schema: StructType
    notes: Mapping[str, str] | None
    stamps: TimestampRange

    def before_commit(self) -> None:
        self.increments.record(self.run_id, self.schema, self.notes, self.stamps)
        self.draft.move_to(self.target)


@dataclass
class _StagedSnapshot(StagedBatch):
    """A staged snapshot. The previous snapshot stays in place until after the commit."""

    snapshots: SnapshotStore
    rivals: list[SnapshotCandidate] = field(default_factory=list)

    def before_commit(self) -> None:
        self.rivals = self.snapshots.candidates()

    def after_commit(self) -> None:
        self.snapshots.promote(self.draft, self.rivals)


def land_if_nonempty(
    batch_df: DataFrame,
    lake: Lake,
    spec: TableSpec,
    run: Run,
    notes: Mapping[str, str] | None = None,
) -> StagedBatch:
    """Stage ``batch_df`` according to the load type. Discard it if empty, unless it is a snapshot with ``may_be_empty`` set."""
    if spec.is_incremental:
        staged_batch = land_increment(batch_df, lake, spec, run, notes)
    else:
        staged_batch = land_snapshot(batch_df, lake, spec, run)
    if staged_batch.rows or (spec.may_be_empty and not spec.is_incremental):
        return staged_batch
    staged_batch.abandon()
    return StagedBatch(0, None, None)


def land_increment(
    batch_df: DataFrame,
    lake: Lake,
    spec: TableSpec,
    run: Run,
    notes: Mapping[str, str] | None = None,
) -> StagedBatch:
    """Stage an increment for the run's partition folder. ``notes`` are stored in its metadata record."""
    target = lake.root / batch_path(spec, run)
    if target.exists():
        raise FileExistsError(f"{target.path} exists; every attempt needs a new run id")
    staging_dir = lake.root.new_draft()
    increment_store = lake.increments(spec.name)
    row_count, high_watermark, timestamp_range = _write_with_metrics(
        batch_df, spec, staging_dir
    )
    return _StagedIncrement(
        row_count,
        high_watermark,
        staging_dir,
        increment_store,
        target,
        run.run_id,
        batch_df.schema,
        notes,
        timestamp_range,
    )


def land_snapshot(
    batch_df: DataFrame, lake: Lake, spec: TableSpec, run: Run
) -> StagedBatch:
    """Stage a snapshot that will replace the table's current one."""
    snapshot_store = lake.snapshots(spec.name)
    if any(candidate.run_id == run.run_id for candidate in snapshot_store.candidates()):
        raise FileExistsError(
            f"run {run.run_id} has written a snapshot before; every attempt needs a new run id"
        )
    staging_dir = snapshot_store.new_folder()
    row_count, high_watermark, _ = _write_with_metrics(batch_df, spec, staging_dir)
    return _StagedSnapshot(row_count, high_watermark, staging_dir, snapshot_store)


def _write_with_metrics(
    batch_df: DataFrame, spec: TableSpec, staging_dir: Location
) -> tuple[int, datetime | None, TimestampRange]:
    # Observe metrics in the write stage, where Spark counts each task once even if it is retried.
    observation = Observation()
    try:
        batch_df.observe(
            observation, *batch_metrics(batch_df, spec.watermark_column)
        ).write.parquet(staging_dir.path)
    except Exception:
        staging_dir.delete()
        raise
    metrics = observation.get
    timestamp_range = TimestampRange(
        spec.watermark_column, metrics["min_micros"], metrics["max_micros"]
    )
    return metrics["rows"], metrics["high_watermark"], timestamp_range
