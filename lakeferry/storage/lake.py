"""Pair a landing root with its ledger and read the committed batches."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.model import INCREMENTAL, TableName
from lakeferry.operators.watermark import filter_period
from lakeferry.session import run_concurrently
from lakeferry.sources.local import create_local_dataframe
from lakeferry.storage.folder_ledger import FolderLedger
from lakeferry.storage.increments import (
    IncrementStore,
    Scan,
    MissingIncrementMetadataError,
    parse_schema,
)
from lakeferry.storage.layout import REPLACED_FOLDER, run_folder
from lakeferry.storage.ledger import Ledger
from lakeferry.storage.location import Location
from lakeferry.storage.snapshots import (
    SnapshotStore,
    list_tables_with_pending_snapshots,
)
from lakeferry.storage.widening import create_empty_df, union_with_schema_evolution

logger = logging.getLogger(__name__)

# Filters a table's SUCCESS ledger rows.
RunSelector = Callable[[DataFrame], DataFrame]

_BATCH_METADATA_COLUMNS = (
    "run_id",
    "load_type",
    "load_timestamp",
    "last_watermark_value",
)


class NoCommittedBatchesError(LookupError):
    """Raised when no batch has been committed, so the table's schema is unknown."""


@dataclass(frozen=True)
class Batch:
    """A committed snapshot or increment. ``watermark`` and ``schema`` are None unless its run recorded them."""

    folder: Location
    run_id: str
    load_type: str
    started_at: datetime
    watermark: datetime | None
    schema: StructType | None = None


@dataclass(frozen=True)
class Lake:
    """The destination for loads: batch folders under ``root``, and one row per run in ``ledger``.

    The library never deletes data written by an earlier process. Instead, the path of a superseded or
    abandoned snapshot is passed to the user-supplied ``remove`` callback. Without a callback, such
    snapshots accumulate in ``<root>/_replaced``, which readers ignore.
    """

    root: Location
    ledger: Ledger
    remove: Callable[[str], None] | None = None

    @classmethod
    def at(cls, folder: Location, remove: Callable[[str], None] | None = None) -> Lake:
        """Create a lake with its landing root and ledger as subfolders of ``folder``."""
        return cls(folder / "landing", FolderLedger(folder / "ledger"), remove)

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    def snapshots(self, table: TableName) -> SnapshotStore:
        return SnapshotStore(self.root, self.ledger, table, self.discard)

    def increments(self, table: TableName) -> IncrementStore:
        return IncrementStore(self.root, table)

    def read(
        self,
        table: TableName,
        if_empty: StructType | None = None,
        runs: RunSelector | None = None,
    ) -> DataFrame:
        """Read the table's committed rows, optionally limited to the runs selected by ``runs``.

        If there are no batches, return an empty DataFrame with the ``if_empty`` schema. To handle schema
        drift between batches, columns are matched by name, missing columns are null and types are widened.
        The number of Spark jobs doesn't depend on the number of batches.
        """
        commits = self.ledger.commits(table)
        commits = runs(commits) if runs else commits
        try:
            scans = [self.increments(table).scan(commits)]
        except MissingIncrementMetadataError as exc:
            logger.info("%s: naming every increment's folder, since %s", table, exc)
            batches = self._increment_batches(table, commits)
            scans = (
                [Scan(read_batches(self.spark, batches), batches[0].started_at)]
                if batches
                else []
            )
        snapshot = self._snapshot_batch(table)
        if snapshot and (
            runs is None
            or not commits.where(F.col("run_id") == snapshot.run_id).isEmpty()
        ):
            scans.append(
                Scan(self.spark.read.parquet(snapshot.folder.path), snapshot.started_at)
            )
        sorted_scans = sorted(filter(None, scans), key=lambda scan: scan.started_at)
        return (
            union_with_schema_evolution([scan.rows for scan in sorted_scans])
            if sorted_scans
            else read_batches(self.spark, [], if_empty)
        )

    def read_period(
        self,
        table: TableName,
        timestamp_column: str,
        start: datetime,
        end: datetime,
        if_empty: StructType | None = None,
    ) -> DataFrame:
        """Read the committed rows whose ``timestamp_column`` is in ``[start, end)``.

        An increment is skipped if its recorded range for that column doesn't overlap the period. The snapshot
        is always read, as are adopted increments and those from multi-schema loads, which record no range.
        """
        skipped_runs_df = self.increments(table).runs_outside(
            timestamp_column, start, end
        )
        try:
            df = self.read(
                table,
                if_empty,
                lambda commits: commits.join(skipped_runs_df, "run_id", "left_anti"),
            )
        except NoCommittedBatchesError:
            return self.read(table).limit(0)
        return filter_period(df, timestamp_column, start, end)

    def batch_folders(self, table: TableName) -> list[Location]:
        """List the table's fully written snapshot and increment folders, committed or not."""
        snapshot_folders = [
            candidate.folder
            for candidate in self.snapshots(table).candidates()
            if candidate.run_id is not None
        ]
        return snapshot_folders + self.increments(table).run_folders()

    def committed_batches(self, table: TableName) -> list[Batch]:
        """List the table's batches whose run has a SUCCESS row, oldest first, for per-batch inspection."""
        batches = [
            self._snapshot_batch(table),
            *self._increment_batches(table, self.ledger.commits(table)),
        ]
        return sorted(filter(None, batches), key=_batch_sort_key)

    def history(self, table: TableName) -> DataFrame:
        """Return the ``run_id``, ``load_timestamp``, ``path`` and ``file_schema`` of each committed batch.

        ``file_schema`` is Spark schema JSON, or null for an increment without a metadata record.
        """
        increments_df = self.increments(table).describe(self.ledger.commits(table))
        if not (snapshot := self._snapshot_batch(table)):
            return increments_df
        [schema] = get_batch_schemas(self.spark, [snapshot])
        snapshot_row = (
            snapshot.run_id,
            snapshot.started_at,
            snapshot.folder.path,
            schema.json(),
        )
        return increments_df.union(
            create_local_dataframe(self.spark, increments_df.schema, [snapshot_row])
        )

    def adopt(self, table: TableName) -> None:
        """Backfill schema metadata for increments written by another tool, so they can also be read in a single scan."""
        batches_without_schema = [
            batch
            for batch in self._increment_batches(table, self.ledger.commits(table))
            if batch.schema is None
        ]
        for schema, batches in _group_by_schema(
            self.spark, batches_without_schema
        ).items():
            runs_df = create_local_dataframe(
                self.spark, "run_id string", ([batch.run_id] for batch in batches)
            )
            self.increments(table).record_all(runs_df, schema)

    def recover(self) -> list[TableName]:
        """Complete or roll back all interrupted full loads and return their tables. A full load still in progress will fail.

        Readers don't depend on recovery, and a table's next full load performs the same cleanup.
        """
        return [
            table
            for table in list_tables_with_pending_snapshots(self.root)
            if self.snapshots(table).recover()
        ]

    def discard(self, folder: Location) -> None:
        """Remove or archive a folder of obsolete snapshots, if it still exists."""
        archive_dir = self.root / REPLACED_FOLDER / folder.name
        if not folder.exists():
            return
        if folder.is_own:
            folder.delete()
        elif self.remove:
            self.remove(folder.path)
        elif folder.path != archive_dir.path:
            folder.move_to(archive_dir)

    def relative_path(self, path_column: str = "landing_path") -> Column:
        """Return the landing path in ``path_column`` relative to the root."""
        return F.substr(F.col(path_column), F.lit(len(self.root.path) + 2))

    def _snapshot_batch(self, table: TableName) -> Batch | None:
        folder, commit = self.snapshots(table).committed() or (None, None)
        return folder and Batch(
            folder, *(commit[name] for name in _BATCH_METADATA_COLUMNS)
        )

    def _increment_batches(self, table: TableName, commits: DataFrame) -> list[Batch]:
        increment_store = self.increments(table)
        folders = increment_store.run_folders()
        if not folders:
            return []
        runs_df = commits.where(f"load_type = '{INCREMENTAL}' AND rows_loaded > 0")
        runs_df = runs_df.join(increment_store.records(), "run_id", "left").select(
            *_BATCH_METADATA_COLUMNS, "file_schema"
        )
        runs_by_folder = {run_folder(run.run_id): run for run in runs_df.collect()}
        matched_runs = [
            (folder, runs_by_folder[folder.name])
            for folder in folders
            if folder.name in runs_by_folder
        ]
        batches = [
            Batch(folder, *metadata, schema_json and parse_schema(schema_json))
            for folder, (*metadata, schema_json) in matched_runs
        ]
        return sorted(batches, key=_batch_sort_key)


def get_batch_schemas(
    spark: SparkSession, batches: Sequence[Batch]
) -> list[StructType]:
    """Return each batch's recorded schema, or infer it from one file, since all files of a run share a schema."""

    def get_schema(batch: Batch) -> StructType:
        return batch.schema or spark.read.parquet(batch.folder.path).schema

    return run_concurrently(spark, get_schema, batches)


def read_batches(
    spark: SparkSession, batches: Sequence[Batch], if_empty: StructType | None = None
) -> DataFrame:
    """Read batches into one DataFrame with schema evolution, using one scan per distinct schema."""
    if not batches:
        if if_empty is None:
            raise NoCommittedBatchesError("no batch has been committed")
        return create_empty_df(spark, if_empty)
    schema_groups = _group_by_schema(spark, batches).items()
    dfs = [
        spark.read.schema(schema).parquet(*(batch.folder.path for batch in group))
        for schema, group in schema_groups
    ]
    return union_with_schema_evolution(dfs)


def _group_by_schema(
    spark: SparkSession, batches: Sequence[Batch]
) -> dict[StructType, list[Batch]]:
    batches_by_schema = defaultdict(list)
    for batch, schema in zip(batches, get_batch_schemas(spark, batches), strict=True):
        batches_by_schema[schema].append(batch)
    return batches_by_schema


def _batch_sort_key(batch: Batch) -> tuple[datetime, str]:
    return batch.started_at, batch.run_id
