"""Crash-safe replacement of a table's snapshot that keeps the committed snapshot available.

A full load writes to its own folder under ``_pending``, which serves as an intent record, and writes
the manifest last. The folders are swapped only after its SUCCESS row is committed, and the old
snapshot moves to ``_pending`` before it is discarded. At every step, the committed snapshot is intact
in one of two locations, the ledger identifies which, and ``load_type=full`` never holds uncommitted rows.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Row
from pyspark.sql import functions as F

from lakeferry.model import FULL, TableName
from lakeferry.storage.layout import (
    PENDING_FOLDER,
    SNAPSHOT_FOLDER,
    decode_folder_name,
    pending_path,
    table_path,
)
from lakeferry.storage.ledger import Ledger
from lakeferry.storage.location import Location
from lakeferry.storage.manifest import read_manifest

logger = logging.getLogger(__name__)

# Name prefixes for pending folders.
INCOMING_PREFIX = "incoming-"
OUTGOING_PREFIX = "outgoing-"


@dataclass(frozen=True)
class SnapshotCandidate:
    """A folder that may hold the snapshot, with the run ID from its manifest (None while the write is incomplete)."""

    folder: Location
    run_id: str | None


class SnapshotStore:
    """Manages the active and pending snapshots of one table. ``discard`` is called to dispose of obsolete folders."""

    def __init__(
        self,
        root: Location,
        ledger: Ledger,
        table: TableName,
        discard: Callable[[Location], None],
    ) -> None:
        self.standing = root / table_path(table) / SNAPSHOT_FOLDER
        self._pending = root / pending_path(table)
        self._ledger = ledger
        self._table = table
        self._discard = discard

    def new_folder(self) -> Location:
        """Return a new pending folder for a full load to write to."""
        return self._pending.fresh(INCOMING_PREFIX)

    def candidates(self) -> list[SnapshotCandidate]:
        """List the pending folders, then the active one. This order can't miss a snapshot that is being promoted."""
        pending = [_read_candidate(folder) for folder in self._pending.children()]
        return (
            [*pending, _read_candidate(self.standing)]
            if self.standing.exists()
            else pending
        )

    def committed(
        self, candidates: list[SnapshotCandidate] | None = None
    ) -> tuple[Location, Row] | None:
        """Return the folder and SUCCESS row of the latest committed snapshot, if any. Read-only."""
        completed = [
            candidate
            for candidate in candidates or self.candidates()
            if candidate.run_id is not None
        ]
        if not completed:
            return None
        is_candidate = (F.col("load_type") == FULL) & F.col("run_id").isin(
            [candidate.run_id for candidate in completed]
        )
        commits = {
            row.run_id: row
            for row in self._ledger.commits(self._table).where(is_candidate).collect()
        }

        def recency_key(candidate: SnapshotCandidate) -> tuple:
            name = candidate.folder.name
            return (
                commits[candidate.run_id].load_timestamp,
                name.startswith(INCOMING_PREFIX),
                name == SNAPSHOT_FOLDER,
            )

        latest = max(
            (candidate for candidate in completed if candidate.run_id in commits),
            key=recency_key,
            default=None,
        )
        return latest and (latest.folder, commits[latest.run_id])

    def promote(
        self, committed_folder: Location | None, candidates: list[SnapshotCandidate]
    ) -> None:
        """Make ``committed_folder`` the active snapshot and discard the other ``candidates``.

        The candidates must have been listed before the last commit or fencing, so that none can still commit.
        """
        retained_paths = self.standing.path, committed_folder and committed_folder.path
        stale_folders = [
            candidate.folder
            for candidate in candidates
            if candidate.folder.path not in retained_paths
        ]
        if committed_folder is not None and committed_folder.path != self.standing.path:
            if self.standing.exists():
                outgoing = self._pending / f"{OUTGOING_PREFIX}{uuid.uuid4().hex}"
                self.standing.move_to(outgoing)
                if not committed_folder.exists() or _read_candidate(
                    outgoing
                ).run_id not in {candidate.run_id for candidate in candidates}:
                    # A concurrent process already promoted a snapshot that is at least as recent, so restore it.
                    outgoing.move_to(self.standing)
                    return
                stale_folders.append(outgoing)
            committed_folder.move_to(self.standing)
        for folder in stale_folders:
            self._discard(folder)

    def recover(self) -> bool:
        """Complete or roll back interrupted full loads, and return whether there were any.

        A load that is still writing is indistinguishable from an interrupted one, so it is fenced and fails.
        """
        candidates = self.candidates()
        if all(candidate.folder is self.standing for candidate in candidates):
            return False
        logger.info("%s: recovering from interrupted full loads", self._table)
        self._ledger.cut_off(self._table)
        committed_folder, _ = self.committed(candidates) or (None, None)
        self.promote(committed_folder, candidates)
        return True


def list_tables_with_pending_snapshots(root: Location) -> list[TableName]:
    """List the tables with an in-progress or interrupted full load."""
    return [
        TableName(
            *(decode_folder_name(folder.name) for folder in (catalog, schema, table))
        )
        for catalog in (root / PENDING_FOLDER).children(hidden=True)
        for schema in catalog.children(hidden=True)
        for table in schema.children(hidden=True)
        if table.children()
    ]


def _read_candidate(folder: Location) -> SnapshotCandidate:
    manifest = read_manifest(folder)
    return SnapshotCandidate(folder, manifest and manifest["run_id"])
