"""A ledger stored as plain Parquet files::

    <folder>/tables/<hash of the table's name>/<number>.parquet   one run of one table
    <folder>/bulk/_entries/<number>.txt                           points to a directory of bulk-appended rows
    <folder>/_checkpoints/<number>.json                           points to a directory with all earlier rows
    <folder>/_claims/                                             sequence numbers claimed by pending commits

Each table has its own shard, a log of numbered entries, and bulk appends share one additional shard. Taking the
next sequence number and writing the entry is one atomic step, which fences commits. A checkpoint records the
last number it covers in each shard, so the ledger is always the latest checkpoint plus the entries after it.

Single runs and bulk appends write to different shards. To detect conflicts between them, each writer first claims
its number, then writes an empty file at any number a conflicting writer has claimed, forcing that writer to recheck.
"""

from __future__ import annotations

import hashlib
import io
import json
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.model import FAILED, SUCCESS, Position, RunResult, TableName
from lakeferry.session import run_concurrently
from lakeferry.sources.local import create_arrow_table, create_local_dataframe
from lakeferry.storage.claims import Claim, ClaimRegistry
from lakeferry.storage.ledger import (
    LEDGER_SCHEMA,
    RUN_ORDER_COLUMNS,
    TABLE_KEY_COLUMNS,
    Ledger,
    OvertakenError,
    conform_to_ledger_schema,
    is_table_commit,
    build_ledger_row,
    succeeded,
)
from lakeferry.storage.location import Location
from lakeferry.storage.series import SequentialFileLog

# A load triggers a checkpoint once a lookup of its table would open this many entries.
MAX_TAIL_ENTRIES = 32
# Checkpoints are partitioned into buckets of about this many rows. A lookup reads only one bucket.
ROWS_PER_BUCKET = 1_000_000

_BULK = "bulk"
_BUCKET = "bucket"
_SHARD_ID_LENGTH = 15
# Directory name prefixes of the legacy ledger layout, which predates numbered entries.
_UNNUMBERED_PREFIXES = ("table-", "many-tables")


@dataclass(frozen=True)
class Checkpoint:
    """All rows up to position ``folded``, stored in ``folder``, bucketed by table hash and sorted by table."""

    number: int
    folder: str | None
    buckets: int
    folded: Position


_NO_CHECKPOINT = Checkpoint(0, None, 1, {})


@dataclass(frozen=True)
class _CommitFence:
    """A commit's conflict checks: ``require_turn`` raises on a conflict, and ``rivals`` selects claims on its tables."""

    require_turn: Callable[[], None]
    rivals: Callable[[list[Claim]], list[Claim]]
    rows_folder: str = ""


class FolderLedger(Ledger):
    """A ledger in a directory that is created on demand. Any number of processes can share it without locking.

    Exactly one of a table's concurrent runs commits, whether they run individually or in a multi-schema load.
    A legacy ledger of unnumbered entries is compacted into the first checkpoint on open; stop its writers first.
    """

    def __init__(self, folder: Location) -> None:
        self.spark = folder.spark
        self.folder = folder
        self._checkpoints = folder / "_checkpoints"
        self._claims = ClaimRegistry(folder / "_claims")
        self._known = _NO_CHECKPOINT
        folder.create_folder()
        self._unnumbered = [
            child
            for child in folder.children()
            if child.name.startswith(_UNNUMBERED_PREFIXES)
        ]
        if self._unnumbered and not self._last_checkpoint().number:
            self.checkpoint()

    def read(self) -> DataFrame:
        checkpoint = self._last_checkpoint()
        return self._scan(
            self._folded(checkpoint)
            + self._places(checkpoint.folded, self._ends(checkpoint.folded))
        )

    def read_parts(self) -> tuple[DataFrame, DataFrame]:
        """Return the rows in the latest checkpoint and the rows appended since."""
        checkpoint = self._last_checkpoint()
        tail_locations = self._places(checkpoint.folded, self._ends(checkpoint.folded))
        return self._scan(self._folded(checkpoint)), self._scan(tail_locations)

    def position(self, table: TableName | None = None) -> Position:
        return self._ends(
            self._last_checkpoint().folded, table and [_get_shard_id(table), _BULK]
        )

    def last_watermark(self, table: TableName) -> datetime | None:
        """Return the last committed watermark, without a Spark job if the history is only a few single-run entries."""
        position = self.position(table)
        shard_id = _get_shard_id(table)
        if self._unnumbered or position[_BULK] or position[shard_id] > MAX_TAIL_ENTRIES:
            return super().last_watermark(table)
        rows = (row for entry in self._entries(shard_id, {}, position) for row in entry)
        watermarks = (
            row["last_watermark_value"] for row in rows if row["load_status"] == SUCCESS
        )
        return max(filter(None, watermarks), default=None)

    def append(self, df: DataFrame, position: Position | None = None) -> None:
        staged_dir = (self.folder / _BULK).fresh()
        conform_to_ledger_schema(df).write.parquet(staged_dir.path)

        def check_for_conflicts() -> None:
            if self._has_rivals(staged_dir, position, self._ends(position)):
                raise OvertakenError(
                    "one of the tables has had a commit or a recovery since this load began"
                )

        def find_conflicting_claims(claims: list[Claim]) -> list[Claim]:
            claimed_df = self._committed_shelves([staged_dir]).where(
                F.col("shelf").isin([claim.shelf for claim in claims])
            )
            conflicting_shards = {row.shelf for row in claimed_df.distinct().collect()}
            return [claim for claim in claims if claim.shelf in conflicting_shards]

        fence = (
            None
            if position is None
            else _CommitFence(
                check_for_conflicts, find_conflicting_claims, staged_dir.name
            )
        )
        self._add_entry(_BULK, staged_dir.name.encode(), fence)

    def record_success(self, result: RunResult) -> None:
        table = result.spec.name

        def find_conflicting_claims(claims: list[Claim]) -> list[Claim]:
            dfs_by_claim = {
                claim: self._scan([self.folder / _BULK / claim.rows_folder])
                for claim in claims
            }
            return [
                claim
                for claim in claims
                if not dfs_by_claim[claim].where(is_table_commit(table)).isEmpty()
            ]

        fence = (
            None
            if result.position is None
            else _CommitFence(
                lambda: self.require_turn(result), find_conflicting_claims
            )
        )
        self._add_entry(
            _get_shard_id(table), _serialize_entry([build_ledger_row(result)]), fence
        )

    def record_failure(self, result: RunResult, error_message: str) -> None:
        self._add_entry(
            _get_shard_id(result.spec.name),
            _serialize_entry([build_ledger_row(result, error_message)]),
        )

    def cut_off(self, table: TableName) -> None:
        self._add_entry(_get_shard_id(table), _serialize_entry([]))

    def checkpoint(self) -> None:
        """Compact all rows stored so far. Concurrent readers and writers are unaffected, even if this is interrupted."""
        while not self.publish_checkpoint(self.write_checkpoint()):
            continue

    def checkpoint_if_due(self, table: TableName | None = None) -> None:
        checkpoint_position = self._last_checkpoint().folded
        ends = self._ends(
            checkpoint_position, [_get_shard_id(table), _BULK] if table else [_BULK]
        )
        if (
            sum(
                end - checkpoint_position.get(shard_id, 0)
                for shard_id, end in ends.items()
            )
            >= MAX_TAIL_ENTRIES
        ):
            self.checkpoint()

    def write_checkpoint(self) -> Checkpoint:
        """Write the rows to a directory that readers cannot see yet. This is the first phase of :meth:`checkpoint`."""
        previous = self._last_checkpoint()
        staged_dir = self._checkpoints.fresh()
        ends = self._ends(previous.folded)
        df = self._scan(self._folded(previous) + self._places(previous.folded, ends))
        num_buckets = max(math.ceil(df.count() / ROWS_PER_BUCKET), 1)
        bucketed_df = df.withColumn(
            _BUCKET, F.conv(_shard_id_column(), 16, 10).cast("long") % num_buckets
        )
        sorted_df = bucketed_df.hint("rebalance", _BUCKET).sortWithinPartitions(
            _BUCKET, *TABLE_KEY_COLUMNS, *RUN_ORDER_COLUMNS
        )
        sorted_df.write.partitionBy(_BUCKET).parquet(staged_dir.path)
        return Checkpoint(previous.number + 1, staged_dir.name, num_buckets, ends)

    def publish_checkpoint(self, checkpoint: Checkpoint) -> bool:
        """Make the checkpoint visible to readers (the second phase). Return False if another was published first."""
        return SequentialFileLog(self._checkpoints, ".json").take(
            checkpoint.number, json.dumps(asdict(checkpoint)).encode()
        )

    def unused_folders(self) -> list[Location]:
        """List the directories of old or unfinished checkpoints and uncommitted appends, for a retention job to delete."""
        bulk_log = self._shelf(_BULK)
        in_use = {
            self._last_checkpoint().folder,
            *(entry.read_text() for entry in bulk_log.files(0, bulk_log.last())),
        }
        candidates = self._checkpoints.children() + (self.folder / _BULK).children()
        return [
            location
            for location in candidates
            if location.name not in in_use and "." not in location.name
        ]

    def _rows_near(self, table: TableName) -> DataFrame:
        checkpoint = self._last_checkpoint()
        shard_id = _get_shard_id(table)
        locations = self._places(
            checkpoint.folded, self._ends(checkpoint.folded, [shard_id, _BULK])
        )
        if checkpoint.folder:
            bucket_dir = (
                self._checkpoints
                / checkpoint.folder
                / f"{_BUCKET}={int(shard_id, 16) % checkpoint.buckets}"
            )
            locations += [bucket_dir] if bucket_dir.exists() else []
        return self._scan(locations)

    def _is_overtaken(self, table: TableName, position: Position) -> bool:
        shard_id = _get_shard_id(table)
        ends = self._ends(position, [shard_id, _BULK])
        if self._has_moved_on(shard_id, position, ends):
            return True
        bulk_dirs = self._places(position, {_BULK: ends[_BULK]})
        return (
            bool(bulk_dirs)
            and not self._scan(bulk_dirs).where(is_table_commit(table)).isEmpty()
        )

    def _has_rivals(
        self, staged_dir: Location, position: Position, ends: Position
    ) -> bool:
        """Check whether any table that ``staged_dir`` commits had a commit or cut-off between the two positions."""
        changed_shards = [
            [shard_id]
            for shard_id in ends
            if shard_id != _BULK and self._has_moved_on(shard_id, position, ends)
        ]
        bulk_dirs = self._places(position, {_BULK: ends[_BULK]})
        if not changed_shards and not bulk_dirs:
            return False
        staged_df, concurrent_df = map(
            self._committed_shelves, ([staged_dir], bulk_dirs)
        )
        return not staged_df.intersect(
            concurrent_df.union(
                create_local_dataframe(self.spark, "shelf string", changed_shards)
            )
        ).isEmpty()

    def _committed_shelves(self, locations: Sequence[Location]) -> DataFrame:
        return (
            self._scan(locations)
            .where(succeeded())
            .select(_shard_id_column().alias("shelf"))
        )

    def _has_moved_on(self, shard_id: str, position: Position, ends: Position) -> bool:
        """Check whether a table's shard has any new entries other than failures."""
        return any(
            [row["load_status"] for row in entry] != [FAILED]
            for entry in self._entries(shard_id, position, ends)
        )

    def _entries(
        self, shard_id: str, after: Position, through: Position
    ) -> Iterator[list[dict[str, Any]]]:
        """Yield the rows of each entry in a table's shard between two positions: one for a run, none for a cut-off."""
        for file in self._places(after, {shard_id: through[shard_id]}):
            if content := file.read_bytes():
                yield pq.ParquetFile(pa.BufferReader(content)).read().to_pylist()

    def _add_entry(
        self, shard_id: str, content: bytes, fence: _CommitFence | None = None
    ) -> None:
        with ExitStack() as claim_stack:

            def claim_and_validate(last_number: int) -> None:
                claim_stack.enter_context(
                    self._claims.posted(
                        Claim(shard_id, last_number + 1, fence.rows_folder)
                    )
                )
                while not self._clear_way(shard_id, fence):
                    continue

            self._shelf(shard_id).add(
                content,
                self._known.folded.get(shard_id, 0),
                fence and claim_and_validate,
            )

    def _clear_way(self, shard_id: str, fence: _CommitFence) -> bool:
        """Preempt conflicting claims by the other writer type (bulk or single-run). Return False on losing a race.

        Claims are read before entries, so a writer that commits in between is seen in one or the other.
        """
        claims = [
            claim
            for claim in self._claims.read()
            if (claim.shelf == _BULK) != (shard_id == _BULK)
        ]
        claims = [
            claim
            for claim in claims
            if not self._shelf(claim.shelf).file(claim.number).exists()
        ]
        fence.require_turn()
        conflicting_slots = {
            (claim.shelf, claim.number) for claim in claims and fence.rivals(claims)
        }
        return all(
            self._shelf(other_shard_id).take(number, b"")
            for other_shard_id, number in conflicting_slots
        )

    def _last_checkpoint(self) -> Checkpoint:
        checkpoint = self._known
        checkpoint_log = SequentialFileLog(self._checkpoints, ".json")
        latest_number = checkpoint_log.last(checkpoint.number)
        if latest_number > checkpoint.number:
            checkpoint = self._known = Checkpoint(
                **json.loads(checkpoint_log.file(latest_number).read_text())
            )
        return checkpoint

    def _ends(
        self, known: Position, shard_ids: Sequence[str] | None = None
    ) -> Position:
        """Return the last sequence number of each shard in ``shard_ids``, or of all shards by default."""

        def get_shard_end(shard_id: str) -> tuple[str, int]:
            return shard_id, self._shelf(shard_id).last(known.get(shard_id, 0))

        if shard_ids:
            return dict(map(get_shard_end, shard_ids))
        table_shard_ids = [child.name for child in (self.folder / "tables").children()]
        return dict(
            run_concurrently(self.spark, get_shard_end, [*table_shard_ids, _BULK])
        )

    def _places(self, after: Position, through: Position) -> list[Location]:
        """Return the data files and directories of the entries between two positions."""
        locations = []
        for shard_id, end in through.items():
            entries = self._shelf(shard_id).files(after.get(shard_id, 0), end)
            if shard_id == _BULK:
                entries = [
                    self.folder / _BULK / name
                    for entry in entries
                    if (name := entry.read_text())
                ]
            locations += entries
        return locations

    def _folded(self, checkpoint: Checkpoint) -> list[Location]:
        return (
            [self._checkpoints / checkpoint.folder]
            if checkpoint.folder
            else self._unnumbered
        )

    def _scan(self, locations: Sequence[Location]) -> DataFrame:
        reader = self.spark.read.schema(LEDGER_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(location.path for location in locations))

    def _shelf(self, shard_id: str) -> SequentialFileLog:
        if shard_id == _BULK:
            return SequentialFileLog(self.folder / _BULK / "_entries", ".txt")
        return SequentialFileLog(self.folder / "tables" / shard_id, ".parquet")


def _serialize_entry(rows: list[tuple]) -> bytes:
    """Serialize rows to Parquet without Spark, so a run is recorded even if the cluster is busy or has no executors."""
    buffer = io.BytesIO()
    pq.write_table(create_arrow_table(LEDGER_SCHEMA, rows), buffer)
    return buffer.getvalue()


def _get_shard_id(table: TableName) -> str:
    return hashlib.sha256("\0".join(table).encode()).hexdigest()[:_SHARD_ID_LENGTH]


def _shard_id_column() -> Column:
    """Return the column equivalent of :func:`_get_shard_id` for each ledger row's table."""
    return F.substring(
        F.sha2(F.concat_ws("\0", *TABLE_KEY_COLUMNS), 256), 1, _SHARD_ID_LENGTH
    )
