"""Atomic publishing of related tables once all of them have loaded.

Tables are loaded independently, so a failure leaves some of them a round ahead of others. A release is the
merged state of all tables after a round with no failures. The data is written first, followed by one small
manifest listing every table, so readers switch atomically and a crash leaves the previous release intact.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.curation.merge import get_last_run_rows
from lakeferry.functions.times import as_utc, utc_literal
from lakeferry.model import SpecError, TableName, TableSpec
from lakeferry.operators.audit import LOAD_TS
from lakeferry.session import run_concurrently
from lakeferry.storage.lake import Lake, NoCommittedBatchesError, read_batches
from lakeferry.storage.ledger import TABLE_KEY_COLUMNS, succeeded
from lakeferry.storage.location import Location
from lakeferry.storage.series import SequentialFileLog
from lakeferry.storage.widening import union_with_schema_evolution


@dataclass(frozen=True)
class _MergedTable:
    """A merged table's folder and schema, and the start time of the last run it includes."""

    folder: str
    schema: dict
    through: str


@dataclass(frozen=True)
class Release:
    """An immutable view of the tables after one load round. Reuse the same instance for consistent reads."""

    round_no: int
    _folder: Location
    _tables: dict[str, _MergedTable]

    def read(self, table: TableName, if_empty: StructType | None = None) -> DataFrame:
        """Read a merged table, or return an empty DataFrame with schema ``if_empty`` if no data had landed."""
        merged = self._tables.get(str(table))
        spark = self._folder.spark
        if merged is None:
            return read_batches(spark, [], if_empty)
        return spark.read.schema(StructType.fromJson(merged.schema)).parquet(
            (self._folder / merged.folder).path
        )


class ReleaseStore:
    """Publishes and reads the releases stored in ``folder``."""

    def __init__(self, folder: Location) -> None:
        self._data = folder / "tables"
        self._published = SequentialFileLog(folder / "releases", ".json")

    def latest(self) -> Release | None:
        return self._release(self._published.last())

    def publish(
        self,
        lake: Lake,
        specs: Sequence[TableSpec],
        round_no: int,
        start: datetime,
        end: datetime | None = None,
    ) -> bool:
        """Publish the round of runs started between ``start`` and ``end`` inclusive, if every table loaded.

        Each key keeps all its rows from the last run that landed it, and a snapshot supersedes all earlier
        data. Only batches added since the last release are read from the lake. Returns whether this round or
        a later one is now published; publishing such a round again is a no-op.
        """
        if not all(spec.keys for spec in specs):
            raise SpecError("every table of a release needs a key to be merged by")
        version = self._published.last()
        previous = self._release(version)
        if previous and previous.round_no >= round_no:
            return True
        loaded = get_tables_loaded_in_round(
            lake, [spec.name for spec in specs], start, end or start
        )
        if any(spec.name not in loaded for spec in specs):
            return False
        merged = run_concurrently(
            lake.spark,
            lambda spec: self._merge(lake, spec, previous, loaded[spec.name]),
            specs,
        )
        tables = {
            str(spec.name): asdict(table)
            for spec, table in zip(specs, merged, strict=True)
            if table
        }
        try:
            self._published.file(version + 1).write_text(
                json.dumps({"round_no": round_no, "tables": tables})
            )
        except FileExistsError:
            return self.publish(lake, specs, round_no, start, end)
        return True

    def unused_folders(self) -> list[Location]:
        """Return table folders used only by older or unfinished releases, which a retention job may delete."""
        latest = self.latest()
        in_use = (
            {table.folder for table in latest._tables.values()} if latest else set()
        )
        return [folder for folder in self._data.children() if folder.name not in in_use]

    def _merge(
        self, lake: Lake, spec: TableSpec, previous: Release | None, cutoff: datetime
    ) -> _MergedTable | None:
        previous_table = previous and previous._tables.get(str(spec.name))
        load_ts = F.col("load_timestamp")
        is_new = load_ts <= utc_literal(cutoff)
        if previous_table:
            is_new &= load_ts > utc_literal(
                datetime.fromisoformat(previous_table.through)
            )
        _, snapshot = lake.snapshots(spec.name).committed() or (None, None)
        if snapshot and snapshot.load_timestamp > cutoff:
            raise LookupError(
                f"a later snapshot of {spec.name} has replaced what this round would show"
            )
        try:
            new_df = lake.read(spec.name, runs=lambda commits: commits.where(is_new))
        except NoCommittedBatchesError:
            return previous_table
        combined_df = (
            union_with_schema_evolution([previous.read(spec.name), new_df])
            if previous_table
            else new_df
        )
        if snapshot:
            combined_df = combined_df.where(
                F.col(LOAD_TS) >= utc_literal(snapshot.load_timestamp)
            )
        folder = self._data.fresh()
        get_last_run_rows(combined_df, spec.keys, recent=new_df).write.parquet(
            folder.path
        )
        return _MergedTable(
            folder.name, combined_df.schema.jsonValue(), as_utc(cutoff).isoformat()
        )

    def _release(self, version: int) -> Release | None:
        if not version:
            return None
        manifest = json.loads(self._published.file(version).read_text())
        tables = {
            name: _MergedTable(**entry) for name, entry in manifest["tables"].items()
        }
        return Release(manifest["round_no"], self._data, tables)


def get_tables_loaded_in_round(
    lake: Lake, tables: Sequence[TableName], start: datetime, end: datetime
) -> dict[TableName, datetime]:
    """Map each table whose last run in the round (including retries) succeeded to that run's start time."""
    load_ts = F.col("load_timestamp")
    runs = lake.ledger.read().where(
        load_ts.between(utc_literal(start), utc_literal(end))
    )
    outcomes = runs.where(
        F.concat_ws(".", *TABLE_KEY_COLUMNS).isin(list(map(str, tables)))
    ).groupBy(*TABLE_KEY_COLUMNS)
    outcomes = outcomes.agg(
        F.max(F.struct(load_ts, succeeded().alias("is_success"))).alias("last")
    )
    return {
        TableName(*name): last.load_timestamp
        for *name, last in outcomes.where("last.is_success").collect()
    }
