"""An isolated copy of the landed batches, manifests and ledger, for rewriting history safely."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.operators.audit import RUN_ID
from lakeferry.operators.committed import filter_committed_rows
from lakeferry.operators.joins import union_all
from lakeferry.session import new_workspace
from lakeferry.storage.folders import (
    partition_folder_name,
    read_partition_folders,
    write_partition_folders,
)
from lakeferry.storage.lake import Lake
from lakeferry.storage.ledger import conform_to_ledger_schema
from lakeferry.storage.location import Location
from lakeferry.storage.moves import RowAction, for_each_row, move_all
from lakeferry.storage.stored_table import StoredTable

BATCH_COLUMN = "lakeferry_batch"

_SCHEMA_FILE = "batch-schema.json"


class WorkingCopy:
    """Stores each batch as a partition under ``batches``, so it can be quarantined or replaced independently.

    A new copy gets its own workspace, so it only deletes files that it created. It maintains an index of
    every batch it has ever held, which lets executors locate batch folders without a full directory listing.
    """

    def __init__(
        self,
        landed: DataFrame,
        ledger_df: DataFrame,
        manifests: DataFrame | None = None,
    ) -> None:
        schema = landed.withColumn(BATCH_COLUMN, batch_key(F.col(RUN_ID))).schema
        self._attach(new_workspace(landed.sparkSession, "working-copy"), schema, None)
        self.write_batches(landed, self.batches)
        self._index.replace(_select_batch_keys(landed, RUN_ID).distinct())
        self.ledger.replace(ledger_df)
        if manifests is not None:
            self.manifests.replace(manifests)
        (self.folder / _SCHEMA_FILE).write_text(schema.json())

    @classmethod
    def open(cls, folder: Location, remove_fn: Callable[[str], None]) -> WorkingCopy:
        """Open a fully written copy that an earlier process left in ``folder``, to resume its work.

        The library never deletes another process's files, so folder deletion is delegated to ``remove_fn``.
        """
        copy = cls.__new__(cls)
        copy._attach(
            folder,
            StructType.fromJson(json.loads((folder / _SCHEMA_FILE).read_text())),
            remove_fn,
        )
        if not copy._index.exists():
            copy._index.replace(
                union_all(
                    [
                        copy.read_batches(root).select(BATCH_COLUMN)
                        for root in copy.places()
                    ]
                ).distinct()
            )
        return copy

    def places(self) -> list[Location]:
        """Return the existing batch root folders: ``batches`` and, after a rollback, ``quarantine``."""
        return [root for root in (self.batches, self.quarantine) if root.exists()]

    def read(self) -> DataFrame:
        """Return the rows of all committed batches, as readers of the table see them."""
        return filter_committed_rows(self.read_batches(), self.ledger.read()).drop(
            BATCH_COLUMN
        )

    def load(self, load_fn: Callable[[Lake], DataFrame]) -> DataFrame:
        """Run ``load_fn`` on a staging lake seeded with this copy's ledger, and commit the ledger rows it returns.

        The new batches and their manifests are moved into ``batches`` before the ledger commit.
        """
        with self.folder.staging() as staging_dir:
            lake = Lake.at(staging_dir)
            lake.ledger.append(self.ledger.read())
            runs = load_fn(lake)
            target_path = F.concat(
                F.lit(f"{self.batches.name}/{BATCH_COLUMN}="),
                batch_key(F.col("run_id")),
            )
            source_path = F.substr("landing_path", F.lit(len(self.folder.path) + 2))
            self._index.upsert(
                _select_batch_keys(runs.where("rows_loaded > 0"), "run_id")
            )
            move_all(
                self.folder, runs.where("rows_loaded > 0"), (source_path, target_path)
            )
        runs = runs.withColumn(
            "landing_path", F.concat(F.lit(f"{self.folder.path}/"), target_path)
        )
        self.ledger.upsert(conform_to_ledger_schema(runs))
        return runs

    def read_batches(self, folder: Location | None = None) -> DataFrame:
        """Read all rows under ``folder`` (``batches`` by default), including ``BATCH_COLUMN``."""
        return self.folder.spark.read.schema(self._schema).parquet(
            (folder or self.batches).path
        )

    def scan(
        self,
        root: Location,
        columns: Sequence[str] | None = None,
        runs: DataFrame | None = None,
    ) -> DataFrame:
        """Read the batches under ``root``, optionally pruned to ``columns`` and to the ``run_id`` values in ``runs``.

        A scalable :meth:`read_batches`: only the selected batches are opened, and the driver does no per-batch work.
        """
        fields = {
            field.name.lower(): field
            for field in self._schema
            if field.name != BATCH_COLUMN
        }
        schema = StructType(
            [fields[name] for name in dict.fromkeys(map(str.lower, columns or fields))]
        )
        return read_partition_folders(
            root,
            self._index.read() if runs is None else _select_batch_keys(runs, "run_id"),
            schema,
        )

    def write_batches(self, df: DataFrame, folder: Location) -> None:
        """Atomically write ``df`` to ``folder``, with one partition per run."""
        keyed_df = df.withColumn(BATCH_COLUMN, batch_key(F.col(RUN_ID)))
        with self.folder.staging() as staging_dir:
            write_partition_folders(keyed_df, BATCH_COLUMN, staging_dir)
            staging_dir.move_to(folder)

    def withdraw(self, runs: DataFrame) -> None:
        """Move each run's batch to ``quarantine`` on the executors, skipping missing or already moved batches."""
        self.quarantine.create_folder()
        key = batch_key(F.col("run_id"))
        source, target = (
            F.concat(F.lit(f"{root.name}/{BATCH_COLUMN}="), key)
            for root in (self.batches, self.quarantine)
        )
        move_all(
            self.folder,
            runs.select("run_id").distinct(),
            (source, target),
            optional=True,
        )

    def for_each_batch(self, runs: DataFrame, action: RowAction) -> None:
        """Call ``action`` on the executors with this copy's files and each run's row, plus its ``folder`` name."""
        for_each_row(
            self.folder,
            runs.withColumn(
                "folder",
                partition_folder_name(BATCH_COLUMN, batch_key(F.col("run_id"))),
            ),
            action,
        )

    def remove(self, folder: Location) -> None:
        """Permanently delete one of this copy's folders, if it exists."""
        if self._remove is None:
            folder.delete()
        elif folder.exists():
            self._remove(folder.path)

    def remove_leftovers(self) -> None:
        """Delete superseded versions of the manifests table and staging folders left by interrupted steps."""
        for folder in (*self.manifests.unused_folders(), *self.folder.drafts()):
            self.remove(folder)

    def _attach(
        self,
        folder: Location,
        schema: StructType,
        remove_fn: Callable[[str], None] | None,
    ) -> None:
        self.folder, self.batches, self.quarantine = (
            folder,
            folder / "batches",
            folder / "quarantine",
        )
        self.ledger, self.manifests = StoredTable(folder / "ledger"), StoredTable(
            folder / "manifests"
        )
        self._index = StoredTable(folder / "batch-index")
        self._schema = schema
        self._remove = remove_fn


def batch_key(run_id: Column) -> Column:
    """Hash a run ID into a key that is always safe to use as a folder name."""
    return F.substring(F.sha2(run_id, 256), 1, 32)


def _select_batch_keys(df: DataFrame, run_id_column: str) -> DataFrame:
    return df.select(batch_key(F.col(run_id_column)).alias(BATCH_COLUMN))
