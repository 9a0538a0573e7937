"""Exactly-once delivery of a table's committed increments to the downstream layer."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.model import INCREMENTAL, TableName
from lakeferry.storage.lake import Lake, NoCommittedBatchesError
from lakeferry.storage.location import Location
from lakeferry.storage.stored_table import StoredTable

PULL_NO = "pull_no"


class IncrementalFeed:
    """A table stored in ``folder``, to which each pull appends the increments committed since the previous pull.

    Progress is tracked as a set of consumed runs rather than a timestamp, so runs that commit out of
    order are not missed. A pull first records the runs it claims and then appends their rows. Each step
    is atomic, and a pull interrupted between the two is completed by the next one.
    """

    def __init__(self, lake: Lake, table: TableName, folder: Location) -> None:
        self._lake = lake
        self._table = table
        self._rows = StoredTable(folder / "rows")
        self._taken = StoredTable(folder / "taken")

    def pull(self, pull_no: int | None = None) -> int:
        """Append new increments and return the pull number, which defaults to the next in sequence.

        Passing a past pull number claims no new runs. Only the new increments' data files are read.
        """
        last_pull_no = self._taken.last_batch() or 0
        if last_pull_no:
            self._append(last_pull_no)
        pull_no = last_pull_no + 1 if pull_no is None else pull_no
        if pull_no > last_pull_no:
            self._taken.upsert(
                self.waiting_runs().withColumn(PULL_NO, F.lit(pull_no)), pull_no
            )
            self._append(pull_no)
        return pull_no

    def waiting_runs(self) -> DataFrame:
        """Return the ``run_id`` of each committed increment not yet claimed by a pull."""
        commits_df = self._lake.ledger.commits(self._table).where(
            f"load_type = '{INCREMENTAL}' AND rows_loaded > 0"
        )
        runs_df = commits_df.select("run_id").distinct()
        return (
            runs_df.join(self._taken.read(), "run_id", "left_anti")
            if self._taken.exists()
            else runs_df
        )

    def read(self) -> DataFrame:
        """Return all pulled rows with their audit columns and ``pull_no``. Columns missing from a batch are null."""
        if not self._rows.exists():
            raise NoCommittedBatchesError(
                f"no increment of {self._table} has been pulled"
            )
        return self._rows.read()

    def _append(self, pull_no: int) -> None:
        if self._rows.has_batch(pull_no):
            return
        claimed_runs_df = self._taken.read().where(F.col(PULL_NO) == pull_no)
        with suppress(NoCommittedBatchesError):
            batch_df = self._lake.read(
                self._table,
                runs=lambda commits_df: commits_df.join(
                    claimed_runs_df, "run_id", "left_semi"
                ),
            )
            if PULL_NO in map(str.lower, batch_df.columns):
                raise ValueError(
                    f"{self._table} has a column {PULL_NO}, which the feed would overwrite"
                )
            self._rows.upsert(batch_df.withColumn(PULL_NO, F.lit(pull_no)), pull_no)
