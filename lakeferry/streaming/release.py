"""Buffer landed rows until their run is committed in the ledger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import quoted
from lakeferry.operators.audit import RUN_ID
from lakeferry.operators.joins import lookup, anti_join
from lakeferry.storage.ledger import succeeded
from lakeferry.storage.location import Location
from lakeferry.storage.stored_table import StoredTable
from lakeferry.streaming.base import StreamingJob


class CommittedRowBuffer(StreamingJob):
    """Emit each landed row exactly once, after both the row and its run's SUCCESS row have arrived.

    The commit delay is unbounded, so a stream-stream join would keep every row in the state store
    indefinitely, with all rows of a run in one partition. Pending rows are buffered in Parquet instead.
    A small table of runs bounds each micro-batch's lookback, which is normally short.
    """

    def __init__(self, folder: Location, keys: Sequence[str]) -> None:
        super().__init__(folder)
        self._identity = [*keys, RUN_ID]
        self._runs = StoredTable(folder / "runs", _merge_runs)
        self._waiting = StoredTable(folder / "waiting")
        self.table = StoredTable(folder / "table")

    def prepare(self, landed_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
        """Union both streams so that a single checkpoint covers them."""
        rows_df = landed_df.select(
            RUN_ID, F.struct(*map(quoted, landed_df.columns)).alias("row")
        )
        commits_df = ledger_df.where(succeeded()).selectExpr(
            f"run_id AS {RUN_ID}",
            "struct(rows_loaded AS batch_rows, last_watermark_value AS batch_watermark) AS commit",
        )
        return rows_df.unionByName(commits_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert runs, pending rows and released rows. A replay skips completed writes and recomputes the rest identically."""
        current_batch = F.lit(batch_id).cast("bigint")
        run_updates_df = batch_df.select(
            RUN_ID,
            "commit",
            F.when(F.col("commit").isNotNull(), current_batch).alias("committed_in"),
            current_batch.alias("first_in"),
            current_batch.alias("last_in"),
        )
        self._runs.upsert(run_updates_df, batch_id)
        committed_runs_df = self._runs.read().where(
            F.col("commit").isNotNull() & (F.col("last_in") == current_batch)
        )

        incoming_df = batch_df.where(F.col("row").isNotNull()).select("row.*")
        pending_df = lookup(
            incoming_df, committed_runs_df.select(RUN_ID), [RUN_ID], "left_anti"
        )
        self._waiting.upsert(pending_df.withColumn("batch_no", current_batch), batch_id)

        released_df = self._newly_released(incoming_df, committed_runs_df, batch_id)
        self.table.upsert(released_df.withColumn("batch_no", current_batch), batch_id)

    def read(self) -> DataFrame:
        """Return all released rows, each with its run's ``batch_rows`` and ``batch_watermark``."""
        return self.table.read().drop("batch_no")

    def _newly_released(
        self, incoming_df: DataFrame, committed_runs_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the incoming and buffered rows of this batch's committed runs that have not been released yet."""
        min_batch_id = committed_runs_df.agg(
            F.coalesce(F.min("first_in"), F.lit(batch_id))
        ).first()[0]

        def read_recent(table: StoredTable) -> DataFrame:
            return (
                table.read().where(F.col("batch_no") >= min_batch_id).drop("batch_no")
            )

        new_commits_df = committed_runs_df.where(
            F.col("committed_in") == batch_id
        ).select(RUN_ID)
        ready_df = lookup(
            read_recent(self._waiting), new_commits_df, [RUN_ID], "left_semi"
        ).unionByName(incoming_df)
        ready_df = lookup(
            ready_df, committed_runs_df.select(RUN_ID, "commit.*"), [RUN_ID], "inner"
        ).dropDuplicates(self._identity)
        return (
            anti_join(ready_df, read_recent(self.table), self._identity)
            if self.table.exists()
            else ready_df
        )


def _merge_runs(rows: DataFrame) -> DataFrame:
    """Return one row per run with its commit and the batches in which it was committed, first seen and last seen."""
    return rows.groupBy(RUN_ID).agg(
        F.max("commit").alias("commit"),
        F.min("committed_in").alias("committed_in"),
        F.min("first_in").alias("first_in"),
        F.max("last_in").alias("last_in"),
    )
