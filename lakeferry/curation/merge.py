"""Merge landed batches and deduplicate them to one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import quoted
from lakeferry.functions.times import utc_literal
from lakeferry.model import FULL, TableName, split_keys
from lakeferry.operators.audit import (
    LANDING_ORDER,
    LOAD_TS,
    LOAD_TYPE,
    RUN_ID,
    SOURCE_TABLE,
)
from lakeferry.operators.copies import adds_shuffle, deduplicate_by_key
from lakeferry.operators.joins import lookup, salted_lookup
from lakeferry.operators.latest import latest_per_key
from lakeferry.operators.watermark import count_rows
from lakeferry.storage.lake import Lake, NoCommittedBatchesError
from lakeferry.storage.location import Location
from lakeferry.storage.manifest import read_manifest
from lakeferry.storage.stored_table import StoredTable


def merge_latest_records(
    committed_df: DataFrame, keys: Sequence[str], watermark_column: str
) -> DataFrame:
    """Return the latest record per key, by watermark and then by run, with the number of runs containing the key.

    If each run's rows are already co-located, as they can be after the ledger join, they are deduplicated
    by key and run and then counted. Otherwise that would shuffle full rows twice, so only the key and run
    columns are deduplicated, then unioned with the data as counter rows that sort below every real row.
    """
    order_by = [watermark_column, *LANDING_ORDER]
    deduped_df = deduplicate_by_key(committed_df, [*keys, RUN_ID], order_by)
    if not adds_shuffle(committed_df, deduped_df):
        return latest_per_key(deduped_df, keys, order_by, times_landed=count_rows())
    counters_df = (
        committed_df.select(*map(quoted, keys), RUN_ID)
        .distinct()
        .drop(RUN_ID)
        .withColumn("times_landed", F.lit(1))
    )
    combined_df = committed_df.unionByName(counters_df, allowMissingColumns=True)
    return latest_per_key(
        combined_df, keys, order_by, times_landed=F.sum("times_landed")
    )


def flag_deleted(
    committed_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    watermark_column: str,
) -> DataFrame:
    """Return the latest record per key, setting ``is_deleted`` for keys missing from ``source_df``.

    Only the key columns of ``source_df`` are read.
    """
    merged_df = latest_per_key(
        committed_df,
        keys,
        [watermark_column, *LANDING_ORDER],
        last_landed_at=F.max(LOAD_TS),
    )
    source_keys_df = (
        source_df.select(*map(quoted, keys))
        .distinct()
        .withColumn("__alive", F.lit(True))
    )
    flagged_df = lookup(merged_df, source_keys_df, keys, match_nulls=True).withColumn(
        "is_deleted", F.col("__alive").isNull()
    )
    return flagged_df.drop("__alive")


def get_table_as_of(
    committed_df: DataFrame, keys: Sequence[str], as_of: datetime
) -> DataFrame:
    """Reconstruct the table at load time ``as_of`` from each source's latest snapshot and subsequent increments.

    A snapshot supersedes all earlier rows from its source, which is how deletes are applied.
    """
    loaded_df = committed_df.where(F.col(LOAD_TS) <= utc_literal(as_of))
    snapshots_df = (
        loaded_df.where(F.col(LOAD_TYPE) == FULL)
        .groupBy(SOURCE_TABLE)
        .agg(F.max(LOAD_TS).alias("__snapshot_at"))
    )
    is_superseded = F.col(LOAD_TS) < F.col("__snapshot_at")
    active_df = salted_lookup(
        loaded_df, snapshots_df, [SOURCE_TABLE], "left_anti", where=is_superseded
    )
    return latest_per_key(active_df, keys, LANDING_ORDER)


def get_last_run_rows(
    committed_df: DataFrame, keys: Sequence[str], recent: DataFrame | None = None
) -> DataFrame:
    """Return all rows, including duplicates, from the latest run that loaded each key. Key matching is null-safe.

    If ``committed_df`` is already merged except for some new rows, pass them as ``recent`` to aggregate only those.
    """
    landing_order = F.struct(*LANDING_ORDER)
    last_runs_df = (
        (committed_df if recent is None else recent)
        .groupBy(*map(quoted, keys))
        .agg(F.max(landing_order).alias("__last"))
    )
    return salted_lookup(
        committed_df,
        last_runs_df,
        keys,
        "left_anti",
        match_nulls=True,
        where=landing_order < F.col("__last"),
    )


def merge_landed_table(
    lake: Lake, table_name: TableName, target: StoredTable
) -> DataFrame:
    """Write a landed table to ``target`` with one row per key, taken from the latest run that loaded the key.

    Works for any table: the primary key and watermark column are read from its latest manifest.
    """
    latest_batch = (
        lake.history(table_name)
        .orderBy(F.desc("load_timestamp"), F.desc("run_id"))
        .first()
    )
    if latest_batch is None:
        raise NoCommittedBatchesError(f"no batch of {table_name} has been committed")
    manifest = read_manifest(Location(lake.spark, latest_batch.path))
    keys = split_keys(manifest["pk_columns"])
    if not keys:
        raise ValueError(f"the manifest of {table_name} records no key to merge by")
    order_by = [*LANDING_ORDER, *filter(None, [manifest["watermark_column"]])]
    return target.replace(latest_per_key(lake.read(table_name), keys, order_by))


class UpsertedTable:
    """A stored table maintained by upserting one landed batch at a time.

    Each batch inserts new keys and replaces the entire row for existing keys. For duplicate keys within
    a batch, the row with the highest values in the ``prefer`` columns is kept.
    """

    def __init__(
        self, folder: Location, keys: Sequence[str], prefer: Sequence[str] = ()
    ) -> None:
        def merge(df: DataFrame) -> DataFrame:
            return latest_per_key(
                df,
                keys,
                [*LANDING_ORDER, *prefer],
                first_landing=F.min("first_landing"),
            )

        self._table = StoredTable(folder, merge)

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert a landed batch. Audit columns determine recency, so this is idempotent and order-independent."""
        self._table.upsert(
            batch_df.withColumn("first_landing", F.struct(*LANDING_ORDER))
        )

    def read(self) -> DataFrame:
        """Return one row per key, with the ids of the runs that inserted it and last updated it."""
        run_id_columns = {
            "first_run_id": F.col("first_landing")[RUN_ID],
            "last_run_id": F.col(RUN_ID),
        }
        return self._table.read().withColumns(run_id_columns).drop("first_landing")
