"""Compact small incremental batches into fewer, larger files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.model import INCREMENTAL
from lakeferry.operators.audit import LOAD_TYPE, with_ingestion_date
from lakeferry.operators.copies import drop_duplicate_rows
from lakeferry.storage.stored_table import StoredTable


def compact_by_date(committed_df: DataFrame, target: StoredTable) -> DataFrame:
    """Write incremental rows without exact duplicates, partitioned by ingestion date, and return the stored table.

    Audit columns are preserved. The rebalance hint produces a single file for a small partition and
    splits a large one across as many tasks as needed.
    """
    incremental_df = with_ingestion_date(
        drop_duplicate_rows(committed_df.where(F.col(LOAD_TYPE) == INCREMENTAL))
    )
    return target.replace(
        incremental_df.hint("rebalance", "ingestion_date"),
        partition_by=["ingestion_date"],
    )
