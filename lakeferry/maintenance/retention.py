"""Expire incremental batches covered by a later snapshot and archive their ledger rows, preserving watermarks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.times import epoch_micros, utc_literal
from lakeferry.model import FULL, INCREMENTAL
from lakeferry.monitoring.lake_files import batch_folder, parse_typed_manifests
from lakeferry.operators.joins import lookup, salted_lookup
from lakeferry.operators.sequences import OrderedSequences, max_before
from lakeferry.operators.watermark import count_rows
from lakeferry.storage.ledger import (
    TABLE_KEY_COLUMNS,
    deduplicate_runs,
    succeeded,
    get_table_watermarks,
)
from lakeferry.storage.stored_table import StoredTable, split_and_store

EXPIRED = "expired"


class WatermarkMovedError(RuntimeError):
    """Archiving would change a table's watermark, so the remaining ledger must not be used."""


def classify_increments(
    ledger_df: DataFrame, files_df: DataFrame, manifest_name: str, keep_from: datetime
) -> DataFrame:
    """Return each committed incremental run with its file count, total size and retention ``verdict``.

    Runs at or after ``keep_from`` are ``recent``. An older run is ``expired`` if a later snapshot of its table
    reached its watermark, and ``needed`` otherwise. A snapshot only counts while its folder contains data
    and its own manifest, because the next full load overwrites it.
    """
    runs_df = deduplicate_runs(
        ledger_df.where(succeeded()),
        "load_type",
        "last_watermark_value",
        "landing_path",
    )
    has_data = F.col("file_path").endswith(".parquet") & (F.col("size_bytes") > 0)
    landing_path = batch_folder(manifest_name).alias("landing_path")
    folder_stats_df = files_df.groupBy(landing_path).agg(
        count_rows().alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.bool_or(has_data).alias("has_data"),
    )
    manifests_df = parse_typed_manifests(files_df, manifest_name).select(
        landing_path, "run_id"
    )
    runs_df = lookup(runs_df, folder_stats_df, ["landing_path"])
    snapshots_df = runs_df.where((F.col("load_type") == FULL) & F.col("has_data"))
    snapshots_df = lookup(
        snapshots_df, manifests_df, ["landing_path", "run_id"], "left_semi"
    )

    # Sort newest first, with incremental runs first on ties, so only strictly later snapshots precede each run.
    is_snapshot = F.col("load_type") == FULL
    events_df = runs_df.where(F.col("load_type") == INCREMENTAL).unionByName(
        snapshots_df
    )
    events_df = events_df.withColumns(
        {"age": -epoch_micros(F.col("load_timestamp")), "is_snapshot": is_snapshot}
    )
    timeline = OrderedSequences.of(
        events_df, TABLE_KEY_COLUMNS, ["age", "is_snapshot", "run_id"]
    )
    coverage_df = timeline.scan(
        covered_to=max_before(F.when(is_snapshot, F.col("last_watermark_value")))
    ).rows
    verdict = (
        F.when(F.col("load_timestamp") >= utc_literal(keep_from), "recent")
        .when(F.col("covered_to") >= F.col("last_watermark_value"), EXPIRED)
        .otherwise("needed")
    )
    size_columns = (
        F.coalesce(name, F.lit(0)).alias(name) for name in ("file_count", "total_bytes")
    )
    return coverage_df.where(~is_snapshot).select(
        "run_id",
        *TABLE_KEY_COLUMNS,
        "load_timestamp",
        verdict.alias("verdict"),
        *size_columns,
        "landing_path",
    )


def find_expired_files(
    files_df: DataFrame, verdicts_df: DataFrame, manifest_name: str
) -> DataFrame:
    """Return the files in folders whose runs have all expired. Deletion is left to the storage owner."""
    expired_df = (
        verdicts_df.groupBy("landing_path")
        .agg(F.every(F.col("verdict") == EXPIRED).alias("may_go"))
        .where("may_go")
    )
    batch_files_df = files_df.select(
        "file_path", "size_bytes", batch_folder(manifest_name).alias("landing_path")
    )
    return lookup(batch_files_df, expired_df, ["landing_path"], "left_semi")


def archive_expired_runs(
    ledger_df: DataFrame,
    verdicts_df: DataFrame,
    archive_table: StoredTable,
    remaining_table: StoredTable,
) -> None:
    """Split the ledger rows, unmodified, into archive and remaining tables, and verify that no watermark changed."""
    expired_df = verdicts_df.where(F.col("verdict") == EXPIRED).select(
        "run_id", F.col("run_id").alias("__expired")
    )
    flagged_df = salted_lookup(ledger_df, expired_df, ["run_id"])
    split_and_store(
        flagged_df,
        F.col("__expired").isNotNull(),
        archive_table,
        remaining_table,
        drop=["__expired"],
    )
    before_df, after_df = (
        get_table_watermarks(df).dropna(subset="watermark")
        for df in (ledger_df, remaining_table.read())
    )
    if changed_row := before_df.subtract(after_df).first():
        raise WatermarkMovedError(
            f"the watermark of {'.'.join(changed_row[:3])} would move"
        )
