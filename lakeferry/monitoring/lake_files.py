"""Audit the files in a lake against the ledger.

These functions operate on a file listing with ``file_path``, ``size_bytes``, ``modified_at`` and, for
manifests, ``file_text``. ``manifest_name`` is the manifest's path relative to its batch folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.paths import INCREMENT_MARKER, parent_folder
from lakeferry.functions.strict_json import (
    is_present,
    json_integer,
    json_string,
    json_time,
    parse_object,
)
from lakeferry.functions.times import utc_literal
from lakeferry.operators.joins import lookup
from lakeferry.operators.latest import latest_per_key
from lakeferry.operators.watermark import count_rows
from lakeferry.storage.lake import Lake
from lakeferry.storage.ledger import TABLE_KEY_COLUMNS, succeeded, get_table_watermarks
from lakeferry.storage.listing import list_landing_files
from lakeferry.storage.manifest import MANIFEST_FIELDS, MANIFEST_FILE, TIME_SEPARATORS


def parse_typed_manifests(files_df: DataFrame, manifest_name: str) -> DataFrame:
    """Return each manifest's raw text and twelve typed fields. An invalid value nulls only its own field."""
    fields = [_extract_manifest_field(key).alias(key) for key in MANIFEST_FIELDS]
    return _parse_manifest_json(files_df, manifest_name).select(
        "file_path", "is_readable", *fields, "file_text"
    )


def check_manifests(
    files_df: DataFrame, ledger_df: DataFrame, manifest_name: str
) -> DataFrame:
    """Return the first manifest-to-ledger mismatch for each non-empty committed batch folder, or ``ok``."""
    commits_df = ledger_df.where(succeeded() & (F.col("rows_loaded") > 0))
    commits_df = commits_df.select(
        "landing_path",
        "load_timestamp",
        "run_id",
        "rows_loaded",
        "last_watermark_value",
    )
    expected_df = latest_per_key(
        commits_df, ["landing_path"], ["load_timestamp", "run_id"]
    )
    actual_df = _parse_manifest_json(files_df, manifest_name).select(
        batch_folder(manifest_name).alias("landing_path"),
        "is_readable",
        is_present(F.col("raw.new_watermark")).alias("has_watermark"),
        *(
            _extract_manifest_field(key).alias(f"stated_{key}")
            for key in ("run_id", "rows_loaded", "new_watermark")
        ),
    )
    verdict = F.expr("""CASE WHEN is_readable IS NULL THEN 'no_manifest'
                WHEN NOT is_readable THEN 'unreadable'
                WHEN NOT stated_run_id <=> run_id THEN 'wrong_run'
                WHEN NOT stated_rows_loaded <=> rows_loaded THEN 'wrong_count'
                WHEN stated_new_watermark = last_watermark_value THEN 'ok'
                WHEN NOT has_watermark AND last_watermark_value IS NULL THEN 'ok'
                ELSE 'wrong_watermark' END""")
    return expected_df.join(actual_df, "landing_path", "left").select(
        "landing_path", "run_id", verdict.alias("verdict")
    )


def derive_watermarks_from_manifests(
    files_df: DataFrame, ledger_df: DataFrame, manifest_name: str
) -> DataFrame:
    """Derive each table's watermark from its manifests alone and compare it with the ledger's.

    Manifests don't record whether their run was committed, so an orphan batch can make the derived watermark too high.
    """
    manifests_df = parse_typed_manifests(files_df, manifest_name).select(
        *TABLE_KEY_COLUMNS, "new_watermark"
    )
    recovered_df = manifests_df.groupBy(*TABLE_KEY_COLUMNS).agg(
        count_rows().alias("manifests"),
        F.max("new_watermark").alias("recovered_watermark"),
    )
    # Drop null table keys after aggregating, with a predicate Spark can't push down, to avoid parsing the JSON again.
    valid_df = recovered_df.where(
        F.when(F.concat(*TABLE_KEY_COLUMNS).isNotNull(), F.col("manifests")) > 0
    )
    ledger_watermarks_df = get_table_watermarks(ledger_df).withColumnRenamed(
        "watermark", "ledger_watermark"
    )
    joined_df = valid_df.join(ledger_watermarks_df, TABLE_KEY_COLUMNS, "full").fillna(
        {"manifests": 0}
    )
    return joined_df.withColumn(
        "agrees", F.col("recovered_watermark").eqNullSafe(F.col("ledger_watermark"))
    )


def list_orphan_folders(
    files_df: DataFrame, ledger_df: DataFrame, manifest_name: str, older_than: datetime
) -> DataFrame:
    """List incremental folders with no SUCCESS row, setting ``can_delete`` if all files predate ``older_than``."""
    folder_stats_df = (
        _filter_increment_files(files_df, manifest_name)
        .groupBy("folder")
        .agg(
            count_rows().alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.bool_or(_is_manifest(manifest_name)).alias("has_manifest"),
            F.max("modified_at").alias("newest_file_at"),
        )
    )
    ledger_folders = ledger_df.groupBy(F.col("landing_path").alias("folder"))
    ledger_folders = ledger_folders.agg(F.bool_or(succeeded()).alias("is_committed"))
    orphans_df = folder_stats_df.join(ledger_folders, "folder", "left").where(
        "is_committed IS NOT TRUE"
    )
    return orphans_df.select(
        "folder",
        F.when(F.col("is_committed").isNull(), "unrecorded")
        .otherwise("failed")
        .alias("cause"),
        *folder_stats_df.columns[1:],
        (F.col("newest_file_at") < utc_literal(older_than)).alias("can_delete"),
    )


def deletable_files(
    files_df: DataFrame, orphans_df: DataFrame, manifest_name: str
) -> DataFrame:
    """Return the files in orphan folders flagged ``can_delete``. Deletion is left to the storage owner."""
    batch_files_df = _filter_increment_files(files_df, manifest_name).select(
        "file_path", "size_bytes", "folder"
    )
    return lookup(
        batch_files_df,
        orphans_df.where("can_delete").select("folder"),
        ["folder"],
        "left_semi",
    )


def audit_lake(lake: Lake, orphan_cutoff: datetime) -> DataFrame:
    """Audit the stored files of a lake written by this library, returning one ``finding`` per batch folder.

    The finding is the manifest check result, or ``orphan`` for an uncommitted folder older than ``orphan_cutoff``.
    """
    files_df = list_landing_files(lake.root)
    ledger_df = lake.ledger.read().where(
        F.col("landing_path").startswith(f"{lake.root.path}/")
    )
    verdicts_df = check_manifests(files_df, ledger_df, MANIFEST_FILE).selectExpr(
        "landing_path", "verdict AS finding"
    )
    orphans_df = list_orphan_folders(
        files_df, ledger_df, MANIFEST_FILE, orphan_cutoff
    ).where("can_delete")
    return verdicts_df.unionByName(
        orphans_df.selectExpr("folder AS landing_path", "'orphan' AS finding")
    )


def batch_folder(manifest_name: str) -> Column:
    """Return the batch folder that a listed file belongs to."""
    path = F.col("file_path")
    manifest_batch_folder = F.left(path, F.length(path) - len(f"/{manifest_name}"))
    return F.when(_is_manifest(manifest_name), manifest_batch_folder).otherwise(
        parent_folder(path)
    )


def _is_manifest(manifest_name: str) -> Column:
    return F.col("file_path").endswith(f"/{manifest_name}")


def _filter_increment_files(files_df: DataFrame, manifest_name: str) -> DataFrame:
    return files_df.withColumn("folder", batch_folder(manifest_name)).where(
        F.col("folder").contains(INCREMENT_MARKER)
    )


def _parse_manifest_json(files_df: DataFrame, manifest_name: str) -> DataFrame:
    return (
        files_df.where(_is_manifest(manifest_name))
        .withColumn("raw", parse_object(F.col("file_text"), MANIFEST_FIELDS))
        .withColumn("is_readable", F.col("raw").isNotNull())
    )


def _extract_manifest_field(key: str) -> Column:
    raw_value = F.col("raw")[key]
    if key in TIME_SEPARATORS:
        return json_time(raw_value, TIME_SEPARATORS[key])
    return (
        json_integer(raw_value)
        if MANIFEST_FIELDS[key] == "bigint"
        else json_string(raw_value)
    )
