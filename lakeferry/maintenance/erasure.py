"""Delete rows from a lake by key, rewriting only the affected batches."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.strict_json import set_json_integer
from lakeferry.maintenance.working_copy import WorkingCopy
from lakeferry.monitoring.lake_files import parse_typed_manifests
from lakeferry.operators.audit import RUN_ID
from lakeferry.operators.joins import lookup, salted_lookup
from lakeferry.operators.watermark import count_rows
from lakeferry.storage.ledger import succeeded
from lakeferry.storage.location import Location
from lakeferry.storage.manifest import MANIFEST_FILE
from lakeferry.storage.moves import FileClient, RowAction, execute_moves
from lakeferry.storage.stored_table import StoredTable


def purge_rows(
    lake: WorkingCopy, requests: DataFrame, keys: Sequence[str], manifest_name: str
) -> None:
    """Delete every row matching ``requests`` on ``keys``, and update ``rows_loaded`` in the ledger and manifests.

    Batches quarantined by a rollback are included. If a batch ends up empty, its folder and manifests are
    deleted. Watermarks are unchanged. The retained rows and the plan are staged before anything is modified,
    and every later step is idempotent. An interruption therefore loses no data, and the next call completes
    the pending purge first, even on a reopened working copy. Erased rows are never written.
    """
    erasure_keys_df = (
        requests.select(*keys).dropna().distinct().withColumn("__erased", F.lit(True))
    )
    for location in lake.places():
        _purge_location(lake, location, erasure_keys_df, keys, manifest_name)
    lake.remove_leftovers()


def build_purge_report(
    lake: WorkingCopy, original_df: DataFrame, manifest_name: str
) -> DataFrame:
    """Report the action taken on each batch in ``original_df``, with its current ledger and manifest values."""

    def count_by_run(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(F.col(RUN_ID).alias("run_id")).agg(
            count_rows().alias(count_col)
        )

    ledger_stats = lake.ledger.read().where(succeeded()).groupBy("run_id")
    ledger_stats = ledger_stats.agg(
        F.max("rows_loaded").alias("ledger_rows_loaded"),
        F.max("last_watermark_value").alias("last_watermark_value"),
    )
    manifests_by_run = parse_typed_manifests(
        lake.manifests.read(), manifest_name
    ).groupBy("run_id")
    report_df = count_by_run(original_df, "rows_before")
    remaining_counts = count_by_run(lake.scan(lake.batches, [RUN_ID]), "rows_left")
    for stats_df in (
        remaining_counts,
        ledger_stats,
        manifests_by_run.agg(F.max("rows_loaded").alias("stated")),
    ):
        report_df = report_df.join(stats_df, "run_id", "left")
    return report_df.fillna({"rows_left": 0}).selectExpr(
        "run_id",
        "CASE rows_left WHEN rows_before THEN 'untouched' WHEN 0 THEN 'removed' ELSE 'rewritten' END AS action",
        "rows_before - rows_left AS rows_erased",
        "rows_left",
        "ledger_rows_loaded",
        "last_watermark_value",
        "stated AS manifest_rows_loaded",
    )


def _purge_location(
    lake: WorkingCopy,
    location: Location,
    erasure_keys_df: DataFrame,
    keys: Sequence[str],
    manifest_name: str,
) -> None:
    purges_dir = lake.folder / "purges" / location.name
    for previous_purge in purges_dir.children():
        _apply_staged_purge(lake, location, previous_purge, manifest_name)

    # Pre-aggregate by key so the join has no skew that would justify a second scan of the files.
    key_counts = (
        lake.scan(location, [RUN_ID, *keys])
        .groupBy(RUN_ID, *keys)
        .agg(count_rows().alias("__rows"))
    )
    erased_count = F.sum(F.when(F.col("__erased"), F.col("__rows")).otherwise(0))
    run_counts = lookup(key_counts, erasure_keys_df, keys).groupBy(
        F.col(RUN_ID).alias("run_id")
    )
    run_counts = run_counts.agg(
        erased_count.alias("erased"),
        (F.sum("__rows") - erased_count).alias("rows_left"),
    )
    folder = purges_dir / f"{len(purges_dir.children()):06d}"
    plan_df = StoredTable(folder / "plan").replace(run_counts.where("erased > 0"))
    affected_df = lake.scan(location, runs=plan_df.where("rows_left > 0"))
    lake.write_batches(
        salted_lookup(affected_df, erasure_keys_df, keys, "left_anti"),
        folder / "survivors",
    )
    _apply_staged_purge(lake, location, folder, manifest_name)


def _apply_staged_purge(
    lake: WorkingCopy, location: Location, folder: Location, manifest_name: str
) -> None:
    """Apply a purge whose retained rows are staged. A purge interrupted before that point has changed nothing."""
    staged_dir = folder / "survivors"
    replaced_dir = folder / "replaced"
    done_marker = folder / "done"
    if staged_dir.exists() and not done_marker.exists():
        plan_df = StoredTable(folder / "plan").read().select("run_id", "rows_left")
        if not plan_df.isEmpty():
            lake.ledger.replace(_correct_ledger_counts(lake.ledger.read(), plan_df))
            if lake.manifests.exists():
                lake.manifests.replace(
                    _correct_manifest_counts(
                        lake.manifests.read(), plan_df, manifest_name
                    )
                )
            relative_paths = (
                directory.path.removeprefix(f"{lake.folder.path}/")
                for directory in (location, staged_dir, replaced_dir)
            )
            lake.for_each_batch(plan_df, _make_batch_swap_action(*relative_paths))
        staged_dir.move_to(done_marker)
    lake.remove(replaced_dir)


def _make_batch_swap_action(
    live_dir: str, staged_dir: str, replaced_dir: str
) -> RowAction:
    """Build an action that swaps a batch for its staged rewrite. Renames never overwrite, so task retries lose no rows."""

    def swap_batch(client: FileClient, batch: dict[str, Any]) -> None:
        live_path, staged_path, replaced_path = (
            f"{directory}/{batch['folder']}"
            for directory in (live_dir, staged_dir, replaced_dir)
        )
        live_manifest = f"{live_path}/{MANIFEST_FILE}"
        staged_manifest = f"{staged_path}/{MANIFEST_FILE}"
        is_staged = client.exists(staged_path)
        if (
            is_staged
            and client.exists(live_manifest)
            and not client.exists(staged_manifest)
        ):
            manifest = json.loads(client.read_text(live_manifest)) | {
                "rows_loaded": batch["rows_left"]
            }
            client.write_text(staged_manifest, json.dumps(manifest) + "\n")
        if is_staged or batch["rows_left"] == 0:
            execute_moves(
                client, [{"source": live_path, "target": replaced_path}], optional=True
            )
        if is_staged:
            execute_moves(client, [{"source": staged_path, "target": live_path}])

    return swap_batch


def _correct_ledger_counts(ledger_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    corrected_count = F.coalesce(F.when(succeeded(), F.col("rows_left")), "rows_loaded")
    return (
        lookup(ledger_df, plan_df, ["run_id"])
        .withColumn("rows_loaded", corrected_count)
        .drop("rows_left")
    )


def _correct_manifest_counts(
    files_df: DataFrame, plan_df: DataFrame, manifest_name: str
) -> DataFrame:
    affected_df = lookup(
        parse_typed_manifests(files_df, manifest_name), plan_df, ["run_id"], "inner"
    ).select("file_path", "rows_left")
    updated_text = set_json_integer(
        F.col("file_text"), "rows_loaded", F.col("rows_left")
    )
    is_affected = F.col("rows_left").isNotNull()
    updates = {
        "file_text": F.when(is_affected, updated_text).otherwise(F.col("file_text")),
        "size_bytes": F.when(is_affected, F.octet_length(updated_text)).otherwise(
            F.col("size_bytes")
        ),
    }
    remaining_df = lookup(files_df, affected_df, ["file_path"]).where(
        "rows_left IS DISTINCT FROM 0"
    )
    return remaining_df.withColumns(updates).drop("rows_left")
