"""Roll back a table's loads to a point in time across all its schemas, and reload them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import column
from lakeferry.functions.times import utc_literal
from lakeferry.ingest.many_schemas import ingest_entries, build_shared_table_entries
from lakeferry.maintenance.working_copy import WorkingCopy
from lakeferry.model import FAILED, FULL, INCREMENTAL, Run, SharedTable
from lakeferry.operators.audit import RUN_ID
from lakeferry.operators.joins import lookup
from lakeferry.operators.watermark import count_rows
from lakeferry.storage.lake import Lake
from lakeferry.storage.ledger import deduplicate_runs, matches_shared_table, succeeded


def roll_back(
    working_copy: WorkingCopy, table: SharedTable, since: datetime
) -> DataFrame:
    """Revoke the table's runs at or after ``since`` and move their batches to the ``quarantine`` folder.

    The ledger is updated first and readers only see committed runs, so the rows disappear and the
    watermarks revert atomically. Calling this again resumes an interrupted rollback. Returns
    ``revoked_runs``, ``withdrawn_rows`` and the required ``reload_type`` per ``source_schema``. A
    revoked snapshot has already overwritten the previous one, so it requires a full reload.
    """
    reason = f"Revoked: loads since {since.isoformat()} were rolled back"
    should_revoke = (
        matches_shared_table(table)
        & succeeded()
        & (F.col("load_timestamp") >= utc_literal(since))
    )
    revoked_values = {
        "load_status": F.lit(FAILED),
        "last_watermark_value": F.lit(None),
        "error_message": F.lit(reason),
    }
    updates = {
        name: F.when(should_revoke, value).otherwise(F.col(name))
        for name, value in revoked_values.items()
    }
    ledger_df = working_copy.ledger.replace(
        working_copy.ledger.read().withColumns(updates)
    )
    revoked_df = ledger_df.where(
        matches_shared_table(table) & (F.col("error_message") == reason)
    )
    revoked_df = deduplicate_runs(revoked_df, "load_type", "rows_loaded")

    working_copy.withdraw(revoked_df)
    quarantined = working_copy.scan(
        working_copy.quarantine, [RUN_ID], revoked_df
    ).groupBy(F.col(RUN_ID).alias("run_id"))
    quarantined = quarantined.agg(count_rows().alias("rows"))
    needs_full_reload = F.bool_or(
        (F.col("load_type") == FULL) & (F.col("rows_loaded") > 0)
    )
    by_schema = lookup(revoked_df, quarantined, ["run_id"]).groupBy("source_schema")
    return by_schema.agg(
        count_rows().alias("revoked_runs"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("withdrawn_rows"),
        F.when(needs_full_reload, FULL).otherwise(INCREMENTAL).alias("reload_type"),
    )


def reload_rolled_back_schemas(
    lake: Lake,
    source_df: DataFrame,
    table: SharedTable,
    rollback_df: DataFrame,
    run: Run,
) -> DataFrame:
    """Reload each schema in ``rollback_df`` once, using its ``reload_type``, and return the new ledger rows."""
    entries_df = build_shared_table_entries(rollback_df, table, F.col("reload_type"))
    return ingest_entries(
        lake,
        source_df,
        column(table.schema_column),
        entries_df,
        [table.watermark_column],
        run,
    )
