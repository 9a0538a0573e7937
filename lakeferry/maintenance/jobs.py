"""Predefined maintenance jobs for the ERP lake. Each runs on copies in a new workspace and never modifies its input."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry import erp
from lakeferry.curation.totals import RunningTotals
from lakeferry.ingest.load import ingest_table
from lakeferry.ingest.replay import Replay, build_numbered_runs
from lakeferry.maintenance.erasure import build_purge_report, purge_rows
from lakeferry.maintenance.reruns import find_due_entries, rerun_entries
from lakeferry.maintenance.retention import (
    archive_expired_runs,
    find_expired_files,
    classify_increments,
)
from lakeferry.maintenance.rollback import reload_rolled_back_schemas, roll_back
from lakeferry.maintenance.working_copy import WorkingCopy
from lakeferry.model import Run
from lakeferry.operators.joins import union_all
from lakeferry.session import materialize, new_workspace
from lakeferry.sources.schemas import DistrictCatalog
from lakeferry.storage.lake import Lake
from lakeferry.storage.ledger import get_schema_watermarks
from lakeferry.storage.stored_table import StoredTable

INCREMENT_RETENTION = timedelta(days=7)
STALE_AFTER = timedelta(days=2)
BAD_LOADS_SINCE = datetime(2025, 3, 10)


def expire_covered_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incremental load for retention, list the expired loads' files, and archive their ledger rows."""
    ledger_df = erp.read(spark, data_dir, "ingestion_ledger")
    files_df = erp.read(spark, data_dir, "landing_file")
    workspace = new_workspace(spark, "retention")
    classified_df = classify_increments(
        ledger_df, files_df, erp.MANIFEST_NAME, erp.EXPORTED_AT - INCREMENT_RETENTION
    )
    classified_df = materialize(classified_df, workspace / "verdicts")
    archive_expired_runs(
        ledger_df,
        classified_df,
        StoredTable(workspace / "archive"),
        StoredTable(workspace / "ledger"),
    )
    StoredTable(workspace / "files-to-delete").replace(
        find_expired_files(files_df, classified_df, erp.MANIFEST_NAME)
    )
    return classified_df.drop("landing_path")


def maintain_delivery_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery lines four times and return a snapshot of the daily totals per product after each load."""
    replay = Replay.start(spark, data_dir)
    spec = erp.DELIVERY_LINES
    dimensions = {
        "delivery_date": F.col("delivered_at").cast("date"),
        "product_id": F.col("product_id"),
    }
    measures = {
        "total_quantity": F.col("quantity").cast("decimal(20,1)"),
        "total_amount": (F.col("quantity") * F.col("unit_price")).cast("decimal(30,5)"),
    }
    totals = RunningTotals(
        new_workspace(spark, "delivery-totals"), spec.keys, dimensions, measures
    )
    snapshots = []
    for run_index, run in enumerate(build_numbered_runs(erp.LOAD_DATES)):
        ingest_table(replay.lake, replay.source, spec, run)
        totals.apply(replay.landed(spec, run.run_id), run_index)
        snapshots.append(totals.read().select(F.lit(run.run_id).alias("run_id"), "*"))
    return union_all(snapshots).withColumnRenamed("count", "line_count")


def purge_customer_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge customers with erasure requests from all landed batches, then read back and report on each batch."""
    landed_df = erp.read(spark, data_dir, "landed_customer")
    files_df = erp.read(spark, data_dir, "landing_file")
    manifests_df = files_df.where(F.col("file_path").endswith(f"/{erp.MANIFEST_NAME}"))
    working_copy = WorkingCopy(
        landed_df, erp.read(spark, data_dir, "ingestion_ledger"), manifests_df
    )
    purge_rows(
        working_copy,
        erp.read(spark, data_dir, "erasure_request"),
        erp.CUSTOMERS.keys,
        erp.MANIFEST_NAME,
    )
    return build_purge_report(working_copy, landed_df, erp.MANIFEST_NAME)


def rerun_failed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the configured tables whose last run failed or is over two days old, and return each run's outcome."""
    ledger_df = erp.read(spark, data_dir, "ingestion_ledger")
    due_df = find_due_entries(
        erp.read(spark, data_dir, "table_spec"),
        ledger_df,
        erp.EXPORTED_AT - STALE_AFTER,
    )
    lake = Lake.at(new_workspace(spark, "lake"))
    lake.ledger.append(ledger_df)
    outcomes_df = rerun_entries(
        lake, DistrictCatalog(spark, data_dir), due_df, Run(started_at=erp.EXPORTED_AT)
    )
    return outcomes_df.select(
        "spec_id", "reason", "load_status", "rows_loaded", "last_watermark_value"
    )


def roll_back_bad_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back every district's customer loads since 10 March, reload those districts, and summarize both steps."""
    table = erp.DISTRICT_CUSTOMERS
    working_copy = WorkingCopy(
        erp.read(spark, data_dir, "landed_customer"),
        erp.read(spark, data_dir, "ingestion_ledger"),
    )
    rolled_back_df = materialize(
        roll_back(working_copy, table, BAD_LOADS_SINCE),
        working_copy.folder / "rolled-back",
    )
    restored_ledger_df = working_copy.ledger.read()
    customers_df = erp.read(spark, data_dir, "fuel_customer")
    reloads_df = working_copy.load(
        lambda lake: reload_rolled_back_schemas(
            lake, customers_df, table, rolled_back_df, Run(started_at=erp.EXPORTED_AT)
        )
    )
    report_df = rolled_back_df.join(
        reloads_df.select("source_schema", "rows_loaded"), "source_schema"
    )
    for watermark_col, ledger_df in (
        ("restored_watermark", restored_ledger_df),
        ("new_watermark", working_copy.ledger.read()),
    ):
        report_df = report_df.join(
            get_schema_watermarks(ledger_df, table).toDF(
                "source_schema", watermark_col
            ),
            "source_schema",
        )
    report_cols = (
        "revoked_runs",
        "withdrawn_rows",
        "restored_watermark",
        "reload_type",
        "rows_loaded",
        "new_watermark",
    )
    return report_df.select(F.col("source_schema").alias("district"), *report_cols)
