"""Monitoring jobs for the ERP's ingestion ledger and lake file listing."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry import erp
from lakeferry.functions.secrets import count_secrets, redact
from lakeferry.monitoring.forecast import forecast_volumes
from lakeferry.monitoring.lake_files import (
    check_manifests,
    deletable_files,
    list_orphan_folders,
    parse_typed_manifests,
    derive_watermarks_from_manifests,
)
from lakeferry.monitoring.risk import estimate_failure_risk
from lakeferry.monitoring.runs import (
    freshness,
    find_outages,
    rank_failure_causes,
    totals,
    detect_volume_anomalies,
)
from lakeferry.monitoring.templates import group_errors
from lakeferry.monitoring.watermarks import (
    audit_watermarks,
    repair_watermarks,
    summarize_watermarks,
)
from lakeferry.session import new_workspace
from lakeferry.storage.folder_ledger import FolderLedger
from lakeferry.storage.stored_table import StoredTable, split_and_store

logger = logging.getLogger(__name__)

# Manifests in the lake listing are identified by erp.MANIFEST_NAME.

STALE_AFTER = timedelta(days=2)
RECOVERY_WINDOW = timedelta(hours=1)
# An orphan folder newer than this may belong to a run that is still in progress.
ORPHAN_GRACE_PERIOD = timedelta(days=7)
# Models are tested on the last week, and fitted on everything before it.
TEST_FROM = erp.EXPORTED_AT - timedelta(days=7)


def last_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark that each table's next incremental load would start from."""
    return summarize_watermarks(_ledger(spark, data_dir))


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each table was last loaded, whether it is stale, and how many days it has missed."""
    yesterday = (erp.EXPORTED_AT - timedelta(days=1)).date()
    return freshness(_ledger(spark, data_dir), erp.EXPORTED_AT - STALE_AFTER, yesterday)


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up runs, failures and loaded rows by day and table name, by day, and overall."""
    return totals(_ledger(spark, data_dir))


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the error classes, and report how often the table recovered within an hour."""
    return rank_failure_causes(_ledger(spark, data_dir), RECOVERY_WINDOW)


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's periods of consecutive failed runs, with the time to recovery."""
    return find_outages(_ledger(spark, data_dir))


def flag_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incremental runs whose row count differs from the previous seven runs by more than a factor of eight."""
    return detect_volume_anomalies(_ledger(spark, data_dir))


def audit_ledger_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find watermarks that are in the future, regressed, or were carried over to a different column."""
    return audit_watermarks(_ledger(spark, data_dir), erp.CLOCK_TOLERANCE)


def repair_future_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the ledger without future watermarks, and list the stalled tables that this unblocks."""
    repaired_ledger = FolderLedger(new_workspace(spark, "repaired-ledger"))
    return repair_watermarks(
        _ledger(spark, data_dir), repaired_ledger, erp.CLOCK_TOLERANCE
    )


def redact_ledger_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a redacted copy of the ledger for sharing, and return its error messages with their secret counts."""
    redacted_ledger = FolderLedger(new_workspace(spark, "redacted-ledger"))
    redacted_ledger.append(
        _ledger(spark, data_dir).withColumn(
            "error_message", redact(F.col("error_message"))
        )
    )
    errors_df = (
        redacted_ledger.read()
        .where("error_message IS NOT NULL")
        .select("run_id", "load_status", "error_message")
        .distinct()
    )
    return errors_df.withColumn("secrets", count_secrets(F.col("error_message")))


def group_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group recurring failures by mining templates from the error messages."""
    return group_errors(_ledger(spark, data_dir), new_workspace(spark, "templates"))


def forecast_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the row count of each incremental run in the last week, and store the model and baseline errors."""
    workspace = new_workspace(spark, "forecast")
    forecast = forecast_volumes(_ledger(spark, data_dir), TEST_FROM, workspace)
    logger.info(
        "forecast errors: %s",
        StoredTable(workspace / "errors").replace(forecast.errors).first().asDict(),
    )
    return forecast.predictions


def predict_run_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the failure risk of each run in the last week, and store the evaluation metrics."""
    workspace = new_workspace(spark, "risk")
    estimate = estimate_failure_risk(_ledger(spark, data_dir), TEST_FROM, workspace)
    logger.info(
        "risk quality: %s",
        StoredTable(workspace / "quality").replace(estimate.quality).first().asDict(),
    )
    return estimate.risks


def parse_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store readable manifests in a typed table, quarantine the rest with their raw text, and return both."""
    manifests_df = parse_typed_manifests(_files(spark, data_dir), erp.MANIFEST_NAME)
    is_readable = F.col("is_readable")
    manifests_df = manifests_df.withColumn(
        "file_text", F.when(~is_readable, F.col("file_text"))
    )
    workspace = new_workspace(spark, "manifests")
    readable_table = StoredTable(workspace / "readable")
    quarantine_table = StoredTable(workspace / "quarantine")
    return split_and_store(
        manifests_df, is_readable, readable_table, quarantine_table
    ).drop("file_text")


def reconcile_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every non-empty committed batch has a manifest that matches the ledger."""
    return check_manifests(
        _files(spark, data_dir), _ledger(spark, data_dir), erp.MANIFEST_NAME
    )


def recover_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild watermarks from the manifests alone, as if the ledger were lost, and store them with the ledger's."""
    recovered_df = derive_watermarks_from_manifests(
        _files(spark, data_dir), _ledger(spark, data_dir), erp.MANIFEST_NAME
    )
    return StoredTable(new_workspace(spark, "recovered-watermarks")).replace(
        recovered_df
    )


def find_orphan_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the incremental batch folders of failed or crashed runs, and store a list of the deletable files."""
    files_df = _files(spark, data_dir)
    workspace = new_workspace(spark, "orphans")
    orphans_df = list_orphan_folders(
        files_df,
        _ledger(spark, data_dir),
        erp.MANIFEST_NAME,
        erp.EXPORTED_AT - ORPHAN_GRACE_PERIOD,
    )
    orphans_df = StoredTable(workspace / "folders").replace(orphans_df)
    StoredTable(workspace / "deletable-files").replace(
        deletable_files(files_df, orphans_df, erp.MANIFEST_NAME)
    )
    return orphans_df


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return erp.read(spark, data_dir, "ingestion_ledger")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return erp.read(spark, data_dir, "landing_file")
