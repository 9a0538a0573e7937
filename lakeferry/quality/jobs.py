"""Built-in data quality jobs for the ERP tables and the landed customer data."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry import erp
from lakeferry.model import TableSpec
from lakeferry.operators.joins import union_all
from lakeferry.quality.coverage import (
    build_daily_sketches,
    estimate_rolling_distinct_counts,
)
from lakeferry.quality.keys import (
    check_primary_key,
    check_foreign_key,
    validate_for_merge,
)
from lakeferry.quality.losses import (
    compare_overlap_windows,
    count_missed_rows_by_run,
    build_run_schedule,
)
from lakeferry.quality.profile import profile_table
from lakeferry.quality.reconcile import reconcile_row_counts, compare_with_source
from lakeferry.quality.stamps import estimate_arrival_delays, check_change_timestamps
from lakeferry.session import new_workspace
from lakeferry.sources.history import current_rows
from lakeferry.storage.stored_table import StoredTable, split_and_store

# (child table, join key, parent table)
FOREIGN_KEYS = (
    ("tank", "customer_id", "fuel_customer"),
    ("customer_address", "customer_id", "fuel_customer"),
    ("delivery_line_item", "customer_id", "fuel_customer"),
    ("tank_reading", "tank_id", "tank"),
    ("delivery_line_item", "tank_id", "tank"),
    ("customer_address", "route_id", "delivery_route"),
    ("delivery_line_item", "product_id", "product_catalog"),
)
PROFILED_TABLES = ("tank", "customer_address", "delivery_line_item")

NIGHTLY_RUNS = build_run_schedule(datetime(2025, 2, 19), erp.EXPORTED_AT)
OVERLAP_HOURS = (0, 1, 6, 24, 72)
DELAY_PERCENTILES = (50, 90, 95, 99)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source table's declared primary key against its current rows, before a merge relies on it."""
    keys = {spec.name.table: spec.keys for spec in erp.SOURCE_TABLES}
    return _union_table_reports(
        {
            table: check_primary_key(_current(spark, data_dir, table), keys[table])
            for table in keys
        }
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current rows that reference a nonexistent customer, tank, route or product."""
    return union_all(
        [
            check_foreign_key(
                _current(spark, data_dir, child), _current(spark, data_dir, parent), key
            ).select(
                F.lit(child).alias("child_table"), F.lit(key).alias("child_column"), "*"
            )
            for child, key, parent in FOREIGN_KEYS
        ]
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of three source tables, to help choose keys, watermark columns and read partitioning."""
    return _union_table_reports(
        {
            table: profile_table(erp.read(spark, data_dir, table))
            for table in PROFILED_TABLES
        }
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the delivery lines that are safe to merge by key, quarantine the rest, and return both sets."""
    lines_df = _current(spark, data_dir, "delivery_line_item")
    spec = erp.DELIVERY_LINES
    validated_df = validate_for_merge(
        lines_df, spec.keys, spec.watermark_column, "row_start", erp.CLOCK_TOLERANCE
    )
    workspace = new_workspace(spark, "lines")
    clean_table = StoredTable(workspace / "clean")
    quarantine_table = StoredTable(workspace / "quarantine")
    return split_and_store(
        validated_df, F.col("reason").isNull(), clean_table, quarantine_table
    )


def audit_watermark_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """For tanks and addresses, count the deletes and the updates that the change timestamp fails to capture."""

    def audit_table(spec: TableSpec) -> DataFrame:
        history_df = erp.read(spark, data_dir, spec.name.table)
        return check_change_timestamps(
            history_df, spec.keys, spec.watermark_column, erp.CLOCK_TOLERANCE
        )

    return _union_table_reports(
        {spec.name.table: audit_table(spec) for spec in (erp.TANKS, erp.ADDRESSES)}
    )


def audit_skipped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that each nightly run with a strict watermark loads, and those it permanently misses."""
    missed_counts_df = count_missed_rows_by_run(
        erp.read(spark, data_dir, "tank_reading"), "reading_timestamp", NIGHTLY_RUNS
    )
    return missed_counts_df.withColumn(
        "run_start", F.col("run_start").cast("date")
    ).withColumnRenamed("run_start", "run_date")


def compare_lookback_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lookback windows for the nightly runs by the readings they would capture and the rows they would reload."""
    return compare_overlap_windows(
        erp.read(spark, data_dir, "tank_reading"),
        "reading_timestamp",
        NIGHTLY_RUNS,
        OVERLAP_HOURS,
    )


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delay from change timestamp to row visibility in four tables, to size a lookback window."""

    def estimate_delays(spec: TableSpec) -> DataFrame:
        return estimate_arrival_delays(
            erp.read(spark, data_dir, spec.name.table),
            spec.watermark_column,
            DELAY_PERCENTILES,
        )

    return _union_table_reports(
        {spec.name.table: estimate_delays(spec) for spec in erp.TABLES_WITH_HISTORY}
    )


def approx_reporting_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches of the reporting sensors, and use them to estimate daily and 7-day distinct counts."""
    readings_df = erp.read(spark, data_dir, "tank_reading")
    sketches_df = build_daily_sketches(
        readings_df, F.col("row_start").cast("date"), ["tank_id", "sensor_id"]
    )
    stored_df = StoredTable(new_workspace(spark, "sensor-days")).replace(sketches_df)
    return estimate_rolling_distinct_counts(stored_df, days=7).toDF(
        "arrival_date", "row_count", "day_sensors", "week_sensors"
    )


def reconcile_source_with_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers that differ between source and lake, and whether the next incremental run will fix each."""
    source_df = erp.read(spark, data_dir, "fuel_customer")
    landed_df = erp.read(spark, data_dir, "landed_customer")
    ledger_df = erp.read(spark, data_dir, "ingestion_ledger")
    return compare_with_source(
        source_df, landed_df, ledger_df, erp.DISTRICT_CUSTOMERS, "row_version"
    )


def reconcile_landed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each incremental customer batch's row count against the ledger to find missing rows, duplicates and orphans."""
    landed_df = erp.read(spark, data_dir, "landed_customer")
    ledger_df = erp.read(spark, data_dir, "ingestion_ledger")
    return reconcile_row_counts(landed_df, ledger_df, erp.DISTRICT_CUSTOMERS)


def _current(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return current_rows(erp.read(spark, data_dir, table))


def _union_table_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        [
            report_df.select(F.lit(table).alias("table_name"), "*")
            for table, report_df in reports.items()
        ]
    )
