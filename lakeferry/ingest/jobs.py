"""Built-in ingestion jobs for the ERP tables.

Each job builds its own lake in a new workspace by replaying a schedule of loads against the
exported table histories, and returns the resulting data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry import erp
from lakeferry.erp import LOAD_DATES
from lakeferry.functions.times import MICROSECOND, utc_literal
from lakeferry.ingest.load import (
    ingest_full,
    ingest_incremental,
    ingest_table,
    write_table,
)
from lakeferry.ingest.many_schemas import ingest_schemas
from lakeferry.ingest.replay import Replay, build_numbered_runs
from lakeferry.ingest.strategies import (
    backfill,
    catch_up,
    ingest_up_to_start,
    ingest_with_overlap,
)
from lakeferry.ingest.table_list import ingest_tables, require_success
from lakeferry.model import FULL, Run, TableName, TableSpec
from lakeferry.monitoring.lake_files import parse_typed_manifests
from lakeferry.operators.audit import RUN_ID, add_audit_columns, with_ingestion_date
from lakeferry.operators.committed import filter_committed_rows
from lakeferry.operators.joins import lookup
from lakeferry.operators.search import count_earlier
from lakeferry.operators.watermark import count_rows
from lakeferry.session import new_workspace, run_concurrently
from lakeferry.sources.base import FrameSource
from lakeferry.sources.history import HistorySource
from lakeferry.sources.local import create_local_dataframe
from lakeferry.sources.slices import slice_number
from lakeferry.storage.folder_ledger import FolderLedger
from lakeferry.storage.lake import Lake
from lakeferry.storage.ledger import (
    TABLE_KEY_COLUMNS,
    OvertakenError,
    committed_watermark,
    get_schema_watermarks,
    succeeded,
)
from lakeferry.storage.listing import list_landing_files
from lakeferry.storage.manifest import MANIFEST_FILE, read_manifests

LATE_READING_OVERLAP = timedelta(hours=24)
CATCH_UP_BATCHES = 10
REPORTED_WEEK = (datetime(2025, 3, 10), datetime(2025, 3, 17))
LEDGER_CUTOFFS = (datetime(2025, 3, 11), datetime(2025, 3, 21), datetime(2025, 3, 31))


def ingest_full_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two full loads of the delivery lines and return the second snapshot, which replaces the first."""
    spec = replace(erp.DELIVERY_LINES, load_type=FULL, watermark_column=None)
    return _replay_loads(spark, data_dir, spec, [LOAD_DATES[0], LOAD_DATES[2]])


def ingest_first_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load of the customer table. With no watermark yet, the first increment contains every row."""
    return with_ingestion_date(
        _replay_loads(spark, data_dir, erp.CUSTOMERS, [erp.EXPORTED_AT])
    )


def ingest_incremental_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tank table, which has updates and deletes, in four increments and return all landed rows."""
    return with_ingestion_date(_replay_loads(spark, data_dir, erp.TANKS, LOAD_DATES))


def ingest_incremental_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sensor readings in four increments. No rows are shuffled, so skew between tanks adds no cost."""
    return with_ingestion_date(_replay_loads(spark, data_dir, erp.READINGS, LOAD_DATES))


def ingest_full_then_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternate full and incremental loads of the addresses. Each snapshot sets the next increment's watermark."""
    replay = Replay.start(spark, data_dir)
    loads = (ingest_full, ingest_incremental, ingest_full, ingest_incremental)
    for load, run in zip(loads, build_numbered_runs(LOAD_DATES), strict=True):
        load(replay.lake, replay.source, erp.ADDRESSES, run)
    return replay.landed(erp.ADDRESSES)


def ingest_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six scheduled tables, two at a time, on two load dates and return the ledger."""
    replay = Replay.start(spark, data_dir)
    for load_date in LOAD_DATES[1:3]:
        outcomes = ingest_tables(
            replay.lake,
            replay.source,
            erp.SCHEDULED_TABLES,
            new_run=lambda start=load_date: Run(started_at=start),
        )
        require_success(outcomes)
    return replay.lake.ledger.read()


def ingest_resume_from_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from a copy of the existing ledger, loading each district's customers from its own watermark."""
    lake = Replay.start(spark, data_dir).lake
    lake.ledger.append(erp.read(spark, data_dir, "ingestion_ledger"))
    customers = spark.read.parquet(erp.get_table_path(data_dir, "fuel_customer"))
    runs = ingest_schemas(
        lake, customers, erp.DISTRICT_CUSTOMERS, Run(started_at=erp.EXPORTED_AT)
    )
    current_runs = lake.ledger.read().where(
        F.col("load_timestamp") == utc_literal(erp.EXPORTED_AT)
    )
    recorded = lookup(
        current_runs, runs.select("run_id", "previous_watermark"), ["run_id"], "inner"
    )
    return recorded.selectExpr(
        "source_schema AS district",
        "previous_watermark",
        "rows_loaded",
        "last_watermark_value",
    )


def ingest_with_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings with a one-day lookback to capture late rows and watermark ties, deduplicating by key."""
    replay = Replay.start(spark, data_dir)
    for run in build_numbered_runs(LOAD_DATES):
        ingest_with_overlap(
            replay.lake,
            replay.source,
            erp.READINGS,
            run,
            LATE_READING_OVERLAP,
            ["row_start", "level_pct"],
        )
    return replay.landed(erp.READINGS).select(
        *erp.READINGS.keys, "level_pct", "row_start", RUN_ID
    )


def ingest_with_upper_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the last four nightly loads of the readings, deferring future-dated rows, and return per-run metrics."""
    replay = Replay.start(spark, data_dir)
    dates = [erp.EXPORTED_AT - timedelta(days=days) for days in (3, 2, 1, 0)]
    results = [
        ingest_up_to_start(replay.lake, replay.source, erp.READINGS, run)
        for run in build_numbered_runs(dates)
    ]
    deferred_counts = create_local_dataframe(
        spark,
        "run_id string, held_back bigint",
        [(result.run.run_id, result.held_back) for result in results],
    )
    runs = replay.lake.ledger.read().join(deferred_counts, "run_id")
    return runs.select("run_id", "rows_loaded", "held_back", "last_watermark_value")


def backfill_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three regular loads, then backfill and return the readings they missed from 25 February to 14 March."""
    replay = Replay.start(spark, data_dir)
    for run in build_numbered_runs(LOAD_DATES[:3]):
        ingest_table(replay.lake, replay.source, erp.READINGS, run)
    run = Run("b1", erp.EXPORTED_AT)
    backfill(
        replay.lake,
        replay.source,
        erp.READINGS,
        run,
        datetime(2025, 2, 25),
        datetime(2025, 3, 15),
    )
    columns = replay.source.read(erp.READINGS, run).columns
    return replay.landed(erp.READINGS, run.run_id).select(*columns, RUN_ID)


def read_landed_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tanks in four increments and read one week's changes, scanning only batches that overlap that week."""
    replay = Replay.start(spark, data_dir)
    spec = erp.TANKS
    for run in build_numbered_runs(LOAD_DATES):
        ingest_table(replay.lake, replay.source, spec, run)
    schema = add_audit_columns(replay.source.read(spec, run), spec, run).schema
    return replay.lake.read_period(
        spec.name, spec.watermark_column, *REPORTED_WEEK, if_empty=schema
    )


def catch_up_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backlog of readings in about ten batches and return each batch's row count and watermark."""
    lake = Replay.start(spark, data_dir).lake
    readings = spark.read.parquet(erp.get_table_path(data_dir, "tank_reading"))
    timestamp_count = readings.agg(F.count("reading_timestamp")).first()[0]
    batch_size = max(math.ceil(timestamp_count / CATCH_UP_BATCHES), 1)
    results = catch_up(lake, FrameSource(readings), erp.READINGS, batch_size)
    run_order = create_local_dataframe(
        spark,
        "round_no int, run_id string",
        enumerate((result.run.run_id for result in results), start=1),
    )
    return (
        lake.ledger.read()
        .join(run_order, "run_id")
        .select("round_no", "rows_loaded", "last_watermark_value")
    )


def write_batch_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental loads and one full load of the tanks, and return the stored batch manifests."""
    replay = Replay.start(spark, data_dir)
    noon = timedelta(hours=12)
    *incremental_runs, full_run = build_numbered_runs(
        [
            LOAD_DATES[0],
            LOAD_DATES[1] + noon,
            LOAD_DATES[1] + noon,
            LOAD_DATES[2] + noon,
        ]
    )
    for run in incremental_runs:
        ingest_incremental(replay.lake, replay.source, erp.TANKS, run)
    ingest_full(replay.lake, replay.source, erp.TANKS, full_run)
    manifests = read_manifests(spark, replay.lake.batch_folders(erp.TANKS.name))
    return manifests.withColumn("landing_path", replay.lake.relative_path())


def restamp_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the landed customers as the source of a new run, overwriting their audit columns with the new lineage."""
    spec = TableSpec(
        TableName(erp.CATALOG, "stage", "landed_customer"), "customer_id", FULL
    )
    run = Run("r9", erp.EXPORTED_AT + timedelta(hours=6, minutes=30))
    return add_audit_columns(erp.read(spark, data_dir, "landed_customer"), spec, run)


def append_to_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the run history into a new ledger: older rows in one append, the rest from two concurrent writers."""
    history = erp.read(spark, data_dir, "ingestion_ledger")
    is_older = F.col("load_timestamp") < utc_literal(LOAD_DATES[1])
    folder = new_workspace(spark, "ledger")
    FolderLedger(folder).append(history.where(is_older))
    newer_runs = history.where(~is_older)
    splits = [newer_runs.where(succeeded()), newer_runs.where(~succeeded())]
    run_concurrently(spark, lambda df: FolderLedger(folder).append(df), splits)
    return FolderLedger(folder).read()


def checkpoint_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the run history into a new ledger by period, and report each table's checkpoint and tail row counts.

    The second period is appended while the first checkpoint is in progress. The second checkpoint is written twice.
    """
    history, folder = erp.read(spark, data_dir, "ingestion_ledger"), new_workspace(
        spark, "ledger"
    )
    history = count_earlier(
        history,
        "period",
        F.col("load_timestamp"),
        [ts - MICROSECOND for ts in LEDGER_CUTOFFS],
    )
    first, second, third, fourth = (
        history.where(F.col("period") == period) for period in range(4)
    )
    splits = [first.where(slice_number(["run_id"], 3) == bucket) for bucket in range(3)]
    run_concurrently(spark, lambda df: FolderLedger(folder).append(df), splits)

    pending_checkpoint = FolderLedger(folder).write_checkpoint()
    FolderLedger(folder).append(second)
    FolderLedger(folder).publish_checkpoint(pending_checkpoint)
    FolderLedger(folder).append(third)
    FolderLedger(folder).write_checkpoint()
    FolderLedger(folder).checkpoint()
    FolderLedger(folder).append(fourth)

    checkpoint_df, tail_df = FolderLedger(folder).read_parts()
    ledger_df = checkpoint_df.withColumn("is_folded", F.lit(True)).union(
        tail_df.withColumn("is_folded", F.lit(False))
    )
    is_checkpointed = F.col("is_folded")
    return ledger_df.groupBy(*TABLE_KEY_COLUMNS).agg(
        F.count_if(is_checkpointed).alias("checkpoint_rows"),
        F.count_if(~is_checkpointed).alias("tail_rows"),
        F.max(
            F.when(is_checkpointed & succeeded(), F.col("last_watermark_value"))
        ).alias("checkpoint_watermark"),
        committed_watermark().alias("watermark"),
    )


def fence_overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings with a duplicate trigger, then with out-of-order commits, and report each run's outcome."""
    folder = new_workspace(spark, "lake")
    source = HistorySource(spark, data_dir)
    start_times = [
        LOAD_DATES[0],
        LOAD_DATES[0],
        LOAD_DATES[1],
        LOAD_DATES[1] + timedelta(days=1),
        LOAD_DATES[2],
    ]
    r1, r2, r3, r4, r5 = build_numbered_runs(start_times)
    previous_watermarks = []
    for overlapping_runs, commit_order in (
        ([r1, r2], [r1, r2]),
        ([r3, r4], [r4, r3]),
        ([r5], [r5]),
    ):
        pending_writes = {
            run: write_table(Lake.at(folder), source, erp.READINGS, run)
            for run in overlapping_runs
        }
        for run in commit_order:
            previous_watermarks.append(
                (run.run_id, pending_writes[run].result.previous_watermark)
            )
            with suppress(OvertakenError):
                pending_writes[run].commit()
    replay = Replay(Lake.at(folder), source)
    visible = (
        replay.landed(erp.READINGS)
        .groupBy(F.col(RUN_ID).alias("run_id"))
        .agg(count_rows().alias("visible_rows"))
    )
    watermark_df = create_local_dataframe(
        spark, "run_id string, previous_watermark timestamp_ntz", previous_watermarks
    )
    runs = (
        replay.lake.ledger.read()
        .join(watermark_df, "run_id")
        .join(visible, "run_id", "left")
    )
    return runs.fillna({"visible_rows": 0}).select(
        "run_id",
        "load_status",
        "previous_watermark",
        "rows_loaded",
        "last_watermark_value",
        "visible_rows",
    )


def fence_district_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all-district and single-district customer loads concurrently, and report committed rows per district.

    The two loads share only the lake's folders. A load rejected by a commit conflict is retried once.
    """
    folder = new_workspace(spark, "lake")
    table = erp.DISTRICT_CUSTOMERS
    customers = erp.read(spark, data_dir, "fuel_customer")
    district = customers.agg(F.min("district")).first()[0] or erp.SCHEMA
    spec = replace(erp.CUSTOMERS, name=TableName(table.catalog, district, table.table))
    district_source = FrameSource(customers.where(F.col("district") == district))

    def run_with_retry(load: Callable[[Lake], object]) -> None:
        try:
            load(Lake.at(folder))
        except OvertakenError:
            load(Lake.at(folder))

    loads = [
        lambda lake: ingest_schemas(lake, customers, table),
        lambda lake: ingest_table(lake, district_source, spec),
    ]
    run_concurrently(spark, run_with_retry, loads)
    lake = Lake.at(folder)
    reader = spark.read.schema(erp.SCHEMAS["landed_customer"])
    landed = reader.parquet(
        *([lake.root.path] if lake.root.exists() else []), recursiveFileLookup=True
    )
    visible = filter_committed_rows(landed, lake.ledger.read()).groupBy("district")
    visible = visible.agg(
        count_rows().alias("visible_rows"), F.count_distinct(RUN_ID).alias("batches")
    )
    return visible.join(
        get_schema_watermarks(lake.ledger.read(), table).toDF("district", "watermark"),
        "district",
    )


def snapshot_all_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two nightly full loads of every district's customers and summarize each snapshot from its manifest."""
    lake = Lake.at(new_workspace(spark, "lake"))
    table = erp.DISTRICT_CUSTOMERS
    customers = erp.read(spark, data_dir, "fuel_customer")
    for load_date in (erp.EXPORTED_AT - timedelta(days=1), erp.EXPORTED_AT):
        ingest_schemas(lake, customers, table, Run(started_at=load_date), FULL)
    manifests = parse_typed_manifests(list_landing_files(lake.root), MANIFEST_FILE)
    return manifests.selectExpr(
        "source_schema AS district", "load_timestamp", "rows_loaded", "new_watermark"
    )


def summarize_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings incrementally on every load date and return each run's row count and latest reading time."""
    return (
        ingest_incremental_readings(spark, data_dir)
        .groupBy(F.col(RUN_ID).alias("run_id"), "ingestion_date")
        .agg(
            count_rows().alias("rows_landed"),
            F.max("reading_timestamp").alias("newest_reading"),
        )
    )


def _replay_loads(
    spark: SparkSession, data_dir: str, spec: TableSpec, start_times: Sequence[datetime]
) -> DataFrame:
    replay = Replay.start(spark, data_dir)
    for run in build_numbered_runs(start_times):
        ingest_table(replay.lake, replay.source, spec, run)
    return replay.landed(spec)
