"""Prebuilt streaming jobs that run against the stored ERP tables.

Each table is replayed into an input directory in micro-batches. After each delivery the job processes
all available data and stops, like a scheduled job, so every later batch restarts from the checkpoint.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from lakeferry import erp
from lakeferry.ingest.replay import Replay
from lakeferry.operators.audit import LOAD_TS, RUN_ID
from lakeferry.session import new_workspace, run_concurrently
from lakeferry.sources.inbox import TableReplay
from lakeferry.streaming.base import StreamingJob
from lakeferry.streaming.history import Type2History
from lakeferry.streaming.landing import StreamLanding
from lakeferry.streaming.monitors import HourlyArrivalStats, LedgerState
from lakeferry.streaming.release import CommittedRowBuffer
from lakeferry.streaming.sessions import Sessionizer
from lakeferry.streaming.upserts import DeduplicatedRows, CdcMirror, LatestCommittedRows

NUM_MICRO_BATCHES = 3
SESSION_GAP = timedelta(hours=36)
SENSOR_KEY_COLUMNS = ["tank_id", "sensor_id"]

# Arrival timestamp columns; each table has one of these.
ARRIVAL_COLUMNS = ("row_start", LOAD_TS, "load_timestamp")


def stream_land_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all sensor readings, including late ones, exactly once as ledger-tracked increments and return them."""
    replay = Replay.start(spark, data_dir)
    job = StreamLanding(
        new_workspace(spark, "reading-stream"), replay.lake, erp.READINGS
    )
    _feed_job(job, erp.read(spark, data_dir, "tank_reading"))
    return replay.landed(erp.READINGS).drop(LOAD_TS)


def stream_upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest committed row for each customer."""
    ledger_df = erp.read(spark, data_dir, "ingestion_ledger")
    job = LatestCommittedRows(
        new_workspace(spark, "customers"),
        ledger_df,
        erp.CUSTOMERS.keys,
        "modified_date",
    )
    return _feed_job(
        job,
        _read_landed_customers(
            spark, data_dir, *erp.CUSTOMER_ATTRIBUTES, "modified_date"
        ),
    ).read()


def stream_type2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an SCD Type 2 history of each customer's price tier and credit limit."""
    tracked_columns = ["tier_code", "credit_limit"]
    ledger_df = erp.read(spark, data_dir, "ingestion_ledger")
    job = Type2History(
        new_workspace(spark, "history"), ledger_df, erp.CUSTOMERS.keys, tracked_columns
    )
    return _feed_job(
        job, _read_landed_customers(spark, data_dir, *tracked_columns)
    ).read()


def stream_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the tank table from its row versions, including the deletes that watermark-based loads miss."""
    return _feed_job(
        CdcMirror(new_workspace(spark, "tanks"), erp.TANKS.keys),
        erp.read(spark, data_dir, "tank"),
    ).read()


def stream_dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by key, with corrections replacing earlier values."""
    job = DeduplicatedRows(
        new_workspace(spark, "readings"),
        erp.READINGS.keys,
        "row_start",
        prefer=["level_pct"],
    )
    readings_df = erp.read(spark, data_dir, "tank_reading").select(
        *erp.READINGS.keys, "level_pct", "row_start"
    )
    return _feed_job(job, readings_df).read()


def stream_hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late-arriving readings per event-time hour."""
    columns = ["reading_timestamp", "row_start", "level_pct"]
    job = HourlyArrivalStats(new_workspace(spark, "hours"), *columns)
    return _feed_job(
        job, erp.read(spark, data_dir, "tank_reading").select(columns)
    ).read()


def stream_sensor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's readings to expose reporting gaps longer than 36 hours."""
    job = Sessionizer(
        new_workspace(spark, "sessions"),
        SENSOR_KEY_COLUMNS,
        "reading_timestamp",
        SESSION_GAP,
    )
    readings_df = erp.read(spark, data_dir, "tank_reading").select(
        *SENSOR_KEY_COLUMNS, "reading_timestamp", "row_start"
    )
    return _feed_job(job, readings_df).read()


def stream_ledger_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger and maintain one row per table with its watermark and latest run status."""
    return _feed_job(
        LedgerState(new_workspace(spark, "tables")),
        erp.read(spark, data_dir, "ingestion_ledger"),
    ).read()


def stream_release_committed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit landed customer rows once their run's SUCCESS row arrives on the ledger stream."""
    job = CommittedRowBuffer(new_workspace(spark, "released"), erp.CUSTOMERS.keys)
    landed_df = _read_landed_customers(
        spark, data_dir, *erp.CUSTOMER_ATTRIBUTES, "modified_date"
    )
    return (
        _feed_job(job, landed_df, erp.read(spark, data_dir, "ingestion_ledger"))
        .read()
        .drop(LOAD_TS)
    )


def _read_landed_customers(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return erp.read(spark, data_dir, "landed_customer").select(
        "customer_id", *columns, RUN_ID, LOAD_TS
    )


def _feed_job[Job: StreamingJob](job: Job, *tables: DataFrame) -> Job:
    spark = job.folder.spark

    def create_replay(df: DataFrame) -> TableReplay:
        arrival_column = next(name for name in ARRIVAL_COLUMNS if name in df.columns)
        return TableReplay(
            df, arrival_column, new_workspace(spark, "feed"), NUM_MICRO_BATCHES
        )

    replays = run_concurrently(spark, create_replay, tables)
    streams = [replay.stream() for replay in replays]
    for batch_index in range(NUM_MICRO_BATCHES):
        for replay in replays:
            replay.deliver(batch_index)
        job.drain(*streams)
    return job
