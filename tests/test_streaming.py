"""Tests for streaming jobs with out-of-order rows and a crash after a micro-batch has been written."""

import os
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lakeferry import erp
from lakeferry.operators.audit import LOAD_TS, RUN_ID
from lakeferry.sources.inbox import read_inbox
from lakeferry.sources.local import create_local_dataframe
from lakeferry.streaming import jobs
from lakeferry.streaming.history import Type2History
from lakeferry.streaming.landing import StreamLanding
from lakeferry.streaming.monitors import HourlyArrivalStats, LedgerState
from lakeferry.streaming.release import CommittedRowBuffer
from lakeferry.streaming.sessions import Sessionizer
from lakeferry.streaming.upserts import DeduplicatedRows, CdcMirror, LatestCommittedRows
from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    read_library_sql,
    collect_row_multiset,
)

CUSTOMER_COLUMNS = ["customer_id", *erp.CUSTOMER_ATTRIBUTES, "modified_date", RUN_ID]
READING_COLUMNS = [*erp.READINGS.keys, "level_pct", "row_start"]

# Maps each SQL definition to a job factory (taking a folder and the ledger) and the job's input tables and columns.
CASES = {
    "stream_upsert_customers": (
        lambda folder, ledger_df: LatestCommittedRows(
            folder, ledger_df, ["customer_id"], "modified_date"
        ),
        {"landed_customer": [*CUSTOMER_COLUMNS, LOAD_TS]},
    ),
    "stream_type2_history": (
        lambda folder, ledger_df: Type2History(
            folder, ledger_df, ["customer_id"], ["tier_code", "credit_limit"]
        ),
        {"landed_customer": ["*"]},
    ),
    "stream_apply_changes": (
        lambda folder, ledger_df: CdcMirror(folder, ["tank_id"]),
        {"tank": ["*"]},
    ),
    "stream_dedupe_readings": (
        lambda folder, ledger_df: DeduplicatedRows(
            folder, erp.READINGS.keys, "row_start", ["level_pct"]
        ),
        {"tank_reading": READING_COLUMNS},
    ),
    "stream_hourly_arrivals": (
        lambda folder, ledger_df: HourlyArrivalStats(
            folder, "reading_timestamp", "row_start", "level_pct"
        ),
        {"tank_reading": READING_COLUMNS},
    ),
    "stream_sensor_sessions": (
        lambda folder, ledger_df: Sessionizer(
            folder, jobs.SENSOR_KEY_COLUMNS, "reading_timestamp", jobs.SESSION_GAP
        ),
        {"tank_reading": READING_COLUMNS},
    ),
    "stream_ledger_state": (
        lambda folder, ledger_df: LedgerState(folder),
        {"ingestion_ledger": ["*"]},
    ),
    "stream_release_committed": (
        lambda folder, ledger_df: CommittedRowBuffer(folder, ["customer_id"]),
        {"landed_customer": CUSTOMER_COLUMNS, "ingestion_ledger": ["*"]},
    ),
}


def run_with_crash(make_job, input_dfs, folder):
    """Stream the inputs in three random splits, so duplicate rows can arrive in different micro-batches.

    The job crashes after writing the second batch but before Spark commits it to the checkpoint.
    """
    inboxes = [folder / f"inbox-{index}" for index in range(len(input_dfs))]
    streams = [
        read_inbox(inbox, df.schema)
        for inbox, df in zip(inboxes, input_dfs, strict=True)
    ]
    for split_no in range(3):
        for inbox, df in zip(inboxes, input_dfs, strict=True):
            df.coalesce(1).where(F.floor(F.rand(seed=7) * 3) == split_no).write.parquet(
                (inbox / str(split_no)).path
            )
        job = make_job()
        if split_no == 1:

            def apply_then_crash(batch_df, batch_no, original_apply=job.apply):
                original_apply(batch_df, batch_no)
                raise RuntimeError("crash")

            job.apply = apply_then_crash
            with pytest.raises(StreamingQueryException, match="crash"):
                job.drain(*streams)
        else:
            job.drain(*streams)
    # Drain again, since the restarted query may stop after replaying the interrupted batch.
    job.drain(*streams)
    return job


@pytest.mark.parametrize("name", CASES)
def test_result_is_unaffected_by_arrival_order_and_crashes(
    spark, rough_data, folder, name
):
    make_job, columns_by_table = CASES[name]
    ledger_df = erp.read(spark, rough_data, "ingestion_ledger")
    input_dfs = [
        erp.read(spark, rough_data, table).select(columns)
        for table, columns in columns_by_table.items()
    ]
    job = run_with_crash(lambda: make_job(folder / "job", ledger_df), input_dfs, folder)
    assert_matches_sql(job.read(), read_library_sql("streaming", name), rough_data)


def test_stream_lands_exactly_once_with_one_ledger_row_per_batch(
    spark, rough_data, folder, lake
):
    readings_df = erp.read(spark, rough_data, "tank_reading")
    run_with_crash(
        lambda: StreamLanding(folder / "job", lake, erp.READINGS), [readings_df], folder
    )
    landed_df = lake.read(erp.READINGS.name)
    assert_matches_sql(
        landed_df.drop(RUN_ID, LOAD_TS),
        read_library_sql("streaming", "streamed_readings"),
        rough_data,
    )
    ledger_rows = collect_row_multiset(lake.ledger.read(), "run_id", "rows_loaded")
    assert len(ledger_rows) == 3 and ledger_rows == collect_row_multiset(
        landed_df.groupBy(RUN_ID).count()
    )


@pytest.mark.parametrize("data", ["sample_data", "empty_data"])
def test_readings_stream_lands_all_rows(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(
        jobs.stream_land_readings(spark, data_dir).drop(RUN_ID),
        read_library_sql("streaming", "streamed_readings"),
        data_dir,
    )


def test_late_reading_in_file_with_old_mtime_merges_two_sessions(spark, folder):
    schema = "sensor int, taken timestamp_ntz"
    inbox = folder / "inbox"
    job = Sessionizer(folder / "job", ["sensor"], "taken", timedelta(days=2))
    stream = read_inbox(inbox, schema)
    create_local_dataframe(spark, schema, [(None, at(1)), (None, at(5))]).write.parquet(
        (inbox / "first").path
    )
    job.drain(stream)
    assert job.read().count() == 2
    create_local_dataframe(spark, schema, [(None, at(3))]).write.parquet(
        (inbox / "late").path
    )
    for file in Path(inbox.path, "late").iterdir():
        os.utime(file, (1e9, 1e9))
    job.drain(stream)
    assert collect_row_multiset(job.read()) == to_multiset([(None, at(1), at(5), 3)])
