"""Timeouts and retry delays when ingesting a list of tables."""

import time
from datetime import timedelta
from threading import Event

import pytest

from lakeferry import (
    FolderLedger,
    Lake,
    Retries,
    Source,
    SpecError,
    TableName,
    TableSpec,
    TimeLimitError,
    ingest_table,
    ingest_tables,
    ingest_within,
)
from lakeferry.ingest import deadlines
from tests.support import to_multiset, list_data_files, collect_row_multiset

SECOND = timedelta(seconds=1)


def spec(table, **options):
    return TableSpec(TableName("c", "s", table), "id", "full", **options)


class SlowSource(Source):
    """A source whose single task sleeps for the number of seconds given by the table name."""

    def __init__(self, spark):
        self._spark = spark

    def read(self, spec, run):
        sleep_expr = (
            f"java_method('java.lang.Thread', 'sleep', id + {spec.name.table}000L)"
        )
        return self._spark.range(0, 1, 1, 1).where(f"{sleep_expr} IS NOT NULL")


def test_timed_out_table_is_cancelled_and_recorded_while_others_finish(spark, lake):
    specs = [spec("3600", time_limit=2 * SECOND), spec("4"), spec("0")]
    outcomes = ingest_tables(
        lake, SlowSource(spark), specs, retries=Retries(1, timedelta(0))
    )

    assert [outcome.status for outcome in outcomes] == ["FAILED", "SUCCESS", "SUCCESS"]
    timeout_row = ("3600", "TimeLimitError: c.s.3600 was cancelled after 2 seconds")
    ledger_rows = collect_row_multiset(
        lake.ledger.read(), "source_table", "error_message"
    )
    assert ledger_rows == to_multiset(
        [timeout_row, timeout_row, ("4", None), ("0", None)]
    )
    assert len(list_data_files(lake.root)) == 2 and lake.recover() == []
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    assert not list(spark.sparkContext.statusTracker().getActiveStageIds())


def test_load_hanging_outside_spark_is_abandoned_and_cannot_commit_later(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(deadlines, "GRACE", timedelta(0))
    # Disable job cancellation, or the load would never reach the commit that should be rejected.
    monkeypatch.setattr(deadlines, "_cancel_until_done", lambda *args: None)
    resume_load, load_finished = Event(), Event()

    def hang_then_load(*args):
        resume_load.wait(60)
        try:
            return ingest_table(*args)
        finally:
            load_finished.set()

    with pytest.raises(TimeLimitError):
        ingest_within(
            SECOND / 10, lake, SlowSource(spark), spec("0"), load=hang_then_load
        )
    resume_load.set()
    assert load_finished.wait(60)
    assert collect_row_multiset(lake.ledger.read(), "load_status") == to_multiset(
        [["FAILED"]]
    ) and not list_data_files(lake.root)


def test_timeout_during_commit_records_single_success_row(spark, lake, monkeypatch):
    commit_started = Event()
    timed_out = Event()
    original_wait = deadlines.wait

    class SlowLedger(FolderLedger):
        def record_success(self, result):
            commit_started.set()
            timed_out.wait(60)
            super().record_success(result)

    monkeypatch.setattr(
        deadlines,
        "wait",
        lambda *args: commit_started.wait(60) and original_wait(*args),
    )
    monkeypatch.setattr(deadlines, "_cancel_until_done", lambda *args: timed_out.set())
    slow_lake = Lake(lake.root, SlowLedger(lake.ledger.folder))
    assert (
        ingest_within(SECOND / 100, slow_lake, SlowSource(spark), spec("0")).rows_loaded
        == 1
    )
    assert collect_row_multiset(lake.ledger.read(), "load_status") == to_multiset(
        [["SUCCESS"]]
    )


def test_retry_delay_does_not_occupy_a_concurrency_slot(lake):
    attempts = []

    def fail_first_attempt(lake, source, spec, run):
        attempts.append((spec.name.table, time.monotonic()))
        if len(attempts) == 1:
            raise ConnectionError("down")

    specs = [spec("a"), spec("b"), spec("c")]
    ingest_tables(
        lake,
        SlowSource(None),
        specs,
        concurrency=1,
        retries=Retries(1, SECOND),
        load=fail_first_attempt,
    )
    assert [table for table, _ in attempts] == ["a", "b", "c", "a"]
    assert attempts[-1][1] - attempts[0][1] >= 1


def test_specs_for_same_table_run_sequentially(lake):
    running_specs, concurrent_counts = set(), []

    def load(lake, source, spec, run):
        running_specs.add(spec)
        time.sleep(0.2)
        concurrent_counts.append(len(running_specs))
        running_specs.remove(spec)

    ingest_tables(
        lake,
        SlowSource(None),
        [spec("a"), TableSpec(spec("a").name, "id", "incr", "modified")],
        load=load,
    )
    assert concurrent_counts == [1, 1]


def test_from_entry_parses_and_validates_time_limit():
    entry = {
        "source_catalog": "c",
        "source_schema": "s",
        "source_table": "t",
        "pk_columns": "",
        "load_type": "full",
    }
    assert (
        TableSpec.from_entry(entry | {"time_limit_seconds": " 90"}).time_limit
        == 90 * SECOND
    )
    for invalid_value in ("0", "soon", -1):
        with pytest.raises(SpecError):
            TableSpec.from_entry(entry | {"time_limit_seconds": invalid_value})
