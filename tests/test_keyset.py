"""Bounded batches by a stored cursor of stamp and key."""

from dataclasses import replace
from itertools import islice

import pytest

from lakeferry import (
    FolderLedger,
    FrameSource,
    Lake,
    OvertakenError,
    SpecError,
    TableName,
    TableSpec,
    ingest_by_cursor,
    ingest_table,
)
from lakeferry.ingest.keyset import get_last_cursor
from tests.support import (
    SimulatedCrash,
    at,
    to_multiset,
    collect_row_multiset,
    settings,
    make_timestamped_source,
)

TABLE_NAME = TableName("c", "s", "t")
SPEC = TableSpec(TABLE_NAME, "id", "incr", "modified")


def get_row_counts(results):
    return [result.rows_loaded for result in results]


def test_tied_timestamps_load_in_bounded_batches_and_resume_after_crash(spark, folder):
    class CrashingLedger(FolderLedger):
        def record_success(self, result):
            raise SimulatedCrash

    rows = [
        (7, None),
        (None, at(9, 2, 30)),
        *((key, at(9, 2, 30)) for key in range(-50, 48)),
        (-99, at(10)),
    ]
    source = make_timestamped_source(spark, *rows)
    lake = Lake.at(folder)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert get_row_counts(islice(ingest_by_cursor(lake, source, SPEC, 40), 1)) == [
            40
        ]
        with pytest.raises(SimulatedCrash):
            next(
                ingest_by_cursor(
                    replace(lake, ledger=CrashingLedger(lake.ledger.folder)),
                    source,
                    SPEC,
                    40,
                )
            )
        assert get_last_cursor(lake, TABLE_NAME).values == {
            "modified": "2025-03-09 02:30:00",
            "id": "-13",
        }
        assert get_row_counts(ingest_by_cursor(Lake.at(folder), source, SPEC, 40)) == [
            40,
            21,
        ]
    assert get_row_counts(ingest_by_cursor(lake, source, SPEC, 40)) == []
    assert collect_row_multiset(lake.read(TABLE_NAME), "id", "modified") == to_multiset(
        rows
    )


def test_cursor_round_trips_primitive_types(spark, lake):
    # Both instants are 01:30 in the session time zone, on the night daylight saving time ends.
    df = spark.sql(
        """SELECT timestamp('2025-11-02 0' || hour || ':30:00Z') AS modified, `a.b`, bytes, amount
           FROM VALUES (5, NULL, X'FF', 0.1), (5, '', X'', 0.1), (6, 'é', X'00', 0.1), (6, 'é', X'00', 0.1),
                       (6, 'é', X'00', 0.2) AS t(hour, `a.b`, bytes, amount)"""
    )
    spec = replace(SPEC, pk_columns="a.b, modified, bytes, amount")
    assert get_row_counts(ingest_by_cursor(lake, FrameSource(df), spec, 1)) == [
        1,
        1,
        2,
        1,
    ]
    with pytest.raises(SpecError, match="stored cursor"):
        next(
            ingest_by_cursor(
                lake, FrameSource(df), replace(spec, pk_columns="amount"), 1
            )
        )


def test_interleaving_regular_and_cursor_loads_loses_no_rows(spark, lake):
    rows = [(1, at(1)), (2, at(2)), (3, at(2)), (4, at(3)), (5, at(4))]
    ingest_table(lake, make_timestamped_source(spark, *rows[:1]), SPEC)
    next(ingest_by_cursor(lake, make_timestamped_source(spark, *rows[:4]), SPEC, 1))
    ingest_table(lake, make_timestamped_source(spark, *rows[:4]), SPEC)
    assert get_row_counts(
        ingest_by_cursor(lake, make_timestamped_source(spark, *rows), SPEC, 10)
    ) == [2]
    assert collect_row_multiset(lake.read(TABLE_NAME), "id", "modified") == to_multiset(
        rows
    )


def test_concurrent_job_with_stale_cursor_is_fenced(spark, lake):
    source = make_timestamped_source(spark, *((key, at(1)) for key in range(3)))
    slow_job = ingest_by_cursor(lake, source, SPEC, 1)
    next(slow_job)
    assert get_row_counts(ingest_by_cursor(lake, source, SPEC, 5)) == [2]
    with pytest.raises(OvertakenError):
        next(slow_job)
    assert lake.read(TABLE_NAME).count() == 3
