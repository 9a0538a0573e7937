from dataclasses import replace

import pytest

from lakeferry import Run, RunResult, TableName, TableSpec, ingest_full, ingest_table
from lakeferry.curation.releases import ReleaseStore
from lakeferry.storage.location import Location
from tests.support import (
    SimulatedCrash,
    at,
    to_multiset,
    list_data_files,
    corrupt_files,
    make_timestamped_source,
)

ORDERS_SPEC = TableSpec(TableName("c", "s", "orders"), "id", "incr", "modified")
LINES_SPEC = replace(ORDERS_SPEC, name=TableName("c", "s", "lines"))
ALL_SPECS = [ORDERS_SPEC, LINES_SPEC]


def load_tables_for_day(lake, day, *ids, specs=ALL_SPECS, load=ingest_table):
    for spec in specs:
        load(
            lake,
            make_timestamped_source(lake.spark, *((key, at(day)) for key in ids)),
            spec,
            Run(started_at=at(day)),
        )


def collect_id_day_pairs(release, spec):
    return to_multiset(
        (row.id, row.modified.day) for row in release.read(spec.name).collect()
    )


def test_round_with_failed_load_is_not_published_until_retry_succeeds(lake, folder):
    releases = ReleaseStore(folder / "releases")
    load_tables_for_day(lake, 1, 1, 2, 2, None)
    assert releases.latest() is None and releases.publish(lake, ALL_SPECS, 1, at(1))
    first_release = releases.latest()
    corrupt_files(list_data_files(lake.root))

    load_tables_for_day(lake, 2, 1, 1, None, specs=[ORDERS_SPEC])
    lake.ledger.record_failure(
        RunResult(LINES_SPEC, Run(started_at=at(2)), "/lake"), "Error: text"
    )
    assert (
        not releases.publish(lake, ALL_SPECS, 2, at(2), at(3))
        and releases.latest().round_no == 1
    )
    load_tables_for_day(lake, 3, specs=[LINES_SPEC])
    load_tables_for_day(lake, 4, 9)
    assert releases.publish(lake, ALL_SPECS, 2, at(2), at(3))

    assert collect_id_day_pairs(releases.latest(), ORDERS_SPEC) == to_multiset(
        [(1, 2), (1, 2), (2, 1), (2, 1), (None, 2)]
    )
    assert (
        collect_id_day_pairs(releases.latest(), LINES_SPEC)
        == collect_id_day_pairs(first_release, ORDERS_SPEC)
        == to_multiset([(1, 1), (2, 1), (2, 1), (None, 1)])
    )


def test_publish_is_atomic_and_idempotent(lake, folder, monkeypatch):
    releases_dir = folder / "releases"
    load_tables_for_day(lake, 1, 1)
    ReleaseStore(releases_dir).publish(lake, ALL_SPECS, 1, at(1))
    load_tables_for_day(lake, 2, 2, load=ingest_full)

    def simulate_crash(*args):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "write_text", simulate_crash)
        ReleaseStore(releases_dir).publish(lake, ALL_SPECS, 2, at(2))
    assert [
        collect_id_day_pairs(ReleaseStore(releases_dir).latest(), spec)
        for spec in ALL_SPECS
    ] == [to_multiset([(1, 1)])] * 2
    assert len(ReleaseStore(releases_dir).unused_folders()) == 2

    ReleaseStore(releases_dir).publish(lake, ALL_SPECS, 2, at(2))
    files_before = list_data_files(releases_dir)
    assert all(
        ReleaseStore(releases_dir).publish(lake, ALL_SPECS, round_no, at(round_no))
        for round_no in (2, 1)
    )
    assert [
        collect_id_day_pairs(ReleaseStore(releases_dir).latest(), spec)
        for spec in ALL_SPECS
    ] == [to_multiset([(2, 2)])] * 2
    assert list_data_files(releases_dir) == files_before
