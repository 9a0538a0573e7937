"""Tests that the last committed snapshot survives any failure of the next full load."""

import shutil
from contextlib import suppress
from dataclasses import replace
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lakeferry import (
    FolderLedger,
    Lake,
    Location,
    OvertakenError,
    Run,
    SharedTable,
    TableName,
    TableSpec,
    ingest_schemas,
    ingest_table,
    write_table,
)
from lakeferry.ingest import many_schemas
from lakeferry.operators.audit import RUN_ID
from lakeferry.session import new_workspace
from lakeferry.sources.local import create_local_dataframe
from lakeferry.storage.manifest import read_manifest
from tests.support import (
    SimulatedCrash,
    at,
    to_multiset,
    list_data_files,
    collect_row_multiset,
    make_timestamped_source,
)

TABLE_NAME = TableName("c", "_s/*", "t")
SPEC = TableSpec(TABLE_NAME, "id", "full")
SHARED_TABLE = SharedTable("c", "t", "tenant", "id", "modified")


def load(lake, run_no):
    return ingest_table(
        lake,
        make_timestamped_source(lake.spark, (run_no, None)),
        SPEC,
        Run(f"r{run_no}", at(run_no)),
    )


def read_run_ids_on_disk(root):
    return {
        run_id
        for file in list_data_files(root)
        for run_id in pq.ParquetFile(file).read()[RUN_ID].to_pylist()
    }


def get_modification_times(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder.path).rglob("*")}


def crash_at_step(patch, step):
    """Simulate a crash by making the ``step``-th file system change, and every later one, raise instead of running."""
    step_counter = count(1)

    def inject_crash(operation):
        def wrapper(*args):
            if next(step_counter) >= step:
                raise SimulatedCrash
            return operation(*args)

        return wrapper

    for method_name in ("write_bytes", "move_to", "delete"):
        patch.setattr(
            Location, method_name, inject_crash(getattr(Location, method_name))
        )


def test_crash_at_any_step_preserves_committed_snapshot_and_recovery_removes_others(
    spark, monkeypatch
):
    committed_run_ids = []
    for step in count(1):
        folder = new_workspace(spark, "lake")
        load(Lake.at(folder), 1)
        has_finished = False
        with monkeypatch.context() as patch, suppress(SimulatedCrash):
            crash_at_step(patch, step)
            has_finished = bool(load(Lake.at(folder), 2))

        lake = Lake.at(folder)
        committed_run_id = max(
            row.run_id for row in lake.ledger.commits(TABLE_NAME).collect()
        )
        assert collect_row_multiset(lake.read(TABLE_NAME), RUN_ID) == to_multiset(
            [[committed_run_id]]
        ), step
        assert lake.recover() == ([] if has_finished else [TABLE_NAME])
        assert (
            read_run_ids_on_disk(lake.root)
            == {read_manifest(lake.snapshots(TABLE_NAME).standing)["run_id"]}
            == {committed_run_id}
        )
        mtimes_after_recovery = get_modification_times(folder)
        assert (lake.recover(), get_modification_times(folder)) == (
            [],
            mtimes_after_recovery,
        )
        committed_run_ids.append(committed_run_id)
        if has_finished:
            break
    assert committed_run_ids.count("r1") >= 2 and committed_run_ids.count("r2") >= 4


@pytest.mark.parametrize("row_is_stored", [False, True])
def test_commit_error_propagates_and_ledger_determines_visible_snapshot(
    lake, row_is_stored
):
    class FailingLedger(FolderLedger):
        def record_success(self, result):
            if row_is_stored:
                super().record_success(result)
            raise OSError("no answer")

    load(lake, 1)
    with pytest.raises(OSError, match="no answer"):
        load(replace(lake, ledger=FailingLedger(lake.ledger.folder)), 2)
    assert (
        lake.ledger.read().where("run_id = 'r2' AND load_status = 'FAILED'").count()
        == 1
    )
    assert collect_row_multiset(lake.read(TABLE_NAME), "id") == to_multiset(
        [[2 if row_is_stored else 1]]
    )


def test_snapshot_from_earlier_process_is_deleted_only_by_remove_callback(lake):
    for run_no in (1, 2):
        load(lake, run_no)
    assert (
        read_run_ids_on_disk(lake.root),
        read_run_ids_on_disk(lake.root / "_replaced"),
    ) == ({"r1", "r2"}, {"r1"})
    load(replace(lake, remove=shutil.rmtree), 3)
    assert read_run_ids_on_disk(lake.root) == {"r1", "r3"}
    with pytest.raises(PermissionError):
        (lake.root / "_replaced").delete()


def test_next_full_load_cleans_up_and_empty_load_keeps_unpromoted_snapshot(spark):
    lake = Lake.at(new_workspace(spark, "lake"))
    load(lake, 1)
    write_table(lake, make_timestamped_source(spark, (2, None)), SPEC, Run("r2", at(2)))
    lake.ledger.record_success(
        write_table(
            lake, make_timestamped_source(spark, (3, None)), SPEC, Run("r3", at(3))
        ).result
    )
    ingest_table(lake, make_timestamped_source(spark), SPEC, Run("r4", at(4)))
    assert collect_row_multiset(lake.read(TABLE_NAME), "id") == to_multiset([[3]])
    load(lake, 5)
    assert read_run_ids_on_disk(lake.root) == {"r5"}


def test_recovery_prevents_in_flight_load_from_committing(spark, lake):
    load(lake, 1)
    pending_load = write_table(lake, make_timestamped_source(spark, (2, None)), SPEC)
    assert lake.recover() == [TABLE_NAME]
    with pytest.raises(OvertakenError):
        pending_load.commit()
    assert collect_row_multiset(lake.read(TABLE_NAME), "id") == to_multiset([[1]])


def test_load_stalled_after_commit_does_not_overwrite_newer_snapshot(spark):
    class StallingLedger(FolderLedger):
        def record_success(self, result):
            super().record_success(result)
            load(lake, 3)

    lake = Lake.at(new_workspace(spark, "lake"))
    load(lake, 1)
    load(replace(lake, ledger=StallingLedger(lake.ledger.folder)), 2)
    assert (
        read_run_ids_on_disk(lake.root)
        == read_run_ids_on_disk(lake.snapshots(TABLE_NAME).standing)
        == {"r3"}
    )


def test_run_id_cannot_be_reused_for_second_snapshot(lake):
    load(lake, 1)
    with pytest.raises(FileExistsError):
        load(lake, 1)


@pytest.mark.parametrize(
    "moves_made, survivor", [(0, 1), (1, 2), (2, 2), (3, 2), (4, 2)]
)
def test_multi_schema_snapshots_survive_crash_at_any_step(
    spark, monkeypatch, moves_made, survivor
):
    def load_all_schemas(run_no):
        rows = [(tenant, run_no, None) for tenant in (TABLE_NAME.schema, "other")]
        tenants_df = create_local_dataframe(
            spark, "tenant string, id bigint, modified timestamp_ntz", rows
        )
        ingest_schemas(
            lake, tenants_df, SHARED_TABLE, Run(f"r{run_no}", at(run_no)), "full"
        )

    def move_or_crash(*args, **kwargs):
        if next(move_counter) >= moves_made:
            raise SimulatedCrash
        original_move_all(*args, **kwargs)

    lake = Lake.at(new_workspace(spark, "lake"))
    move_counter = count()
    original_move_all = many_schemas.move_all
    load_all_schemas(1)
    monkeypatch.setattr(many_schemas, "move_all", move_or_crash)
    with suppress(SimulatedCrash):
        load_all_schemas(2)
    assert collect_row_multiset(lake.read(TABLE_NAME), "id") == to_multiset(
        [[survivor]]
    )
    assert len(lake.recover()) == (2 if 0 < moves_made < 4 else 0)
    assert (
        sorted(run_id[:2] for run_id in read_run_ids_on_disk(lake.root))
        == [f"r{survivor}"] * 2
    )
    assert len(read_run_ids_on_disk(lake.snapshots(TABLE_NAME).standing)) == 1
