"""Fencing allows only one of several concurrent runs of a table to commit."""

import shutil
from dataclasses import replace
from functools import partial
from threading import Barrier

import pytest

from lakeferry import (
    CatalogLedger,
    FolderLedger,
    Lake,
    Location,
    OvertakenError,
    Run,
    RunResult,
    SharedTable,
    TableName,
    TableSpec,
    ingest_schemas,
    ingest_table,
    write_table,
)
from lakeferry.session import run_concurrently
from lakeferry.sources.local import create_local_dataframe
from lakeferry.storage.series import SequentialFileLog
from tests.support import (
    SimulatedCrash,
    at,
    to_multiset,
    list_data_files,
    make_ledger_df,
    collect_row_multiset,
    make_timestamped_source,
)

TABLE_NAME = TableName("c", "s", "t")
SPEC = TableSpec(TABLE_NAME, "id", "incr", "modified")
OTHER = replace(SPEC, name=TableName("c", "s", "u"))


@pytest.mark.parametrize(
    "kind, load_type", [("folder", "incr"), ("folder", "full"), ("catalog", "incr")]
)
def test_duplicate_trigger_ingests_rows_exactly_once(spark, lake, kind, load_type):
    ledger_table = TableName("spark_catalog", "default", "fenced_ledger")
    lake = Lake(
        lake.root,
        CatalogLedger(spark, ledger_table) if kind == "catalog" else lake.ledger,
        remove=shutil.rmtree,
    )
    source = make_timestamped_source(spark, (1, at(1)), (2, at(2)))
    spec = replace(SPEC, load_type=load_type)
    slow_run, fast_run = (
        write_table(lake, source, spec, Run(run_id)) for run_id in ("slow", "fast")
    )
    fast_run.commit()
    with pytest.raises(OvertakenError):
        slow_run.commit()
    assert collect_row_multiset(
        lake.read(TABLE_NAME), "id", "_ingest_run_id"
    ) == to_multiset([(1, "fast"), (2, "fast")])
    assert collect_row_multiset(
        lake.ledger.read(), "run_id", "load_status"
    ) == to_multiset([("fast", "SUCCESS"), ("slow", "FAILED")])
    assert len(list_data_files(lake.root)) == 1


def test_exactly_one_concurrent_commit_succeeds(spark, folder):
    barrier = Barrier(8, timeout=60)

    def try_commit(worker_id):
        ledger = FolderLedger(folder)
        result = RunResult(SPEC, Run(), "/lake", position=ledger.position(TABLE_NAME))
        barrier.wait()
        try:
            ledger.record_success(result)
        except OvertakenError:
            return False
        return True

    assert [sum(run_concurrently(spark, try_commit, range(8))) for _ in range(10)] == [
        1
    ] * 10
    assert FolderLedger(folder).read().count() == 10


def test_commit_does_not_conflict_with_failures_other_tables_or_uncommitted_runs(
    spark, lake
):
    source = make_timestamped_source(spark, (1, at(1)))
    write_table(lake, source, SPEC, Run("stopped"))
    active_run = write_table(lake, source, SPEC, Run("running"))
    lake.ledger.record_failure(RunResult(SPEC, Run(), "/lake"), "Error: text")
    ingest_table(lake, source, OTHER)
    lake.ledger.append(
        make_ledger_df(spark, {"source_table": "u"}, {"load_status": "FAILED"})
    )
    lake.ledger.checkpoint()
    active_run.commit()
    assert collect_row_multiset(lake.read(TABLE_NAME), "_ingest_run_id") == to_multiset(
        [["running"]]
    )


def test_checkpointed_commit_still_fences_stale_run(spark, lake):
    source = make_timestamped_source(spark, (1, at(1)))
    stale_run = write_table(lake, source, SPEC)
    ingest_table(lake, source, SPEC)
    lake.ledger.checkpoint()
    with pytest.raises(OvertakenError):
        stale_run.commit()


def test_multi_schema_load_fences_stale_single_table_run(spark, lake):
    stale_run = write_table(lake, make_timestamped_source(spark, (1, at(1))), SPEC)
    tenants_df = create_local_dataframe(
        spark, "tenant string, id bigint, modified timestamp_ntz", [("s", 1, at(1))]
    )
    ingest_schemas(lake, tenants_df, SharedTable("c", "t", "tenant", "id", "modified"))
    with pytest.raises(OvertakenError):
        stale_run.commit()
    assert lake.read(TABLE_NAME).count() == 1


@pytest.mark.parametrize("rival", ["single", "many", "recovery"])
def test_bulk_append_is_rejected_only_for_conflicts_on_its_own_tables(
    spark, lake, rival
):
    ledger = lake.ledger
    position = lake.ledger.position()
    if rival == "single":
        ledger.record_success(RunResult(SPEC, Run(), "/lake"))
    elif rival == "many":
        ledger.append(make_ledger_df(spark, {}))
    else:
        ledger.cut_off(TABLE_NAME)
    ledger.append(
        make_ledger_df(spark, {"source_table": "u", "run_id": "kept"}), position
    )
    with pytest.raises(OvertakenError):
        ledger.append(
            make_ledger_df(
                spark, {"source_table": "v", "run_id": "lost"}, {"run_id": "lost"}
            ),
            position,
        )
    assert collect_row_multiset(
        ledger.read().where("run_id IN ('kept', 'lost')"), "run_id"
    ) == to_multiset([["kept"]])


def commit_as(kind, folder, position, spec=SPEC):
    """Commit a run with ID ``kind``, as a single commit or a bulk append, and return whether the ledger accepted it."""
    ledger = FolderLedger(folder)
    try:
        if kind == "single":
            ledger.record_success(
                RunResult(spec, Run(kind), "/lake", position=position)
            )
        else:
            ledger.append(
                make_ledger_df(
                    folder.spark, {"run_id": kind, "source_table": spec.name.table}
                ),
                position,
            )
    except OvertakenError:
        return False
    return True


def inject_before_next_ledger_write(monkeypatch, action):
    """Run ``action`` after the next writer's final conflict check and before it writes its ledger entry."""
    original_take = SequentialFileLog.take

    def patched_take(*args):
        monkeypatch.setattr(SequentialFileLog, "take", original_take)
        action()
        return original_take(*args)

    monkeypatch.setattr(SequentialFileLog, "take", patched_take)


@pytest.mark.parametrize("slow, fast", [("single", "many"), ("many", "single")])
def test_conflict_between_single_and_bulk_commits_is_detected_just_before_write(
    folder, monkeypatch, slow, fast
):
    ledger = FolderLedger(folder)
    position = ledger.position()
    inject_before_next_ledger_write(
        monkeypatch, lambda: commit_as(fast, folder, position)
    )
    assert not commit_as(slow, folder, position)
    assert collect_row_multiset(ledger.read(), "run_id") == to_multiset([[fast]])
    assert len(ledger.unused_folders()) == (slow == "many")
    ledger.checkpoint()
    assert commit_as(slow, folder, ledger.position())
    assert collect_row_multiset(ledger.commits(TABLE_NAME), "run_id") == to_multiset(
        [[fast], [slow]]
    )


@pytest.mark.parametrize("slow, fast", [("single", "many"), ("many", "single")])
def test_commit_to_another_table_does_not_delay_run(folder, monkeypatch, slow, fast):
    ledger = FolderLedger(folder)
    position = ledger.position()
    inject_before_next_ledger_write(
        monkeypatch, lambda: commit_as(fast, folder, position, OTHER)
    )
    assert commit_as(slow, folder, position)
    assert sum(ledger.position().values()) == ledger.read().count() == 2


@pytest.mark.parametrize("dead, later", [("single", "many"), ("many", "single")])
def test_stale_claim_from_crashed_run_does_not_block_commits(
    folder, monkeypatch, dead, later
):
    def crash(*args):
        monkeypatch.setattr(Location, "delete", crash)
        raise SimulatedCrash

    ledger = FolderLedger(folder)
    position = ledger.position()
    inject_before_next_ledger_write(monkeypatch, crash)
    with pytest.raises(SimulatedCrash):
        commit_as(dead, folder, position)
    monkeypatch.undo()
    assert (folder / "_claims").children()
    assert commit_as(later, folder, position) and commit_as(
        dead, folder, ledger.position()
    )
    assert ledger.read().count() == 2


def test_exactly_one_of_concurrent_single_and_bulk_commits_succeeds(
    spark, folder, monkeypatch
):
    kinds = ["single", "many"] * 2
    original_add = SequentialFileLog.add
    barrier = Barrier(len(kinds), timeout=60)

    def add_after_barrier(*args):
        barrier.wait()
        return original_add(*args)

    monkeypatch.setattr(SequentialFileLog, "add", add_after_barrier)
    for _ in range(6):
        try_commit = partial(
            commit_as, folder=folder, position=FolderLedger(folder).position()
        )
        assert sum(run_concurrently(spark, try_commit, kinds)) == 1
    assert (
        FolderLedger(folder).read().count() == 6 and not (folder / "_claims").children()
    )


def test_file_log_finds_last_sequence_number_from_any_earlier_one(folder):
    file_log = SequentialFileLog(folder, ".txt")
    for last_seq in range(1, 12):
        assert file_log.add(b"") == last_seq
        assert {file_log.last(known_seq) for known_seq in range(last_seq + 1)} == {
            last_seq
        }


def test_file_creation_is_exclusive_without_hard_link_support(folder, monkeypatch):
    def raise_permission_error(source, target):
        raise PermissionError(target)

    monkeypatch.setattr("os.link", raise_permission_error)
    (folder / "file").write_text("first")
    with pytest.raises(FileExistsError):
        (folder / "file").write_text("second")
    assert (folder / "file").read_text() == "first"
