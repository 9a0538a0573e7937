"""Tests for the on-disk state left by lake maintenance jobs, including interrupted runs."""

import json
import shutil
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakeferry import Run, SharedTable, TableName, erp
from lakeferry.curation.totals import RunningTotals
from lakeferry.ingest import many_schemas
from lakeferry.maintenance.erasure import build_purge_report, purge_rows
from lakeferry.maintenance.reruns import find_due_entries, rerun_entries
from lakeferry.maintenance.retention import (
    WatermarkMovedError,
    archive_expired_runs,
    find_expired_files,
    classify_increments,
)
from lakeferry.maintenance.rollback import reload_rolled_back_schemas, roll_back
from lakeferry.maintenance.working_copy import WorkingCopy
from lakeferry.sources.local import create_local_dataframe
from lakeferry.sources.schemas import SCHEMA_COLUMN, SchemaCatalog
from lakeferry.storage import moves
from lakeferry.storage.location import Location
from lakeferry.storage.manifest import read_manifest
from lakeferry.storage.stored_table import StoredTable
from tests.support import (
    at,
    to_multiset,
    make_ledger_df,
    collect_row_multiset,
    tasks_started,
)

MANIFEST = "_metadata.json"
FILE_LISTING_SCHEMA = "file_path string, size_bytes long, file_text string"
LANDED_SCHEMA = "id long, _ingest_run_id string"
EXTRA_MANIFEST_FIELDS = {'é"': [None, {"a": 1}], "z": None}
TABLE = SharedTable("c", "t", "tenant", "id", "stamp")


class Stop(Exception):
    pass


def fail_on_nth_call(monkeypatch, target, attr_name, n):
    original = getattr(target, attr_name)
    call_counter = iter(range(1, 10**6))

    def wrapper(*args, **kwargs):
        if next(call_counter) == n:
            raise Stop
        return original(*args, **kwargs)

    monkeypatch.setattr(target, attr_name, wrapper)


def list_data_file_paths(folder):
    return {str(path) for path in Path(folder.path).rglob("*.parquet")}


def test_retention_lists_expired_files_and_archives_runs_without_data_loss(
    spark, folder
):
    def make_run(run_id, day, watermark_day, **overrides):
        timestamps = {
            "load_timestamp": at(day),
            "last_watermark_value": at(watermark_day),
        }
        return {"run_id": run_id, "landing_path": f"/{run_id}"} | timestamps | overrides

    ledger_df = make_ledger_df(
        spark,
        make_run("old", 1, 1),
        make_run("old", 1, 1),
        make_run("old", 1, 1, load_status="FAILED"),
        make_run("ahead", 2, 9),
        make_run("tied", 5, 2),
        make_run("snapshot", 5, 5, load_type="full"),
        make_run("gone", 7, 9, load_type="full"),
        make_run("new", 20, 3),
    )
    paths = [
        "/old/a.parquet",
        "/old/_SUCCESS",
        "/ahead/a.parquet",
        "/snapshot/a.parquet",
    ]
    manifest_row = f"/snapshot/{MANIFEST}", 1, '{"run_id": "snapshot"}'
    files_df = create_local_dataframe(
        spark, FILE_LISTING_SCHEMA, [*((path, 5, None) for path in paths), manifest_row]
    )
    classified_df = classify_increments(ledger_df, files_df, MANIFEST, keep_from=at(20))
    expected = {"old": "expired", "ahead": "needed", "tied": "needed", "new": "recent"}
    assert dict(classified_df.select("run_id", "verdict").collect()) == expected
    assert collect_row_multiset(
        find_expired_files(files_df, classified_df, MANIFEST), "file_path"
    ) == to_multiset([path] for path in paths[:2])

    archive = StoredTable(folder / "archive")
    remaining = StoredTable(folder / "remaining")
    archive_expired_runs(ledger_df, classified_df, archive, remaining)
    assert collect_row_multiset(archive.read()) == collect_row_multiset(
        ledger_df.where("run_id = 'old'")
    )
    assert collect_row_multiset(archive.read()) + collect_row_multiset(
        remaining.read()
    ) == collect_row_multiset(ledger_df)
    with pytest.raises(WatermarkMovedError):
        archive_expired_runs(
            ledger_df.where("run_id = 'old'"), classified_df, archive, remaining
        )


@pytest.fixture
def copy(spark):
    ids_by_run = {"mixed": [1, 2, 2], "erased": [1], "other": [3]}
    ledger_df = make_ledger_df(
        spark,
        *(
            {"run_id": run_id, "rows_loaded": len(ids)}
            for run_id, ids in ids_by_run.items()
        ),
    )
    manifest_rows = [
        (
            f"/{run_id}/{MANIFEST}",
            1,
            json.dumps({"rows_loaded": "?", "run_id": run_id} | EXTRA_MANIFEST_FIELDS),
        )
        for run_id in ids_by_run
    ]
    landed_rows = [(key, run_id) for run_id, ids in ids_by_run.items() for key in ids]
    return WorkingCopy(
        create_local_dataframe(spark, LANDED_SCHEMA, landed_rows),
        ledger_df,
        create_local_dataframe(spark, FILE_LISTING_SCHEMA, manifest_rows),
    )


@pytest.mark.parametrize(
    "stop",
    [
        (WorkingCopy, "write_batches", 1),
        (StoredTable, "replace", 3),
        (Location, "move_to", 2),
        None,
    ],
)
def test_purge_hard_deletes_rows_and_is_resumable_and_idempotent(
    spark, copy, monkeypatch, stop
):
    requests_df = create_local_dataframe(spark, "id long", [[1], [1], [None], [99]])
    unaffected_files = set(
        copy.read_batches().where("id = 3").select(F.input_file_name()).first()
    )
    if stop:
        fail_on_nth_call(monkeypatch, *stop)
        with pytest.raises(Stop):
            purge_rows(copy, requests_df, ["id"], MANIFEST)
    else:
        purge_rows(copy, requests_df, ["id"], MANIFEST)
    purge_rows(copy, requests_df, ["id"], MANIFEST)

    on_disk_df = (
        spark.read.schema(LANDED_SCHEMA)
        .parquet(*list_data_file_paths(copy.folder))
        .dropna()
    )
    assert collect_row_multiset(on_disk_df) == to_multiset(
        [(2, "mixed"), (2, "mixed"), (3, "other")]
    )
    assert collect_row_multiset(on_disk_df) == collect_row_multiset(
        copy.read_batches(), "id", "_ingest_run_id"
    )
    assert (
        set(copy.read_batches().where("id = 3").select(F.input_file_name()).first())
        == unaffected_files
    )
    assert dict(copy.ledger.read().select("run_id", "rows_loaded").collect()) == {
        "mixed": 2,
        "erased": 0,
        "other": 1,
    }
    manifests = {
        row.file_path.split("/")[1]: json.loads(row.file_text)
        for row in copy.manifests.read().collect()
    }
    assert {
        run_id: manifest["rows_loaded"] for run_id, manifest in manifests.items()
    } == {"mixed": 2, "other": "?"}
    assert not copy.manifests.unused_folders()
    assert list(manifests["mixed"].items())[1:] == [
        ("run_id", "mixed"),
        *EXTRA_MANIFEST_FIELDS.items(),
    ]


def make_copy_with_batches(spark, num_batches):
    """Return a working copy and its landed rows: ``num_batches`` batches, each with id 0 and one unique id."""
    ledger_df = make_ledger_df(
        spark,
        *({"run_id": f"r{i}", "load_timestamp": at(10)} for i in range(num_batches)),
    )
    landed_df = create_local_dataframe(
        spark,
        LANDED_SCHEMA,
        [(key, f"r{i}") for i in range(num_batches) for key in (0, i + 1)],
    )
    return (
        WorkingCopy(
            landed_df, ledger_df, create_local_dataframe(spark, FILE_LISTING_SCHEMA, [])
        ),
        landed_df,
    )


def test_purge_avoids_per_batch_tasks_and_driver_moves(spark, monkeypatch):
    copy, landed_df = make_copy_with_batches(spark, 300)
    fail_on_nth_call(monkeypatch, Location, "move_to", 10)
    with tasks_started(spark) as task_counts:
        purge_rows(
            copy, create_local_dataframe(spark, "id long", [[0], [1]]), ["id"], MANIFEST
        )
        report = collect_row_multiset(
            build_purge_report(copy, landed_df, MANIFEST),
            "action",
            "rows_left",
            "ledger_rows_loaded",
        )
    assert report == to_multiset([("removed", 0, 0), *[("rewritten", 1, 1)] * 299])
    assert 0 < max(task_counts) < 299


@pytest.mark.parametrize("stop", [(Location, "move_to", 3), (WorkingCopy, "remove", 1)])
def test_purge_resumes_after_interruption_between_renames_or_before_delete(
    spark, copy, monkeypatch, stop
):
    monkeypatch.setattr(moves, "ARROW_SCHEMES", ())
    fail_on_nth_call(monkeypatch, *stop)
    with pytest.raises(Stop):
        purge_rows(
            copy, create_local_dataframe(spark, "id long", [[2]]), ["id"], MANIFEST
        )
    monkeypatch.undo()
    purge_rows(copy, create_local_dataframe(spark, "id long", []), ["id"], MANIFEST)
    on_disk_df = (
        spark.read.schema(LANDED_SCHEMA)
        .parquet(*list_data_file_paths(copy.folder))
        .dropna()
    )
    assert (
        collect_row_multiset(on_disk_df)
        == collect_row_multiset(copy.read())
        == to_multiset([(1, "mixed"), (1, "erased"), (3, "other")])
    )


def test_rollback_revokes_commits_before_quarantine_and_reloads_from_restored_watermark(
    spark, lake, monkeypatch
):
    ledger_df = make_ledger_df(
        spark,
        {"run_id": "good", "load_timestamp": at(1), "last_watermark_value": at(1)},
        {"run_id": "bad", "load_timestamp": at(10), "last_watermark_value": at(9)},
        {
            "run_id": "bad-full",
            "source_schema": "z",
            "load_type": "full",
            "load_timestamp": at(11),
        },
        {"run_id": "other", "source_table": "u", "load_timestamp": at(12)},
    )
    copy = WorkingCopy(
        create_local_dataframe(
            spark, LANDED_SCHEMA, [(1, "good"), (2, "bad"), (2, "bad"), (3, "bad-full")]
        ),
        ledger_df,
    )
    fail_on_nth_call(monkeypatch, WorkingCopy, "withdraw", 1)
    with pytest.raises(Stop):
        roll_back(copy, TABLE, at(10))
    committed_df = copy.ledger.read().where("load_status = 'SUCCESS'")
    assert collect_row_multiset(committed_df) == collect_row_multiset(
        ledger_df.where("run_id NOT LIKE 'bad%'")
    )

    rolled_back_df = roll_back(copy, TABLE, at(10))
    assert collect_row_multiset(rolled_back_df) == to_multiset(
        [("s", 1, 2, "incr"), ("z", 1, 1, "full")]
    )
    assert collect_row_multiset(copy.read_batches(), "id") == to_multiset([[1]])
    assert collect_row_multiset(
        copy.read_batches(copy.folder / "quarantine"), "id"
    ) == to_multiset([[2], [2], [3]])

    lake.ledger.append(copy.ledger.read())
    source_rows = [("s", 1, at(1)), ("s", 2, at(9)), ("z", 3, None)]
    source_df = create_local_dataframe(
        spark, "tenant string, id long, stamp timestamp_ntz", source_rows
    )
    for day in (20, 21):
        reload_rolled_back_schemas(
            lake, source_df, TABLE, rolled_back_df, Run(f"night-{day}", at(day))
        )
        assert collect_row_multiset(
            lake.read(TableName("c", "s", "t")), "id", "_ingest_load_type"
        ) == to_multiset([(2, "incr")])
        assert collect_row_multiset(
            lake.read(TableName("c", "z", "t")), "id", "_ingest_load_ts"
        ) == to_multiset([(3, at(day))])


def test_interrupted_purge_resumes_after_reopening_from_path(spark, copy, monkeypatch):
    requests_df = create_local_dataframe(spark, "id long", [[1]])
    path = copy.folder.path
    fail_on_nth_call(monkeypatch, WorkingCopy, "for_each_batch", 1)
    with pytest.raises(Stop):
        purge_rows(copy, requests_df, ["id"], MANIFEST)
    reopened = WorkingCopy.open(Location(spark, path), shutil.rmtree)
    purge_rows(reopened, requests_df.limit(0), ["id"], MANIFEST)
    on_disk_df = (
        spark.read.schema(LANDED_SCHEMA)
        .parquet(*list_data_file_paths(reopened.folder))
        .dropna()
    )
    assert (
        collect_row_multiset(on_disk_df)
        == collect_row_multiset(reopened.read())
        == to_multiset([(2, "mixed"), (2, "mixed"), (3, "other")])
    )


def test_reloaded_copy_reads_as_one_table_and_purge_covers_quarantined_and_reloaded_batches(
    spark,
):
    source_ddl = "tenant string, id long, stamp timestamp_ntz"
    landed_rows = [
        ("s", 1, at(1), "good"),
        ("s", 2, at(9), "bad"),
        ("s", 3, at(9), "bad"),
    ]
    good_run = {
        "run_id": "good",
        "load_timestamp": at(2),
        "last_watermark_value": at(1),
    }
    bad_run = {"run_id": "bad", "load_timestamp": at(10), "last_watermark_value": at(9)}
    copy = WorkingCopy(
        create_local_dataframe(
            spark, f"{source_ddl}, _ingest_run_id string", landed_rows
        ),
        make_ledger_df(spark, good_run, bad_run),
    )
    rolled_back_df = roll_back(copy, TABLE, at(10))
    source_df = create_local_dataframe(
        spark, source_ddl, [row[:3] for row in landed_rows]
    )
    [reload_run] = copy.load(
        lambda lake: reload_rolled_back_schemas(
            lake, source_df, TABLE, rolled_back_df, Run("again", at(20))
        )
    ).collect()
    assert collect_row_multiset(copy.read(), "id", "_ingest_run_id") == to_multiset(
        [(1, "good"), (2, reload_run.run_id), (3, reload_run.run_id)]
    )

    purge_rows(copy, create_local_dataframe(spark, "id long", [[2]]), ["id"], MANIFEST)
    on_disk_df = (
        spark.read.schema(LANDED_SCHEMA)
        .parquet(*list_data_file_paths(copy.folder))
        .dropna()
    )
    assert collect_row_multiset(on_disk_df) == to_multiset(
        [(1, "good"), (3, "bad"), (3, reload_run.run_id)]
    )
    assert read_manifest(Location(spark, reload_run.landing_path))["rows_loaded"] == 1


class PartiallyFailingSource(SchemaCatalog):
    name = "c"

    def __init__(self, spark):
        source_ddl = f"{SCHEMA_COLUMN} string, id long, made timestamp_ntz, changed timestamp_ntz"
        self._rows = create_local_dataframe(
            spark,
            source_ddl,
            [(schema, 1, at(2), at(8)) for schema in ("a", "b", "c", "d")],
        )

    def schemas(self):
        return self._rows.select(SCHEMA_COLUMN)

    def table_names(self):
        return ["t", "broken"]

    def shape(self, table):
        return self._rows.drop(SCHEMA_COLUMN)

    def read(self, table, schemas):
        failing_col = F.raise_error(F.lit("lost")).cast("long")
        return self._rows if table == "t" else self._rows.withColumn("id", failing_col)


def test_rerun_loads_only_due_entries_and_records_failure_reasons(spark, lake):
    entry_specs = (
        "a t made",
        "b t changed",
        "c t id",
        "d t made",
        "x t made",
        "a broken changed",
    )
    entries, previous_runs = [], []
    for spec_id, (schema, table, watermark_column) in enumerate(
        map(str.split, entry_specs)
    ):
        entries.append(
            (spec_id, "c", schema, table, "id", watermark_column, "incr", None, None)
        )
        timestamps = {
            "last_watermark_value": at(5),
            "load_timestamp": at(20 if schema == "d" else 6),
        }
        previous_runs.append(
            {"source_schema": schema, "source_table": table} | timestamps
        )
    specs_df = create_local_dataframe(spark, erp.SCHEMAS["table_spec"], entries)
    lake.ledger.append(make_ledger_df(spark, *previous_runs))
    results_df = rerun_entries(
        lake,
        PartiallyFailingSource(spark),
        find_due_entries(specs_df, lake.ledger.read(), at(10)),
        Run("again", at(21)),
    )

    results = {row.spec_id: row for row in results_df.collect()}
    assert {
        spec_id: (row.load_status, row.rows_loaded, row.last_watermark_value)
        for spec_id, row in results.items()
    } == {
        0: ("SUCCESS", 0, at(5)),
        1: ("SUCCESS", 1, at(8)),
        **dict.fromkeys([2, 4, 5], ("FAILED", 0, None)),
    }
    assert all(
        text in results[spec_id].error_message
        for spec_id, text in {2: "called id", 4: "c.x.t", 5: "lost"}.items()
    )
    assert [child.name for child in lake.root.children()] == [
        "b"
    ] and lake.ledger.read().count() == 11
    [batch] = lake.committed_batches(TableName("c", "b", "t"))
    assert read_manifest(batch.folder)["watermark_column"] == "changed"


def test_rerun_records_failure_during_planning(spark, lake, monkeypatch):
    specs_df = create_local_dataframe(
        spark,
        erp.SCHEMAS["table_spec"],
        [(1, "c", "a", "t", "id", "made", "incr", None, None)],
    )
    lake.ledger.append(make_ledger_df(spark, {"source_schema": "a"}))
    fail_on_nth_call(monkeypatch, many_schemas, "materialize", 1)
    results_df = rerun_entries(
        lake,
        PartiallyFailingSource(spark),
        find_due_entries(specs_df, lake.ledger.read(), at(10)),
        Run("again", at(21)),
    )
    assert collect_row_multiset(
        results_df, "load_status", "error_message"
    ) == to_multiset([("FAILED", "Stop: ")])


def test_running_totals_apply_corrections_and_ignore_replayed_increments(
    spark, folder, monkeypatch
):
    totals = RunningTotals(
        folder, ["id"], {"kind": F.col("kind")}, {"amount": F.col("amount")}
    )

    def apply_increment(sequence_number, *rows):
        totals.apply(
            create_local_dataframe(
                spark, "id long, kind string, amount decimal(20,1)", rows
            ),
            sequence_number,
        )

    apply_increment(
        1,
        (1, "a", Decimal(5)),
        (1, "a", Decimal(5)),
        (2, "a", None),
        (None, None, Decimal(1)),
    )
    corrected_rows = (1, "b", Decimal(7)), (None, "b", Decimal(2))
    fail_on_nth_call(monkeypatch, StoredTable, "upsert", 2)
    with pytest.raises(Stop):
        apply_increment(2, *corrected_rows)
    for _ in range(2):
        apply_increment(2, *corrected_rows)
        assert collect_row_multiset(totals.read()) == to_multiset(
            [("a", 1, None), ("b", 2, 9)]
        )


def test_rollback_avoids_per_batch_tasks(spark):
    copy, _ = make_copy_with_batches(spark, 300)
    with tasks_started(spark) as task_counts:
        assert collect_row_multiset(roll_back(copy, TABLE, at(10))) == to_multiset(
            [("s", 300, 600, "incr")]
        )
    assert 0 < max(task_counts) < 300
