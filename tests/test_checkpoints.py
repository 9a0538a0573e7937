"""Tests that ledger checkpoints keep lookups cheap without losing or duplicating rows."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from lakeferry import FolderLedger, Run, RunResult, TableName, TableSpec, ingest_table
from lakeferry.session import run_concurrently
from lakeferry.sources.local import create_arrow_table
from lakeferry.storage import folder_ledger
from lakeferry.storage.ledger import LEDGER_SCHEMA, build_ledger_row
from tests.support import (
    at,
    to_multiset,
    list_data_files,
    make_ledger_df,
    collect_row_multiset,
    make_timestamped_source,
)

TABLE_NAME = TableName("c", "s", "t")
SPEC = TableSpec(TABLE_NAME, "id", "incr", "modified")


def success(run_number, table_name=TABLE_NAME):
    watermark = at(1) + timedelta(minutes=run_number)
    return RunResult(
        TableSpec(table_name, "id", "full"),
        Run(str(run_number), at(20)),
        "/lake",
        1,
        None,
        watermark,
    )


def test_lookup_reads_two_files_after_checkpointing_two_thousand_runs(folder):
    ledger = FolderLedger(folder)
    ledger.record_success(success(1))
    [first_entry_path] = Path(folder.path).rglob("*.parquet")
    # Write the entries directly, since two thousand calls to the ledger API would only slow the test down.
    for run_number in range(2, 2001):
        pq.write_table(
            create_arrow_table(LEDGER_SCHEMA, [build_ledger_row(success(run_number))]),
            first_entry_path.with_stem(f"{run_number:010d}"),
        )
    ledger.checkpoint_if_due(TABLE_NAME)
    ledger.record_success(success(0))

    reader = FolderLedger(folder)
    assert len(reader.commits(TABLE_NAME).inputFiles()) == 2
    assert (reader.last_watermark(TABLE_NAME), reader.read().count()) == (
        success(2000).watermark,
        2001,
    )


def test_ingestion_checkpoints_automatically(spark, lake, monkeypatch):
    monkeypatch.setattr(folder_ledger, "MAX_TAIL_ENTRIES", 2)
    for day in range(1, 6):
        assert ingest_table(
            lake, make_timestamped_source(spark, (day, at(day)), (0, at(1))), SPEC
        ).watermark == at(day)
        assert len(lake.ledger.commits(TABLE_NAME).inputFiles()) <= 2
    assert collect_row_multiset(lake.read(TABLE_NAME), "id") == to_multiset(
        [row_id] for row_id in range(6)
    )


def test_lookup_reads_single_bucket_for_any_table_name(spark, folder, monkeypatch):
    monkeypatch.setattr(folder_ledger, "ROWS_PER_BUCKET", 2)
    ledger = FolderLedger(folder)
    tables = ["t", "T", "é😀", 'a"b\\', "a.b", " ", "x", "y"]
    ledger.append(
        make_ledger_df(
            spark,
            *(
                {"source_table": table, "last_watermark_value": at(5)}
                for table in tables
            ),
        )
    )
    ledger.checkpoint()
    assert len(ledger.read().inputFiles()) > 1
    for table in tables:
        assert len(ledger.commits(TableName("c", "s", table)).inputFiles()) == 1
        assert ledger.last_watermark(TableName("c", "s", table)) == at(5)


def test_unpublished_or_superseded_checkpoint_leaves_ledger_unchanged(spark, folder):
    ledger = FolderLedger(folder)
    entries_df = make_ledger_df(
        spark,
        *[{"run_id": "twice"}] * 2,
        {"load_status": "FAILED", "source_table": None},
    )
    ledger.append(entries_df)
    unpublished_checkpoint = ledger.write_checkpoint()
    assert [
        collect_row_multiset(part) for part in FolderLedger(folder).read_parts()
    ] == [to_multiset([]), collect_row_multiset(entries_df)]
    ledger.append(entries_df)
    FolderLedger(folder).checkpoint()
    assert not ledger.publish_checkpoint(unpublished_checkpoint)
    assert [collect_row_multiset(part) for part in ledger.read_parts()] == [
        collect_row_multiset(entries_df.union(entries_df)),
        to_multiset([]),
    ]
    assert [unused_folder.name for unused_folder in ledger.unused_folders()] == [
        unpublished_checkpoint.folder
    ]


def test_appends_during_checkpoints_are_not_lost_or_duplicated(spark, folder):
    def write_entry(run_number):
        if run_number % 8 == 3:
            FolderLedger(folder).checkpoint()
        if run_number % 8 == 5:
            FolderLedger(folder).append(
                make_ledger_df(spark, {"run_id": str(run_number)})
            )
        else:
            FolderLedger(folder).record_success(
                success(run_number, TableName("c", "s", str(run_number % 3)))
            )

    run_concurrently(spark, write_entry, range(24), 4)
    assert collect_row_multiset(FolderLedger(folder).read(), "run_id") == to_multiset(
        [str(run_number)] for run_number in range(24)
    )


def test_legacy_unnumbered_entries_are_migrated_once_and_left_in_place(spark, folder):
    legacy_df = make_ledger_df(
        spark, {"last_watermark_value": at(5)}, {"source_table": "u"}
    )
    legacy_df.where("source_table = 't'").write.parquet((folder / "table-0a1b").path)
    legacy_df.where("source_table = 'u'").write.parquet(
        (folder / "many-tables/0a1b").path
    )
    legacy_files = list_data_files(folder)
    for ledger in run_concurrently(spark, FolderLedger, [folder] * 3):
        assert (
            collect_row_multiset(ledger.read()),
            ledger.last_watermark(TABLE_NAME),
        ) == (collect_row_multiset(legacy_df), at(5))
    FolderLedger(folder).record_success(success(7))
    FolderLedger(folder).checkpoint()
    assert collect_row_multiset(FolderLedger(folder).read(), "run_id") == to_multiset(
        [["run-0"], ["run-1"], ["7"]]
    )
    assert all(file.exists() for file in legacy_files)
