"""Incremental loads from Parquet skip files that cannot contain new rows."""

import os
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeferry import (
    IndexedSource,
    Run,
    TableName,
    TableSpec,
    backfill,
    catch_up,
    erp,
    ingest_full,
    ingest_table,
)
from lakeferry.functions.times import DAY, MICROSECOND
from lakeferry.ingest.keyset import ingest_by_cursor
from lakeferry.ingest.strategies import ingest_with_overlap
from lakeferry.operators.watermark import pending_rows
from lakeferry.sources import parquet_files
from tests.support import (
    at,
    to_multiset,
    list_data_files,
    collect_row_multiset,
    corrupt_files,
)

SPEC = TableSpec(TableName("c", "s", "t"), "id", "incr", "modified")


@pytest.fixture
def source(folder):
    return IndexedSource(folder / "tables", folder / "indexes")


@pytest.fixture
def deliver(folder):
    mtimes = count(1_700_000_000)

    def write_source_file(name, *rows, **extra_columns):
        file = Path(folder.path) / "tables/s/t" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        schema = pa.schema(
            {"id": pa.int64(), "modified": pa.timestamp("us")} | extra_columns
        )
        pq.write_table(
            pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            ),
            file,
        )
        os.utime(file, (0, next(mtimes)))
        return file

    return write_source_file


def test_recent_watermark_prunes_files_and_matches_full_scan(
    spark, sample_data, folder, source
):
    readings_df = erp.read(spark, sample_data, "tank_reading")
    table_dir = folder / "tables/dbo/tank_reading"
    readings_df.repartitionByRange(24, "row_start").write.parquet(table_dir.path)
    watermark = at(29)
    pruned_df = source.read_between(erp.READINGS, Run(), watermark)
    expected_df = pending_rows(
        spark.read.parquet(table_dir.path), "reading_timestamp", watermark
    )
    assert collect_row_multiset(
        pending_rows(pruned_df, "reading_timestamp", watermark)
    ) == collect_row_multiset(expected_df)
    assert (
        len(pruned_df.inputFiles())
        == expected_df.select(F.input_file_name()).distinct().count()
        <= 3
    )


def test_indexing_and_ingestion_skip_old_files(lake, source, deliver):
    old_files = [
        deliver("site=a/1", (1, at(1)), (2, at(5))),
        deliver("site=a/2", (3, None)),
        deliver("site=a/3"),
    ]
    deliver("site=a/0")
    ingest_table(lake, source, SPEC, Run("first"))
    corrupt_files(old_files)
    assert ingest_table(lake, source, SPEC, Run("idle")).rows_loaded == 0
    deliver("site=b c/[late]+100%", (4, at(2)), (5, at(6)))
    deliver("site=b c/tied", (6, at(5)))
    ingest_table(lake, source, SPEC, Run("second"))

    assert collect_row_multiset(lake.read(SPEC.name), "id", "site") == to_multiset(
        [(1, "a"), (2, "a"), (3, "a"), (5, "b c")]
    )
    assert collect_row_multiset(
        source.index(SPEC).entries(),
        "indexed_by",
        "row_count",
        "min_stamp",
        "max_stamp",
    ) == to_multiset(
        [
            *[("first", 0, None, None)] * 2,
            ("first", 2, at(1), at(5)),
            ("first", 1, None, None),
            ("second", 2, at(2), at(6)),
            ("second", 1, at(5), at(5)),
        ]
    )


@pytest.mark.parametrize("named_files", [1000, 0])
def test_detects_rewritten_and_removed_files(source, deliver, monkeypatch, named_files):
    monkeypatch.setattr(parquet_files, "MAX_NAMED_FILES", named_files)
    deliver("rewritten", (1, at(1)))
    removed_file = deliver("removed", (2, at(9)))
    source.read(SPEC, Run())
    removed_file.unlink()
    deliver("rewritten", (1, at(1)), (3, at(7)))
    assert collect_row_multiset(
        source.read_between(SPEC, Run(), at(5)), "id"
    ) == to_multiset([[1], [3]])


def test_overlap_window_reads_files_before_watermark(lake, source, deliver):
    deliver("1", (1, at(5)))
    ingest_with_overlap(lake, source, SPEC, Run(), DAY)
    deliver("2", (2, at(4, 12)))
    assert ingest_with_overlap(lake, source, SPEC, Run(), DAY).rows_loaded == 1


def test_ingests_column_added_in_newer_files(lake, source, deliver):
    deliver("1", (1, at(1)))
    ingest_table(lake, source, SPEC)
    deliver("2", (2, at(2)))
    deliver("3", (3, at(3), "new"), note=pa.string())
    ingest_table(lake, source, SPEC)
    assert collect_row_multiset(lake.read(SPEC.name), "id", "note") == to_multiset(
        [(1, None), (2, None), (3, "new")]
    )


@pytest.mark.parametrize(
    "load, named_files", [(ingest_table, 1000), (ingest_table, 0), (ingest_full, 1000)]
)
def test_handles_column_type_changes_within_one_batch(
    lake, source, deliver, monkeypatch, load, named_files
):
    monkeypatch.setattr(parquet_files, "MAX_NAMED_FILES", named_files)
    deliver("site=1/a", (1, at(1), 7), (1, at(1), 7), size=pa.int32())
    deliver("site=x/b", (2, at(2), 1 << 40), size=pa.int64())
    deliver("site=1/c", (3, at(3), 8), size=pa.int32())
    deliver("site=1/d", (4, at(4), 0.5), size=pa.float64())
    load(lake, source, SPEC)
    assert collect_row_multiset(lake.read(SPEC.name), "size", "site") == to_multiset(
        [(7, "1")] * 2 + [(1 << 40, "x"), (8, "1"), (0.5, "1")]
    )


def test_skips_old_files_when_batch_exceeds_max_named_files(
    lake, source, deliver, monkeypatch
):
    monkeypatch.setattr(parquet_files, "MAX_NAMED_FILES", 1)
    old_files = [deliver("2025/01/a", (1, at(1))), deliver("2025/01/b", (2, at(2)))]
    ingest_table(lake, source, SPEC)
    corrupt_files(old_files)
    deliver("2025/01/c", (3, at(3)))
    deliver("2025/02/a", (4, at(4)))
    ingest_table(lake, source, SPEC)
    assert collect_row_multiset(lake.read(SPEC.name), "id") == to_multiset(
        [[1], [2], [3], [4]]
    )


def test_backfill_reads_only_files_and_increments_overlapping_its_time_range(
    lake, source, deliver
):
    out_of_range_files = [deliver("early", (1, at(1)), (2, None))]
    ingest_table(lake, source, SPEC, Run("early"))
    deliver("within", (3, at(5)))
    ingest_table(lake, source, SPEC, Run("within"))
    out_of_range_files.append(deliver("later", (4, at(9))))
    ingest_table(lake, source, SPEC, Run("later"))
    corrupt_files(
        out_of_range_files
        + [
            file
            for file in list_data_files(lake.root)
            if file.parent.name != "run_id=within"
        ]
    )
    deliver("missed", (5, at(5)), (6, at(4)))
    deliver("missed-last", (7, at(9) - MICROSECOND))
    assert [
        backfill(lake, source, SPEC, Run(), at(5), at(9)).rows_loaded for _ in range(2)
    ] == [2, 0]


def test_each_catch_up_batch_reads_only_its_own_files(lake, source, deliver):
    files = [deliver(f"{day}", (day, at(day)), (day, at(day, 1))) for day in (1, 2, 3)]
    deliver("undated", (0, None), (4, at(4)))
    batches = catch_up(lake, source, SPEC, 2)
    assert next(batches).rows_loaded == 3
    corrupt_files([files[0], files[2]])
    assert next(batches).rows_loaded == 2
    assert collect_row_multiset(lake.read(SPEC.name), "id") == to_multiset(
        [[0], [1], [1], [2], [2]]
    )


def test_cursor_rereads_only_the_file_with_tied_timestamps(lake, source, deliver):
    other_files = [deliver("before", (1, at(1))), deliver("after", (5, at(3)))]
    deliver("tie", *((key, at(2, microsecond=250_000)) for key in (2, 3, 4)))
    batches = ingest_by_cursor(lake, source, SPEC, 2)
    next(batches)
    corrupt_files(other_files)
    next(batches)
    assert collect_row_multiset(lake.read(SPEC.name), "id") == to_multiset(
        [[1], [2], [3], [4]]
    )


def test_prune_drops_index_entries_for_deleted_files_without_reading_data(
    source, deliver
):
    retained_file = deliver("kept", (1, at(1)))
    removed_file = deliver("removed", (2, at(2)))
    source.index(SPEC).extend("first")
    removed_file.unlink()
    corrupt_files([retained_file])
    source.index(SPEC).prune()
    source.index(SPEC).extend("second")
    assert collect_row_multiset(
        source.index(SPEC).entries(), "indexed_by", "max_stamp"
    ) == to_multiset([("first", at(1))])
