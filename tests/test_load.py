import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from hypothesis import given, settings, strategies
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from lakeferry import (
    FolderLedger,
    FrameSource,
    Lake,
    Run,
    TableName,
    TableSpec,
    ingest_full,
    ingest_table,
)
from lakeferry.functions.times import EPOCH, MICROSECOND
from lakeferry.operators.audit import AUDIT_COLUMNS, RUN_ID
from lakeferry.operators.watermark import pending_rows
from lakeferry.session import new_workspace
from lakeferry.sources.local import create_local_dataframe
from lakeferry.storage.lake import NoCommittedBatchesError
from lakeferry.storage.manifest import MANIFEST_FILE
from tests.support import (
    SimulatedCrash,
    at,
    to_multiset,
    get_physical_plan,
    collect_row_multiset,
)

TABLE_NAME = TableName("erp", "dbo", "things")
INCREMENTAL = TableSpec(TABLE_NAME, "id", "incr", "modified")
FULL = TableSpec(TABLE_NAME, "id", "full")

# T2 falls in a DST gap, so it doesn't exist in the session time zone.
T1 = at(8)
T2 = at(9, 2, 30)
T3 = at(9, 2, 30, 0, 250_000)
T4 = at(10)


def source(spark, *rows):
    return FrameSource(
        create_local_dataframe(spark, "id bigint, modified timestamp_ntz", rows)
    )


def make_failing_source(spark):
    """Return a source whose last task fails after other tasks have written their files."""
    df = spark.range(0, 4, 1, 4).withColumn(
        "modified", F.expr("timestamp_ntz '2025-03-20 00:00:00'")
    )
    return FrameSource(df.where(F.assert_true(F.col("id") < 3).isNull()))


def list_relative_files(location):
    return sorted(
        str(path.relative_to(location.path))
        for path in Path(location.path).rglob("*")
        if path.is_file()
    )


def test_incremental_load_ingests_only_rows_strictly_above_watermark(spark, lake):
    initial_rows = [(1, T1), (2, T2), (3, None)]
    later_rows = [*initial_rows, (4, T2), (5, T1), (6, None), (7, T3)]
    ingest_table(lake, source(spark, *initial_rows), INCREMENTAL, Run("1", at(11)))
    ingest_table(lake, source(spark, *initial_rows), INCREMENTAL, Run("2", at(12)))
    ingest_table(lake, source(spark, *later_rows), INCREMENTAL, Run("3", at(13)))
    with pytest.raises(PySparkException):
        ingest_table(lake, make_failing_source(spark), INCREMENTAL, Run("4", at(14)))
    ingest_table(lake, source(spark, (1, T4), (7, T3)), INCREMENTAL, Run("5", at(15)))

    assert collect_row_multiset(lake.read(TABLE_NAME), RUN_ID, "id") == to_multiset(
        [("1", 1), ("1", 2), ("1", 3), ("3", 7), ("5", 1)]
    )
    assert collect_row_multiset(
        lake.ledger.read(),
        "run_id",
        "load_status",
        "rows_loaded",
        "last_watermark_value",
    ) == to_multiset(
        [
            ("1", "SUCCESS", 3, T2),
            ("2", "SUCCESS", 0, T2),
            ("3", "SUCCESS", 1, T3),
            ("4", "FAILED", 0, None),
            ("5", "SUCCESS", 1, T4),
        ]
    )
    folders = {
        path.split("/part-")[0].split("/_manifest")[0]
        for path in list_relative_files(lake.root)
        if "/." not in path
    }
    assert {folder.removesuffix("/_SUCCESS") for folder in folders} == {
        f"dbo/things/load_type=incr/ingestion_date=2025-03-{day}/run_id={run_id}"
        for day, run_id in ((11, 1), (13, 3), (15, 5))
    } | {f"dbo/things/_records/increments/run_id={run_id}.json" for run_id in (1, 3, 5)}


def test_snapshot_is_replaced_only_by_successful_non_empty_load(spark, lake):
    ingest_table(lake, source(spark, (1, T1), (2, T1)), FULL)
    ingest_table(lake, source(spark, (2, T1), (3, T1)), FULL, Run("kept"))
    files_before = list_relative_files(lake.root)
    assert ingest_table(lake, source(spark), FULL).rows_loaded == 0
    with pytest.raises(PySparkException):
        ingest_table(lake, make_failing_source(spark), FULL)

    assert list_relative_files(lake.root) == files_before
    assert collect_row_multiset(lake.read(TABLE_NAME), "id", RUN_ID) == to_multiset(
        [(2, "kept"), (3, "kept")]
    )
    assert lake.ledger.last_watermark(TABLE_NAME) is None


def test_empty_load_replaces_snapshot_when_may_be_empty_is_set(spark, lake):
    spec = replace(FULL, may_be_empty=True)
    ingest_table(lake, source(spark, (1, T1)), spec)
    ingest_table(lake, source(spark), spec)
    assert (lake.read(TABLE_NAME).columns, lake.read(TABLE_NAME).count()) == (
        ["id", "modified", *AUDIT_COLUMNS],
        0,
    )


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(
    arrivals=strategies.lists(
        strategies.lists(strategies.integers(1, 6), max_size=4), min_size=3, max_size=4
    )
)
def test_watermark_is_monotonic_and_only_late_arriving_rows_are_dropped(
    spark, arrivals
):
    lake, source_rows, expected, watermark = (
        Lake.at(new_workspace(spark, "lake")),
        [],
        [],
        0,
    )
    for days in [[1], *arrivals]:
        new_rows = [
            (len(source_rows) + index, at(day)) for index, day in enumerate(days)
        ]
        source_rows += new_rows
        expected += [row for row in new_rows if row[1].day > watermark]
        watermark = max([watermark, *days])
        assert ingest_table(
            lake, source(spark, *source_rows), INCREMENTAL
        ).watermark == at(watermark)
    assert collect_row_multiset(lake.read(TABLE_NAME), "id", "modified") == to_multiset(
        expected
    )


def test_full_load_seeds_watermark_for_incremental_loads(spark, lake):
    ingest_full(lake, source(spark, (1, T1), (2, T2)), INCREMENTAL)
    result = ingest_table(lake, source(spark, (1, T1), (2, T2), (3, T3)), INCREMENTAL)
    assert (result.rows_loaded, result.previous_watermark, result.watermark) == (
        1,
        T2,
        T3,
    )
    assert collect_row_multiset(
        lake.read(TABLE_NAME), "id", "_ingest_load_type"
    ) == to_multiset([(1, "full"), (2, "full"), (3, "incr")])


def test_manifest_is_single_line_json_ignored_by_parquet_readers(spark, lake):
    ingest_table(lake, source(spark, (1, T2)), INCREMENTAL)
    result = ingest_table(
        lake, source(spark, (2, T3)), INCREMENTAL, Run("r2", at(11, 6))
    )
    (line,) = (Path(result.folder) / MANIFEST_FILE).read_text().splitlines()
    assert json.loads(line) == {
        "source_catalog": "erp",
        "source_schema": "dbo",
        "source_table": "things",
        "pk_columns": "id",
        "watermark_column": "modified",
        "load_type": "incr",
        "rows_loaded": 1,
        "last_watermark": "2025-03-09 02:30:00",
        "new_watermark": "2025-03-09 02:30:00.250000",
        "run_id": "r2",
        "load_timestamp": "2025-03-11T06:00:00",
        "landing_path": result.folder,
    }
    partitioned_df = spark.read.parquet(
        f"{lake.root.path}/dbo/things/load_type=incr"
    ).where("run_id = 'r2'")
    assert collect_row_multiset(partitioned_df, "id", "ingestion_date") == to_multiset(
        [(2, date(2025, 3, 11))]
    )


@pytest.mark.parametrize("spec", [INCREMENTAL, FULL], ids=["increment", "snapshot"])
def test_batch_is_not_visible_after_crash_before_commit(spark, lake, spec):
    class CrashingLedger(FolderLedger):
        def record_success(self, result):
            raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        ingest_table(
            replace(lake, ledger=CrashingLedger(lake.ledger.folder)),
            source(spark, (1, T1)),
            spec,
        )
    assert len(lake.batch_folders(TABLE_NAME)) == 1
    with pytest.raises(NoCommittedBatchesError):
        lake.read(TABLE_NAME)
    ingest_table(lake, source(spark, (1, T1)), spec, Run("restart"))
    assert collect_row_multiset(lake.read(TABLE_NAME), "id", RUN_ID) == to_multiset(
        [(1, "restart")]
    )


def test_ledger_write_failure_does_not_mask_original_error(spark, lake):
    class UnreachableLedger(FolderLedger):
        def record_failure(self, result, error_message):
            raise OSError("ledger unreachable")

    with pytest.raises(AnalysisException, match="missing"):
        spec = replace(INCREMENTAL, watermark_column="missing")
        ingest_table(
            replace(lake, ledger=UnreachableLedger(lake.ledger.folder)),
            source(spark, (1, T1)),
            spec,
        )


def test_reused_run_id_does_not_overwrite_existing_batch(spark, lake):
    run = Run("same", at(11))
    ingest_table(lake, source(spark, (1, T1)), INCREMENTAL, run)
    with pytest.raises(FileExistsError):
        ingest_table(lake, source(spark, (2, T2)), INCREMENTAL, run)
    assert collect_row_multiset(lake.read(TABLE_NAME), "id") == to_multiset([(1,)])


@pytest.mark.parametrize("load_type", ["full", "incr"])
def test_special_names_and_complex_types_round_trip(spark, lake, load_type):
    source_df = spark.sql(
        """SELECT 'mine' AS load_type, 'mine' AS run_id, 'old' AS _ingest_run_id, date '2025-03-01' AS `a.b``c d`,
                  map('k', 1.50) AS prices, array(named_struct('x', X'00FF')) AS nested,
                  interval '1 2' day to hour AS span"""
    )
    spec = TableSpec(TableName("c", "a/b*", ".."), "", load_type, "a.b`c d")
    ingest_table(lake, FrameSource(source_df), spec, Run("x/y"))
    ingest_table(lake, FrameSource(source_df.limit(0)), spec)
    landed_df = lake.read(spec.name)
    assert landed_df.dtypes[: len(source_df.columns)] == source_df.dtypes
    assert collect_row_multiset(landed_df.drop(*AUDIT_COLUMNS)) == collect_row_multiset(
        source_df.drop(RUN_ID)
    )
    assert collect_row_multiset(landed_df, RUN_ID) == to_multiset([("x/y",)])
    assert lake.ledger.last_watermark(spec.name) == at(1)


def test_tz_aware_watermarks_are_recorded_and_compared_in_utc(spark, lake):
    # Both instants are 01:30 in the session time zone, on the night DST ends.
    first_df, second_df = (
        spark.sql(f"SELECT 1 AS id, timestamp '2025-11-02 0{hour}:30:00Z' AS modified")
        for hour in (5, 6)
    )
    assert (
        ingest_table(lake, FrameSource(first_df), INCREMENTAL).watermark.isoformat()
        == "2025-11-02T05:30:00"
    )
    result = ingest_table(lake, FrameSource(first_df.union(second_df)), INCREMENTAL)
    assert (result.rows_loaded, result.watermark.isoformat()) == (
        1,
        "2025-11-02T06:30:00",
    )


def test_unsupported_watermark_column_type_fails_run(spark, lake):
    with pytest.raises(TypeError):
        ingest_table(
            lake, source(spark, (1, T1)), replace(INCREMENTAL, watermark_column="id")
        )
    assert (
        lake.ledger.read()
        .first()
        .error_message.startswith("TypeError: a watermark column must hold")
    )


def test_row_count_and_watermark_match_written_rows_for_nondeterministic_source(
    spark, lake
):
    now = F.expr(
        "timestamp_micros(bigint(reflect('java.lang.System', 'currentTimeMillis')) * 1000)"
    )
    nondeterministic_df = (
        spark.range(0, 2000, 1, 4)
        .where("reflect('java.lang.Math', 'random') < 0.5D")
        .withColumn("modified", now)
    )
    result = ingest_table(lake, FrameSource(nondeterministic_df), INCREMENTAL)
    written_stats = (
        lake.read(TABLE_NAME)
        .selectExpr("count(*)", "unix_micros(max(modified))")
        .first()
    )
    assert result.rows_loaded == written_stats[0]
    assert (result.watermark - EPOCH) // MICROSECOND == written_stats[1]


def test_watermark_filter_is_pushed_down_without_shuffle(spark, sample_data):
    plan = get_physical_plan(
        pending_rows(
            spark.read.parquet(f"{sample_data}/tank.parquet"), "modified_date", T2
        )
    )
    assert "GreaterThan(modified_date,2025-03-09T02:30)" in plan
    assert "Exchange" not in plan
