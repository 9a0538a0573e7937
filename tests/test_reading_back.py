"""Tests for reading many increments and feeding them to the downstream layer."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeferry import FrameSource, Lake, Location, Run, TableName, TableSpec
from lakeferry.curation.drift import detect_schema_drift
from lakeferry.curation.feed import IncrementalFeed
from lakeferry.ingest.load import load_batch
from lakeferry.storage import increments
from lakeferry.storage.lake import NoCommittedBatchesError
from lakeferry.storage.stored_table import StoredTable
from tests.support import (
    SimulatedCrash,
    at,
    to_multiset,
    count_jobs,
    list_data_files,
    make_ledger_df,
    collect_row_multiset,
    settings,
    corrupt_files,
)

TABLE_NAME = TableName("c", "s", "t")
SPEC = TableSpec(TABLE_NAME, "id", "incr", "modified")


def land_batch(lake, run_id, select_list, day=1):
    batch_df = lake.spark.sql(
        f"SELECT {select_list}, timestamp_ntz '2025-03-01' AS modified"
    )
    result = load_batch(
        lake,
        FrameSource(batch_df),
        SPEC,
        Run(run_id, at(day)),
        lambda source, watermark: source,
    )
    return Location(lake.spark, result.folder)


def write_external_increments(lake, run_ids):
    """Write one row per run directly to the partition folders, as an external tool would."""
    runs_df = lake.spark.sql("SELECT explode(:ids) AS run_id", {"ids": F.lit(run_ids)})
    df = runs_df.selectExpr("run_id AS id", "'2025-03-01' AS ingestion_date", "run_id")
    df.repartition(4).write.partitionBy("ingestion_date", "run_id").parquet(
        lake.increments(TABLE_NAME).folder.path
    )
    return runs_df, df.select("id").schema


def commit(lake, *run_ids):
    lake.ledger.append(
        make_ledger_df(
            lake.spark, *({"run_id": run_id} for run_id in run_ids)
        ).coalesce(1)
    )


def list_run_files(lake, run_id):
    return list_data_files(
        lake.increments(TABLE_NAME).folder
        / f"ingestion_date=2025-03-01/run_id={run_id}"
    )


def test_job_count_and_collected_rows_do_not_grow_with_batch_count(
    spark, folder, monkeypatch
):
    collected_sizes = []
    dataframe_cls = type(spark.range(1))
    job_counts = {}
    original_collect = dataframe_cls.collect

    def counting_collect(df):
        rows = original_collect(df)
        collected_sizes.append(len(rows))
        return rows

    for num_batches in (5, 500):
        lake, run_ids = Lake.at(folder / str(num_batches)), [
            f"{run_no:03d}" for run_no in range(num_batches)
        ]
        write_external_increments(lake, run_ids)
        commit(lake, *run_ids)
        lake.adopt(TABLE_NAME)
        # Raise the threshold so Spark does not run a separate partition discovery job for the larger table.
        discovery_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"
        }
        with settings(spark, discovery_conf), monkeypatch.context() as patch:
            patch.setattr(dataframe_cls, "collect", counting_collect)
            job_counts[num_batches] = count_jobs(
                spark, lambda lake=lake: lake.read(TABLE_NAME).toArrow()
            )
            assert sorted(lake.read(TABLE_NAME).toArrow()["id"].to_pylist()) == run_ids
    assert job_counts[500] == job_counts[5] and max(collected_sizes) == 1


@pytest.mark.parametrize("broadcast_runs", [1000, 0])
def test_increments_with_schema_drift_are_read_with_merged_schema(
    lake, monkeypatch, broadcast_runs
):
    monkeypatch.setattr(increments, "MAX_BROADCAST_RUNS", broadcast_runs)
    land_batch(lake, "..", "1 AS id, 1.5 AS price, 'x' AS gone", day=1)
    land_batch(lake, "a=b/%41", "22.25 AS PRICE, 2L AS id, array(1) AS added", day=2)
    df = lake.read(TABLE_NAME)
    assert df.dtypes[:2] == [("id", "bigint"), ("price", "decimal(4,2)")]
    expected = [(1, Decimal("1.5"), "x", None), (2, Decimal("22.25"), None, [1])]
    assert collect_row_multiset(df, "id", "price", "gone", "added") == to_multiset(
        expected
    )


def test_reads_type_change_that_parquet_cannot_widen(lake):
    land_batch(lake, "1", "1L AS id")
    land_batch(lake, "2", "2.5D AS id")
    assert collect_row_multiset(lake.read(TABLE_NAME), "id") == to_multiset(
        [[1.0], [2.5]]
    )


def test_long_history_with_type_change_is_read_and_reported_without_collecting_each_run(
    spark, lake, monkeypatch
):
    table, commits = lake.increments(TABLE_NAME), []
    for day, data_type in enumerate(["bigint", "bigint", "double"], start=1):
        select_exprs = (
            f"CAST(id AS {data_type}) AS id",
            f"concat({day}, '-', id) AS run_id",
        )
        day_df = spark.range(10, 30, numPartitions=4).selectExpr(*select_exprs)
        day_df.write.partitionBy("run_id").parquet(
            (table.folder / f"ingestion_date=2025-03-0{day}").path
        )
        table.record_all(day_df, day_df.select("id").schema)
        commits += [
            {"run_id": f"{day}-{run_no}", "load_timestamp": at(day)}
            for run_no in range(10, 30)
        ]
    lake.ledger.append(make_ledger_df(spark, *commits, *commits[:3]))
    collected, dataframe_cls = [], type(day_df)
    original_collect = dataframe_cls.collect

    def recording_collect(df):
        collected.append(original_collect(df))
        return collected[-1]

    with monkeypatch.context() as patch:
        patch.setattr(dataframe_cls, "collect", recording_collect)
        landed_df = lake.read(TABLE_NAME)
        drift_df = detect_schema_drift(lake, TABLE_NAME)
    assert max(map(len, collected)) == 2 and "/run_id=" not in str(collected)
    assert collect_row_multiset(landed_df) == to_multiset(
        [[float(run_no)] for run_no in range(10, 30)] * 3
    )
    assert collect_row_multiset(drift_df) == to_multiset(
        [("3-10", "id", "retyped", "bigint", "double")]
    )


def test_columns_named_like_partition_columns_are_preserved_and_orphan_batches_are_skipped(
    lake, folder
):
    run_ids = ["a b+c", "..", "a=b/%41", "plain"]
    for index, run_id in enumerate(run_ids):
        select_list = f"{index} AS run_id, 'own' AS ingestion_date, 'own' AS folder, 'own' AS _metadata"
        land_batch(lake, run_id, select_list, day=1 + index // 2)
    corrupt_files(
        list_data_files(
            land_batch(
                Lake(lake.root, Lake.at(folder / "other").ledger),
                "orphan",
                "9 AS run_id",
            )
        )
    )
    rows = collect_row_multiset(
        lake.read(TABLE_NAME),
        "run_id",
        "ingestion_date",
        "folder",
        "_metadata",
        "_ingest_run_id",
    )
    assert rows == to_multiset(
        (index, "own", "own", "own", run_id) for index, run_id in enumerate(run_ids)
    )
    filtered_df = lake.read(
        TABLE_NAME, runs=lambda commits_df: commits_df.where("run_id = 'plain'")
    )
    assert collect_row_multiset(filtered_df, "run_id") == to_multiset([[3]])
    assert collect_row_multiset(lake.history(TABLE_NAME), "path") == to_multiset(
        [batch.folder.path] for batch in lake.committed_batches(TABLE_NAME)
    )


def test_drift_report_covers_batches_without_metadata_and_is_empty_without_batches(
    lake,
):
    assert detect_schema_drift(lake, TABLE_NAME).collect() == []
    write_external_increments(lake, ["old"])
    commit(lake, "old", "elsewhere")
    land_batch(lake, "new", "1 AS id", day=2)
    type_changes_df = detect_schema_drift(lake, TABLE_NAME).where("change <> 'added'")
    assert collect_row_multiset(type_changes_df) == to_multiset(
        [("new", "id", "retyped", "string", "int")]
    )


def test_uncommitted_batch_is_not_read_and_does_not_affect_schema(lake, folder):
    land_batch(lake, "kept", "1 AS id")
    corrupt_files(
        list_data_files(
            land_batch(
                Lake(lake.root, Lake.at(folder / "other").ledger),
                "orphan",
                "2 AS id, 3 AS extra",
            )
        )
    )
    df = lake.read(TABLE_NAME)
    assert "extra" not in df.columns and collect_row_multiset(df, "id") == to_multiset(
        [[1]]
    )


def test_reads_increments_without_metadata(lake):
    write_external_increments(lake, ["old", "orphan"])
    commit(lake, "old", "elsewhere")
    land_batch(lake, "new", "'new' AS id")
    assert collect_row_multiset(lake.read(TABLE_NAME), "id") == to_multiset(
        [["old"], ["new"]]
    )


def test_pull_picks_up_late_commits_without_reading_other_batches(lake, folder):
    lake.increments(TABLE_NAME).record_all(
        *write_external_increments(lake, ["late", "prompt", "never"])
    )
    corrupt_files(list_run_files(lake, "never"))
    feed = IncrementalFeed(lake, TABLE_NAME, folder / "feed")
    assert feed.pull() == 1
    with pytest.raises(NoCommittedBatchesError):
        feed.read()
    commit(lake, "prompt", "prompt")
    feed.pull()
    corrupt_files(list_run_files(lake, "prompt"))
    commit(lake, "late")
    for pull_no in (2, 3, 3, 4):
        IncrementalFeed(lake, TABLE_NAME, folder / "feed").pull(pull_no)
    assert collect_row_multiset(feed.read()) == to_multiset(
        [("prompt", 2), ("late", 3)]
    )


@pytest.mark.parametrize("commits_made", [0, 1])
def test_interrupted_pull_does_not_lose_or_duplicate_rows(
    lake, folder, monkeypatch, commits_made
):
    completed_commits = []
    original_commit = StoredTable._commit

    def commit_or_crash(*args):
        if len(completed_commits) == commits_made:
            raise SimulatedCrash
        completed_commits.append(original_commit(*args))

    land_batch(lake, "1", "1L AS id")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoredTable, "_commit", commit_or_crash)
        IncrementalFeed(lake, TABLE_NAME, folder / "feed").pull()
    land_batch(lake, "2", "2.5D AS id, 'new' AS added")
    feed = IncrementalFeed(lake, TABLE_NAME, folder / "feed")
    feed.pull()
    expected = [(1.0, None, "1", 1), (2.5, "new", "2", 1 + commits_made)]
    assert collect_row_multiset(
        feed.read(), "id", "added", "_ingest_run_id", "pull_no"
    ) == to_multiset(expected)
