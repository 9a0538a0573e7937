"""Operations on committed rows reuse the ledger join's shuffle and return the same rows for every join strategy."""

import pytest
from pyspark.sql import functions as F

from lakeferry.curation.compact import compact_by_date
from lakeferry.curation.merge import merge_latest_records
from lakeferry.operators import sampling
from lakeferry.operators.audit import LOAD_TS, LOAD_TYPE, RUN_ID
from lakeferry.operators.committed import filter_committed_rows
from lakeferry.operators.copies import drop_duplicate_rows
from lakeferry.sources.local import create_local_dataframe
from lakeferry.storage.stored_table import StoredTable
from tests.support import (
    at,
    to_multiset,
    make_ledger_df,
    get_physical_plan,
    collect_row_multiset,
    settings,
)

SCHEMA = f"id int, modified timestamp_ntz, tags array<string>, {RUN_ID} string, {LOAD_TS} timestamp_ntz"
LANDED_ROWS = [
    (1, at(2), ["a", None], "first", at(3)),
    (1, at(2), ["a", None], "first", at(3)),
    (1, at(1), [], "second", at(4)),
    (1, at(9), ["lost"], "failed", at(9)),
    (2, None, ["old"], "first", at(3)),
    (2, None, None, "second", at(4)),
    (2, None, None, "second", at(4)),
    (None, None, None, "second", at(4)),
    (None, at(1), [""], "second", at(4)),
    (3, at(1), None, "", at(4)),
    (3, at(1), ["whole"], "snapshot", at(4)),
    (4, at(1), None, "crashed", at(4)),
    (5, at(1), None, None, at(4)),
]
COMMITTED_RUN_IDS = ["first", "first", "second", "snapshot", "", None]
FAILED_RUN_IDS = ["second", "failed"]


@pytest.fixture(params=["shuffled", "salted", "broadcast"])
def ledger_join(request, spark, monkeypatch):
    """Configure each strategy for joining landed rows with the ledger."""
    if request.param == "salted":
        monkeypatch.setattr(sampling, "SMALL_INPUT_BYTES", -1)
        monkeypatch.setattr(sampling, "ROWS_PER_SAMPLE", 1)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": (
                "10m" if request.param == "broadcast" else "-1"
            )
        },
    ):
        yield request.param


def committed(spark, landed=LANDED_ROWS, commits=COMMITTED_RUN_IDS):
    """Replicate the ``landed`` rows 20 times across many partitions and return the committed ones."""
    load_type = F.when(F.col(RUN_ID) == "snapshot", "full").otherwise("incr")
    ledger_entries = [{"run_id": run_id} for run_id in commits] + [
        {"run_id": run_id, "load_status": "FAILED"} for run_id in FAILED_RUN_IDS
    ]
    landed_df = create_local_dataframe(spark, SCHEMA, landed * 20).withColumn(
        LOAD_TYPE, load_type
    )
    return filter_committed_rows(landed_df, make_ledger_df(spark, *ledger_entries))


def count_shuffles(df):
    return get_physical_plan(df).count("Exchange hashpartitioning")


def test_committed_filter_preserves_duplicates_and_excludes_null_run_ids(
    spark, ledger_join
):
    df = committed(spark)
    assert ("__lane" in get_physical_plan(df)) == (ledger_join == "salted")
    assert collect_row_multiset(df.drop(LOAD_TYPE)) == to_multiset(
        row for row in LANDED_ROWS * 20 if row[3] not in (None, "failed", "crashed")
    )


def test_merge_returns_entire_latest_record_and_counts_distinct_runs(
    spark, ledger_join
):
    expected = [
        (1, at(2), ["a", None], "first", at(3), 2),
        (2, None, None, "second", at(4), 2),
        (None, at(1), [""], "second", at(4), 1),
        (3, at(1), ["whole"], "snapshot", at(4), 2),
    ]
    for df in (committed(spark), committed(spark).repartition(RUN_ID)):
        assert collect_row_multiset(
            merge_latest_records(df, ["id"], "modified").drop(LOAD_TYPE)
        ) == to_multiset(expected)


def test_merge_is_empty_without_rows_or_commits(spark, ledger_join):
    for df in (committed(spark, landed=[]), committed(spark, commits=[])):
        assert merge_latest_records(df, ["id"], "modified").isEmpty()


def test_merge_scans_and_shuffles_once_when_partitioned_by_run_id(spark):
    df = create_local_dataframe(spark, SCHEMA, LANDED_ROWS).repartition(RUN_ID)
    merged_df = merge_latest_records(df, ["id"], "modified")
    assert get_physical_plan(merged_df).count("Scan") == 1
    assert count_shuffles(merged_df) == count_shuffles(df) + 1


def test_merge_of_unpartitioned_input_shuffles_full_rows_once_and_counts_without_run_ids(
    spark,
):
    merged_df = merge_latest_records(
        create_local_dataframe(spark, SCHEMA, LANDED_ROWS), ["id"], "modified"
    )
    plan = merged_df._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan
    assert f"null AS {RUN_ID}" in plan


@pytest.mark.parametrize("ledger_join", ["shuffled"], indirect=True)
def test_merge_shuffles_only_for_join_inputs_and_merge_key(spark, ledger_join):
    assert (
        count_shuffles(merge_latest_records(committed(spark), ["id"], "modified")) == 3
    )


@pytest.mark.parametrize("ledger_join", ["shuffled"], indirect=True)
def test_compaction_shuffles_only_for_join_inputs_and_output_partitions(
    spark, folder, ledger_join, monkeypatch
):
    monkeypatch.setattr(StoredTable, "replace", lambda table, df, partition_by: df)
    written_df = compact_by_date(committed(spark), StoredTable(folder))
    assert count_shuffles(written_df) == 3
    assert "HashAggregate" not in get_physical_plan(written_df)


def test_compaction_drops_only_exact_duplicates(spark, folder, ledger_join):
    compacted_df = compact_by_date(committed(spark), StoredTable(folder))
    incremental_rows = to_multiset(
        row for row in LANDED_ROWS if row[3] in ("first", "second", "")
    )
    assert collect_row_multiset(
        compacted_df.drop(LOAD_TYPE, "ingestion_date")
    ) == to_multiset(incremental_rows.keys())
    assert len(compacted_df.inputFiles()) == 2


def test_compaction_is_empty_without_rows_or_commits(spark, folder, ledger_join):
    for df in (committed(spark, landed=[]), committed(spark, commits=[])):
        assert compact_by_date(df, StoredTable(folder)).isEmpty()


def test_sort_based_deduplication_matches_distinct(spark):
    numbers = [0.0, -0.0, float("nan"), -float("nan"), None]
    contacts = [None, {"email": None}, {"email": ""}]
    rows = [(number, [number], contact) for number in numbers for contact in contacts]
    df = create_local_dataframe(
        spark,
        "`a.b` double, list array<double>, contact struct<email: string>",
        rows * 2,
    )
    partitioned_df = df.repartition("contact")
    assert "WindowGroupLimit" in get_physical_plan(drop_duplicate_rows(partitioned_df))
    assert collect_row_multiset(
        drop_duplicate_rows(partitioned_df)
    ) == collect_row_multiset(df.distinct())


def test_skewed_run_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(sampling, "SMALL_INPUT_BYTES", -1)
    monkeypatch.setattr(sampling, "ROWS_PER_SAMPLE", 1000)
    landed_df = spark.range(0, 100_000, 1, 32).withColumn(
        RUN_ID, F.concat(F.lit("run-"), F.sign("id").cast("int"))
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        committed_df = filter_committed_rows(landed_df, make_ledger_df(spark, {}, {}))
        partition_sizes = [
            row["count"]
            for row in committed_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 100_000
    assert max(partition_sizes) < 35_000
