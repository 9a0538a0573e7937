import pytest
from pyspark.sql import functions as F

from lakeferry import CatalogLedger, FolderLedger, Run, RunResult, TableName, TableSpec
from lakeferry.session import run_concurrently
from lakeferry.storage.ledger import LEDGER_SCHEMA
from tests.support import at, to_multiset, make_ledger_df, collect_row_multiset


@pytest.fixture(params=["folder", "catalog"])
def open_ledger(request, spark, folder):
    if request.param == "folder":
        return lambda: FolderLedger(folder)
    return lambda: CatalogLedger(
        spark, TableName("spark_catalog", "default", folder.name)
    )


def success(table, watermark, run_id="r"):
    return RunResult(
        TableSpec(TableName("c", "s", table), "id", "full"),
        Run(run_id, at(20)),
        "/lake",
        1,
        None,
        watermark,
    )


def test_ledger_starts_empty_and_persists_rows_on_reopen(open_ledger):
    assert (open_ledger().read().schema, open_ledger().read().count()) == (
        LEDGER_SCHEMA,
        0,
    )
    open_ledger().record_success(success("t", None))
    assert open_ledger().read().count() == 1


def test_last_watermark_is_max_of_successful_runs_for_exact_table_name(
    spark, open_ledger
):
    ledger = open_ledger()
    ledger.append(
        make_ledger_df(
            spark,
            {"last_watermark_value": at(3)},
            {"last_watermark_value": at(5), "load_status": "FAILED"},
            {"last_watermark_value": at(6), "source_catalog": "other"},
            {"last_watermark_value": at(7), "source_table": "T"},
            {"source_table": "undated"},
        )
    )
    ledger.record_success(success("t", at(2)))
    ledger.record_failure(success("t", at(9)), "Error: text")
    expected = {"t": at(3), "T": at(7), "undated": None, "t' OR '1' = '1": None}
    assert {
        table: ledger.last_watermark(TableName("c", "s", table)) for table in expected
    } == expected


def test_concurrent_writes_do_not_lose_rows(spark, open_ledger):
    ledger = open_ledger()
    run_concurrently(
        spark, lambda i: ledger.record_success(success("t", None, str(i))), range(12), 4
    )
    assert collect_row_multiset(ledger.read(), "run_id") == to_multiset(
        (str(i),) for i in range(12)
    )


def test_commit_lookup_prunes_files_of_other_tables(folder):
    ledger = FolderLedger(folder)
    for table in ("a", "b", "b"):
        ledger.record_success(success(table, at(1)))
    assert len(ledger.commits(TableName("c", "s", "a")).inputFiles()) == 1


def test_catalog_ledger_supports_existing_table_with_tz_aware_timestamps(spark):
    tz_aware_columns = {
        name: F.expr("timestamp '2025-03-09 02:30:00Z'")
        for name in ("last_watermark_value", "load_timestamp")
    }
    make_ledger_df(spark, {}).withColumns(tz_aware_columns).write.saveAsTable(
        "inherited_ledger"
    )
    ledger = CatalogLedger(
        spark, TableName("spark_catalog", "default", "inherited_ledger")
    )
    assert ledger.last_watermark(TableName("c", "s", "t")) == at(9, 2, 30)
    ledger.record_success(success("t", at(9, 2, 45)))
    assert ledger.last_watermark(TableName("c", "s", "t")) == at(9, 2, 45)
