import json
from collections import Counter
from datetime import timedelta
from pathlib import Path
from threading import Barrier, Lock

import pytest

from lakeferry import (
    IngestionError,
    Location,
    Retries,
    Source,
    TableSpec,
    erp,
    ingest_tables,
    read_table_list,
    require_success,
)
from lakeferry.ingest.jobs import ingest_all_tables
from lakeferry.ingest.table_list import build_outcome_report
from tests.support import (
    assert_matches_sql,
    to_multiset,
    read_library_sql,
    collect_row_multiset,
)

IMMEDIATE_RETRY = Retries(1, timedelta(0))


def entry(table, **overrides):
    return {
        "source_catalog": "c",
        "source_schema": "s",
        "source_table": table,
        "pk_columns": "id",
        "load_type": "full",
    } | overrides


class FlakySource(Source):
    """Source that fails the first N reads of each table, where N is the table's numeric name."""

    def __init__(self, spark):
        self._spark = spark
        self._reads = Counter()

    def read(self, spec, run):
        self._reads[spec.name] += 1
        if self._reads[spec.name] <= int(spec.name.table):
            raise ConnectionError("down")
        return self._spark.range(3)


def test_failed_and_rejected_entries_do_not_block_other_tables(spark, lake):
    entries = [
        entry("0"),
        entry("1"),
        entry("2"),
        entry("0", load_type="delta"),
        entry("0", source_catalog="other"),
    ]
    outcomes = ingest_tables(lake, FlakySource(spark), entries, retries=IMMEDIATE_RETRY)

    assert collect_row_multiset(
        build_outcome_report(lake, outcomes),
        "entry_no",
        "outcome",
        "ledger_rows",
        "rows_loaded",
    ) == to_multiset(
        [
            (1, "SUCCESS", 1, 3),
            (2, "SUCCESS", 2, 3),
            (3, "FAILED", 2, 0),
            (4, "REJECTED", 0, 0),
            (5, "REJECTED", 0, 0),
        ]
    )
    assert len({run_id for outcome in outcomes for run_id in outcome.run_ids}) == 5
    assert [table.name for table in (lake.root / "s").children()] == ["0", "1"]
    with pytest.raises(
        IngestionError, match="entry 3 FAILED: ConnectionError: down"
    ) as exc_info:
        require_success(outcomes)
    assert [failure.entry_no for failure in exc_info.value.failures] == [3, 4, 5]


def test_ingests_exactly_two_tables_concurrently(lake):
    barrier = Barrier(2, timeout=60)
    lock = Lock()
    active_specs = set()
    concurrency_samples = []

    def fake_load(lake, source, spec, run):
        with lock:
            active_specs.add(spec)
            concurrency_samples.append(len(active_specs))
        barrier.wait()
        with lock:
            active_specs.remove(spec)

    entries = [entry(str(i)) for i in range(6)]
    require_success(
        ingest_tables(
            lake, FlakySource(None), entries, retries=IMMEDIATE_RETRY, load=fake_load
        )
    )
    assert max(concurrency_samples) == 2


def test_reads_table_lists_from_json_and_yaml(folder):
    (folder / "list.json").write_text(json.dumps([entry("a"), "nonsense"]))
    (folder / "list.yml").write_text(
        "defaults: {source_schema: s, load_type: full}\ntables:\n  - {source_table: a, load_type: incr}\n"
    )
    (folder / "wrong.json").write_text("{}")
    assert read_table_list(folder / "list.json") == [entry("a"), {}]
    assert read_table_list(folder / "list.yml") == [
        {"source_schema": "s", "load_type": "incr", "source_table": "a"}
    ]
    with pytest.raises(ValueError, match="no list"):
        read_table_list(folder / "wrong.json")


def test_example_table_list_matches_source_tables(spark):
    example_path = Path(__file__).resolve().parents[1] / "examples" / "tables.yml"
    assert {
        TableSpec.from_entry(table_entry)
        for table_entry in read_table_list(Location(spark, str(example_path)))
    } == set(erp.SOURCE_TABLES)


@pytest.mark.parametrize("data", ["sample_data", "rough_data"])
def test_scheduled_job_records_every_run(spark, request, data):
    data_dir = request.getfixturevalue(data)
    ledger_df = ingest_all_tables(spark, data_dir)
    assert_matches_sql(
        ledger_df.drop("run_id", "landing_path"),
        read_library_sql("ingest", "scheduled_run_outcomes"),
        data_dir,
    )
    runs = ledger_df.collect()
    assert len({run.run_id for run in runs}) == 12
    for run in runs:
        partition_suffix = (
            f"/ingestion_date={run.load_timestamp.date()}/run_id={run.run_id}"
            if run.load_type == "incr"
            else ""
        )
        assert run.landing_path.endswith(
            f"/dbo/{run.source_table}/load_type={run.load_type}{partition_suffix}"
        )
