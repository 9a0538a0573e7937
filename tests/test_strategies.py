import json
from dataclasses import replace
from datetime import timedelta
from itertools import islice
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakeferry import (
    FrameSource,
    Run,
    SharedTable,
    SpecError,
    TableName,
    TableSpec,
    backfill,
    catch_up,
    ingest_schemas,
    ingest_table,
    ingest_up_to_start,
    ingest_with_overlap,
)
from lakeferry.operators.audit import RUN_ID, SOURCE_TABLE
from lakeferry.sources.local import create_local_dataframe
from lakeferry.storage.manifest import MANIFEST_FIELDS, MANIFEST_FILE
from tests.support import at, to_multiset, collect_row_multiset

TABLE_NAME = TableName("c", "s", "t")
SPEC = TableSpec(TABLE_NAME, "id", "incr", "modified")
SHARED_TABLE = SharedTable("c", "t", "tenant", "id", "modified")


def source(spark, *rows):
    return FrameSource(
        create_local_dataframe(spark, "id bigint, modified timestamp_ntz", rows)
    )


def test_overlap_captures_late_rows_and_deduplicates_versions(spark, lake):
    overlap = timedelta(days=2)
    initial_rows = [(1, at(5)), (None, at(5)), (None, at(5))]
    ingest_with_overlap(lake, source(spark, *initial_rows), SPEC, Run("1"), overlap)
    late_result = ingest_with_overlap(
        lake,
        source(spark, *initial_rows, (2, at(4)), (3, at(3))),
        SPEC,
        Run("2"),
        overlap,
    )
    ingest_with_overlap(
        lake, source(spark, (1, at(6)), (2, at(4))), SPEC, Run("3"), overlap
    )
    assert late_result.watermark == at(5)
    assert collect_row_multiset(lake.read(TABLE_NAME), RUN_ID, "id") == to_multiset(
        [("1", 1), ("1", None), ("2", 2), ("3", 1)]
    )


def test_overlap_requires_primary_key(spark, lake):
    with pytest.raises(SpecError, match="needs a key"):
        ingest_with_overlap(
            lake, source(spark), replace(SPEC, pk_columns=""), Run(), timedelta(days=1)
        )


def test_future_dated_row_is_deferred_without_blocking_other_rows(spark, lake):
    rows = [(1, at(2)), (2, at(9)), (3, None)]
    first_result = ingest_up_to_start(
        lake, source(spark, *rows), SPEC, Run(started_at=at(2))
    )
    second_result = ingest_up_to_start(
        lake, source(spark, *rows, (4, at(3))), SPEC, Run(started_at=at(9))
    )
    assert [
        (result.rows_loaded, result.held_back, result.watermark)
        for result in (first_result, second_result)
    ] == [
        (2, 1, at(2)),
        (2, 0, at(9)),
    ]


def test_backfill_loads_missing_rows_once_and_preserves_watermark(spark, lake):
    ingest_table(lake, source(spark, (None, at(2)), (1, at(5))), SPEC)
    current_source = source(
        spark, (None, at(2)), (2, at(2)), (2, at(2)), (3, at(1)), (4, at(6)), (5, at(7))
    )
    first_result, second_result = (
        backfill(lake, current_source, SPEC, Run(), at(2), at(7)) for _ in range(2)
    )
    assert (
        first_result.rows_loaded,
        second_result.rows_loaded,
        lake.ledger.last_watermark(TABLE_NAME),
    ) == (3, 0, at(5))


def test_catch_up_resumes_from_ledger_and_keeps_tied_timestamps_in_one_batch(
    spark, lake
):
    rows = [
        (0, None),
        (1, at(1)),
        (2, at(2)),
        (3, at(2)),
        (4, at(3)),
        (5, at(4)),
        (6, at(5)),
    ]
    backlog = source(spark, *rows)
    partial_results = list(islice(catch_up(lake, backlog, SPEC, 2), 1))
    results = partial_results + list(catch_up(lake, backlog, SPEC, 2))
    assert [(result.rows_loaded, result.watermark) for result in results] == [
        (4, at(2)),
        (2, at(4)),
        (1, at(5)),
    ]
    assert list(catch_up(lake, backlog, SPEC, 2)) == []
    assert collect_row_multiset(lake.read(TABLE_NAME), "id", "modified") == to_multiset(
        rows
    )


def test_multi_schema_ingest_matches_individual_loads(spark, lake):
    ingest_table(lake, source(spark, (0, at(9, 2, 30))), SPEC)
    ingest_table(
        lake,
        source(spark, (0, at(20))),
        TableSpec(TableName("c", "quiet", "t"), "id", "incr", "modified"),
    )
    tenant_rows = [
        ("s", 1, at(9, 2, 30)),
        ("s", 2, at(9, 2, 30, 0, 500)),
        ("a/../b", 3, None),
        ("", 4, at(1)),
        ("quiet", 5, at(1)),
    ]
    tenants_df = create_local_dataframe(
        spark, "tenant string, id bigint, modified timestamp_ntz", tenant_rows
    )
    runs_by_schema = {
        run.source_schema: run
        for run in ingest_schemas(
            lake, tenants_df, SHARED_TABLE, Run("night", at(21))
        ).collect()
    }

    assert {
        schema: (run.rows_loaded, run.last_watermark_value)
        for schema, run in runs_by_schema.items()
    } == {
        "s": (1, at(9, 2, 30, 0, 500)),
        "a/../b": (1, None),
        "": (1, at(1)),
        "quiet": (0, at(20)),
    }
    assert not Path(runs_by_schema["quiet"].landing_path).exists()
    landed_df = lake.read(TableName("c", "a/../b", "t"))
    assert collect_row_multiset(landed_df, "id", RUN_ID, SOURCE_TABLE) == to_multiset(
        [(3, runs_by_schema["a/../b"].run_id, "c.a/../b.t")]
    )
    manifest = json.loads(
        (Path(runs_by_schema["s"].landing_path) / MANIFEST_FILE).read_text()
    )
    assert list(manifest) == list(MANIFEST_FIELDS)
    assert [
        manifest[key] for key in ("last_watermark", "new_watermark", "load_timestamp")
    ] == [
        "2025-03-09 02:30:00",
        "2025-03-09 02:30:00.000500",
        "2025-03-21T00:00:00",
    ]
    assert lake.ledger.last_watermark(TABLE_NAME) == at(9, 2, 30, 0, 500)


def test_failure_is_recorded_for_every_schema(spark, lake):
    tenants_df = spark.range(2).selectExpr(
        "string(id) AS tenant", "timestamp_ntz '2025-03-01' AS modified", "id"
    )
    with pytest.raises(PySparkException):
        ingest_schemas(
            lake,
            tenants_df.withColumn(
                "broken", F.raise_error(F.lit("unreadable")).cast("int")
            ),
            SHARED_TABLE,
        )
    assert collect_row_multiset(
        lake.ledger.read(), "source_schema", "load_status"
    ) == to_multiset([("0", "FAILED"), ("1", "FAILED")])
    assert lake.root.children() == []


def test_watermarks_stay_independent_when_every_schema_has_one(spark, lake):
    def ingest_rows(*rows):
        tenants_df = create_local_dataframe(
            spark, "tenant string, id bigint, modified timestamp_ntz", rows
        )
        return collect_row_multiset(
            ingest_schemas(lake, tenants_df, SHARED_TABLE),
            "source_schema",
            "rows_loaded",
            "last_watermark_value",
        )

    ingest_rows(("early", 1, at(1)), ("late", 2, at(5)))
    assert ingest_rows(
        ("early", 1, at(1)), ("early", 3, at(3)), ("late", 4, at(4))
    ) == to_multiset([("early", 1, at(3)), ("late", 0, at(5))])
