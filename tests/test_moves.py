"""Tests that multi-schema loads run their file writes and renames on the executors."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakeferry import Lake, Location, Run, SharedTable, TableName, ingest_schemas
from lakeferry.storage import moves
from lakeferry.storage.manifest import read_manifest
from lakeferry.storage.moves import move_all
from tests.support import at, tasks_started

SHARED_TABLE = SharedTable("c", "t", "tenant", "id", "modified")


def test_driver_writes_and_moves_do_not_scale_with_schema_count(
    spark, folder, monkeypatch
):
    call_counts = Counter()

    def spy_on(method_name):
        original = getattr(Location, method_name)
        monkeypatch.setattr(
            Location,
            method_name,
            lambda *args: call_counts.update([(num_schemas, method_name)])
            or original(*args),
        )

    for method_name in ("write_bytes", "move_to"):
        spy_on(method_name)
    for num_schemas in (2, 40):
        lake = Lake.at(folder / f"a lake of {num_schemas}")
        source_df = spark.range(num_schemas).selectExpr(
            "string(id) AS tenant", "id", "timestamp_ntz '2025-03-01' AS modified"
        )
        for run in ingest_schemas(
            lake, source_df, SHARED_TABLE, Run("night", at(2))
        ).collect():
            assert run.landing_path.endswith(
                f"/t/load_type=incr/ingestion_date=2025-03-02/run_id={run.run_id}"
            )
            assert (
                read_manifest(Location(spark, run.landing_path))["run_id"] == run.run_id
            )
    assert all(
        call_counts[2, method_name] == call_counts[40, method_name]
        for method_name in ("write_bytes", "move_to")
    )
    assert (
        lake.committed_batches(TableName("c", "39", "t"))[0].schema.names[:3]
        == source_df.columns
    )


def test_multi_schema_load_avoids_per_schema_tasks(spark, lake):
    source_df = spark.range(300).selectExpr(
        "string(id) AS tenant", "id", "timestamp_ntz '2025-03-01' AS modified"
    )
    with tasks_started(spark) as task_counts:
        runs = ingest_schemas(
            lake, source_df, SHARED_TABLE, Run("night", at(2))
        ).collect()
    assert [(run.rows_loaded, run.last_watermark_value) for run in runs] == [
        (1, at(1))
    ] * 300
    assert 0 < max(task_counts) < 300


@pytest.mark.parametrize(
    "schemes", [("file",), ()], ids=["on executors", "through Hadoop"]
)
def test_move_all_is_idempotent_and_never_silently_overwrites_or_skips(
    spark, folder, monkeypatch, schemes
):
    monkeypatch.setattr(moves, "ARROW_SCHEMES", schemes)

    def move(source, target, **kwargs):
        move_all(folder, spark.range(1), (F.lit(source), F.lit(target)), **kwargs)

    (folder / "written/part-7.txt").write_text("moved")
    (folder / "other").write_text("stays")
    for _ in range(2):
        move("written/part-*", "deep/down/target")
    for source, target, expected_error in (
        ("other", "deep/down/target", "FileExists"),
        ("absent", "new", "FileNotFound"),
    ):
        move(source, target, optional=True)
        with pytest.raises(
            Exception, match=target if expected_error == "FileExists" else source
        ) as exc_info:
            move(source, target)
        assert expected_error in exc_info.exconly()
    assert [
        Path(folder.path, name).read_text() for name in ("deep/down/target", "other")
    ] == ["moved", "stays"]
