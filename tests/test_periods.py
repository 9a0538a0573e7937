"""Tests that reading a period of a landed table scans only the increments that overlap it."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import functions as F

from lakeferry import (
    FrameSource,
    Run,
    TableName,
    TableSpec,
    backfill,
    ingest_full,
    ingest_table,
)
from lakeferry.functions.times import epoch_micros
from lakeferry.sources.local import create_local_dataframe
from tests.support import (
    at,
    to_multiset,
    list_data_files,
    collect_row_multiset,
    corrupt_files,
    make_timestamped_source,
)

SPEC = TableSpec(TableName("c", "s", "t"), "id", "incr", "modified")


def test_increments_outside_period_are_pruned(spark, lake):
    ingest_table(lake, make_timestamped_source(spark, (0, None)), SPEC, Run("undated"))
    ingest_table(
        lake,
        make_timestamped_source(spark, (1, datetime(1753, 1, 1)), (2, at(4))),
        SPEC,
        Run("before"),
    )
    ingest_full(lake, make_timestamped_source(spark, (3, at(1)), (4, at(5))), SPEC)
    ingest_table(
        lake,
        make_timestamped_source(spark, (5, at(6)), (5, at(6))),
        SPEC,
        Run("within"),
    )
    ingest_table(lake, make_timestamped_source(spark, (6, at(7))), SPEC, Run("after"))
    corrupt_files(
        file
        for file in list_data_files(lake.increments(SPEC.name).folder)
        if file.parent.name != "run_id=within"
    )
    assert collect_row_multiset(
        lake.read_period(SPEC.name, "modified", at(5), at(7)), "id"
    ) == to_multiset([[4], [5], [5]])


def test_backfill_above_watermark_is_selected_by_its_row_timestamps(spark, lake):
    ingest_table(lake, make_timestamped_source(spark, (1, at(1))), SPEC)
    backfill(
        lake,
        make_timestamped_source(spark, (1, at(1)), (2, at(8))),
        SPEC,
        Run(),
        datetime.min,
        at(9),
    )
    assert collect_row_multiset(
        lake.read_period(SPEC.name, "modified", at(8), at(9)), "id"
    ) == to_multiset([[2]])
    empty_df = lake.read_period(SPEC.name, "modified", at(20), at(21))
    assert empty_df.isEmpty() and empty_df.columns == lake.read(SPEC.name).columns


def test_pruning_range_is_utc_and_applies_only_to_its_own_column(spark, lake):
    df = create_local_dataframe(
        spark,
        "id long, made timestamp_ntz, modified timestamp_ntz",
        [(1, at(9, 2, 30), at(20))],
    )
    tz_aware_df = df.withColumn("made", F.timestamp_micros(epoch_micros(F.col("made"))))
    ingest_table(lake, FrameSource(tz_aware_df), replace(SPEC, watermark_column="made"))
    assert lake.read_period(SPEC.name, "made", at(9, 2, 30), at(9, 2, 31)).count() == 1
    assert lake.read_period(SPEC.name, "modified", at(20), at(21)).count() == 1
