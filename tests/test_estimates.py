"""Check jobs with approximate or heuristic results against bounds computed from exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from lakeferry import erp
from lakeferry.functions.times import MICROSECOND
from lakeferry.plans import jobs as plans
from lakeferry.plans.compaction import MEBIBYTE
from lakeferry.quality import jobs as quality
from tests.support import assert_matches_sql, read_library_sql, run_sql


@pytest.fixture(params=["sample_data", "rough_data", "unstamped_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_column_values(data_dir, table, column):
    return pq.read_table(erp.get_table_path(data_dir, table), columns=[column])[
        column
    ].to_pylist()


def assert_at_rank(value, sorted_values, quantile, tolerance):
    count_below = bisect_left(sorted_values, value)
    count_at_or_below = bisect_right(sorted_values, value)
    assert count_below < count_at_or_below, "not one of the values"
    assert (
        count_below <= (quantile + tolerance) * len(sorted_values) + 1
        and count_at_or_below >= (quantile - tolerance) * len(sorted_values) - 1
    )


def test_range_splits_are_within_rank_tolerance(spark, data_dir):
    timestamps = read_column_values(data_dir, "tank_reading", "reading_timestamp")
    sorted_timestamps = sorted(filter(None, timestamps))
    splits = sorted(plans.approx_range_splits(spark, data_dir).collect())
    assert [split.cut_no for split in splits] == (
        list(range(1, 8)) if sorted_timestamps else []
    )
    for split in splits:
        assert_at_rank(split.cut_at, sorted_timestamps, split.cut_no / 8, 0.005)
        assert (split.row_count, split.null_rows) == (
            len(sorted_timestamps),
            timestamps.count(None),
        )


def test_arrival_delay_percentiles_are_within_rank_tolerance(spark, data_dir):
    estimates_by_table = defaultdict(list)
    for row in sorted(quality.approx_arrival_delay(spark, data_dir).collect()):
        estimates_by_table[row.table_name].append(row)
    for spec in (erp.READINGS, erp.TANKS, erp.ADDRESSES, erp.DELIVERY_LINES):
        timestamp_pairs = zip(
            *(
                read_column_values(data_dir, spec.name.table, column)
                for column in (spec.watermark_column, "row_start")
            ),
            strict=True
        )
        delays = sorted(
            (arrival_time - event_time) // MICROSECOND
            for event_time, arrival_time in timestamp_pairs
            if event_time
        )
        rows = estimates_by_table[spec.name.table]
        assert [(row.percentile, row.row_count) for row in rows] == [
            (percentile, len(delays)) for percentile in (50, 90, 95, 99) if delays
        ]
        for row in rows:
            assert_at_rank(row.delay_micros, delays, row.percentile / 100, 0.002)


def test_heavy_keys_include_all_frequent_keys_and_no_rare_keys(spark, data_dir):
    heavy_keys = plans.approx_heavy_keys(spark, data_dir).collect()
    for table, key_column in plans.SLICING_CANDIDATES.items():
        counts = Counter(
            value
            for value in read_column_values(data_dir, table, key_column)
            if value is not None
        )
        total, rows = counts.total(), [
            row for row in heavy_keys if row.table_name == table
        ]
        assert {value for value, count in counts.items() if count >= 0.01 * total} <= {
            row.key_value for row in rows
        }
        for row in rows:
            assert row.total_rows == total and counts[row.key_value] >= 0.005 * total
            assert abs(row.estimated_rows - counts[row.key_value]) <= 0.005 * total


def test_approx_sensor_counts_are_within_tolerance(spark, data_dir):
    exact_by_date = {
        row["arrival_date"]: row
        for row in run_sql(
            read_library_sql("quality", "exact_reporting_sensors"), data_dir
        ).to_pylist()
    }
    estimates = quality.approx_reporting_sensors(spark, data_dir).collect()
    assert sorted((row.arrival_date, row.row_count) for row in estimates) == sorted(
        (day, row["row_count"]) for day, row in exact_by_date.items()
    )
    for row in estimates:
        for column in ("day_sensors", "week_sensors"):
            assert abs(row[column] - exact_by_date[row.arrival_date][column]) <= max(
                3, 0.05 * exact_by_date[row.arrival_date][column]
            )


def test_compaction_group_sizes_are_within_bounds(spark, data_dir):
    plan_df = plans.plan_compaction(spark, data_dir)
    assert_matches_sql(
        plan_df.drop("group_no"),
        read_library_sql("plans", "small_committed_files"),
        data_dir,
    )
    sizes_by_table = defaultdict(Counter)
    for file in plan_df.collect():
        sizes_by_table[file.table_folder][file.group_no] += file.size_bytes
    for group_sizes in sizes_by_table.values():
        assert sorted(group_sizes) == list(range(1, len(group_sizes) + 1))
        assert max(group_sizes.values()) <= 128 * MEBIBYTE
        assert sum(size < 64 * MEBIBYTE for size in group_sizes.values()) <= 1
