"""Tests for balancing read slices by measured row count."""

import random
from collections import Counter
from itertools import product

import pytest

from lakeferry import erp
from lakeferry.sources.jobs import balance_skewed_slices
from lakeferry.sources.local import create_local_dataframe
from lakeferry.sources.slices import plan_balanced_slices, read_in_slices
from tests.support import get_physical_plan, collect_row_multiset


def get_max_load(weights, assignments):
    loads = Counter()
    for weight, slice_no in zip(weights, assignments, strict=True):
        loads[slice_no] += weight
    return max(loads.values(), default=0)


@pytest.mark.parametrize("data", ["sample_data", "rough_data", "empty_data"])
def test_reading_slices_are_balanced_without_splitting_tanks(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sliced_df = balance_skewed_slices(spark, data_dir)
    expected = collect_row_multiset(
        erp.read(spark, data_dir, "tank_reading").groupBy("tank_id").count()
    )
    assert collect_row_multiset(sliced_df, "tank_id", "row_count") == expected
    rows = sliced_df.collect()
    key_sizes = sorted([*(row.row_count for row in rows), *[0] * 9], reverse=True)
    # The maximum load is at least the mean load, the largest key, and the sum of the 8th and 9th largest keys
    # (two of the nine largest keys must share a slice).
    lower_bound = max(sum(key_sizes) / 8, key_sizes[0], key_sizes[7] + key_sizes[8])
    assert {row.slice_no for row in rows} <= set(range(8))
    assert (
        get_max_load([row.row_count for row in rows], [row.slice_no for row in rows])
        <= 1.1 * lower_bound
    )


def test_plan_has_less_skew_than_hashing_ignores_row_order_and_assigns_unseen_keys(
    spark,
):
    skewed_df = spark.range(60_000).selectExpr("IF(id % 2 = 0, id % 12, id) AS key")
    plan = plan_balanced_slices(skewed_df, ["key"], 8)
    assert plan == plan_balanced_slices(
        skewed_df.orderBy(-skewed_df.key).repartition(3), ["key"], 8
    )

    count_dfs = (
        read_in_slices(skewed_df, ["key"], slices).groupBy("slice_no").count()
        for slices in (plan, 8)
    )
    planned_counts, hashed_counts = (dict(df.collect()) for df in count_dfs)
    assert planned_counts == dict(enumerate(plan.measured_rows))
    assert (
        max(planned_counts.values())
        < 1.02 * 7500
        < 1.1 * 7500
        < max(hashed_counts.values())
    )
    assert "Exchange" not in get_physical_plan(read_in_slices(skewed_df, ["key"], plan))
    unseen_keys_df = create_local_dataframe(
        spark, "key long", [[None], *([-key] for key in range(1, 300))]
    )
    assert {
        row.slice_no for row in read_in_slices(unseen_keys_df, ["key"], plan).collect()
    } == set(range(8))
