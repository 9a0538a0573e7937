"""Tests for the skew-resistant operators, checked against plain Python reference implementations."""

import random
import statistics
from collections import defaultdict

import pytest
from hypothesis import given, settings as hypothesis_settings, strategies
from pyspark.sql import functions as F

from lakeferry.operators import sampling, sequences
from lakeferry.operators.as_of import as_of_join
from lakeferry.operators.joins import lookup, salted_lookup, anti_join
from lakeferry.operators.latest import latest_per_key
from lakeferry.operators.median import median_per_key
from lakeferry.operators.sequences import OrderedSequences
from lakeferry.sources.local import create_local_dataframe
from tests.support import to_multiset, get_physical_plan, collect_row_multiset, settings


@pytest.fixture
def split_every(monkeypatch):
    """Return a function that forces hot keys in small inputs to be split into chunks of roughly the given size."""

    def set_chunk_size(rows_per_chunk):
        monkeypatch.setattr(sampling, "SMALL_INPUT_BYTES", -1)
        monkeypatch.setattr(sampling, "ROWS_PER_SAMPLE", rows_per_chunk)

    return set_chunk_size


def make_skewed_rows():
    """Generate rows skewed toward the null key and key 1, with one null position and many null values."""
    rng = random.Random(0)
    positions = [None, *rng.sample(range(1000), 299)]
    return [
        (
            rng.choice([None, None, 1, 1, rng.randrange(30)]),
            position,
            rng.choice([None, None, *range(5)]),
        )
        for position in positions
    ]


def group_by_key(rows):
    groups = defaultdict(list)
    for key, position, value in sorted(
        rows, key=lambda row: -1 if row[1] is None else row[1]
    ):
        groups[key].append((position, value))
    return groups


@pytest.mark.parametrize("rows_per_chunk", [10**9, 8], ids=["whole", "split"])
def test_scans_match_python_reference(spark, split_every, rows_per_chunk):
    split_every(rows_per_chunk)
    rows = make_skewed_rows()
    value_col = F.col("value")
    scanned = OrderedSequences.of(
        create_local_dataframe(spark, "key int, place int, value int", rows),
        ["key"],
        ["place"],
    ).scan(
        total=sequences.sum_before(value_col),
        rest=sequences.sum_after(value_col),
        greatest=sequences.max_before(value_col),
        last=sequences.last_before(value_col),
        upcoming=sequences.first_after(value_col),
        previous=sequences.previous_row("value"),
        following=sequences.next_row("value"),
        recent=sequences.recent_values(value_col, 12),
    )
    expected = []
    for key, group_rows in group_by_key(rows).items():
        values = [value for _, value in group_rows]
        for index, (position, current_value) in enumerate(group_rows):
            before, after = values[:index], values[index + 1 :]
            non_null_before, non_null_after = (
                [value for value in window if value is not None]
                for window in (before, after)
            )
            adjacent_rows = (tuple(before[-1:]) or None, tuple(after[:1]) or None)
            nearest_non_null = (
                next(reversed(non_null_before), None),
                next(iter(non_null_after), None),
            )
            expected.append(
                (
                    key,
                    position,
                    current_value,
                    sum(non_null_before),
                    sum(non_null_after),
                    max(non_null_before, default=None),
                    *nearest_non_null,
                    *adjacent_rows,
                    before[-12:],
                )
            )
    assert collect_row_multiset(scanned.rows) == to_multiset(expected)


def test_scan_after_filter_spans_empty_chunks(spark, split_every):
    split_every(8)
    rows = make_skewed_rows()
    ordered = OrderedSequences.of(
        create_local_dataframe(spark, "key int, place int, value int", rows),
        ["key"],
        ["place"],
    )
    filtered_df = (
        ordered.where(F.col("place") % 40 == 0)
        .scan(previous=sequences.previous_row("place"))
        .rows
    )
    filtered_groups = group_by_key(
        [row for row in rows if row[1] is not None and row[1] % 40 == 0]
    )
    expected = [
        (position, group_rows[index - 1][0] if index else None)
        for group_rows in filtered_groups.values()
        for index, (position, _) in enumerate(group_rows)
    ]
    assert collect_row_multiset(filtered_df, "place", "previous.place") == to_multiset(
        expected
    )


def test_scan_distributes_hot_key_across_partitions(spark, split_every):
    split_every(2000)
    df = spark.range(0, 200_000, 1, 8).selectExpr("if(id % 10 < 9, 0, id) AS key", "id")
    numbered_df = (
        OrderedSequences.of(df, ["key"], ["id"])
        .scan(before=sequences.sum_before(F.lit(1)))
        .rows
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_stats = (
            numbered_df.groupBy(F.spark_partition_id())
            .agg(F.count("*").alias("rows"), F.max("before").alias("last"))
            .collect()
        )
    assert max(stats.rows for stats in partition_stats) < 60_000
    assert max(stats.last for stats in partition_stats) == 179_999


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_in_aggregated_table_allows_aqe_skew_join(spark, how):
    df = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS payload"
    )
    lookup_df = spark.range(0, 1000, 1, 4).groupBy(F.col("id").alias("key")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_join_conf):
        joined_df = lookup(df, lookup_df, ["key"], how).agg(
            F.max("payload"), F.max(F.struct("*"))
        )
        joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_lookup(spark, split_every, how, match_nulls):
    split_every(8)
    df = create_local_dataframe(
        spark, "key int, place int, value int", make_skewed_rows()
    )
    lookup_df = create_local_dataframe(
        spark, "key int, least int", [(None, 2), (1, 1), (1, 3), (7, 0)]
    )
    options = {"match_nulls": match_nulls, "where": F.col("value") >= F.col("least")}
    salted_df = salted_lookup(df, lookup_df, ["key"], how, **options)
    assert "__lane" in get_physical_plan(salted_df)
    assert collect_row_multiset(salted_df) == collect_row_multiset(
        lookup(df, lookup_df, ["key"], how, **options)
    )


def test_salting_distributes_duplicate_rows_without_aqe(spark, split_every):
    split_every(1000)
    df = spark.range(0, 200_000, 1, 32).selectExpr("if(id % 2 = 0, 0, id) AS key")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = salted_lookup(df, spark.range(10).toDF("key"), ["key"])
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 50_000


def test_null_keys_match_only_in_null_safe_joins(spark):
    df = create_local_dataframe(spark, "key int", [(None,), (1,), (2,), (2,)])
    lookup_df = create_local_dataframe(spark, "key int, hit int", [(None, 1), (1, 1)])
    assert collect_row_multiset(lookup(df, lookup_df, ["key"], "inner")) == to_multiset(
        [(1, 1)]
    )
    assert collect_row_multiset(anti_join(df, lookup_df, ["key"])) == to_multiset(
        [(2,), (2,)]
    )


def test_latest_per_key_returns_whole_row_using_partial_aggregation(spark):
    df = create_local_dataframe(
        spark,
        "key int, place int, value int",
        [(None, None, 1), (None, 0, None), (1, None, 2)],
    )
    latest_df = latest_per_key(df, ["key"], ["place"], copies=F.count("*"))
    assert collect_row_multiset(latest_df) == to_multiset(
        [(None, 0, None, 2), (1, None, 2, 1)]
    )
    assert "partial_max_by" in get_physical_plan(latest_df)


nullable_small_ints = strategies.none() | strategies.integers(0, 4)


@pytest.mark.parametrize("short_history", [128, 0], ids=["periods", "merged"])
@hypothesis_settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    facts=strategies.lists(
        strategies.tuples(nullable_small_ints, nullable_small_ints),
        min_size=25,
        max_size=40,
    ),
    versions=strategies.dictionaries(
        strategies.tuples(nullable_small_ints, nullable_small_ints),
        nullable_small_ints,
        min_size=10,
    ),
)
def test_as_of_join_matches_each_fact_to_latest_effective_version(
    spark, short_history, facts, versions
):
    def get_version_as_of(key, event_time):
        eligible_starts = [
            start
            for version_key, start in versions
            if None not in (version_key, start, event_time)
            and version_key == key
            and start <= event_time
        ]
        return (
            (max(eligible_starts), versions[key, max(eligible_starts)])
            if eligible_starts
            else (None, None)
        )

    versions_df = create_local_dataframe(
        spark,
        "key int, start int, value int",
        [(*key, value) for key, value in versions.items()],
    )
    joined_df = as_of_join(
        create_local_dataframe(spark, "key int, moment int", facts),
        versions_df,
        ["key"],
        F.col("moment"),
        "start",
        short_history,
    )
    assert collect_row_multiset(joined_df) == to_multiset(
        (*fact, *get_version_as_of(*fact)) for fact in facts
    )


def test_as_of_join_splits_hot_key_with_long_history(spark, split_every):
    split_every(500)
    facts_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "0 AS key", "if(id % 2 = 0, id, 7777) AS moment"
    )
    versions_df = spark.range(5, 20_000, 10).selectExpr("0 AS key", "id AS start")
    joined_df = as_of_join(facts_df, versions_df, ["key"], F.col("moment"), "start")
    has_expected_start = F.expr(
        "start <=> if(moment < 5, NULL, moment - (moment - 5) % 10)"
    )
    assert tuple(
        joined_df.agg(F.count("*"), F.count_if(has_expected_start)).first()
    ) == (20_000, 20_000)


def test_medians_are_exact(spark):
    rows = make_skewed_rows()
    values_by_key = {
        key: [value for _, value in group_rows if value is not None]
        for key, group_rows in group_by_key(rows).items()
    }
    expected = [
        (key, statistics.median(values))
        for key, values in values_by_key.items()
        if values
    ]
    assert collect_row_multiset(
        median_per_key(
            create_local_dataframe(spark, "key int, place int, value int", rows),
            ["key"],
            "value",
        )
    ) == to_multiset(expected)
