"""Tests for catalog and database reads. The database is Derby, embedded in the test JVM, so no port is opened."""

import uuid
from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pytest

from lakeferry import TableName
from lakeferry.sources import jobs
from tests.support import at, collect_row_multiset

TABLE_NAME = TableName("spark_catalog", "order", "group")
SCHEMA = 'id bigint, `the "part"` string, amount decimal(9,4), modified timestamp_ntz'
ROWS = [
    (row_id, part, Decimal("-0.0001"), modified)
    for row_id in (None, 0, -1, -(2**63), 2**63 - 1, *range(8, 200, 8))
    for part, modified in (
        (None, None),
        ("", at(1)),
        ("Größe|| ", at(2, 0, 0, 0, 1)),
        ("Größe|| ", at(2, 0, 0, 0, 1)),
    )
]

# Dummy value for tests; this Derby instance does not check passwords.
PASSWORD = "not a real secret"


@pytest.mark.parametrize(
    ("job", "table", "shares"),
    [
        (jobs.split_by_key_hash, "delivery_line_item", (0.15, 0.35)),
        (jobs.split_by_composite_key_hash, "tank_reading", (0.1, 0.15)),
    ],
)
def test_hash_slices_are_balanced_and_do_not_split_keys(
    spark, sample_data, rough_data, job, table, shares
):
    for data_dir in (rough_data, sample_data):
        result_df = job(spark, data_dir)
        rows = result_df.collect()
        key_counts = collect_row_multiset(
            spark.read.parquet(f"{data_dir}/{table}.parquet"), *result_df.columns[:-2]
        )
        assert (
            len(rows) == len(key_counts)
            and {row[:-2]: row.row_count for row in rows} == key_counts
        )
    assert all(
        shares[0] <= slice_size / len(rows) <= shares[1]
        for slice_size in Counter(row.slice_no for row in rows).values()
    )
