"""Testing keys and references, which ingestion records but never enforces.

Every check first reduces its table to one row per key value, so a hot value costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import column, quoted
from lakeferry.functions.nulls import any_null, sum_or_zero
from lakeferry.functions.times import interval
from lakeferry.operators.joins import lookup
from lakeferry.operators.watermark import count_rows


def check_primary_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row that tells whether ``keys`` identify the rows: how many lack a key, and how many share one."""
    per_key = rows.groupBy(*map(quoted, keys)).agg(count_rows().alias("__rows"))
    is_null, size = any_null(keys), F.col("__rows")
    return per_key.agg(
        sum_or_zero(size).alias("row_count"),
        sum_or_zero(F.when(is_null, size)).alias("null_key_rows"),
        F.count_if(~is_null).alias("distinct_keys"),
        F.count_if(~is_null & (size > 1)).alias("repeated_keys"),
        F.coalesce(F.max(F.when(~is_null, size)), F.lit(0)).alias("max_rows_per_key"),
    ).withColumn("is_valid", F.expr("null_key_rows = 0 AND repeated_keys = 0"))


def check_foreign_key(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """One row that counts the child's values of ``key`` that no parent row has.

    Both tables go through one aggregation by value, which takes the place of a join.
    """
    uses = child.select(
        column(key).alias("value"), F.lit(1).alias("uses"), F.lit(False).alias("known")
    )
    known = parent.select(
        column(key).alias("value"), F.lit(0).alias("uses"), F.lit(True).alias("known")
    )
    values = (
        uses.unionByName(known)
        .groupBy("value")
        .agg(F.sum("uses").alias("uses"), F.bool_or("known").alias("known"))
    )
    is_null = F.col("value").isNull()
    dangles = ~is_null & ~F.col("known")
    return values.agg(
        sum_or_zero(F.col("uses")).alias("child_rows"),
        sum_or_zero(F.when(is_null, F.col("uses"))).alias("null_rows"),
        sum_or_zero(F.when(dangles, F.col("uses"))).alias("dangling_rows"),
        F.count_if(dangles).alias("dangling_values"),
    )


def validate_for_merge(
    rows: DataFrame,
    keys: Sequence[str],
    stamp_column: str,
    seen_column: str,
    tolerance: timedelta,
) -> DataFrame:
    """The distinct rows, each with its number of ``copies`` and the first ``reason`` not to merge it by key.

    A stamp lies in the future if it is more than ``tolerance`` after the time in ``seen_column``.
    Rows without a reason have each key once.
    """
    distinct = rows.groupBy(*map(quoted, rows.columns)).agg(
        count_rows().alias("copies")
    )
    # Using the copies keeps both readers of the distinct rows alike, so that they share its shuffle.
    rivals = F.count_if(F.col("copies") > 0).alias("__rivals")
    contested = distinct.groupBy(*map(quoted, keys)).agg(rivals).where("__rivals > 1")
    reason = (
        F.when(any_null(keys), "null_key")
        .when(F.col("__rivals").isNotNull(), "key_conflict")
        .when(column(stamp_column).isNull(), "null_stamp")
        .when(
            column(stamp_column) > column(seen_column) + interval(tolerance),
            "future_stamp",
        )
    )
    return (
        lookup(distinct, contested, keys, match_nulls=True)
        .withColumn("reason", reason)
        .drop("__rivals")
    )
