"""Deduplication that can run in the same stage as a join by reusing the join's partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.names import column, quoted

_ROW_NUMBER_COLUMN = "__place_in_key"


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows, treating nulls as equal.

    ``distinct`` builds one hash table before its shuffle and one after it. If duplicates are already
    co-located, a single task would build both, so sort-based deduplication is used instead.
    """
    sort_deduplicated_df = deduplicate_by_key(df, df.columns)
    return (
        df.distinct()
        if adds_shuffle(df, sort_deduplicated_df)
        else sort_deduplicated_df
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per key: the greatest by ``order_by`` (nulls lowest), or an arbitrary one if no order is given.

    Null keys are grouped like any other value. Output partitions are sorted by the keys, so a join or
    aggregation on a prefix of them needs no extra sort.
    """
    descending_order = [column(name).desc() for name in order_by] or [F.lit(0)]
    row_number = F.row_number().over(
        Window.partitionBy(*map(quoted, keys)).orderBy(*descending_order)
    )
    return (
        df.withColumn(_ROW_NUMBER_COLUMN, row_number)
        .where(F.col(_ROW_NUMBER_COLUMN) == 1)
        .drop(_ROW_NUMBER_COLUMN)
    )


def adds_shuffle(source_df: DataFrame, derived_df: DataFrame) -> bool:
    """Return whether Spark plans more shuffles for ``derived_df`` than for ``source_df``, without running a job."""
    return _count_planned_shuffles(derived_df) > _count_planned_shuffles(source_df)


def _count_planned_shuffles(df: DataFrame) -> int:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
    )
