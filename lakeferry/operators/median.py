"""Compute exact medians without collecting all of a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import column, quoted
from lakeferry.operators.sequences import OrderedSequences, sum_after, sum_before
from lakeferry.operators.watermark import count_rows


def median_per_key(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return the ``median`` of each key's non-null values, averaging the middle two if the count is even."""
    non_null_df = df.where(column(value_column).isNotNull())
    value_counts = non_null_df.groupBy(*map(quoted, keys), quoted(value_column)).agg(
        count_rows().alias("__equal")
    )
    frequency = F.col("__equal")
    sequences = OrderedSequences.of(
        value_counts, keys, [value_column], drawn_from=non_null_df
    )
    cumulative_counts = sequences.scan(
        below=sum_before(frequency), above=sum_after(frequency)
    ).rows
    middle_values = cumulative_counts.where(
        F.abs(F.col("below") - F.col("above")) <= frequency
    )
    return middle_values.groupBy(*map(quoted, keys)).agg(
        F.avg(quoted(value_column)).alias("median")
    )
