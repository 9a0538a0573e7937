"""Find each row's position among sorted boundaries using binary search."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.times import utc_array


def count_below(
    df: DataFrame,
    output_column: str,
    value: Column,
    sorted_array: Column,
    max_length: int,
) -> DataFrame:
    """Add ``output_column``: the number of elements in the ascending ``sorted_array`` strictly less than ``value``.

    The count is 0 if either is null. The binary search uses one projection per step and supports arrays of
    up to ``max_length`` elements. Unlike a higher-order function or a join, it stays in whole-stage codegen.
    """
    position = F.col(output_column)
    df = df.withColumn(output_column, F.lit(0))
    for bit in reversed(range(max_length.bit_length())):
        candidate = position + (1 << bit)
        df = df.withColumn(
            output_column,
            F.when(
                F.try_element_at(sorted_array, candidate) < value, candidate
            ).otherwise(position),
        )
    return df


def count_earlier(
    df: DataFrame,
    output_column: str,
    timestamp: Column,
    sorted_timestamps: Sequence[datetime],
) -> DataFrame:
    """Apply :func:`count_below` to a list of timestamps. Comparing timestamps is far cheaper than subtracting them."""
    return count_below(
        df,
        output_column,
        timestamp,
        utc_array(sorted_timestamps),
        len(sorted_timestamps),
    )
