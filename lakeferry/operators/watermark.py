"""Batch filters and metrics based on a change timestamp column.

A watermark here is the maximum change timestamp loaded so far, not a streaming watermark. It is
always applied as a literal, so that the predicate is pushed down to the source scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from lakeferry.functions.names import column, quoted
from lakeferry.functions.times import (
    epoch_micros,
    timestamp_as_utc,
    timestamp_literal,
    utc_literal,
)


def to_timestamp_literal(
    df: DataFrame, timestamp_column: str, timestamp: datetime
) -> Column:
    """Convert ``timestamp`` to a literal compatible with the type of ``timestamp_column``."""
    return timestamp_literal(timestamp, _get_column_type(df, timestamp_column))


def to_utc_timestamp(df: DataFrame, timestamp_column: str) -> Column:
    """``stamp_column`` as a UTC ``timestamp_ntz``."""
    return timestamp_as_utc(
        column(timestamp_column), _get_column_type(df, timestamp_column)
    )


def filter_since_watermark(
    df: DataFrame, timestamp_column: str, watermark: datetime
) -> DataFrame:
    """Return the rows strictly after the watermark. Ties, late-arriving rows and null timestamps are dropped."""
    return df.where(
        column(timestamp_column) > to_timestamp_literal(df, timestamp_column, watermark)
    )


def filter_period(
    df: DataFrame, timestamp_column: str, start: datetime, end: datetime
) -> DataFrame:
    """Return the rows with a timestamp from ``start`` (inclusive) to ``end`` (exclusive)."""
    lower_bound = to_timestamp_literal(df, timestamp_column, start)
    upper_bound = to_timestamp_literal(df, timestamp_column, end)
    return df.where(
        (column(timestamp_column) >= lower_bound)
        & (column(timestamp_column) < upper_bound)
    )


def pending_rows(
    df: DataFrame, timestamp_column: str | None, watermark: datetime | None
) -> DataFrame:
    """Return the rows after the watermark, or all rows (including null timestamps) if there is no watermark."""
    return (
        df
        if watermark is None
        else filter_since_watermark(df, timestamp_column, watermark)
    )


def count_rows() -> Column:
    """Build an aggregate for the exact row count, including duplicates."""
    return F.count(F.lit(1))


def high_watermark(df: DataFrame, timestamp_column: str | None) -> Column:
    """Build an aggregate for the maximum change timestamp in UTC; null if there is no column or no non-null value."""
    if timestamp_column is None:
        return F.max(utc_literal(None))
    return timestamp_as_utc(
        F.max(column(timestamp_column)), _get_column_type(df, timestamp_column)
    )


def batch_metrics(df: DataFrame, timestamp_column: str | None) -> list[Column]:
    """Build the aggregates ``rows``, ``high_watermark``, and the timestamp bounds ``min_micros`` and ``max_micros``."""
    max_timestamp = high_watermark(df, timestamp_column)
    min_timestamp = (
        timestamp_as_utc(
            F.min(column(timestamp_column)), _get_column_type(df, timestamp_column)
        )
        if timestamp_column
        else max_timestamp
    )
    bounds = epoch_micros(min_timestamp).alias("min_micros"), epoch_micros(
        max_timestamp
    ).alias("max_micros")
    return [count_rows().alias("rows"), max_timestamp.alias("high_watermark"), *bounds]


def _get_column_type(df: DataFrame, name: str) -> DataType:
    """Return a column's data type. Spark resolves the name, so a missing column raises Spark's own error."""
    return df.select(quoted(name)).schema[0].dataType
