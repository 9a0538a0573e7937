"""Select the latest record for each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import quoted


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the greatest row per key by ``order_by``, with nulls lowest. Null keys are grouped like any other value.

    ``aggregates`` are computed over all rows of each key and replace any columns with the same names.
    This uses an aggregation rather than a window, so each task emits one row per key regardless of skew.
    """
    excluded_columns = {name.lower() for name in (*keys, *aggregates)}
    value_columns = [
        name for name in df.columns if name.lower() not in excluded_columns
    ]
    latest_record = F.max_by(
        F.struct(*map(quoted, value_columns)), F.struct(*map(quoted, order_by))
    ).alias("__newest")
    grouped = df.groupBy(*map(quoted, keys)).agg(
        latest_record, *(expr.alias(name) for name, expr in aggregates.items())
    )
    output_columns = [
        f"__newest.{quoted(name)}" if name in value_columns else quoted(name)
        for name in df.columns
    ]
    return grouped.select(
        *output_columns, *(name for name in aggregates if name not in df.columns)
    )
