"""Approximate distinct device counts over any date range, computed from daily HyperLogLog sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.nulls import fingerprint
from lakeferry.operators.sketches import DISTINCT_VALUES, summarize


def build_daily_sketches(
    df: DataFrame, day: Column, id_columns: Sequence[str]
) -> DataFrame:
    """Return the exact ``row_count`` and a distinct-count ``sketch`` of ``id_columns`` for each ``day``."""
    return summarize(df, fingerprint(id_columns), DISTINCT_VALUES, day=day).select(
        "day", "row_count", "sketch"
    )


def estimate_rolling_distinct_counts(sketches_df: DataFrame, days: int) -> DataFrame:
    """Estimate distinct counts for each day with a sketch and for the ``days`` calendar days ending on that day."""
    offset = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("offset")
    exploded_df = sketches_df.select("*", offset).withColumn(
        "day", F.date_add("day", F.col("offset"))
    )
    is_same_day = F.col("offset") == 0
    return (
        exploded_df.groupBy("day")
        .agg(
            F.max(F.when(is_same_day, F.col("row_count"))).alias("row_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias("on_day"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("in_period"),
        )
        .where("row_count IS NOT NULL")
    )
