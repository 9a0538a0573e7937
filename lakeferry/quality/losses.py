"""Simulation of the rows that scheduled watermark loads capture or miss, based on an insert-only history.

No load is run. The first pass finds the watermark before each run. A row's outcome in every run then
depends only on its change timestamp and arrival time, so a second pass classifies rows without a shuffle.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.nulls import sum_or_zero
from lakeferry.functions.times import DAY, utc_array, utc_literal
from lakeferry.operators.search import count_earlier
from lakeferry.operators.watermark import count_rows, to_utc_timestamp
from lakeferry.sources.history import ROW_START


def build_run_schedule(
    start: datetime, end: datetime, interval: timedelta = DAY
) -> list[datetime]:
    """Return evenly spaced run start times from ``start`` to ``end`` inclusive."""
    return [
        start + interval * run_no for run_no in range((end - start) // interval + 1)
    ]


def count_missed_rows_by_run(
    history_df: DataFrame, timestamp_column: str, run_starts: Sequence[datetime]
) -> DataFrame:
    """For each run, count the new rows that are loaded and those missed due to a tied, late or null timestamp."""
    arrivals_df = _assign_first_visible_run(history_df, timestamp_column, run_starts)
    timestamp = F.col("stamp")
    watermark = F.get(
        utc_array(_collect_run_watermarks(arrivals_df, len(run_starts))),
        F.col("run_no"),
    )
    watermark_before = F.col("watermark_before")
    counts = {
        "new_rows": count_rows(),
        "landed_rows": F.count_if(
            watermark_before.isNull() | (timestamp > watermark_before)
        ),
        "lost_ties": F.count_if(timestamp == watermark_before),
        "lost_late": F.count_if(timestamp < watermark_before),
        "lost_null": F.count_if(timestamp.isNull() & watermark_before.isNotNull()),
    }
    by_run = arrivals_df.withColumn("watermark_before", watermark).groupBy("run_no")
    by_run = by_run.agg(*(count.alias(name) for name, count in counts.items()))
    runs_df = history_df.sparkSession.range(0, 1, 1, 1).select(
        F.posexplode(utc_array(run_starts)).alias("run_no", "run_start")
    )
    return (
        runs_df.join(by_run, "run_no", "left")
        .fillna(0)
        .select("run_start", watermark.alias("watermark_before"), *counts)
    )


def compare_overlap_windows(
    history_df: DataFrame,
    timestamp_column: str,
    run_starts: Sequence[datetime],
    overlap_hours: Sequence[int],
) -> DataFrame:
    """For each overlap window, count the rows captured, the rows missed, and the total loaded including reloads.

    Watermarks never decrease, so a row is loaded by consecutive runs: from the first run in which it
    is visible, for as long as the watermark minus the overlap stays below its timestamp.
    """
    arrivals_df = _assign_first_visible_run(history_df, timestamp_column, run_starts)
    watermarks = _collect_run_watermarks(arrivals_df, len(run_starts))
    cutoffs = {
        overlap: [
            watermark - timedelta(hours=overlap)
            for watermark in watermarks
            if watermark is not None
        ]
        for overlap in overlap_hours
    }
    # Rows with the same first run and timestamps between the same two cutoffs have the same outcome.
    all_cutoffs = sorted(set(chain.from_iterable(cutoffs.values())))
    bucket_counts_df = (
        count_earlier(arrivals_df, "limits_passed", F.col("stamp"), all_cutoffs)
        .groupBy("run_no", "limits_passed")
        .count()
    )

    def build_report(overlap: int) -> Column:
        eligible_run_counts = [
            watermarks.count(None) + bisect_right(cutoffs[overlap], cutoff)
            for cutoff in all_cutoffs
        ]
        run_counts_sql = ", ".join(
            map(str, [watermarks.count(None), *eligible_run_counts])
        )
        load_count = F.expr(f"array({run_counts_sql})[limits_passed] - run_no")
        return F.struct(
            F.lit(overlap).alias("lookback_hours"),
            sum_or_zero(F.when(load_count > 0, F.col("count"))).alias("captured_rows"),
            sum_or_zero(F.when(load_count <= 0, F.col("count"))).alias("lost_rows"),
            sum_or_zero(F.when(load_count > 0, load_count * F.col("count"))).alias(
                "total_loaded"
            ),
        )

    return bucket_counts_df.agg(
        F.array(*map(build_report, overlap_hours)).alias("reports")
    ).select(F.inline("reports"))


def _assign_first_visible_run(
    history_df: DataFrame, timestamp_column: str, run_starts: Sequence[datetime]
) -> DataFrame:
    """Return the rows visible to the last run, each with its ``stamp`` and the first ``run_no`` in which it is visible."""
    timestamps_df = history_df.select(
        to_utc_timestamp(history_df, ROW_START).alias("arrived"),
        to_utc_timestamp(history_df, timestamp_column).alias("stamp"),
    )
    visible_df = timestamps_df.where(F.col("arrived") <= utc_literal(run_starts[-1]))
    return count_earlier(visible_df, "run_no", F.col("arrived"), run_starts).drop(
        "arrived"
    )


def _collect_run_watermarks(
    arrivals_df: DataFrame, num_runs: int
) -> list[datetime | None]:
    """Return the watermark before each run. Collects at most one row per run, regardless of table size."""
    max_timestamp_by_run = dict(
        arrivals_df.groupBy("run_no").agg(F.max("stamp")).collect()
    )
    watermarks = [None]
    for run_no in range(num_runs - 1):
        watermarks.append(
            max(
                filter(None, [watermarks[-1], max_timestamp_by_run.get(run_no)]),
                default=None,
            )
        )
    return watermarks
