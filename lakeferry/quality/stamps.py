"""Use a table's version history to check whether a change timestamp is a reliable watermark column."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import quoted
from lakeferry.functions.times import interval, units_between
from lakeferry.operators.sequences import OrderedSequences, next_row, previous_row
from lakeferry.operators.sketches import QUANTILES, quantiles_of, summarize
from lakeferry.operators.watermark import to_utc_timestamp
from lakeferry.sources.history import ROW_END, ROW_START


def check_change_timestamps(
    history_df: DataFrame,
    keys: Sequence[str],
    timestamp_column: str,
    tolerance: timedelta,
) -> DataFrame:
    """Return one row counting updates by their effect on the timestamp, and deletes, which no timestamp reveals.

    A timestamp counts as being in the future if it is more than ``tolerance`` after its row became visible.
    """
    versions_df = history_df.select(
        *map(quoted, keys),
        to_utc_timestamp(history_df, ROW_START).alias(ROW_START),
        F.col(ROW_END).isNotNull().alias("__ended"),
        to_utc_timestamp(history_df, timestamp_column).alias("__stamp"),
    )
    ordered_versions = OrderedSequences.of(versions_df, keys, [ROW_START])
    lag_lead_df = ordered_versions.scan(
        before=previous_row("__stamp"), after=next_row(ROW_START)
    ).rows
    is_update = F.col("before").isNotNull()
    change_ts = F.col("__stamp")
    previous_ts = F.col("before.__stamp")
    return lag_lead_df.agg(
        F.count_if(~is_update).alias("key_count"),
        F.count_if(is_update).alias("updates"),
        F.count_if(is_update & change_ts.isNull()).alias("stamp_null"),
        F.count_if(
            is_update
            & change_ts.isNotNull()
            & (previous_ts.isNull() | (change_ts > previous_ts))
        ).alias("stamp_advanced"),
        F.count_if(change_ts == previous_ts).alias("stamp_unchanged"),
        F.count_if(change_ts < previous_ts).alias("stamp_went_back"),
        F.count_if(F.col("after").isNull() & F.col("__ended")).alias("deletes"),
        F.count_if(change_ts > F.col(ROW_START) + interval(tolerance)).alias(
            "future_stamps"
        ),
    )


def estimate_arrival_delays(
    history_df: DataFrame, timestamp_column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of the delay between a row's timestamp and when it became visible, in a single pass.

    An overlap window as long as the delay at a given percentile captures that percentage of the rows.
    """
    delay = units_between(
        to_utc_timestamp(history_df, timestamp_column),
        to_utc_timestamp(history_df, ROW_START),
    )
    summary_df = summarize(history_df, delay, QUANTILES)
    estimates = quantiles_of(
        F.col("sketch"), [percentile / 100 for percentile in percentiles]
    )
    percentile_delays = F.arrays_zip(
        F.lit(list(percentiles)).alias("percentile"), estimates.alias("delay_micros")
    )
    return summary_df.select("row_count", F.inline(percentile_delays)).select(
        "percentile", "row_count", "delay_micros"
    )
