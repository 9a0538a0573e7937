"""Gap-based sessionization in which late-arriving readings can extend or merge sessions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.names import quoted
from lakeferry.functions.times import interval, period_number
from lakeferry.operators.watermark import to_utc_timestamp
from lakeferry.storage.location import Location
from lakeferry.streaming.base import UpsertTable


class Sessionizer(UpsertTable):
    """Group each key's rows into sessions, starting a new session after more than ``gap`` of inactivity."""

    def __init__(
        self, folder: Location, keys: Sequence[str], time_column: str, gap: timedelta
    ) -> None:
        super().__init__(folder)
        self._keys = [quoted(key) for key in keys]
        self._time_column = time_column
        self._gap = gap

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Convert each reading into a single-event session."""
        event_time = to_utc_timestamp(stream_df, self._time_column)
        return stream_df.where(event_time.isNotNull()).select(
            *self._keys,
            event_time.alias("session_start"),
            event_time.alias("session_end"),
            F.lit(1).cast("bigint").alias("reading_count"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        """Merge sessions that overlap or are within the gap of each other.

        Sessions that start in the same gap-sized time bucket always merge. Pre-aggregating them
        limits the window's input to one row per bucket, however many readings a key has.
        """
        session_aggs = [
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("reading_count").alias("reading_count"),
        ]
        bucket = period_number(F.col("session_start"), self._gap).alias("__period")
        bucketed_df = df.groupBy(*self._keys, bucket).agg(*session_aggs)
        window = Window.partitionBy(*self._keys).orderBy("__period")
        prev_max_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = bucketed_df.withColumn(
            "__opens", F.col("session_start") > prev_max_end + interval(self._gap)
        )
        sessionized_df = flagged_df.withColumn(
            "__session", F.count_if("__opens").over(window)
        )
        return (
            sessionized_df.groupBy(*self._keys, "__session")
            .agg(*session_aggs)
            .drop("__session")
        )
