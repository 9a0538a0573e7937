"""Small streaming aggregates for monitoring a feed and the ingestion ledger."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import column
from lakeferry.functions.times import HOUR, interval, period_number, period_start
from lakeferry.operators.joins import anti_join
from lakeferry.operators.latest import latest_per_key
from lakeferry.operators.watermark import count_rows, to_utc_timestamp
from lakeferry.storage.ledger import RUN_ORDER_COLUMNS, TABLE_KEY_COLUMNS, succeeded
from lakeferry.storage.location import Location
from lakeferry.storage.stored_table import StoredTable
from lakeferry.streaming.base import UpsertTable


class HourlyArrivalStats(UpsertTable):
    """Aggregate the reading count, late count and min/max level per event-time hour.

    Hours have low cardinality, so the state store can retain all of them indefinitely. Each micro-batch
    writes only the hours it updated. The number of state partitions is fixed on the first run, so start
    with a low ``spark.sql.shuffle.partitions``.
    """

    output_mode = "update"

    def __init__(
        self,
        folder: Location,
        time_column: str,
        arrival_column: str,
        level_column: str,
        late_threshold: timedelta = HOUR,
    ) -> None:
        super().__init__(folder)
        self._time_column = time_column
        self._arrival_column = arrival_column
        self._level_column = level_column
        self._late_after = late_threshold

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        event_time = to_utc_timestamp(stream_df, self._time_column)
        arrival_time = to_utc_timestamp(stream_df, self._arrival_column)
        return (
            stream_df.where(event_time.isNotNull())
            .groupBy(period_number(event_time, HOUR).alias("hour_start"))
            .agg(
                count_rows().alias("reading_count"),
                F.count_if(
                    arrival_time > event_time + interval(self._late_after)
                ).alias("late_count"),
                F.max(arrival_time).alias("last_arrival"),
                F.min(column(self._level_column)).alias("min_level"),
                F.max(column(self._level_column)).alias("max_level"),
            )
            .withColumn("hour_start", period_start(F.col("hour_start"), HOUR))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # A replayed batch must still be evaluated, or the state store would not commit it.
            batch_df.write.format("noop").mode("append").save()
        else:
            super().apply(
                batch_df.withColumn("batch_no", F.lit(batch_id).cast("bigint")),
                batch_id,
            )

    def merge(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, ["hour_start"], ["batch_no"])

    def read(self) -> DataFrame:
        return super().read().drop("batch_no")


class LedgerState(UpsertTable):
    """Maintain each table's watermark, totals and latest run from the ledger stream.

    A second table records the run outcomes already counted, so duplicates are ignored however late
    they arrive. Unlike a streaming ``dropDuplicates``, this combines duplicates before the shuffle.
    """

    _OUTCOME = (*TABLE_KEY_COLUMNS, "run_id", "load_status")

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self._counted = StoredTable(folder / "counted")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        columns = [
            *TABLE_KEY_COLUMNS,
            *RUN_ORDER_COLUMNS,
            "rows_loaded",
            "last_watermark_value",
        ]
        return stream_df.select(
            *columns, F.col("load_timestamp").cast("date").alias("day")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the totals first, so a batch replayed after a crash can't treat its own rows as already counted."""
        outcomes_df = batch_df.distinct()
        new_outcomes_df = outcomes_df
        if self._counted.exists():
            # A duplicate has the same start time as its original, so older files can be skipped.
            min_day = batch_df.agg(F.min("day")).first()[0]
            counted_df = self._counted.read().where(F.col("day") >= F.lit(min_day))
            new_outcomes_df = anti_join(outcomes_df, counted_df, self._OUTCOME)
        updates_df = new_outcomes_df.select(
            *TABLE_KEY_COLUMNS,
            F.when(succeeded(), F.col("last_watermark_value")).alias("watermark"),
            F.when(succeeded(), F.col("rows_loaded")).otherwise(0).alias("total_rows"),
            (~succeeded()).cast("bigint").alias("failures"),
            F.col("run_id").alias("last_run_id"),
            F.col("load_timestamp").alias("last_run_at"),
            F.col("load_status").alias("last_status"),
        )
        self.table.upsert(updates_df, batch_id)
        self._counted.upsert(outcomes_df.select(*self._OUTCOME, "day"), batch_id)

    def merge(self, df: DataFrame) -> DataFrame:
        return latest_per_key(
            df,
            TABLE_KEY_COLUMNS,
            ["last_run_at", "last_run_id", "last_status"],
            watermark=F.max("watermark"),
            total_rows=F.sum("total_rows"),
            failures=F.sum("failures"),
        )
