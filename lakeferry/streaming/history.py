"""SCD Type 2 history that handles out-of-order landed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.curation.changes import mark_changes
from lakeferry.functions.names import quoted
from lakeferry.operators.audit import LANDING_ORDER, LOAD_TS, RUN_ID
from lakeferry.operators.committed import filter_committed_rows
from lakeferry.operators.joins import lookup
from lakeferry.operators.latest import latest_per_key
from lakeferry.operators.sequences import OrderedSequences, first_after
from lakeferry.storage.location import Location
from lakeferry.streaming.base import UpsertTable


class Type2History(UpsertTable):
    """Maintain one row per key and load-time interval in which the tracked columns were unchanged.

    The stored table also retains rows with no changes, because a late-arriving row can turn one of
    them into the start of a version. Each micro-batch recomputes only the keys it contains, and writes
    only the rows that are new or whose validity period has changed.
    """

    def __init__(
        self,
        folder: Location,
        ledger_df: DataFrame,
        keys: Sequence[str],
        tracked_columns: Sequence[str],
    ) -> None:
        super().__init__(folder)
        self._ledger_rows = ledger_df
        self._keys = list(keys)
        self._tracked = list(tracked_columns)
        self._observed = [
            quoted(name) for name in (*keys, *LANDING_ORDER, *tracked_columns)
        ]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self._observed)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            return
        committed_df = filter_committed_rows(batch_df, self._ledger_rows)
        df = committed_df.withColumn(
            "period",
            F.lit(None).cast("struct<opens_version:boolean,valid_to:timestamp_ntz>"),
        )
        if self.table.exists():
            batch_keys_df = committed_df.select(*map(quoted, self._keys)).distinct()
            existing_df = self.table.read(
                lambda stored_df: lookup(
                    stored_df, batch_keys_df, self._keys, "left_semi", match_nulls=True
                )
            )
            df = existing_df.drop("batch_no").unionByName(df)
        deduped_df = df.groupBy(*self._observed).agg(
            F.max("period").alias("stored_period")
        )

        flagged = mark_changes(
            OrderedSequences.of(deduped_df, self._keys, LANDING_ORDER, drawn_from=df),
            self._tracked,
        )
        is_new_version = F.col("opens_version")
        periods_df = flagged.scan(
            next_opening=first_after(F.when(is_new_version, F.col(LOAD_TS)))
        ).rows
        period = F.struct(
            is_new_version,
            F.when(is_new_version, F.col("next_opening")).alias("valid_to"),
        )
        changed_df = periods_df.where(~period.eqNullSafe(F.col("stored_period")))
        updates_df = changed_df.select(
            *self._observed,
            period.alias("period"),
            F.lit(batch_id).cast("bigint").alias("batch_no"),
        )
        self.table.upsert(updates_df, batch_id)

    def merge(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, [*self._keys, RUN_ID], ["batch_no"])

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .where("period.opens_version")
            .select(
                *map(quoted, self._keys),
                F.col(RUN_ID).alias("run_id"),
                *map(quoted, self._tracked),
                F.col(LOAD_TS).alias("valid_from"),
                "period.valid_to",
            )
        )
