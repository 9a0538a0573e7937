"""Incrementally maintained counts and sums over a keyed table, for reporting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.operators.joins import lookup
from lakeferry.storage.location import Location
from lakeferry.storage.stored_table import StoredTable

_BATCH_NO_COLUMN = "lakeferry_batch_no"


class RunningTotals:
    """Maintains the current detail rows, and each group's ``count`` and sums of ``measures`` (preferably decimals).

    An increment's rows replace all earlier rows with the same key, using null-safe equality. Totals are
    updated with a delta of the new rows minus the replaced rows, so other rows are never re-aggregated.
    """

    def __init__(
        self,
        folder: Location,
        keys: Sequence[str],
        groups: Mapping[str, Column],
        measures: Mapping[str, Column],
    ) -> None:
        self._keys = list(keys)
        self._groups = groups
        self._measures = measures
        self.lines = StoredTable(folder / "lines", self._newest_lines)
        self._totals = StoredTable(folder / "totals", self._added_up)

    def apply(self, increment_df: DataFrame, batch_no: int) -> None:
        """Apply an increment idempotently, even after a partial failure. Batch numbers must increase."""
        batch_df = increment_df.distinct().withColumn(_BATCH_NO_COLUMN, F.lit(batch_no))
        delta_df = self._signed(batch_df, 1)
        if self.lines.exists():
            keys_df = batch_df.select(*self._keys).distinct()
            replaced_df = self.lines.read(
                lambda df: lookup(
                    df, keys_df, self._keys, "left_semi", match_nulls=True
                )
            )
            delta_df = delta_df.unionByName(self._signed(replaced_df, -1))
        # Upsert the totals first, because the delta depends on the detail rows before the update.
        self._totals.upsert(delta_df, batch_no)
        self.lines.upsert(batch_df, batch_no)

    def read(self) -> DataFrame:
        """Return the totals of groups that currently have rows. A sum is null if all its inputs are null."""
        sums = (
            F.when(F.col(f"{name}_values") > 0, F.col(name)).alias(name)
            for name in self._measures
        )
        return (
            self._totals.read().where("count > 0").select(*self._groups, "count", *sums)
        )

    def _signed(self, df: DataFrame, sign: int) -> DataFrame:
        cols = [group.alias(name) for name, group in self._groups.items()] + [
            F.lit(sign).cast("long").alias("count")
        ]
        for name, value in self._measures.items():
            non_null_count = F.when(value.isNotNull(), sign).otherwise(0).cast("long")
            cols += (value if sign > 0 else -value).alias(name), non_null_count.alias(
                f"{name}_values"
            )
        return df.select(*cols)

    def _added_up(self, df: DataFrame) -> DataFrame:
        measure_fields = [
            field for field in df.schema if field.name not in self._groups
        ]
        sums = (
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in measure_fields
        )
        return df.groupBy(*self._groups).agg(*sums)

    def _newest_lines(self, df: DataFrame) -> DataFrame:
        latest_batch_df = df.groupBy(*self._keys).agg(
            F.max(_BATCH_NO_COLUMN).alias(_BATCH_NO_COLUMN)
        )
        return lookup(
            df,
            latest_batch_df,
            [*self._keys, _BATCH_NO_COLUMN],
            "left_semi",
            match_nulls=True,
        )
