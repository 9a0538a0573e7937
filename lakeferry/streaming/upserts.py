"""Streaming upsert tables that maintain one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import column
from lakeferry.operators.audit import LANDING_ORDER
from lakeferry.operators.committed import filter_committed_rows
from lakeferry.operators.latest import latest_per_key
from lakeferry.sources.history import ROW_START, current_rows
from lakeferry.storage.location import Location
from lakeferry.streaming.base import UpsertTable


class LatestCommittedRows(UpsertTable):
    """Keep the latest landed row per key by ``version_column``, among the runs committed in ``ledger_df``.

    If rows can arrive before their commit, pass them through ``CommittedRowBuffer`` first.
    """

    def __init__(
        self,
        folder: Location,
        ledger_df: DataFrame,
        keys: Sequence[str],
        version_column: str,
    ) -> None:
        super().__init__(folder)
        self._ledger_rows = ledger_df
        self._keys = keys
        self._order = [version_column, *LANDING_ORDER]

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(filter_committed_rows(batch_df, self._ledger_rows), batch_id)

    def merge(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._keys, self._order)


class CdcMirror(UpsertTable):
    """Mirror a source table from its stream of row versions, including deletes.

    A deleted key's closed version is kept as a tombstone, so a late-arriving older version can't restore it.
    """

    def __init__(self, folder: Location, keys: Sequence[str]) -> None:
        super().__init__(folder)
        self._keys = keys

    def merge(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._keys, [ROW_START])

    def read(self) -> DataFrame:
        return current_rows(super().read())


class DeduplicatedRows(UpsertTable):
    """Deduplicate rows by key, recording the number of ``copies`` received and when the key was ``first_seen``.

    The latest arrival is treated as a correction and kept. Ties go to the greatest ``prefer`` values.
    """

    def __init__(
        self,
        folder: Location,
        keys: Sequence[str],
        arrival_column: str,
        prefer: Sequence[str] = (),
    ) -> None:
        super().__init__(folder)
        self._keys = keys
        self._arrival_column = arrival_column
        self._order = [arrival_column, *prefer]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumns(
            {
                "copies": F.lit(1).cast("bigint"),
                "first_seen": column(self._arrival_column),
            }
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return latest_per_key(
            df,
            self._keys,
            self._order,
            copies=F.sum("copies"),
            first_seen=F.min("first_seen"),
        )
