"""Point-in-time reads of tables that keep their own version history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.model import Run, TableSpec
from lakeferry.operators.watermark import to_timestamp_literal
from lakeferry.sources.base import Source

# A row's validity period: when it became visible, and when it was replaced or deleted (null while current).
ROW_START = "row_start"
ROW_END = "row_end"


def snapshot_as_of(df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the table as it was at ``as_of``, dropping ``row_end`` because it was not known at that time."""
    if ROW_START in df.columns:
        df = df.where(F.col(ROW_START) <= to_timestamp_literal(df, ROW_START, as_of))
    if ROW_END in df.columns:
        df = df.where(
            F.col(ROW_END).isNull()
            | (F.col(ROW_END) > to_timestamp_literal(df, ROW_END, as_of))
        )
    return df.drop(ROW_END)


def current_rows(df: DataFrame) -> DataFrame:
    """Return the rows that have not been replaced or deleted."""
    return (
        df.where(F.col(ROW_END).isNull()).drop(ROW_END) if ROW_END in df.columns else df
    )


class HistorySource(Source):
    """A directory of ``<table>.parquet`` exports, where each run reads a snapshot as of its start time.

    Use it to backfill a lake for past dates or to test a load strategy against real history.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._exports: dict[str, DataFrame] = {}

    def read(self, spec: TableSpec, run: Run) -> DataFrame:
        table = spec.name.table
        if table not in self._exports:
            self._exports[table] = self._spark.read.parquet(
                f"{self._folder}/{table}.parquet"
            )
        return snapshot_as_of(self._exports[table], run.started_at)
