"""The run ledger: an append-only table with one row per recorded run outcome.

A SUCCESS row commits its run. Only that row advances the table's watermark and makes the batch
visible to readers. Commits use optimistic concurrency control: a run records the ledger position
before reading its watermark, and its commit is rejected if another run of the same table has
committed since. No lock is held in between, so a crashed run never blocks other runs.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import Counter
from datetime import datetime
from functools import reduce
from operator import and_
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakeferry.functions.names import quoted
from lakeferry.functions.times import epoch_micros, timestamp_as_utc
from lakeferry.model import FAILED, SUCCESS, Position, RunResult, SharedTable, TableName
from lakeferry.sources.local import create_local_dataframe

# Schema of the ledger table. ``last_watermark_value`` is the watermark after the run.
LEDGER_SCHEMA = StructType(
    [
        StructField("source_catalog", StringType()),
        StructField("source_schema", StringType()),
        StructField("source_table", StringType()),
        StructField("pk_columns", StringType()),
        StructField("watermark_column", StringType()),
        StructField("last_watermark_value", TimestampNTZType()),
        StructField("rows_loaded", LongType()),
        StructField("load_timestamp", TimestampNTZType()),
        StructField("load_type", StringType()),
        StructField("load_status", StringType()),
        StructField("run_id", StringType()),
        StructField("landing_path", StringType()),
        StructField("error_message", StringType()),
    ]
)
TABLE_KEY_COLUMNS = ["source_catalog", "source_schema", "source_table"]
TIMESTAMP_COLUMNS = ["last_watermark_value", "load_timestamp"]

# Sort key for one table's ledger rows; only exact duplicates can tie.
RUN_ORDER_COLUMNS = ["load_timestamp", "run_id", "load_status"]


def succeeded() -> Column:
    """Return a predicate matching SUCCESS rows, which commit a run."""
    return F.col("load_status") == SUCCESS


def committed_watermark() -> Column:
    """Return an aggregate for the maximum watermark of SUCCESS rows, regardless of load type, column or age."""
    return F.max(F.when(succeeded(), F.col("last_watermark_value")))


def deduplicate_runs(ledger_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per run outcome, with its table key, start time, run ID, status and any extra ``columns``."""
    return ledger_df.select(*TABLE_KEY_COLUMNS, *RUN_ORDER_COLUMNS, *columns).distinct()


def get_table_watermarks(ledger_df: DataFrame) -> DataFrame:
    """Return the committed ``watermark`` of each table in the ledger, or null if it has none."""
    return ledger_df.groupBy(*TABLE_KEY_COLUMNS).agg(
        committed_watermark().alias("watermark")
    )


def matches_shared_table(table: SharedTable) -> Column:
    """Return a predicate matching the ledger rows of a shared table across all source schemas."""
    return (F.col("source_catalog") == table.catalog) & (
        F.col("source_table") == table.table
    )


def get_schema_watermarks(ledger_df: DataFrame, table: SharedTable) -> DataFrame:
    """Return the committed ``watermark`` of a shared table for each ``source_schema``."""
    return get_table_watermarks(ledger_df.where(matches_shared_table(table))).select(
        "source_schema", "watermark"
    )


class OvertakenError(RuntimeError):
    """Commit conflict: another run of the table committed after this one started, or recovery fenced this run."""


class Ledger(ABC):
    """Base class for ledgers, independent of the storage backend."""

    spark: SparkSession

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all rows currently in the ledger."""

    @abstractmethod
    def position(self, table: TableName | None = None) -> Position:
        """Return the current ledger position for one table, or for all tables if none is given."""

    @abstractmethod
    def append(self, df: DataFrame, position: Position | None = None) -> None:
        """Append rows atomically. Existing rows are never modified.

        Given an all-tables ``position``, the append is rejected if any run it commits has a conflict.
        """

    @abstractmethod
    def record_success(self, result: RunResult) -> None:
        """Commit a run, or raise :class:`OvertakenError` on a conflict."""

    @abstractmethod
    def record_failure(self, result: RunResult, error_message: str) -> None:
        """Record a failed attempt. No watermark is stored, so a retry starts from the same watermark."""

    @abstractmethod
    def cut_off(self, table: TableName) -> None:
        """Fence all in-flight runs of the table so that they cannot commit. No row is appended."""

    @abstractmethod
    def _is_overtaken(self, table: TableName, position: Position) -> bool:
        """Return whether the table has had a commit or been fenced since ``position``."""

    def require_turn(self, result: RunResult) -> None:
        """Fail fast on a conflict that :meth:`record_success` would raise, before the batch is moved into place."""
        if result.position is not None and self._is_overtaken(
            result.spec.name, result.position
        ):
            raise build_conflict_error(result)

    def checkpoint_if_due(self, table: TableName | None = None) -> None:
        """Compact old entries once lookups have to open too many. A no-op for ledgers that need no checkpoints."""

    def commits(self, table: TableName) -> DataFrame:
        """Return the SUCCESS rows of one table."""
        return self._rows_near(table).where(is_table_commit(table))

    def last_watermark(self, table: TableName) -> datetime | None:
        """Return the watermark for the table's next incremental load; None means load all rows."""
        max_row = (
            self.commits(table)
            .select("last_watermark_value")
            .orderBy(F.desc("last_watermark_value"))
            .first()
        )
        return max_row[0] if max_row else None

    def _rows_near(self, table: TableName) -> DataFrame:
        """Return a superset of the table's ledger rows."""
        return self.read()


class CatalogLedger(Ledger):
    """A ledger backed by a catalog table, created if missing. An existing table may use time-zone-aware timestamps.

    Appends through this instance are serialized. Multiple applications can share the table only if
    ``table_format`` is transactional. Tables have no conditional insert, so conflict detection is
    guaranteed only between individual runs that share this instance: an external commit is detected
    unless it races with the run's own commit, and bulk appends are never rejected.
    """

    def __init__(
        self, spark: SparkSession, name: TableName, table_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self._name = ".".join(map(quoted, name))
        self._turn = RLock()
        self._cuts: Counter[TableName] = Counter()
        if not spark.catalog.tableExists(self._name):
            spark.catalog.createTable(
                self._name, source=table_format, schema=LEDGER_SCHEMA
            )

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self._name)
        df = self.spark.read.table(self._name)
        utc_columns = {
            name: timestamp_as_utc(F.col(name), df.schema[name].dataType)
            for name in TIMESTAMP_COLUMNS
        }
        return df.withColumns(utc_columns).select(LEDGER_SCHEMA.names)

    def position(self, table: TableName | None = None) -> Position:
        return (
            {}
            if table is None
            else {"cuts": self._cuts[table], "commits": self.commits(table).count()}
        )

    def append(self, df: DataFrame, position: Position | None = None) -> None:
        table_schema = self.spark.read.table(self._name).schema
        ltz_columns = [
            name
            for name in TIMESTAMP_COLUMNS
            if isinstance(table_schema[name].dataType, TimestampType)
        ]
        df = conform_to_ledger_schema(df).withColumns(
            {
                name: F.timestamp_micros(epoch_micros(F.col(name)))
                for name in ltz_columns
            }
        )
        with self._turn:
            df.select(table_schema.names).write.insertInto(self._name)

    def record_success(self, result: RunResult) -> None:
        with self._turn:
            self.require_turn(result)
            self.append(
                create_local_dataframe(
                    self.spark, LEDGER_SCHEMA, [build_ledger_row(result)]
                )
            )

    def record_failure(self, result: RunResult, error_message: str) -> None:
        self.append(
            create_local_dataframe(
                self.spark, LEDGER_SCHEMA, [build_ledger_row(result, error_message)]
            )
        )

    def cut_off(self, table: TableName) -> None:
        with self._turn:
            self._cuts[table] += 1

    def _is_overtaken(self, table: TableName, position: Position) -> bool:
        return self.position(table) != position


def is_table_commit(table: TableName) -> Column:
    """Return a predicate matching the SUCCESS rows of exactly this table."""
    return reduce(
        and_,
        (
            F.col(name) == value
            for name, value in zip(TABLE_KEY_COLUMNS, table, strict=True)
        ),
        succeeded(),
    )


def build_conflict_error(result: RunResult) -> OvertakenError:
    return OvertakenError(
        f"{result.spec.name} has had a commit or a recovery since run {result.run.run_id} began"
    )


def conform_to_ledger_schema(df: DataFrame) -> DataFrame:
    """Select the ledger columns in schema order and cast them to the ledger's types."""
    cast_exprs = [
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in LEDGER_SCHEMA
    ]
    return df.selectExpr(*cast_exprs)


def build_ledger_row(result: RunResult, error_message: str | None = None) -> tuple:
    """Build a run's ledger row in schema order. The status is SUCCESS unless ``error_message`` is given."""
    spec = result.spec
    run = result.run
    is_success = error_message is None
    return (
        *spec.name,
        spec.pk_columns,
        spec.watermark_column,
        result.watermark if is_success else None,
        result.rows_loaded,
        run.started_at,
        spec.load_type,
        SUCCESS if is_success else FAILED,
        run.run_id,
        result.folder,
        error_message,
    )
