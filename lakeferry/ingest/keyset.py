"""Incremental loads in bounded batches, by a stored cursor of change stamp and key.

A watermark can't part rows with the same stamp, so after a bulk update all of them must land in one
batch. A cursor can: a row's position is its stamp and then its key, each ascending with null lowest.
The cursor is stored in the record of the increment that reached it, and so counts exactly when that
increment's run has its SUCCESS row.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    TimestampType,
)

from lakeferry.functions.names import column
from lakeferry.functions.times import EPOCH, MICROSECOND
from lakeferry.ingest.load import RowSelector, load_batch
from lakeferry.model import INCREMENTAL, Run, RunResult, SpecError, TableName, TableSpec
from lakeferry.operators.watermark import to_timestamp_literal, count_rows
from lakeferry.session import materialize, new_workspace
from lakeferry.sources.base import Source
from lakeferry.storage.lake import Lake
from lakeferry.storage.ledger import OvertakenError

# A keyset position: maps each cursor column, in sort order, to its serialized value.
CursorValues = Mapping[str, str | None]


@dataclass(frozen=True)
class Cursor:
    """The last loaded keyset position and the number of the batch that reached it."""

    round_no: int
    values: CursorValues


def ingest_by_cursor(
    lake: Lake,
    source: Source,
    spec: TableSpec,
    batch_rows: int,
    run_factory: Callable[[], Run] = Run,
) -> Iterator[RunResult]:
    """Load all rows after the table's cursor, committing one run per ``batch_rows`` rows.

    The cursor consists of the spec's watermark column and any number of key columns. A batch also includes
    rows that tie with its last position, which cannot happen with a unique key. Each batch is committed before
    it is yielded, so calling again after an interruption resumes from the stored cursor.

    A table previously loaded by regular runs starts above their watermark. If a regular run occurs while
    rows with the same timestamp are only partly loaded, it skips the rest, and the next call here loads them.
    """
    if batch_rows < 1:
        raise ValueError("a batch needs room for at least one row")
    spec, run = replace(spec, load_type=INCREMENTAL), run_factory()
    source_df = source.read(spec, run)
    cursor = get_last_cursor(lake, spec.name)
    keyset = _KeysetOrder(source_df, spec)
    if cursor and list(cursor.values) != list(keyset.types):
        raise SpecError(
            f"{spec.name}: the stored cursor is by {list(cursor.values)}, not by {list(keyset.types)}"
        )

    def build_range_selector(start: Cursor | None, end: Cursor) -> RowSelector:
        def select(df: DataFrame, watermark: datetime | None) -> DataFrame:
            if get_last_cursor(lake, spec.name) != start:
                raise OvertakenError(f"another job has moved the cursor of {spec.name}")
            return keyset.pending(df, start, watermark).where(
                keyset.is_through(end.values)
            )

        return select

    for end in keyset.batch_ends(
        keyset.pending(source_df, cursor, lake.ledger.last_watermark(spec.name)),
        batch_rows,
    ):
        next_cursor = Cursor(cursor.round_no + 1 if cursor else 1, end)
        notes = {"round_no": str(next_cursor.round_no), "cursor": json.dumps(end)}
        bounds = {
            "since": cursor and keyset.moment_before(cursor.values),
            "until": keyset.moment_of(end),
        }
        result = load_batch(
            lake,
            source,
            spec,
            run or run_factory(),
            build_range_selector(cursor, next_cursor),
            notes=notes,
            **bounds,
        )
        # A batch whose rows have since left the source stores no cursor, so the next batch covers its range.
        cursor = next_cursor if result.rows_loaded else cursor
        run = None
        yield result


def get_committed_cursors(lake: Lake, table: TableName) -> DataFrame:
    """Return the SUCCESS rows that stored a cursor, with ``round_no`` and ``cursor`` (column name to serialized value)."""
    cursors_df = (
        lake.increments(table).records().where(F.map_contains_key("notes", "cursor"))
    )
    cursors_df = cursors_df.selectExpr(
        "run_id",
        "int(notes.round_no) AS round_no",
        "from_json(notes.cursor, 'map<string, string>') AS cursor",
    )
    return lake.ledger.commits(table).join(cursors_df, "run_id")


def get_last_cursor(lake: Lake, table: TableName) -> Cursor | None:
    if not lake.increments(table).records_folder.exists():
        return None
    latest = (
        get_committed_cursors(lake, table)
        .select("round_no", F.to_json("cursor"))
        .orderBy(F.desc("round_no"))
        .first()
    )
    return latest and Cursor(latest[0], json.loads(latest[1]))


class _KeysetOrder:
    """Compares rows with keyset positions, using literal predicates that can be pushed down to the source."""

    def __init__(self, df: DataFrame, spec: TableSpec) -> None:
        self._stamp = spec.watermark_column
        cursor_columns = [
            self._stamp,
            *(key for key in spec.keys if key.lower() != self._stamp.lower()),
        ]
        self.types = {
            name: df.select(column(name)).schema[0].dataType for name in cursor_columns
        }
        if not all(
            isinstance(data_type, AtomicType) for data_type in self.types.values()
        ):
            raise SpecError(
                f"{spec.name}: a cursor needs a key of plain values, without structs or lists"
            )

    def pending(
        self, df: DataFrame, cursor: Cursor | None, watermark: datetime | None
    ) -> DataFrame:
        timestamp = column(self._stamp)
        is_new = (
            F.lit(True)
            if watermark is None
            else timestamp > to_timestamp_literal(df, self._stamp, watermark)
        )
        if cursor is None:
            return df.where(is_new)
        _, is_tied, _ = self._compare(self._stamp, cursor.values[self._stamp])
        return df.where(self._is_after(cursor.values) & (is_new | is_tied))

    def moment_of(self, position: CursorValues) -> datetime | None:
        """Return the position's change timestamp in UTC."""
        serialized = position[self._stamp]
        if serialized is not None and isinstance(
            self.types[self._stamp], TimestampType
        ):
            return EPOCH + int(serialized) * MICROSECOND
        return serialized and datetime.fromisoformat(serialized)

    def moment_before(self, position: CursorValues) -> datetime | None:
        """Return an exclusive lower timestamp bound for rows after ``position``, including ties, if one exists."""
        timestamp = self.moment_of(position)
        return None if timestamp in (None, datetime.min) else timestamp - MICROSECOND

    def is_through(self, position: CursorValues) -> Column:
        """Return a predicate matching rows up to and including ``position``."""
        predicate = F.lit(True)
        for name, serialized in reversed(position.items()):
            is_less, is_equal, _ = self._compare(name, serialized)
            predicate = is_less | (is_equal & predicate)
        return predicate

    def batch_ends(
        self, backlog_df: DataFrame, batch_rows: int
    ) -> Iterator[CursorValues]:
        """Yield the exact last position of each batch, located by partition sizes and then by running count."""
        ranked_df = materialize(
            self._ranked(backlog_df),
            new_workspace(backlog_df.sparkSession, "positions"),
        )
        partitions = sorted(
            ranked_df.groupBy("range").agg(F.max("through").alias("rows")).collect()
        )
        offsets = [0, *accumulate(partition.rows for partition in partitions)]
        rows_batched = 0
        while rows_batched < offsets[-1]:
            target_count = min(rows_batched + batch_rows, offsets[-1])
            index = bisect_left(offsets, target_count) - 1
            partition_id = partitions[index].range
            row_number = target_count - offsets[index]
            (boundary,) = ranked_df.where(
                f"range = {partition_id} AND before < {row_number} AND through >= {row_number}"
            ).collect()
            rows_batched = offsets[index] + boundary.through
            yield dict(zip(self.types, boundary.texts, strict=True))

    def _ranked(self, backlog_df: DataFrame) -> DataFrame:
        """Return each distinct position with its running row counts within its range partition.

        ``before`` is exclusive and ``through`` is inclusive. Rows with the same timestamp can span partitions.
        """
        sort_columns = [f"part_{index}" for index in range(len(self.types))]
        counts_df = (
            backlog_df.select(*map(column, self.types))
            .toDF(*sort_columns)
            .groupBy(*sort_columns)
            .agg(count_rows().alias("rows"))
        )
        partitioned_df = counts_df.repartitionByRange(*sort_columns).withColumn(
            "range", F.spark_partition_id()
        )
        window = (
            Window.partitionBy("range")
            .orderBy(*sort_columns)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        running_count = F.sum("rows").over(window)
        serialized = F.array(
            *map(_serialize_value, map(F.col, sort_columns), self.types.values())
        )
        preceding_count = running_count - F.col("rows")
        return partitioned_df.select(
            "range",
            preceding_count.alias("before"),
            running_count.alias("through"),
            serialized.alias("texts"),
        )

    def _is_after(self, position: CursorValues) -> Column:
        predicate = F.lit(False)
        for name, serialized in reversed(position.items()):
            _, is_equal, is_greater = self._compare(name, serialized)
            predicate = is_greater | (is_equal & predicate)
        return predicate

    def _compare(
        self, name: str, serialized: str | None
    ) -> tuple[Column, Column, Column]:
        """Return predicates for the column being less than, equal to and greater than the given value."""
        value, data_type = column(name), self.types[name]
        if serialized is None:
            return F.lit(False), value.isNull(), value.isNotNull()
        bound = _deserialize_value(F.lit(serialized), data_type)
        if isinstance(data_type, StringType):
            # concat_ws prevents predicate pushdown: a database would compare strings by its own collation and miss rows.
            value = F.concat_ws("", value)
            return (
                (value < bound) | column(name).isNull(),
                (value == bound) & column(name).isNotNull(),
                value > bound,
            )
        return (value < bound) | value.isNull(), value == bound, value > bound


def _serialize_value(value: Column, data_type: DataType) -> Column:
    """Serialize a value to a string that round-trips through :func:`_deserialize_value` in any session."""
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    return (
        F.unix_micros(value) if isinstance(data_type, TimestampType) else value
    ).cast("string")


def _deserialize_value(serialized: Column, data_type: DataType) -> Column:
    if isinstance(data_type, BinaryType):
        return F.unhex(serialized)
    return (
        F.timestamp_micros(serialized.cast("long"))
        if isinstance(data_type, TimestampType)
        else serialized.cast(data_type)
    )
