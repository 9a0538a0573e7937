"""Timestamp arithmetic that is independent of the session time zone.

The library stores all its timestamps as ``timestamp_ntz`` in UTC. Spark functions such as
``date_trunc``, ``unix_micros`` and ``timestampdiff`` convert these values through the session time zone
and shift them around daylight-saving gaps, so the expressions here use intervals instead.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def as_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def utc_literal(moment: datetime | None) -> Column:
    """``moment`` as a ``timestamp_ntz`` constant."""
    return F.expr(_to_sql_literal(moment))


def utc_array(timestamps: Iterable[datetime | None]) -> Column:
    """``moments`` as a constant array of ``timestamp_ntz``."""
    return F.expr(f"array({', '.join(map(_to_sql_literal, timestamps))})")


def interval(duration: timedelta) -> Column:
    """Return ``duration`` as a day-time interval literal."""
    return F.expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def units_between(start: Column, end: Column, unit: timedelta = MICROSECOND) -> Column:
    """Return the number of whole ``unit`` intervals from ``start`` to ``end``, truncated towards zero."""
    return F.call_function("div", end - start, interval(unit))


def epoch_micros(moment: Column) -> Column:
    """Microseconds since 1970 of a UTC ``timestamp_ntz``."""
    return units_between(utc_literal(EPOCH), moment)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a UTC ``timestamp_ntz``. Inverse of :func:`epoch_micros`."""
    return utc_literal(EPOCH) + interval(MICROSECOND) * micros


def period_number(moment: Column, duration: timedelta) -> Column:
    """Return the index of the period of length ``duration`` that contains ``moment``, counting from 0001-01-01."""
    return units_between(utc_literal(datetime.min), moment, duration)


def period_start(period_index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of a period, given its index from :func:`period_number`."""
    return utc_literal(datetime.min) + interval(duration) * period_index


def timestamp_as_utc(timestamp: Column, data_type: DataType) -> Column:
    """A source's change stamp, of any supported type, as a UTC ``timestamp_ntz``."""
    _require_time_type(data_type)
    if isinstance(data_type, TimestampType):
        return from_epoch_micros(F.unix_micros(timestamp))
    return timestamp.cast(TimestampNTZType())


def timestamp_literal(moment: datetime, data_type: DataType) -> Column:
    """Return ``moment`` as a literal comparable with a ``data_type`` watermark column, allowing predicate pushdown."""
    _require_time_type(data_type)
    if isinstance(data_type, TimestampType):
        return F.timestamp_micros(F.lit((as_utc(moment) - EPOCH) // MICROSECOND))
    return utc_literal(moment)


def _to_sql_literal(moment: datetime | None) -> str:
    return (
        "CAST(NULL AS TIMESTAMP_NTZ)"
        if moment is None
        else f"TIMESTAMP_NTZ '{as_utc(moment).isoformat(' ')}'"
    )


def _require_time_type(data_type: DataType) -> None:
    if not isinstance(data_type, TimestampNTZType | TimestampType | DateType):
        raise TypeError(
            f"a watermark column must hold timestamps or dates, not {data_type.simpleString()}"
        )
