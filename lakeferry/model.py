"""Data model for loads: table specs, runs and run results."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from typing import Any, NamedTuple

from lakeferry.functions.names import SLICE_COUNT_PATTERN
from lakeferry.functions.times import as_utc

FULL = "full"
INCREMENTAL = "incr"
LOAD_TYPES = (FULL, INCREMENTAL)

SUCCESS = "SUCCESS"
FAILED = "FAILED"

# An opaque ledger offset at a point in time. Only the ledger that issued it can interpret it.
Position = Mapping[str, int]


class SpecError(ValueError):
    """Raised for an invalid table entry, before anything is written."""


class TableName(NamedTuple):
    """The three-part name of a source table. Comparison is exact and case-sensitive."""

    catalog: str
    schema: str
    table: str

    def __str__(self) -> str:
        return ".".join(self)


@dataclass(frozen=True)
class TableSpec:
    """The load configuration for one table.

    ``pk_columns`` is a comma-separated primary key. It is recorded for downstream merges and used to
    partition database reads into ``slices``, but ingestion doesn't enforce it. A full load may also set
    ``watermark_column`` to seed subsequent incremental loads. An empty source usually indicates an
    error, so it only overwrites the snapshot if ``may_be_empty`` is set. For skewed keys,
    ``balance_slices`` measures the key distribution before the read. ``time_limit`` overrides the
    timeout that the table list is run with.
    """

    name: TableName
    pk_columns: str
    load_type: str
    watermark_column: str | None = None
    slices: int = 1
    may_be_empty: bool = False
    balance_slices: bool = False
    time_limit: timedelta | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "watermark_column", self.watermark_column or None)
        if not all(isinstance(part, str) and part for part in self.name):
            raise SpecError(
                f"catalog, schema and table are required, got {tuple(self.name)}"
            )
        if not isinstance(self.pk_columns, str):
            raise SpecError(
                f"{self.name}: pk_columns must be a comma-separated text, which may be empty"
            )
        if self.load_type not in LOAD_TYPES:
            raise SpecError(
                f"{self.name}: load type {self.load_type!r} is not one of {LOAD_TYPES}"
            )
        if self.is_incremental and self.watermark_column is None:
            raise SpecError(
                f"{self.name}: an incremental load needs a watermark column"
            )
        if self.slices < 1:
            raise SpecError(f"{self.name}: at least one read slice is needed")
        if self.time_limit is not None and self.time_limit <= timedelta(0):
            raise SpecError(f"{self.name}: a time limit must be above zero")

    @classmethod
    def from_entry(cls, entry: Mapping[str, Any]) -> TableSpec:
        """Build a spec from a table list entry, whose values may all be strings."""
        name = TableName(
            entry.get("source_catalog"),
            entry.get("source_schema"),
            entry.get("source_table"),
        )

        def parse_int(key: str, default: int | None) -> int | None:
            value = entry.get(key)
            if value is not None and not re.fullmatch(
                SLICE_COUNT_PATTERN, str(value).strip(" ")
            ):
                raise SpecError(f"{name}: {key} {value!r} is not a whole number")
            return default if value is None else int(value)

        num_partitions = parse_int("num_partitions", 1)
        timeout_seconds = parse_int("time_limit_seconds", None)
        return cls(
            name,
            entry.get("pk_columns"),
            entry.get("load_type"),
            entry.get("watermark_column"),
            num_partitions,
            may_be_empty=entry.get("may_be_empty") in (True, "true"),
            balance_slices=entry.get("balance_slices") in (True, "true"),
            time_limit=(
                None if timeout_seconds is None else timedelta(seconds=timeout_seconds)
            ),
        )

    @property
    def is_incremental(self) -> bool:
        return self.load_type == INCREMENTAL

    @property
    def keys(self) -> list[str]:
        return split_keys(self.pk_columns)


@dataclass(frozen=True)
class SharedTable:
    """A table with the same name and columns in many schemas; ``schema_column`` holds each row's source schema."""

    catalog: str
    table: str
    schema_column: str
    pk_columns: str
    watermark_column: str

    @property
    def keys(self) -> list[str]:
        return split_keys(self.pk_columns)


def split_keys(pk_columns: str) -> list[str]:
    """Split a comma-separated key list into column names, preserving order."""
    return list(filter(None, map(str.strip, pk_columns.split(","))))


@dataclass(frozen=True)
class Run:
    """One attempt to load one table. Defaults to a new ID and the current time; a naive start is treated as UTC."""

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    def __post_init__(self) -> None:
        object.__setattr__(self, "started_at", as_utc(self.started_at))


@dataclass(frozen=True)
class RunResult:
    """The outcome of a run. ``folder`` is the target path, even if the batch was empty and nothing was written.

    ``position`` is the ledger offset at the start of the run. A result without one is never rejected on commit.
    """

    spec: TableSpec
    run: Run
    folder: str
    rows_loaded: int = 0
    previous_watermark: datetime | None = None
    watermark: datetime | None = None
    position: Position | None = field(default=None, compare=False, repr=False)
