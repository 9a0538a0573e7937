"""The interface through which loads read from a source."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from lakeferry.model import Run, TableSpec


class Source(ABC):
    """A source system that tables are read from."""

    @abstractmethod
    def read(self, spec: TableSpec, run: Run) -> DataFrame:
        """Read all rows and columns of the spec's table that are visible to the run, using the source schema."""

    def read_between(
        self,
        spec: TableSpec,
        run: Run,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Like :meth:`read`, for callers that only keep rows with a timestamp in ``(since, until]``.

        A source may omit rows outside that range. Both bounds are optional, and null timestamps sort first.
        """
        return self.read(spec, run)

    def secrets(self) -> Sequence[str]:
        """Return the strings that must be redacted from error messages."""
        return ()


class FrameSource(Source):
    """A single-table source backed by a DataFrame."""

    def __init__(self, df: DataFrame) -> None:
        self._rows = df

    def read(self, spec: TableSpec, run: Run) -> DataFrame:
        return self._rows
