"""Single-table loads: select rows, add audit columns, write the batch, and commit the run to the ledger."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from lakeferry.functions.secrets import describe_error
from lakeferry.model import FULL, INCREMENTAL, Run, RunResult, TableSpec
from lakeferry.operators.audit import add_audit_columns
from lakeferry.operators.watermark import pending_rows
from lakeferry.sources.base import Source
from lakeferry.storage.lake import Lake
from lakeferry.storage.landing import StagedBatch, land_if_nonempty
from lakeferry.storage.layout import batch_path
from lakeferry.storage.manifest import write_manifest

logger = logging.getLogger(__name__)

# Selects a run's batch from the source rows, given the previous watermark.
RowSelector = Callable[[DataFrame, datetime | None], DataFrame]

NO_LOOKBACK = timedelta(0)


@dataclass(frozen=True)
class StagedRun:
    """A run whose data and manifest are written but remain invisible to readers until it commits."""

    result: RunResult
    _lake: Lake
    _source: Source
    _landed: StagedBatch

    def commit(self) -> RunResult:
        """Append the SUCCESS row, unless another run of the table has committed since this one began.

        Such a conflict causes an ``OvertakenError``, which is recorded and re-raised like any other error.
        """
        ledger = self._lake.ledger
        table = self.result.spec.name
        with _record_failure_on_error(self._lake, self._source, self.result):
            try:
                ledger.require_turn(self.result)
                self._landed.before_commit()
            except Exception:
                self._landed.abandon()
                raise
            # Never roll back the batch past this point: an append can fail after its row has been persisted.
            ledger.record_success(self.result)
        with only_logging(
            f"{table}: run {self.result.run.run_id} is committed, but tidying up after it failed"
        ):
            self._landed.after_commit()
            ledger.checkpoint_if_due(table)
        logger.info(
            "%s: landed %d rows, watermark %s",
            table,
            self.result.rows_loaded,
            self.result.watermark,
        )
        return self.result


def ingest_table(
    lake: Lake, source: Source, spec: TableSpec, run: Run | None = None
) -> RunResult:
    """Load a table according to its spec.

    A full load replaces the snapshot. An incremental load appends the rows strictly above the table's
    watermark, or all rows if there is none yet; it misses late-arriving rows, watermark ties and deletes.
    Both load types share one watermark. If runs of a table overlap, only the first to finish commits.
    """
    return write_table(lake, source, spec, run).commit()


def ingest_full(
    lake: Lake, source: Source, spec: TableSpec, run: Run | None = None
) -> RunResult:
    """Run a full load regardless of the configured load type, for example to pick up deletes."""
    return ingest_table(lake, source, replace(spec, load_type=FULL), run)


def ingest_incremental(
    lake: Lake, source: Source, spec: TableSpec, run: Run | None = None
) -> RunResult:
    """Run an incremental load regardless of the configured load type."""
    return ingest_table(lake, source, replace(spec, load_type=INCREMENTAL), run)


def write_table(
    lake: Lake, source: Source, spec: TableSpec, run: Run | None = None
) -> StagedRun:
    """Run :func:`ingest_table` without committing, so the caller can inspect the row count or watermark first."""

    def select_above_watermark(df: DataFrame, watermark: datetime | None) -> DataFrame:
        return pending_rows(df, spec.watermark_column, watermark)

    return write_batch(
        lake, source, spec, run or Run(), select_above_watermark, lookback=NO_LOOKBACK
    )


def write_batch(
    lake: Lake,
    source: Source,
    spec: TableSpec,
    run: Run,
    selector: RowSelector,
    *,
    lookback: timedelta | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
    moves_watermark: bool = True,
    notes: Mapping[str, str] | None = None,
) -> StagedRun:
    """Write the rows returned by ``selector`` and their manifest. Errors are recorded and re-raised.

    An interruption before the commit leaves the watermark unchanged, so the next run loads the same rows.
    Passing ``lookback`` guarantees that ``selector`` returns only rows above the watermark minus that interval,
    so the source may skip the rest. ``since`` (exclusive) and ``until`` (inclusive) give the same guarantee for
    fixed lower and upper timestamp bounds. ``notes`` are stored as metadata of an increment.
    """
    initial_result = build_initial_result(lake, spec, run)
    with _record_failure_on_error(lake, source, initial_result):
        ledger_position = lake.ledger.position(spec.name)
        previous_watermark = (
            lake.ledger.last_watermark(spec.name) if spec.is_incremental else None
        )
        if previous_watermark is not None and lookback is not None:
            since = previous_watermark - lookback
        source_df = source.read_between(spec, run, since, until)
        staged = land_if_nonempty(
            add_audit_columns(selector(source_df, previous_watermark), spec, run),
            lake,
            spec,
            run,
            notes,
        )
        watermark = max(
            filter(
                None,
                [
                    previous_watermark,
                    staged.high_watermark if moves_watermark else None,
                ],
            ),
            default=None,
        )
        result = RunResult(
            spec,
            run,
            initial_result.folder,
            staged.rows,
            previous_watermark,
            watermark,
            ledger_position,
        )
        if staged.draft:
            write_manifest(staged.draft, result)
    return StagedRun(result, lake, source, staged)


def load_batch(
    lake: Lake,
    source: Source,
    spec: TableSpec,
    run: Run,
    selector: RowSelector,
    **options,
) -> RunResult:
    """Write a batch with :func:`write_batch` and commit it."""
    return write_batch(lake, source, spec, run, selector, **options).commit()


def build_initial_result(lake: Lake, spec: TableSpec, run: Run) -> RunResult:
    """Build a run result with only the fields that are known before any data is read."""
    return RunResult(spec, run, (lake.root / batch_path(spec, run)).path)


@contextmanager
def only_logging(message: str) -> Iterator[None]:
    """Log and suppress exceptions, so a step cannot mask an earlier error or make a committed run look failed."""
    try:
        yield
    except Exception as error:
        logger.error("%s: %s", message, describe_error(error))


@contextmanager
def _record_failure_on_error(
    lake: Lake, source: Source, result: RunResult
) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        message = describe_error(error, source.secrets())
        logger.warning(
            "%s: run %s failed: %s", result.spec.name, result.run.run_id, message
        )
        with only_logging(f"{result.spec.name}: the failure could not be recorded"):
            lake.ledger.record_failure(result, message)
        raise
