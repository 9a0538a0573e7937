"""Timeout enforcement for loads.

The load runs in its own thread, and all its Spark jobs are tagged. On timeout, its permission to commit is
revoked first, and then the tagged jobs are cancelled. Code that hangs outside Spark, for example while
connecting, can't be interrupted. Its thread is abandoned, and its commit is rejected if it ever resumes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import Future, wait
from dataclasses import replace
from datetime import timedelta
from threading import Lock, Thread
from typing import Any

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame

from lakeferry.functions.secrets import describe_error
from lakeferry.ingest.load import ingest_table, only_logging, build_initial_result
from lakeferry.model import Position, Run, RunResult, TableSpec
from lakeferry.sources.base import Source
from lakeferry.storage.lake import Lake
from lakeferry.storage.ledger import Ledger

DEFAULT_TIME_LIMIT = timedelta(seconds=7200)
# How long the caller waits for a cancelled load to finish.
GRACE = timedelta(seconds=10)

Load = Callable[[Lake, Source, TableSpec, Run], RunResult]

_CANCEL_INTERVAL_SECONDS = 0.5


class TimeLimitError(TimeoutError):
    """Raised when a load is cancelled for exceeding its timeout."""


def ingest_within(
    timeout: timedelta,
    lake: Lake,
    source: Source,
    spec: TableSpec,
    run: Run | None = None,
    load: Load = ingest_table,
) -> RunResult:
    """Run ``load``. If it exceeds ``timeout``, cancel it, record it as FAILED and raise :class:`TimeLimitError`.

    Other jobs in the session are unaffected. The run gets exactly one ledger row either way: a run that is
    already being recorded when the timeout expires keeps its own status.
    """
    run, context = run or Run(), lake.spark.sparkContext
    ledger = _RevocableLedger(lake.ledger)
    tag = f"lakeferry-{uuid.uuid4().hex}"
    outcome = Future()

    def run_load() -> None:
        try:
            context.addJobTag(tag)
            context.setInterruptOnCancel(True)
            outcome.set_result(load(replace(lake, ledger=ledger), source, spec, run))
        except BaseException as error:
            outcome.set_exception(error)

    Thread(target=inheritable_thread_target(lake.spark)(run_load), daemon=True).start()
    if wait([outcome], timeout.total_seconds()).done:
        return outcome.result()
    timeout_error = TimeLimitError(
        f"{spec.name} was cancelled after {timeout.total_seconds():g} seconds"
    )
    is_unrecorded = ledger.revoke(run, timeout_error)
    Thread(target=_cancel_until_done, args=(context, tag, outcome), daemon=True).start()
    if is_unrecorded:
        with only_logging(f"{spec.name}: the cancellation could not be recorded"):
            lake.ledger.record_failure(
                build_initial_result(lake, spec, run), describe_error(timeout_error)
            )
    if (
        wait([outcome], GRACE.total_seconds()).done
        and not is_unrecorded
        and not outcome.exception()
    ):
        return outcome.result()
    raise timeout_error


class _RevocableLedger:
    """Ledger proxy for a load, ensuring that either the load or its supervisor records the run, but not both."""

    def __init__(self, ledger: Ledger) -> None:
        self._ledger = ledger
        self._lock = Lock()
        self._recording: set[Run] = set()
        self._revoked: Run | None = None
        self._reason = ""

    def __getattr__(self, name: str) -> Any:
        return getattr(self._ledger, name)

    def revoke(self, run: Run, reason: TimeLimitError) -> bool:
        """Reject all commits that haven't started. Return True if the caller must now record ``run``."""
        with self._lock:
            self._revoked, self._reason = run, str(reason)
            return run not in self._recording

    def require_turn(self, result: RunResult) -> None:
        self._ledger.require_turn(result)
        self._begin_commit(result.run)

    def record_success(self, result: RunResult) -> None:
        self._begin_commit(result.run)
        self._ledger.record_success(result)

    def record_failure(self, result: RunResult, error_message: str) -> None:
        with self._lock:
            if result.run == self._revoked and result.run not in self._recording:
                return
            self._recording.add(result.run)
        self._ledger.record_failure(result, error_message)

    def append(self, df: DataFrame, position: Position | None = None) -> None:
        if self._revoked:
            raise TimeLimitError(self._reason)
        self._ledger.append(df, position)

    def _begin_commit(self, run: Run) -> None:
        with self._lock:
            if self._revoked and run not in self._recording:
                raise TimeLimitError(self._reason)
            self._recording.add(run)


def _cancel_until_done(context: SparkContext, tag: str, outcome: Future) -> None:
    """Cancel the tagged jobs repeatedly: cancellation only affects running jobs, and the load may be between jobs."""
    with only_logging("an overdue load's jobs could not be cancelled"):
        while not outcome.done():
            context.cancelJobsWithTag(tag)
            wait([outcome], _CANCEL_INTERVAL_SECONDS)
