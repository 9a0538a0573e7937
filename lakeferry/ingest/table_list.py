"""Load a list of tables into one lake with bounded concurrency, isolating failures per table."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.nulls import sum_or_zero
from lakeferry.functions.secrets import describe_error
from lakeferry.ingest.deadlines import DEFAULT_TIME_LIMIT, Load, ingest_within
from lakeferry.ingest.load import ingest_table
from lakeferry.model import (
    FAILED,
    SUCCESS,
    Run,
    RunResult,
    SpecError,
    TableName,
    TableSpec,
)
from lakeferry.sources.base import Source
from lakeferry.sources.local import create_local_dataframe
from lakeferry.storage.lake import Lake
from lakeferry.storage.ledger import committed_watermark, succeeded

REJECTED = "REJECTED"

TableEntry = TableSpec | Mapping[str, Any]


@dataclass(frozen=True)
class Retries:
    """Retry policy for a failed table: the maximum number of retries and the delay before each. Each is a new run."""

    count: int = 1
    pause: timedelta = timedelta(seconds=60)


@dataclass(frozen=True)
class EntryOutcome:
    """The outcome of one entry, numbered from 1: SUCCESS, FAILED in every attempt, or REJECTED without running."""

    entry_no: int
    entry: TableEntry
    status: str
    run_ids: tuple[str, ...] = ()
    result: RunResult | None = None
    error: str | None = None

    @property
    def table(self) -> str | None:
        name = (
            self.entry.name.table
            if isinstance(self.entry, TableSpec)
            else self.entry.get("source_table")
        )
        return None if name is None else str(name)


class IngestionError(RuntimeError):
    """Some entries of a table list were not loaded."""

    def __init__(self, failures: list[EntryOutcome]) -> None:
        super().__init__(
            "; ".join(
                f"entry {failure.entry_no} {failure.status}: {failure.error}"
                for failure in failures
            )
        )
        self.failures = failures


def ingest_tables(
    lake: Lake,
    source: Source,
    entries: Iterable[TableEntry],
    *,
    concurrency: int = 2,
    retries: Retries | None = None,
    time_limit: timedelta = DEFAULT_TIME_LIMIT,
    new_run: Callable[[], Run] = Run,
    load: Load = ingest_table,
) -> list[EntryOutcome]:
    """Load every entry and return the outcomes in list order; see :func:`require_success`.

    All entries are validated before anything is written. An entry that is invalid, or that would write to
    the folder of an earlier one, is rejected and gets no ledger row. ``concurrency`` limits the
    load on the source, and a table waiting for a retry releases its worker slot. An attempt that
    exceeds its spec's time limit (``time_limit`` by default) is cancelled and counts as failed. Tables share
    no transaction, so they are committed at slightly different times.
    """
    entries = list(entries)
    valid_specs, rejected = _validate_entries(entries)

    def run_attempt(entry_no: int, previous_run_ids: tuple[str, ...]) -> EntryOutcome:
        # Under fair scheduling, a dedicated pool keeps a small table from queueing behind a large one.
        lake.spark.sparkContext.setLocalProperty(
            "spark.scheduler.pool", f"lakeferry-{entry_no}"
        )
        spec = valid_specs[entry_no]
        entry = entries[entry_no - 1]
        run = new_run()
        run_ids = (*previous_run_ids, run.run_id)
        try:
            result = ingest_within(
                spec.time_limit or time_limit, lake, source, spec, run, load
            )
        except Exception as error:
            return EntryOutcome(
                entry_no,
                entry,
                FAILED,
                run_ids,
                error=describe_error(error, source.secrets()),
            )
        return EntryOutcome(entry_no, entry, SUCCESS, run_ids, result)

    finished = _run_with_retries(
        valid_specs,
        inheritable_thread_target(lake.spark)(run_attempt),
        concurrency,
        retries or Retries(),
    )
    return sorted(rejected + finished, key=lambda outcome: outcome.entry_no)


def require_success(outcomes: Iterable[EntryOutcome]) -> None:
    """Raise an :class:`IngestionError` listing the entries that failed or were rejected, if any."""
    failures = [outcome for outcome in outcomes if outcome.status != SUCCESS]
    if failures:
        raise IngestionError(failures)


def build_outcome_report(lake: Lake, outcomes: Iterable[EntryOutcome]) -> DataFrame:
    """Return one row per entry, with its outcome, its error and ledger metrics aggregated over its attempts."""
    entries_df = create_local_dataframe(
        lake.spark,
        "entry_no int, source_table string, outcome string, error string, run_ids array<string>",
        [
            (
                outcome.entry_no,
                outcome.table,
                outcome.status,
                outcome.error,
                outcome.run_ids,
            )
            for outcome in outcomes
        ],
    )
    attempts_df = entries_df.withColumn("run_id", F.explode_outer("run_ids"))
    joined_df = attempts_df.join(lake.ledger.read(), ["source_table", "run_id"], "left")
    return joined_df.groupBy("entry_no", "source_table", "outcome", "error").agg(
        F.count("load_status").alias("ledger_rows"),
        sum_or_zero(F.when(succeeded(), F.col("rows_loaded"))).alias("rows_loaded"),
        committed_watermark().alias("last_watermark_value"),
    )


def _run_with_retries(
    specs: Mapping[int, TableSpec],
    run_attempt: Callable[..., EntryOutcome],
    concurrency: int,
    retries: Retries,
) -> list[EntryOutcome]:
    """Run each entry with retries and return its final outcome.

    Entries for the same table run sequentially, since only one of two concurrent runs could commit.
    """
    due_at = dict.fromkeys(specs, time.monotonic())
    running: dict[Future[EntryOutcome], TableName] = {}
    outcomes: dict[int, EntryOutcome] = {}
    with ThreadPoolExecutor(concurrency) as pool:
        while due_at or running:
            now = time.monotonic()
            for entry_no in sorted(due_at, key=due_at.get):
                table = specs[entry_no].name
                if (
                    due_at[entry_no] <= now
                    and len(running) < concurrency
                    and table not in running.values()
                ):
                    del due_at[entry_no]
                    previous_run_ids = (
                        outcomes[entry_no].run_ids if entry_no in outcomes else ()
                    )
                    running[pool.submit(run_attempt, entry_no, previous_run_ids)] = (
                        table
                    )
            wait_seconds = min(
                (due_time - now for due_time in due_at.values() if due_time > now),
                default=None,
            )
            if not running:
                time.sleep(wait_seconds)
            for future in wait(running, wait_seconds, FIRST_COMPLETED).done:
                del running[future]
                outcome = future.result()
                outcomes[outcome.entry_no] = outcome
                if outcome.status == FAILED and len(outcome.run_ids) <= retries.count:
                    due_at[outcome.entry_no] = (
                        time.monotonic() + retries.pause.total_seconds()
                    )
    return list(outcomes.values())


def _validate_entries(
    entries: list[TableEntry],
) -> tuple[dict[int, TableSpec], list[EntryOutcome]]:
    valid_specs, rejected, folder_owners = {}, [], {}
    for entry_no, entry in enumerate(entries, start=1):
        try:
            spec = (
                entry if isinstance(entry, TableSpec) else TableSpec.from_entry(entry)
            )
            # Folder names omit the catalog, so identically named tables from two catalogs would collide.
            owner = folder_owners.setdefault(
                (spec.name.schema, spec.name.table, spec.load_type), entry_no
            )
            if owner != entry_no:
                raise SpecError(
                    f"{spec.name}: entry {owner} already writes to this folder"
                )
        except SpecError as error:
            rejected.append(
                EntryOutcome(entry_no, entry, REJECTED, error=describe_error(error))
            )
        else:
            valid_specs[entry_no] = spec
    return valid_specs, rejected
