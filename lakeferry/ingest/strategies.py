"""Incremental load strategies that address the limitations of a strict watermark.

A strict watermark misses late-arriving and tied rows, is stalled by a single future-dated row, and loads
a backlog of any size in one batch. Each strategy handles one of these cases. All write regular increments.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakeferry.functions.names import column, quoted
from lakeferry.functions.times import MICROSECOND, utc_literal
from lakeferry.ingest.load import NO_LOOKBACK, RowSelector, load_batch
from lakeferry.model import INCREMENTAL, Run, RunResult, SpecError, TableSpec
from lakeferry.operators.audit import AUDIT_COLUMNS
from lakeferry.operators.joins import anti_join
from lakeferry.operators.latest import latest_per_key
from lakeferry.operators.sequences import OrderedSequences, sum_before
from lakeferry.operators.watermark import (
    to_timestamp_literal,
    count_rows,
    filter_period,
    pending_rows,
    to_utc_timestamp,
)
from lakeferry.session import materialize, new_workspace
from lakeferry.sources.base import Source
from lakeferry.storage.lake import Lake


@dataclass(frozen=True)
class BoundedResult(RunResult):
    """A run result that also counts the rows deferred to later runs because they were dated after the run's start."""

    held_back: int = 0


def ingest_with_overlap(
    lake: Lake,
    source: Source,
    spec: TableSpec,
    run: Run,
    overlap: timedelta,
    tiebreakers: Sequence[str] = (),
) -> RunResult:
    """Load with a lookback window of ``overlap`` before the watermark, writing each version of a key only once.

    A version is identified by its key and change timestamp. Duplicates of a new version are resolved by keeping
    the row that is greatest by the ``tiebreakers`` columns. Only batches that extend into the window are read.
    """
    spec = replace(spec, load_type=INCREMENTAL)
    if not spec.keys:
        raise SpecError(
            f"{spec.name}: an overlap needs a key to tell the rows that have landed"
        )
    timestamp_column = spec.watermark_column
    version_columns = [
        *(key for key in spec.keys if key.lower() != timestamp_column.lower()),
        timestamp_column,
    ]

    def select_new_versions(df: DataFrame, watermark: datetime | None) -> DataFrame:
        since = watermark and watermark - overlap
        overlaps_window = F.coalesce(
            F.col("last_watermark_value") > utc_literal(since), F.lit(True)
        )
        recent_df = lake.read(
            spec.name,
            df.schema,
            runs=lambda commits_df: commits_df.where(overlaps_window),
        )
        existing_df = recent_df.select(*map(quoted, version_columns))
        # Union existing versions in as key-only markers, so one shuffle both deduplicates and excludes loaded versions.
        markers_df = pending_rows(existing_df, timestamp_column, since).withColumn(
            "__landed", F.lit(True)
        )
        combined_df = pending_rows(df, timestamp_column, since).unionByName(
            markers_df, allowMissingColumns=True
        )
        deduplicated_df = latest_per_key(
            combined_df,
            version_columns,
            [timestamp_column, *tiebreakers],
            __landed=F.max("__landed"),
        )
        return deduplicated_df.where("__landed IS NULL").drop("__landed")

    return load_batch(lake, source, spec, run, select_new_versions, lookback=overlap)


def ingest_up_to_start(
    lake: Lake, source: Source, spec: TableSpec, run: Run
) -> BoundedResult:
    """Load incrementally, deferring rows dated after the run's start so the watermark cannot move into the future."""
    spec = replace(spec, load_type=INCREMENTAL)
    timestamp_column = spec.watermark_column
    observation = Observation()

    def select_due_rows(df: DataFrame, watermark: datetime | None) -> DataFrame:
        is_future_dated = F.coalesce(
            column(timestamp_column)
            > to_timestamp_literal(df, timestamp_column, run.started_at),
            F.lit(False),
        )
        pending_df = pending_rows(df, timestamp_column, watermark)
        return pending_df.observe(
            observation, F.count_if(is_future_dated).alias("held_back")
        ).where(~is_future_dated)

    result = load_batch(lake, source, spec, run, select_due_rows, lookback=NO_LOOKBACK)
    return BoundedResult(**vars(result), **observation.get)


def backfill(
    lake: Lake,
    source: Source,
    spec: TableSpec,
    run: Run,
    start: datetime,
    end: datetime,
) -> RunResult:
    """Load the rows in ``[start, end)`` that have no identical row in the lake, without advancing the watermark.

    The period should lie below the watermark, because regular runs would load any later rows again. The
    lake's increments and an indexed source's files are opened only if they overlap the period.
    """
    spec = replace(spec, load_type=INCREMENTAL)
    timestamp_column = spec.watermark_column

    def select_missing_rows(df: DataFrame, watermark: datetime | None) -> DataFrame:
        existing_df = lake.read_period(
            spec.name, timestamp_column, start, end, if_empty=df.schema
        )
        join_columns = [
            name
            for name in df.columns
            if name in existing_df.columns and name not in AUDIT_COLUMNS
        ]
        return anti_join(
            filter_period(df, timestamp_column, start, end),
            existing_df,
            join_columns,
            has_copies=True,
        )

    since = None if start.replace(tzinfo=None) == datetime.min else start - MICROSECOND
    return load_batch(
        lake,
        source,
        spec,
        run,
        select_missing_rows,
        since=since,
        until=end - MICROSECOND,
        moves_watermark=False,
    )


def catch_up(
    lake: Lake,
    source: Source,
    spec: TableSpec,
    batch_rows: int,
    run_factory: Callable[[], Run] = Run,
) -> Iterator[RunResult]:
    """Load a backlog in timestamp order, committing one run per ``batch_rows`` rows.

    A batch also includes the rows that tie with its last one, since a watermark cannot split them, and a
    table's very first batch includes the rows with a null timestamp. Each batch is committed before it is
    yielded, so calling again after an interruption resumes from the ledger.
    """
    if batch_rows < 1:
        raise ValueError("a batch needs room for at least one row")
    spec = replace(spec, load_type=INCREMENTAL)
    timestamp_column = spec.watermark_column
    run = run_factory()
    last_watermark = lake.ledger.last_watermark(spec.name)
    backlog_df = pending_rows(
        source.read_between(spec, run, last_watermark), timestamp_column, last_watermark
    )
    is_initial_load = lake.ledger.commits(spec.name).where("rows_loaded > 0").isEmpty()
    include_null_timestamps = (
        is_initial_load
        and not backlog_df.where(column(timestamp_column).isNull()).isEmpty()
    )

    def build_batch_selector(upper_bound: datetime | None) -> RowSelector:
        def select(df: DataFrame, watermark: datetime | None) -> DataFrame:
            in_batch = (
                column(timestamp_column)
                <= to_timestamp_literal(df, timestamp_column, upper_bound)
                if upper_bound
                else F.lit(False)
            )
            if include_null_timestamps and watermark is None:
                in_batch |= column(timestamp_column).isNull()
            return pending_rows(df, timestamp_column, watermark).where(in_batch)

        return select

    upper_bounds = _iter_batch_upper_bounds(backlog_df, timestamp_column, batch_rows)
    first_bound = next(upper_bounds, None)
    if first_bound or include_null_timestamps:
        yield load_batch(
            lake,
            source,
            spec,
            run,
            build_batch_selector(first_bound),
            lookback=NO_LOOKBACK,
            until=first_bound,
        )
    for upper_bound in upper_bounds:
        yield load_batch(
            lake,
            source,
            spec,
            run_factory(),
            build_batch_selector(upper_bound),
            lookback=NO_LOOKBACK,
            until=upper_bound,
        )


def _iter_batch_upper_bounds(
    backlog_df: DataFrame, timestamp_column: str, batch_rows: int
) -> Iterator[datetime]:
    """Yield the exact last timestamp of each batch, located by daily row counts and then by that day's running count."""
    counts_df = materialize(
        _count_rows_by_timestamp(backlog_df, timestamp_column),
        new_workspace(backlog_df.sparkSession, "backlog"),
    )
    daily_counts = sorted(
        counts_df.groupBy("day").agg(F.max("through").alias("rows")).collect()
    )
    offsets = [0, *accumulate(day.rows for day in daily_counts)]
    rows_batched, total_rows = 0, offsets[-1]
    while rows_batched < total_rows:
        target_count = min(rows_batched + batch_rows, total_rows)
        index = bisect_left(offsets, target_count) - 1
        row_number = target_count - offsets[index]
        (boundary,) = counts_df.where(
            f"day = {daily_counts[index].day} AND before < {row_number} AND through >= {row_number}"
        ).collect()
        rows_batched = offsets[index] + boundary.through
        yield boundary.stamp


def _count_rows_by_timestamp(backlog_df: DataFrame, timestamp_column: str) -> DataFrame:
    """Return each distinct timestamp with its day's exclusive (``before``) and inclusive (``through``) running count."""
    timestamps_df = backlog_df.select(
        to_utc_timestamp(backlog_df, timestamp_column).alias("stamp")
    ).dropna()
    day = F.unix_date(F.col("stamp").cast("date"))
    counts_df = (
        timestamps_df.groupBy("stamp")
        .agg(count_rows().alias("rows"))
        .withColumn("day", day)
    )
    sequences = OrderedSequences.of(
        counts_df, ["day"], ["stamp"], drawn_from=timestamps_df.withColumn("day", day)
    )
    running_counts = sequences.scan(before=sum_before(F.col("rows")))
    return running_counts.rows.selectExpr(
        "day", "stamp", "before", "before + rows AS through"
    )
