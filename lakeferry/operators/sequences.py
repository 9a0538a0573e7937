"""Skew-resistant window functions over the ordered rows of each key.

A plain window sorts all rows of a key in a single task. This module first samples the data to detect
hot keys. Those keys are split into chunks at sampled split points, and each chunk gets its own window
partition. Each chunk is then aggregated to one row of totals, and those few rows are combined and
broadcast back to carry values across chunks. The results don't depend on the choice of split points.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakeferry.functions.names import quoted
from lakeferry.operators.joins import lookup
from lakeferry.operators.sampling import HOT_KEY_MIN_SAMPLES, sample_if_large
from lakeferry.operators.search import count_below

_CHUNK_COLUMN = "__chunk"
_SPLIT_POINTS_COLUMN = "__cuts"
_IS_SPLIT_COLUMN = "__is_split"


@dataclass(frozen=True)
class Scan:
    """An aggregate of ``value`` over the rows preceding or following the current row.

    ``fold`` aggregates values over a window, and ``merge`` combines two partial results, the one farther
    from the current row first. ``total`` aggregates a whole chunk, given each row's sort key and scan
    result. ``reach`` is the window frame size in rows, or None if the frame is unbounded.
    """

    value: Column
    fold: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]
    total: Callable[[Column, Column], Column]
    reach: int | None = None
    looks_ahead: bool = False


def sum_before(value: Column) -> Scan:
    """Build a scan that sums the preceding rows, defaulting to 0."""
    return Scan(
        value,
        fold=lambda values, window: F.coalesce(F.sum(values).over(window), F.lit(0)),
        merge=lambda carry, partial: F.coalesce(carry, F.lit(0)) + partial,
        total=lambda sort_key, scan_result: F.sum(value),
    )


def sum_after(value: Column) -> Scan:
    """Build a scan that sums the following rows, defaulting to 0."""
    return replace(sum_before(value), looks_ahead=True)


def max_before(value: Column) -> Scan:
    """Build a scan for the maximum value over the preceding rows."""
    return Scan(
        value,
        fold=lambda values, window: F.max(values).over(window),
        merge=F.greatest,
        total=lambda sort_key, scan_result: F.max(value),
    )


def last_before(value: Column) -> Scan:
    """Build a scan for the last non-null value before the current row."""
    return _nearest_non_null(value, F.max_by)


def first_after(value: Column) -> Scan:
    """Build a scan for the first non-null value after the current row."""
    return replace(_nearest_non_null(value, F.min_by), looks_ahead=True)


def previous_row(*columns: str | Column) -> Scan:
    """Build a scan for the previous row as a struct (``lag``); null for a key's first row."""
    return replace(last_before(F.struct(*columns)), reach=1)


def next_row(*columns: str | Column) -> Scan:
    """Build a scan for the next row as a struct (``lead``); null for a key's last row."""
    return replace(first_after(F.struct(*columns)), reach=1)


def recent_values(value: Column, count: int) -> Scan:
    """Build a scan that collects the values of up to ``count`` preceding rows into an array, oldest first."""

    def tail(values: Column) -> Column:
        return F.when(F.size(values) > count, F.slice(values, -count, count)).otherwise(
            values
        )

    def merge(carry: Column, partial: Column) -> Column:
        return tail(F.concat(F.coalesce(carry, F.array()), partial))

    return Scan(
        F.array(value),
        fold=lambda values, window: tail(
            F.flatten(F.collect_list(values).over(window))
        ),
        merge=merge,
        total=lambda sort_key, scan_result: F.max_by(
            merge(scan_result, F.array(value)), sort_key
        ),
        reach=count,
    )


def _nearest_non_null(
    value: Column, agg_func: Callable[[Column, Column], Column]
) -> Scan:
    return Scan(
        value,
        fold=lambda values, window: F.last(values, ignorenulls=True).over(window),
        merge=lambda carry, partial: F.coalesce(partial, carry),
        total=lambda sort_key, scan_result: agg_func(
            value, F.when(value.isNotNull(), sort_key)
        ),
    )


@dataclass(frozen=True)
class OrderedSequences:
    """Rows partitioned by key and sorted in ascending order, nulls first. Create instances with :meth:`of`.

    Successive scans and filters share one shuffle. Rows with equal sort keys stay in the same chunk,
    and their relative order is undefined.
    """

    _rows: DataFrame
    _keys: list[str]
    _order: list[str]
    _chunks: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        drawn_from: DataFrame | None = None,
    ) -> OrderedSequences:
        """Create sequences from ``df``, splitting hot keys into chunks.

        If ``df`` is the result of a shuffle, pass its input as ``drawn_from``, which is cheaper to sample.
        """
        keys, order_by = list(keys), list(order_by)
        split_info = _sample_split_points(
            df if drawn_from is None else drawn_from, keys, order_by
        )
        if split_info is None:
            return cls(df, keys, order_by, None)
        split_points_df, max_split_points = split_info
        chunked_df = lookup(df, F.broadcast(split_points_df), keys, match_nulls=True)
        chunked_df = count_below(
            chunked_df,
            _CHUNK_COLUMN,
            _sort_key(order_by),
            F.col(_SPLIT_POINTS_COLUMN),
            max_split_points,
        )
        chunk_ids_df = split_points_df.select(
            *map(quoted, keys),
            F.explode(F.sequence(F.lit(0), F.size(_SPLIT_POINTS_COLUMN))).alias(
                _CHUNK_COLUMN
            ),
        )
        return cls(
            chunked_df.withColumn(
                _IS_SPLIT_COLUMN, F.col(_SPLIT_POINTS_COLUMN).isNotNull()
            ).drop(_SPLIT_POINTS_COLUMN),
            keys,
            order_by,
            chunk_ids_df,
        )

    @property
    def rows(self) -> DataFrame:
        return (
            self._rows
            if self._chunks is None
            else self._rows.drop(_CHUNK_COLUMN, _IS_SPLIT_COLUMN)
        )

    def where(self, condition: Column) -> OrderedSequences:
        return replace(self, _rows=self._rows.where(condition))

    def with_columns(self, **columns: Column) -> OrderedSequences:
        """Add columns that depend only on the current row."""
        return replace(self, _rows=self._rows.withColumns(columns))

    def scan(self, **scans: Scan) -> OrderedSequences:
        """Add one new column per scan."""
        partition_by = (
            self._keys if self._chunks is None else [*self._keys, _CHUNK_COLUMN]
        )
        df = self._rows.withColumns(
            {
                name: scan.fold(
                    scan.value, _build_window_spec(partition_by, self._order, scan)
                )
                for name, scan in scans.items()
            }
        )
        if self._chunks is not None:
            with_carries_df = lookup(
                df,
                F.broadcast(self._carries(df, scans)),
                partition_by,
                match_nulls=True,
            )
            merged_columns = {
                name: scan.merge(F.col(f"__carry_{name}"), F.col(name))
                for name, scan in scans.items()
            }
            df = with_carries_df.withColumns(merged_columns).drop(
                *(f"__carry_{name}" for name in scans)
            )
        return replace(self, _rows=df)

    def _carries(self, scanned_df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """For each chunk of a hot key, aggregate each scan over the preceding (or, looking ahead, following) chunks."""
        chunk_keys = [*self._keys, _CHUNK_COLUMN]
        totals = [
            scan.total(_sort_key(self._order), F.col(name)).alias(name)
            for name, scan in scans.items()
        ]
        # Most totals don't use the scan result, so Spark prunes the window and aggregates map-side.
        has_value = reduce(or_, (scan.value.isNotNull() for scan in scans.values()))
        chunk_totals_df = (
            scanned_df.where(F.col(_IS_SPLIT_COLUMN) & has_value)
            .groupBy(*map(quoted, chunk_keys))
            .agg(*totals)
        )
        carries = [
            scan.fold(
                F.col(name),
                _build_window_spec(
                    self._keys, [_CHUNK_COLUMN], replace(scan, reach=None)
                ),
            ).alias(f"__carry_{name}")
            for name, scan in scans.items()
        ]
        return lookup(
            self._chunks, chunk_totals_df, chunk_keys, match_nulls=True
        ).select(*map(quoted, chunk_keys), *carries)


def _build_window_spec(
    partition_by: Sequence[str], order_by: Sequence[str], scan: Scan
) -> WindowSpec:
    window = Window.partitionBy(*map(quoted, partition_by))
    if scan.looks_ahead and scan.reach == 1:
        return window.orderBy(*map(quoted, order_by)).rowsBetween(1, 1)
    # Unbounded following frames take quadratic time, so look ahead with a preceding frame in descending order.
    direction = F.desc if scan.looks_ahead else F.asc
    frame_start = Window.unboundedPreceding if scan.reach is None else -scan.reach
    return window.orderBy(*(direction(quoted(name)) for name in order_by)).rowsBetween(
        frame_start, -1
    )


def _sort_key(order_by: Sequence[str]) -> Column:
    return F.struct(*map(quoted, order_by))


def _sample_split_points(
    df: DataFrame, keys: list[str], order_by: list[str]
) -> tuple[DataFrame, int] | None:
    """Return each hot key's sorted split points and their maximum count per key, or None if no key is hot."""
    sample_df = sample_if_large(
        df, *map(quoted, keys), _sort_key(order_by).alias(_SPLIT_POINTS_COLUMN)
    )
    if sample_df is None:
        return None
    split_points_df = sample_df.groupBy(*map(quoted, keys)).agg(
        F.sort_array(F.collect_set(_SPLIT_POINTS_COLUMN)).alias(_SPLIT_POINTS_COLUMN)
    )
    # Collect to the driver so that any recomputation, even after executor loss, uses the same split points.
    hot_keys = split_points_df.where(
        F.size(_SPLIT_POINTS_COLUMN) >= HOT_KEY_MIN_SAMPLES
    ).toArrow()
    if not hot_keys.num_rows:
        return None
    max_split_points = max(
        len(split_points) for split_points in hot_keys[_SPLIT_POINTS_COLUMN]
    )
    return (
        df.sparkSession.createDataFrame(hot_keys, split_points_df.schema),
        max_split_points,
    )
