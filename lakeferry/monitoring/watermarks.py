"""Summarize, audit and repair the watermarks in a ledger. An incorrect watermark causes silent data loss."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.times import interval
from lakeferry.operators.sequences import OrderedSequences, last_before, max_before
from lakeferry.storage.ledger import (
    RUN_ORDER_COLUMNS,
    TABLE_KEY_COLUMNS,
    Ledger,
    committed_watermark,
    deduplicate_runs,
    succeeded,
    get_table_watermarks,
)


def summarize_watermarks(ledger_rows: DataFrame) -> DataFrame:
    """Return each table's committed watermark and number of successful runs."""
    return ledger_rows.groupBy(*TABLE_KEY_COLUMNS).agg(
        committed_watermark().alias("watermark"),
        F.count_distinct(F.when(succeeded(), F.col("run_id"))).alias("successful_runs"),
    )


def audit_watermarks(ledger_rows: DataFrame, tolerance: timedelta) -> DataFrame:
    """Return one row per successful run and finding: ``future``, ``regressed`` or ``column_changed``.

    A change of watermark column is reported because the new column inherits the previous column's watermark.
    """
    watermark = F.col("last_watermark_value")
    watermark_column = F.col("watermark_column")
    runs = deduplicate_runs(
        ledger_rows.where(succeeded()), "last_watermark_value", "watermark_column"
    )
    runs_with_history = OrderedSequences.of(
        runs, TABLE_KEY_COLUMNS, RUN_ORDER_COLUMNS, drawn_from=ledger_rows
    ).scan(
        earlier_watermark=max_before(watermark),
        earlier_column=last_before(watermark_column),
    )
    findings = F.array(
        F.when(_is_future_watermark(tolerance), "future"),
        F.when(watermark < F.col("earlier_watermark"), "regressed"),
        F.when(watermark_column != F.col("earlier_column"), "column_changed"),
    )
    findings_df = runs_with_history.rows.select(
        "run_id",
        F.explode(findings).alias("finding"),
        *TABLE_KEY_COLUMNS,
        "load_timestamp",
        watermark,
        "earlier_watermark",
    )
    return findings_df.where("finding IS NOT NULL")


def repair_watermarks(
    ledger_rows: DataFrame, target_ledger: Ledger, tolerance: timedelta
) -> DataFrame:
    """Copy a ledger into the empty ``target_ledger`` with future watermarks nulled, and return the affected tables.

    The runs remain committed. Each affected table falls back to its last valid watermark, so its next
    load backfills all rows skipped since then.
    """
    is_future = F.coalesce(_is_future_watermark(tolerance), F.lit(False))
    target_ledger.append(
        ledger_rows.withColumn(
            "last_watermark_value", F.when(~is_future, F.col("last_watermark_value"))
        )
    )
    stalled_tables = (
        ledger_rows.where(is_future)
        .groupBy(*TABLE_KEY_COLUMNS)
        .agg(
            F.count_distinct("run_id").alias("bad_runs"),
            F.min("load_timestamp").alias("stalled_since"),
            F.max("last_watermark_value").alias("removed"),
        )
    )
    return stalled_tables.join(
        get_table_watermarks(target_ledger.read()), TABLE_KEY_COLUMNS
    ).select(
        *TABLE_KEY_COLUMNS,
        "bad_runs",
        "stalled_since",
        F.greatest("removed", "watermark").alias("old_watermark"),
        F.col("watermark").alias("new_watermark"),
    )


def _is_future_watermark(tolerance: timedelta) -> Column:
    return succeeded() & (
        F.col("last_watermark_value") > F.col("load_timestamp") + interval(tolerance)
    )
