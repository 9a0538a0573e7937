"""Reports on the runs in a ledger. Every report counts duplicate ledger rows only once."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.nulls import sum_or_zero
from lakeferry.functions.times import (
    SECOND,
    interval,
    period_number,
    units_between,
    utc_literal,
)
from lakeferry.model import FAILED, INCREMENTAL
from lakeferry.operators.joins import lookup, union_all
from lakeferry.operators.sequences import (
    OrderedSequences,
    previous_row,
    recent_values,
    sum_before,
)
from lakeferry.operators.watermark import count_rows
from lakeferry.storage.ledger import (
    RUN_ORDER_COLUMNS,
    TABLE_KEY_COLUMNS,
    deduplicate_runs,
    succeeded,
)

UNKNOWN_ERROR = "unknown"


def freshness(
    ledger_rows: DataFrame, stale_before: datetime, end_date: date
) -> DataFrame:
    """Report each table's last success, freshness status, failures since that success, and missed days.

    Missed days are days without a successful run, from the table's first run through ``end_date``.
    """
    started_at = F.col("load_timestamp")
    last_success = F.col("last_success_at")
    daily_summary = ledger_rows.groupBy(
        *TABLE_KEY_COLUMNS, started_at.cast("date").alias("day")
    ).agg(
        F.max(F.when(succeeded(), started_at)).alias("success_at"),
        F.max(F.struct(*RUN_ORDER_COLUMNS)).alias("last_run"),
    )
    expected_days = F.greatest(F.datediff(F.lit(end_date), F.min("day")) + 1, F.lit(0))
    loaded_days = F.count_if(
        F.col("success_at").isNotNull() & (F.col("day") <= F.lit(end_date))
    )
    table_summary = daily_summary.groupBy(*TABLE_KEY_COLUMNS).agg(
        F.max("success_at").alias("last_success_at"),
        F.max("last_run")["load_status"].alias("last_status"),
        (expected_days - loaded_days).alias("missed_days"),
    )
    freshness_status = (
        F.when(last_success.isNull(), "never")
        .when(last_success < utc_literal(stale_before), "stale")
        .otherwise("fresh")
    )
    return table_summary.join(
        _count_failures_since_success(ledger_rows), TABLE_KEY_COLUMNS, "left"
    ).select(
        *TABLE_KEY_COLUMNS,
        last_success,
        freshness_status.alias("freshness"),
        "last_status",
        F.coalesce("failures_since", F.lit(0)).alias("failures_since"),
        "missed_days",
    )


def totals(ledger_rows: DataFrame) -> DataFrame:
    """Aggregate run counts and loaded rows by day and table name, then roll them up to daily and grand totals."""
    measures = {
        "succeeded": F.count_if(succeeded()),
        "failed": F.count_if(~succeeded()),
        "empty_runs": F.count_if(succeeded() & (F.col("rows_loaded") == 0)),
        "rows_loaded": sum_or_zero(F.when(succeeded(), F.col("rows_loaded"))),
    }
    daily_table_totals = (
        deduplicate_runs(ledger_rows, "rows_loaded")
        .groupBy(F.col("load_timestamp").cast("date").alias("run_date"), "source_table")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    sums = [sum_or_zero(F.col(name)).alias(name) for name in measures]
    null_date = F.lit(None).cast("date").alias("run_date")
    null_table = F.lit(None).cast("string").alias("source_table")
    levels = {
        "table_day": daily_table_totals,
        "day": daily_table_totals.groupBy("run_date").agg(null_table, *sums),
        "all": daily_table_totals.agg(null_date, null_table, *sums),
    }
    return union_all(
        [
            df.select(F.lit(level).alias("total_level"), "*")
            for level, df in levels.items()
        ]
    )


def error_class(message: Column) -> Column:
    """Extract the text before the first ``": "`` in a message, or return ``UNKNOWN_ERROR`` if it has none."""
    return F.when(
        message.contains(": "), F.substring_index(message, ": ", 1)
    ).otherwise(UNKNOWN_ERROR)


def rank_failure_causes(
    ledger_rows: DataFrame, recovery_window: timedelta
) -> DataFrame:
    """Rank error classes by failure count, and count the failures whose table recovered within ``recovery_window``."""
    failed_rows = ledger_rows.where(F.col("load_status") == FAILED)
    failures = deduplicate_runs(
        failed_rows.withColumn("error_class", error_class(F.col("error_message"))),
        "error_class",
    )
    class_stats = (
        _flag_recovered_failures(
            failures, ledger_rows.where(succeeded()), recovery_window
        )
        .groupBy("error_class")
        .agg(
            count_rows().alias("failures"),
            F.count_distinct(*TABLE_KEY_COLUMNS).alias("tables_hit"),
            F.min("load_timestamp").alias("first_seen"),
            F.max("load_timestamp").alias("last_seen"),
            F.count_if("is_cured").alias("cured"),
        )
    )
    return lookup(class_stats, _rank_class_sizes(failures), ["failures"])


def find_outages(ledger_rows: DataFrame) -> DataFrame:
    """Find each table's streaks of consecutive failed runs, with the recovery time if a success followed."""
    failed = ~succeeded()
    started_at = F.col("load_timestamp")
    previous_failed = F.coalesce(F.col("before.failed"), F.lit(False))
    outage_start_flag = (failed & ~previous_failed).cast("int")
    # An outage includes its failed runs and the first successful run after them.
    outage_runs = (
        OrderedSequences.of(
            deduplicate_runs(ledger_rows),
            TABLE_KEY_COLUMNS,
            RUN_ORDER_COLUMNS,
            drawn_from=ledger_rows,
        )
        .scan(before=previous_row(failed.alias("failed")))
        .where(failed | previous_failed)
        .scan(opened_before=sum_before(outage_start_flag))
        .with_columns(
            outage_no=(F.col("opened_before") + outage_start_flag).cast("int")
        )
    )
    return (
        outage_runs.rows.groupBy(*TABLE_KEY_COLUMNS, "outage_no")
        .agg(
            F.count_if(failed).alias("failures"),
            F.min(started_at).alias("started_at"),
            F.max(F.when(failed, started_at)).alias("last_failed_at"),
            F.max(F.when(~failed, started_at)).alias("recovered_at"),
        )
        .withColumn(
            "outage_seconds",
            units_between(F.col("started_at"), F.col("recovered_at"), SECOND),
        )
    )


def detect_volume_anomalies(
    ledger_rows: DataFrame,
    lookback_runs: int = 7,
    factor: int = 8,
    min_baseline_rows: int = 20,
) -> DataFrame:
    """Return the incremental runs whose row count is over ``factor`` times higher or lower than the baseline.

    The baseline is the median of the previous ``lookback_runs`` runs. Runs with less history are skipped,
    as are those with a baseline below ``min_baseline_rows``, where noise alone would cause false positives.
    """
    incremental_runs = ledger_rows.where(
        succeeded() & (F.col("load_type") == INCREMENTAL)
    )
    runs_with_baseline = (
        OrderedSequences.of(
            deduplicate_runs(incremental_runs, "rows_loaded"),
            TABLE_KEY_COLUMNS,
            RUN_ORDER_COLUMNS,
            drawn_from=incremental_runs,
        )
        .scan(recent=recent_values(F.col("rows_loaded"), lookback_runs))
        .where(F.size("recent") == lookback_runs)
        .with_columns(usual_rows=F.get(F.sort_array("recent"), lookback_runs // 2))
    )
    # Cast to decimal so that the multiplications can't overflow.
    actual, baseline = (
        F.col(name).cast("decimal(20,0)") for name in ("rows_loaded", "usual_rows")
    )
    anomaly = F.when(actual > baseline * factor, "spike").when(
        actual * factor < baseline, "drop"
    )
    return runs_with_baseline.rows.where(
        (baseline >= min_baseline_rows) & anomaly.isNotNull()
    ).select(
        "run_id",
        *TABLE_KEY_COLUMNS,
        "load_timestamp",
        "rows_loaded",
        "usual_rows",
        anomaly.alias("anomaly"),
    )


def _count_failures_since_success(ledger_rows: DataFrame) -> DataFrame:
    started_at = F.col("load_timestamp")
    last_successes = (
        ledger_rows.where(succeeded())
        .groupBy(*TABLE_KEY_COLUMNS)
        .agg(F.max(started_at).alias("last_success_at"))
    )
    failures = deduplicate_runs(ledger_rows.where(~succeeded()))
    unresolved = lookup(
        failures,
        last_successes,
        TABLE_KEY_COLUMNS,
        "left_anti",
        where=started_at <= F.col("last_success_at"),
    )
    return unresolved.groupBy(*TABLE_KEY_COLUMNS).agg(
        count_rows().alias("failures_since")
    )


def _flag_recovered_failures(
    failures: DataFrame, successes: DataFrame, recovery_window: timedelta
) -> DataFrame:
    """Add ``is_cured``, which flags failures followed by a success of the same table within ``recovery_window``.

    To avoid joining each failure to every success of its table, time is split into buckets of that length.
    Only the last success in the failure's bucket and the first in the next bucket need to be checked,
    and one summary row per bucket holds both.
    """
    started_at = F.col("load_timestamp")
    bucket = period_number(started_at, recovery_window)
    exploded_buckets = F.posexplode(F.array(bucket, bucket - 1)).alias(
        "periods_back", "period"
    )
    bucket_summaries = (
        successes.select(*TABLE_KEY_COLUMNS, started_at, exploded_buckets)
        .groupBy(*TABLE_KEY_COLUMNS, "period")
        .agg(
            F.max(F.when(F.col("periods_back") == 0, started_at)).alias(
                "last_in_period"
            ),
            F.min(F.when(F.col("periods_back") == 1, started_at)).alias(
                "first_in_next"
            ),
        )
    )
    is_recovered = (F.col("last_in_period") > started_at) | (
        F.col("first_in_next") <= started_at + interval(recovery_window)
    )
    joined = lookup(
        failures.withColumn("period", bucket),
        bucket_summaries,
        [*TABLE_KEY_COLUMNS, "period"],
    )
    return joined.withColumn("is_cured", is_recovered)


def _rank_class_sizes(failures: DataFrame) -> DataFrame:
    """Rank the distinct per-class failure counts. They fit in one partition: n failures yield under sqrt(2n) of them."""
    size_histogram = (
        failures.groupBy("error_class")
        .agg(count_rows().alias("failures"))
        .groupBy("failures")
        .count()
    )
    larger_sizes_window = (
        Window.partitionBy(F.lit(0))
        .orderBy(F.desc("failures"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    larger_class_count = F.coalesce(F.sum("count").over(larger_sizes_window), F.lit(0))
    return size_histogram.select(
        "failures", (larger_class_count + 1).cast("int").alias("failure_rank")
    )
