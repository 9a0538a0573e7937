"""Forecast the row count of incremental runs.

Each table has its own daily change rate, scaled by a weekly seasonality shared by tables with the same
name. A run loads the changes accumulated since the table's last successful run, so

    rows = the table's recent rate * the sum of the weekday weights since that run,

except that a watermark in the future filters out every row. The weekday weights are fitted on
the training period. The rate is a rolling median over strictly earlier runs, which is robust to
spikes and tracks growth.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.nulls import sum_or_zero
from lakeferry.functions.times import DAY, MICROSECOND, units_between, utc_literal
from lakeferry.model import INCREMENTAL
from lakeferry.operators.joins import lookup
from lakeferry.operators.median import median_per_key
from lakeferry.operators.sequences import (
    OrderedSequences,
    last_before,
    max_before,
    recent_values,
)
from lakeferry.operators.watermark import count_rows
from lakeferry.session import materialize
from lakeferry.storage.ledger import TABLE_KEY_COLUMNS, deduplicate_runs, succeeded
from lakeferry.storage.location import Location

# Number of earlier runs used to estimate a table's rate.
RATE_HISTORY_RUNS = 21
# A run counts as daily, and is used to fit its weekday's weight, if the days since the previous run are in this range.
DAILY_GAP_RANGE = (0.5, 1.5)
# Log deviations are clipped to this bound, since larger ones are outliers rather than seasonality.
MAX_LOG_DEVIATION = 2.0
# Strength of the prior, in runs, that shrinks each weekday weight toward 1.
PRIOR_RUNS = 2

_RUN_START_COLUMNS = [*TABLE_KEY_COLUMNS, "load_timestamp"]


@dataclass(frozen=True)
class Forecast:
    """``predictions`` for the test runs, and one row of ``errors`` for the model and a per-table median baseline."""

    predictions: DataFrame
    errors: DataFrame


def forecast_volumes(
    ledger_df: DataFrame, test_from: datetime, workspace: Location
) -> Forecast:
    """Fit on the runs before ``test_from``, and predict each later run whose table has training data."""
    is_training = F.col("load_timestamp") < utc_literal(test_from)
    run_starts_df = materialize(
        _aggregate_by_run_start(ledger_df), workspace / "moments"
    )
    weights_df = materialize(
        _fit_weekday_weights(run_starts_df.where(is_training)), workspace / "weights"
    )
    predictions_df = _predict_row_counts(run_starts_df, weights_df).where(~is_training)

    runs_df = deduplicate_runs(
        ledger_df.where(_is_successful_increment()), "rows_loaded"
    )
    baselines_df = median_per_key(
        runs_df.where(is_training), TABLE_KEY_COLUMNS, "rows_loaded"
    )
    test_df = lookup(
        runs_df.where(~is_training), baselines_df, TABLE_KEY_COLUMNS, "inner"
    )
    scored_df = lookup(test_df, predictions_df, _RUN_START_COLUMNS).selectExpr(
        "run_id",
        "rows_loaded",
        "coalesce(predicted_rows, median) AS predicted_rows",
        "median",
    )
    scored_df = materialize(scored_df, workspace / "predictions")
    errors_df = scored_df.agg(
        count_rows().alias("test_runs"),
        _mean_absolute_log_error("predicted_rows").alias("model_error"),
        _mean_absolute_log_error("median").alias("baseline_error"),
    )
    return Forecast(scored_df.drop("median"), errors_df)


def _is_successful_increment() -> Column:
    return (
        succeeded() & (F.col("load_type") == INCREMENTAL) & (F.col("rows_loaded") >= 0)
    )


def _aggregate_by_run_start(ledger_df: DataFrame) -> DataFrame:
    """Aggregate successful runs by table and start time, to prevent leakage between runs that started together."""
    successful_df = ledger_df.where(succeeded())
    run_starts_df = successful_df.groupBy(*_RUN_START_COLUMNS).agg(
        F.max("last_watermark_value").alias("watermark"),
        F.max(F.when(_is_successful_increment(), F.col("rows_loaded"))).alias("rows"),
    )
    started_at = F.col("load_timestamp")
    earlier_watermark = F.col("earlier_watermark")
    history = OrderedSequences.of(
        run_starts_df, TABLE_KEY_COLUMNS, ["load_timestamp"], drawn_from=successful_df
    ).scan(
        previous_start=last_before(started_at),
        earlier_watermark=max_before(F.col("watermark")),
    )
    return history.rows.select(
        *_RUN_START_COLUMNS,
        "rows",
        "previous_start",
        (
            units_between(F.col("previous_start"), started_at) / (DAY // MICROSECOND)
        ).alias("gap_days"),
        F.coalesce(earlier_watermark >= started_at, F.lit(False)).alias("is_stalled"),
        earlier_watermark.isNull().alias("takes_all"),
    )


def _is_regular_increment() -> Column:
    """Return true for incremental runs whose row count reflects the table's change rate."""
    return F.col("rows").isNotNull() & ~F.col("is_stalled") & ~F.col("takes_all")


def _fit_weekday_weights(training_df: DataFrame) -> DataFrame:
    """Fit Monday-to-Sunday ``weights`` per table name from the deviation of daily runs from their table's mean."""
    daily_df = training_df.where(
        _is_regular_increment() & F.col("gap_days").between(*DAILY_GAP_RANGE)
    ).selectExpr(
        *TABLE_KEY_COLUMNS,
        "weekday(date(load_timestamp)) AS weekday",
        "log1p(rows) AS size",
    )
    means_df = daily_df.groupBy(*TABLE_KEY_COLUMNS).agg(
        F.avg("size").alias("usual_size")
    )
    clipped_deviation = F.expr(
        f"greatest(-{MAX_LOG_DEVIATION}, least({MAX_LOG_DEVIATION}, size - usual_size))"
    )

    def estimate_weight(weekday: int) -> Column:
        weekday_deviation = F.when(F.col("weekday") == weekday, clipped_deviation)
        return F.exp(
            sum_or_zero(weekday_deviation) / (F.count(weekday_deviation) + PRIOR_RUNS)
        )

    by_table_name = lookup(daily_df, means_df, TABLE_KEY_COLUMNS).groupBy(
        "source_table"
    )
    return by_table_name.agg(F.array(*map(estimate_weight, range(7))).alias("weights"))


def _predict_row_counts(run_starts_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Return ``predicted_rows`` per run start, or null if there is no earlier regular run to estimate a rate from."""
    exposure = F.col("exposure")
    exposure_df = (
        lookup(run_starts_df, weights_df, ["source_table"])
        .withColumn("weights", F.coalesce("weights", F.array_repeat(F.lit(1.0), 7)))
        .select(
            *_RUN_START_COLUMNS,
            "rows",
            "is_stalled",
            "takes_all",
            _exposure().alias("exposure"),
        )
    )
    rate = F.when(_is_regular_increment() & (exposure > 0), F.col("rows") / exposure)
    history = (
        OrderedSequences.of(
            exposure_df, TABLE_KEY_COLUMNS, ["load_timestamp"], drawn_from=run_starts_df
        )
        .scan(recent=recent_values(rate, RATE_HISTORY_RUNS))
        .with_columns(rates=F.sort_array(F.array_compact("recent")))
    )
    median_rate = F.expr(
        "(get(rates, int((size(rates) - 1) / 2)) + get(rates, int(size(rates) / 2))) / 2"
    )
    predicted_rows = F.when(F.col("is_stalled"), 0.0).when(
        ~F.col("takes_all"), median_rate * exposure
    )
    return history.rows.select(
        *_RUN_START_COLUMNS, predicted_rows.alias("predicted_rows")
    )


def _exposure() -> Column:
    """Sum the weights of the dates after the previous success through the run date, prorating same-day runs."""
    return F.expr(
        """CASE WHEN date(load_timestamp) = date(previous_start) THEN gap_days * weights[weekday(date(load_timestamp))]
           ELSE aggregate(sequence(0, 6), 0D, (total, back) ->
               total + weights[pmod(weekday(date(load_timestamp)) - back, 7)]
                       * ((datediff(date(load_timestamp), date(previous_start)) + 6 - back) div 7))
           END"""
    )


def _mean_absolute_log_error(prediction_column: str) -> Column:
    return F.avg(F.abs(F.log1p(prediction_column) - F.log1p("rows_loaded")))
