"""Estimate the probability that a run fails, using only information available at its start time.

A logistic regression is trained on calendar features, the most recent run outcomes, and the historical
failure rates of the run's table and schema. History features are computed per start timestamp to
prevent label leakage from the run itself or from other rows with the same timestamp.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.times import interval, utc_literal
from lakeferry.model import FULL
from lakeferry.operators.joins import lookup
from lakeferry.operators.sequences import (
    OrderedSequences,
    previous_row,
    recent_values,
    sum_before,
)
from lakeferry.operators.watermark import count_rows
from lakeferry.session import materialize
from lakeferry.storage.ledger import TABLE_KEY_COLUMNS, deduplicate_runs, succeeded
from lakeferry.storage.location import Location

# A run that starts within this window after a failed run of the same table counts as a retry.
RETRY_WINDOW = timedelta(hours=1)
# Failure rates are smoothed toward the training set's base rate, with a prior weight of this many runs.
PRIOR_RUNS = 20
REGULARIZATION = 0.001
# Convergence tolerance on coefficient updates. The error after the final Newton step is much smaller than this.
TOLERANCE = 0.001
# Number of score bins used to compute ROC AUC.
RISK_STEPS = 100_000

_SCHEMA_COLUMNS = TABLE_KEY_COLUMNS[:2]


@dataclass(frozen=True)
class RiskEstimate:
    """Test set predictions (``risks``) and a single row of evaluation metrics (``quality``)."""

    risks: DataFrame
    quality: DataFrame


def estimate_failure_risk(
    ledger_rows: DataFrame, test_from: datetime, workspace: Location
) -> RiskEstimate:
    """Train on the rows before ``test_from`` and predict ``failure_risk`` for the remaining rows."""
    is_training = F.col("load_timestamp") < utc_literal(test_from)
    examples = materialize(
        _add_history_features(ledger_rows, workspace), workspace / "examples"
    )
    training_df = examples.where(is_training)
    run_count, failure_count = training_df.agg(
        count_rows(), F.count_if(~succeeded())
    ).first()
    base_rate = (failure_count + 1) / (run_count + 2)
    risk = (
        _fit_risk_model(training_df, _build_feature_expressions(base_rate))
        if 0 < failure_count < run_count
        else F.lit(base_rate)
    )
    predictions = examples.where(~is_training).select(
        "run_id", "load_status", risk.alias("failure_risk")
    )
    return RiskEstimate(predictions, evaluate_predictions(predictions))


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the observed failure rate, the mean predicted risk and the ROC AUC."""
    score_bin = F.floor(F.col("failure_risk") * RISK_STEPS).alias("step")
    bins = predictions.groupBy(F.lit(0).alias("all"), score_bin).agg(
        F.count_if(~succeeded()).alias("failures"),
        F.count_if(succeeded()).alias("successes"),
        F.sum("failure_risk").alias("risk"),
    )
    # The number of bins is small enough for a single-partition window.
    lower_bins_window = (
        Window.partitionBy("all")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    successes_below = (
        F.coalesce(F.sum("successes").over(lower_bins_window), F.lit(0))
        + F.col("successes") / 2
    )
    return bins.withColumn("outranked", successes_below).selectExpr(
        "coalesce(sum(failures + successes), 0) AS test_rows",
        "try_divide(sum(failures), sum(failures + successes)) AS failure_share",
        "try_divide(sum(risk), sum(failures + successes)) AS mean_risk",
        "try_divide(sum(failures * outranked), double(sum(failures)) * sum(successes)) AS roc_area",
    )


def _add_history_features(ledger_rows: DataFrame, workspace: Location) -> DataFrame:
    """Deduplicate runs and add the table and schema history recorded before each run started."""
    table_histories = materialize(
        _compute_table_histories(ledger_rows), workspace / "tables"
    )
    runs = deduplicate_runs(ledger_rows, "load_type")
    runs = lookup(
        runs,
        table_histories.drop("attempts", "failures"),
        [*TABLE_KEY_COLUMNS, "load_timestamp"],
    )
    return lookup(
        runs,
        _compute_schema_histories(table_histories),
        [*_SCHEMA_COLUMNS, "load_timestamp"],
    )


def _compute_table_histories(ledger_rows: DataFrame) -> DataFrame:
    """Compute history per table and start time. Rates exclude retries so that one outage isn't overweighted."""
    started_at = F.col("load_timestamp")
    failed = F.col("failed")
    outcomes = ledger_rows.groupBy(*TABLE_KEY_COLUMNS, started_at).agg(
        F.bool_or(~succeeded()).alias("failed")
    )
    within_retry_window = started_at <= F.col("before.load_timestamp") + interval(
        RETRY_WINDOW
    )
    is_retry = F.coalesce(F.col("before.failed") & within_retry_window, F.lit(False))
    histories = (
        OrderedSequences.of(
            outcomes, TABLE_KEY_COLUMNS, ["load_timestamp"], drawn_from=ledger_rows
        )
        .scan(
            before=previous_row("failed", "load_timestamp"),
            recent=recent_values(failed, 3),
        )
        .with_columns(
            is_retry=is_retry,
            attempts=(~is_retry).cast("int"),
            failures=(failed & ~is_retry).cast("int"),
        )
        .scan(
            table_attempts=sum_before(F.col("attempts")),
            table_failures=sum_before(F.col("failures")),
        )
    )
    return histories.rows.drop("before", "failed")


def _compute_schema_histories(table_histories: DataFrame) -> DataFrame:
    count_columns = ("attempts", "failures")
    schema_counts = table_histories.groupBy(*_SCHEMA_COLUMNS, "load_timestamp").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    running_totals = {
        f"schema_{name}": sum_before(F.col(name)) for name in count_columns
    }
    sequences = OrderedSequences.of(
        schema_counts, _SCHEMA_COLUMNS, ["load_timestamp"], drawn_from=table_histories
    )
    return sequences.scan(**running_totals).rows.drop(*count_columns)


def _build_feature_expressions(base_rate: float) -> dict[str, str]:
    """Map each feature name to a SQL expression over the output of :func:`_add_history_features`."""
    lagged_failures = [
        f"coalesce(try_element_at(recent, {-lag}), false)" for lag in (1, 2, 3)
    ]
    features = {
        "is_retry": "is_retry",
        "is_full": f"load_type = '{FULL}'",
        "is_new": "size(recent) = 0",
        "last_failed": lagged_failures[0],
        "last_two_failed": " AND ".join(lagged_failures[:2]),
        "last_three_failed": " AND ".join(lagged_failures),
        "retry_in_outage": f"is_retry AND {' AND '.join(lagged_failures[:2])}",
    }
    for level in ("table", "schema"):
        rate = f"({level}_failures + {PRIOR_RUNS * base_rate}D) / ({level}_attempts + {PRIOR_RUNS})"
        features[f"{level}_log_odds"] = f"ln({rate} / (1 - {rate}))"
        features[f"{level}_log_odds_on_retry"] = (
            f"if(is_retry, ln({rate} / (1 - {rate})), 0)"
        )
    features |= {
        f"weekday_{day}": f"weekday(date(load_timestamp)) = {day} AND NOT is_retry"
        for day in range(7)
    }
    features |= {
        f"hour_{hour}": f"hour(load_timestamp) = {hour} AND NOT is_retry"
        for hour in range(24)
    }
    return {name: f"double({sql})" for name, sql in features.items()}


def _fit_risk_model(training_df: DataFrame, features: dict[str, str]) -> Column:
    """Fit the model and return it as a column expression, so that scoring stays in whole-stage codegen."""
    features_df = training_df.select(
        (~succeeded()).cast("double").alias("label"),
        *(F.expr(f"{sql} AS {name}") for name, sql in features.items()),
    )
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(features_df)
    # Newton's method (IRLS) converges in under ten passes over the data; gradient-based solvers need dozens.
    model = GeneralizedLinearRegression(
        family="binomial", regParam=REGULARIZATION, tol=TOLERANCE
    ).fit(assembled_df)
    terms = zip(model.coefficients.tolist(), features.values(), strict=True)
    log_odds = " + ".join(
        [f"{model.intercept!r}D", *(f"{weight!r}D * {sql}" for weight, sql in terms)]
    )
    return F.expr(f"1 / (1 + exp(-({log_odds})))")
