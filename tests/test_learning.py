"""Tests for the ML jobs trained on the ledger: holdout accuracy and absence of target leakage."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from lakeferry import erp
from lakeferry.functions.times import utc_literal
from lakeferry.monitoring.forecast import forecast_volumes
from lakeferry.monitoring.jobs import (
    TEST_FROM,
    forecast_batch_rows,
    group_error_messages,
    predict_run_failures,
)
from lakeferry.monitoring.risk import estimate_failure_risk
from lakeferry.monitoring.templates import group_errors
from tests.support import (
    at,
    to_multiset,
    data_folder,
    make_ledger_df,
    collect_row_multiset,
)


@pytest.fixture(scope="module")
def large_ledger(spark):
    return erp.read(spark, data_folder("sf0.1"), "ingestion_ledger")


def test_forecast_beats_per_table_median_baseline_on_holdout(large_ledger, folder):
    forecast = forecast_volumes(large_ledger, TEST_FROM, folder)
    runs = (
        large_ledger.where(
            "load_status = 'SUCCESS' AND load_type = 'incr' AND rows_loaded >= 0"
        )
        .distinct()
        .collect()
    )
    train_counts = defaultdict(list)
    for run in runs:
        if run.load_timestamp < TEST_FROM:
            train_counts[run[:3]].append(run.rows_loaded)
    test_runs = [
        run
        for run in runs
        if run.load_timestamp >= TEST_FROM and run[:3] in train_counts
    ]
    predictions = {
        row.run_id: row.predicted_rows for row in forecast.predictions.collect()
    }
    assert set(predictions) == {run.run_id for run in test_runs}

    def log_mae(predict):
        return statistics.mean(
            abs(math.log1p(predict(run)) - math.log1p(run.rows_loaded))
            for run in test_runs
        )

    model_error = log_mae(lambda run: predictions[run.run_id])
    baseline_error = log_mae(lambda run: statistics.median(train_counts[run[:3]]))
    assert model_error < 0.6 * baseline_error
    assert tuple(forecast.errors.first()) == pytest.approx(
        (len(test_runs), model_error, baseline_error)
    )


def test_failure_risk_ranks_failures_above_successes_on_holdout(large_ledger, folder):
    estimate = estimate_failure_risk(large_ledger, TEST_FROM, folder)
    rows = estimate.risks.collect()
    failure_scores = [row.failure_risk for row in rows if row.load_status != "SUCCESS"]
    success_scores = sorted(
        row.failure_risk for row in rows if row.load_status == "SUCCESS"
    )
    roc_auc = statistics.mean(
        (bisect_left(success_scores, score) + bisect_right(success_scores, score))
        / 2
        / len(success_scores)
        for score in failure_scores
    )
    assert roc_auc > 0.75
    assert (
        abs(
            statistics.mean(failure_scores + success_scores)
            - len(failure_scores) / len(rows)
        )
        < 0.03
    )
    assert estimate.quality.first().roc_area == pytest.approx(roc_auc, abs=0.001)


def test_predictions_do_not_leak_target_or_future_data(spark, sample_data, folder):
    ledger_df = erp.read(spark, sample_data, "ingestion_ledger")
    # Give all runs from the last few days the same start time, then alter their outcomes.
    cutoff = utc_literal(TEST_FROM + timedelta(days=4))
    ledger_df = ledger_df.withColumn(
        "load_timestamp", F.least("load_timestamp", cutoff)
    )
    is_at_cutoff = F.col("load_timestamp") == cutoff
    inflated_df = ledger_df.withColumn(
        "rows_loaded", F.when(is_at_cutoff, 10**9).otherwise(F.col("rows_loaded"))
    )
    failed_df = ledger_df.withColumn(
        "load_status", F.when(is_at_cutoff, "FAILED").otherwise(F.col("load_status"))
    )

    def predict_volumes(df, subfolder):
        return {
            row.run_id: row.predicted_rows
            for row in forecast_volumes(
                df, TEST_FROM, folder / subfolder
            ).predictions.collect()
        }

    def predict_risks(df, subfolder):
        return {
            row.run_id: row.failure_risk
            for row in estimate_failure_risk(
                df, TEST_FROM, folder / subfolder
            ).risks.collect()
        }

    assert predict_volumes(inflated_df, "resized") == pytest.approx(
        predict_volumes(ledger_df, "sized")
    )
    assert predict_risks(failed_df.repartition(5), "failed") == pytest.approx(
        predict_risks(ledger_df, "mixed"), abs=1e-5
    )


@pytest.mark.parametrize("data", ["rough_data", "empty_data"])
def test_predictions_stay_in_range_on_dirty_or_empty_ledger(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert all(
        0 <= row.predicted_rows < math.inf
        for row in forecast_batch_rows(spark, data_dir).collect()
    )
    risks = predict_run_failures(spark, data_dir).collect()
    assert all(0 <= row.failure_risk <= 1 for row in risks)
    test_df = erp.read(spark, data_dir, "ingestion_ledger").where(
        F.col("load_timestamp") >= utc_literal(TEST_FROM)
    )
    assert to_multiset(row[:2] for row in risks) == collect_row_multiset(
        test_df.distinct(), "run_id", "load_status"
    )


def test_error_templates_mask_values_and_infer_variable_tokens(spark, folder):
    # All messages, including the password, are synthetic test data.
    messages = [
        *(
            f"LockError: {user} waited {len(user)} ms on {table}"
            for user in ("ann", "bob", "cy")
            for table in ("a", "b", "c")
        ),
        "LockError: dee waited 5 ms on a\n\tat step(line 1)",
        "LockError: deadlock",
        "LoginError: password=made-up refused for 'Größe x'",
        "DiskError: full",
        "DiskError: " + "word " * 3000 + "full",
        "DiskError: " + "word " * 3000 + "gone",
        "",
        None,
    ]
    ledger_df = make_ledger_df(
        spark,
        *(
            {"error_message": message, "load_timestamp": at(1 + index)}
            for index, message in enumerate(messages)
        ),
    )
    groups = {
        group.template: group
        for group in group_errors(ledger_df.union(ledger_df), folder).collect()
    }
    assert {template: group.failures for template, group in groups.items()} == {
        "LockError: <*> waited <*> ms on <*>": 10,
        "LockError: deadlock": 1,
        "LoginError: password=<*> refused for <*>": 1,
        **dict.fromkeys(messages[-5:-1], 1),
    }
    lock_group = groups["LockError: <*> waited <*> ms on <*>"]
    assert (
        lock_group.error_class,
        lock_group.with_stack_trace,
        lock_group.first_seen,
        lock_group.last_seen,
    ) == (
        "LockError",
        1,
        at(1),
        at(10),
    )
    assert "made-up" not in str(groups)


def test_groups_all_errors_into_few_templates(spark, sample_data):
    groups = group_error_messages(spark, sample_data).collect()
    error_count = (
        erp.read(spark, sample_data, "ingestion_ledger")
        .where("error_message IS NOT NULL")
        .distinct()
        .count()
    )
    assert sum(group.failures for group in groups) == error_count
    assert len(groups) < error_count / 10
