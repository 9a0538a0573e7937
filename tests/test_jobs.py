"""Check every built-in job with a deterministic result against its reference SQL."""

import re

import pytest

from lakeferry.definitions import discover_jobs, get_sql_definition
from lakeferry.operators import sampling
from tests.support import assert_matches_sql, get_physical_plan

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_sql_definition(job)
}

# Jobs that take a different code path when the input is empty or no row has a change timestamp.
EDGE_CASE_SENSITIVE_JOBS = [
    "ingest_full_then_incremental",
    "ingest_resume_from_ledger",
    "ingest_with_lookback",
    "catch_up_in_batches",
    "read_landed_period",
    "write_batch_manifests",
    "checkpoint_ledger",
    "fence_overlapping_runs",
    "fence_district_loads",
    "snapshot_all_districts",
    "merge_by_recorded_keys",
    "compact_increments",
    "profile_columns",
    "audit_skipped_readings",
    "compare_lookback_windows",
    "run_totals",
    "stream_sensor_sessions",
    "expire_covered_increments",
    "maintain_delivery_totals",
    "purge_customer_from_lake",
    "rerun_failed_tables",
    "roll_back_bad_loads",
]

# Jobs that use a different sort or join strategy when a key is skewed.
SKEW_SENSITIVE_JOBS = [
    "read_committed_batches",
    "read_table_as_of",
    "backfill_time_range",
    "merge_latest_rows",
    "build_type2_history",
    "column_change_feed",
    "audit_watermark_columns",
    "outage_episodes",
    "flag_volume_anomalies",
    "audit_ledger_watermarks",
    "stream_type2_history",
    "expire_covered_increments",
    "purge_customer_from_lake",
    "rerun_failed_tables",
]

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython"
)


@pytest.mark.parametrize("data", ["rough_data", "sample_data"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, request, name, data):
    job = JOBS_WITH_SQL[name]
    data_dir = request.getfixturevalue(data)
    result_df = job(spark, data_dir)
    assert_matches_sql(result_df, get_sql_definition(job), data_dir)
    assert not UNSCALABLE_OPERATOR_PATTERN.search(get_physical_plan(result_df))


@pytest.mark.parametrize("name", SKEW_SENSITIVE_JOBS)
def test_skew_handling_preserves_results(spark, rough_data, monkeypatch, name):
    monkeypatch.setattr(sampling, "SMALL_INPUT_BYTES", -1)
    monkeypatch.setattr(sampling, "ROWS_PER_SAMPLE", 5)
    job = JOBS_WITH_SQL[name]
    assert_matches_sql(job(spark, rough_data), get_sql_definition(job), rough_data)
