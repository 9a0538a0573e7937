"""Helpers for comparing Spark results with expected rows and with SQL definitions."""

from __future__ import annotations

import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import lakeferry
from lakeferry import FrameSource, Location, erp
from lakeferry.sources.local import create_local_dataframe
from lakeferry.storage.ledger import LEDGER_SCHEMA


class SimulatedCrash(BaseException):
    """Simulates a process crash, aborting a run before it can record its outcome."""


def data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(
    day: int, hour: int = 0, minute: int = 0, second: int = 0, microsecond: int = 0
) -> datetime:
    """Return a timestamp in March 2025, a month with daylight saving transitions."""
    return datetime(2025, 3, day, hour, minute, second, microsecond)


def read_library_sql(package: str, name: str) -> str:
    return (
        Path(lakeferry.__file__).parent / package / "sql" / f"{name}.sql"
    ).read_text(encoding="utf-8")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in erp.SCHEMAS:
            path = Path(erp.get_table_path(data_dir, table))
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def make_ledger_df(spark: SparkSession, *overrides: Mapping[str, Any]) -> DataFrame:
    """Build a ledger DataFrame with one row per override mapping, defaulting to a successful incremental run."""
    defaults = {
        "source_catalog": "c",
        "source_schema": "s",
        "source_table": "t",
        "pk_columns": "id",
        "rows_loaded": 1,
    }
    defaults |= {
        "load_timestamp": at(1),
        "load_type": "incr",
        "load_status": "SUCCESS",
        "landing_path": "/lake",
    }
    rows = [
        defaults | {"run_id": f"run-{index}"} | dict(override)
        for index, override in enumerate(overrides)
    ]
    return create_local_dataframe(
        spark,
        LEDGER_SCHEMA,
        [[row.get(name) for name in LEDGER_SCHEMA.names] for row in rows],
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def count_jobs(spark: SparkSession, action: Callable[[], Any]) -> int:
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def make_timestamped_source(
    spark: SparkSession, *rows: tuple[int | None, datetime | None]
) -> FrameSource:
    return FrameSource(
        create_local_dataframe(
            spark, "id bigint, modified timestamp_ntz", rows
        ).coalesce(1)
    )


def list_data_files(folder: Location) -> list[Path]:
    """List the Parquet part files under ``folder`` recursively, including those in hidden directories."""
    return sorted(Path(folder.path).rglob("part-*.parquet"))


def corrupt_files(files: Iterable[Path]) -> None:
    """Overwrite files with invalid bytes, preserving their sizes and timestamps."""
    for file in files:
        original_stat = file.stat()
        file.write_bytes(b"?" * original_stat.st_size)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def collect_row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, selecting only ``columns`` if given."""
    return to_multiset((df.select(*columns) if columns else df).collect())


def to_multiset(rows: Iterable[Iterable[Any]]) -> Counter:
    return Counter(_to_hashable(tuple(row)) for row in rows)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame and the SQL result have the same column names, types and multiset of rows."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [_type_name(dtype) for dtype in actual.schema.types] == [
        _type_name(dtype) for dtype in expected.schema.types
    ]
    actual_rows, expected_rows = (
        to_multiset(row.values() for row in table.to_pylist())
        for table in (actual, expected)
    )
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus, {len(missing)} missing: {extra[:3]} / {missing[:3]}"


@contextmanager
def tasks_started(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the task count of each stage this thread ran inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    task_counts += (
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, including adaptive query execution changes if ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_hashable(value: Any) -> Any:
    if isinstance(value, dict):
        return tuple((key, _to_hashable(item)) for key, item in value.items())
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    if isinstance(value, bytearray):
        return bytes(value)
    return "NaN" if isinstance(value, float) and value != value else value


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_type_name(data_type.value_type)}>"
    return str(data_type)
