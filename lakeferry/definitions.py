"""Discovery of the built-in jobs and the reference SQL that defines their results.

A job is a public function taking ``(spark, data_dir)`` in a package's ``jobs`` module. Its query is
stored in the ``sql`` folder next to that module. Queries are written for DuckDB, against views named
after the tables, and the tests compare each job's output with its query.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_PACKAGES = (
    "sources",
    "ingest",
    "plans",
    "curation",
    "quality",
    "monitoring",
    "maintenance",
    "streaming",
)


def discover_jobs() -> dict[str, Job]:
    modules = [import_module(f"lakeferry.{package}.jobs") for package in JOB_PACKAGES]
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_sql_definition(job: Job) -> str | None:
    """Return the job's reference SQL, or None if its result is approximate or otherwise not fully specified."""
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None
