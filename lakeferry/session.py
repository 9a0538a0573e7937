"""Spark session setup, and workspace directories for intermediate tables that survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lakeferry.storage.location import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Several operators rely on adaptive query execution to split skewed join partitions.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.scheduler.mode": "FAIR",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("lakeferry").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_workspace(spark: SparkSession, prefix: str) -> Location:
    """Return a unique location under the cluster's shared checkpoint directory.

    Results are read lazily from their workspace, so the library does not delete it.
    """
    return Location(spark, _get_checkpoint_dir(spark)).fresh(f"{prefix}-")


def materialize(df: DataFrame, folder: Location) -> DataFrame:
    """Write ``df`` to ``folder``, which must not exist yet, and read it back to truncate its lineage."""
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def run_concurrently[T, R](
    spark: SparkSession,
    func: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = 8,
) -> list[R]:
    """Apply ``func``, which submits Spark jobs, to up to ``max_workers`` items at a time, preserving result order."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        return list(pool.map(inheritable_thread_target(spark)(func), items))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeferry-"))
    return sc.getCheckpointDir()
