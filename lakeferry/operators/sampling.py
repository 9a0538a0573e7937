"""Sample large tables for hot key detection. Sampling affects only performance, never results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One row in this many is sampled.
ROWS_PER_SAMPLE = 100_000
# Inputs estimated at or below this size fit in a single task and aren't sampled.
SMALL_INPUT_BYTES = 16 << 20
# Larger inputs get one sampled row per this many bytes, which is also the approximate size of a hot key's splits.
BYTES_PER_SAMPLE = 128 << 20
# Bounds on the sample size limit, which also cap the data collected or broadcast based on the sample.
MIN_SAMPLES = 1 << 12
MAX_SAMPLES = 1 << 18
# A key that is sampled at least this many times is considered hot.
HOT_KEY_MIN_SAMPLES = 3


def sample_if_large(
    df: DataFrame, *columns: str | Column, density: int = 1
) -> DataFrame | None:
    """Return up to :data:`MAX_SAMPLES` random rows of the given columns, or None if the input is small.

    ``density`` multiplies both the sampling fraction and the row limit, for more accurate estimates.
    """
    size_bytes = estimate_size_bytes(df)
    if size_bytes <= SMALL_INPUT_BYTES:
        return None
    sample_limit = min(max(size_bytes // BYTES_PER_SAMPLE, MIN_SAMPLES), MAX_SAMPLES)
    fraction = min(density / ROWS_PER_SAMPLE, 1.0)
    return (
        df.select(*columns)
        .sample(fraction, seed=0)
        .orderBy(F.rand(seed=1))
        .limit(sample_limit * density)
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which tends to be too high for joins and unknown sources."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
