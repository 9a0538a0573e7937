"""Hash-based slicing of tables that Spark reads natively."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import quoted
from lakeferry.sources.balancing import HASH_RANGE, SlicePlan, plan_slices


def slice_number(keys: Sequence[str], num_slices: int) -> Column:
    """Return a row's zero-based slice number. It depends only on the key values and is never null."""
    return F.pmod(F.xxhash64(*map(quoted, keys)), F.lit(num_slices)).cast("int")


def planned_slice_number(keys: Sequence[str], plan: SlicePlan) -> Column:
    """Like :func:`slice_number`, but using a plan built by :func:`plan_balanced_slices` for the same keys."""
    key_hash = slice_number(keys, HASH_RANGE)
    bucket_slice = F.expr(f"array({', '.join(map(str, plan.buckets))})")[
        key_hash % len(plan.buckets)
    ]
    hot_key_cases = [
        F.when(key_hash.isin(plan.heavy_keys_of(slice_no)), slice_no)
        for slice_no in sorted(set(plan.heavy.values()))
    ]
    return F.coalesce(*hot_key_cases, bucket_slice)


def plan_balanced_slices(
    df: DataFrame, keys: Sequence[str], num_slices: int
) -> SlicePlan:
    """Plan slices with nearly equal row counts despite key skew. Only the key columns are read."""

    def count_rows_by_hash(modulus: int, min_rows: int) -> dict[int, int]:
        return dict(
            df.groupBy(slice_number(keys, modulus))
            .count()
            .where(F.col("count") >= min_rows)
            .collect()
        )

    return plan_slices(count_rows_by_hash, num_slices)


def read_in_slices(
    df: DataFrame, keys: Sequence[str], slices: int | SlicePlan
) -> DataFrame:
    """Add a ``slice_no`` column from a plain hash or a plan. Filter on it to process one slice at a time.

    A slice is a label, not a Spark partition: the scan keeps its full parallelism and there is no shuffle.
    """
    slice_no = (
        planned_slice_number(keys, slices)
        if isinstance(slices, SlicePlan)
        else slice_number(keys, slices)
    )
    return df.withColumn("slice_no", slice_no)
