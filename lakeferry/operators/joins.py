"""Joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import column, quoted
from lakeferry.operators.sampling import HOT_KEY_MIN_SAMPLES, sample_if_large

_SALT_COLUMN = "__lane"
_SALT_COUNT_COLUMN = "__lanes"
# Adaptive query execution (AQE) can't split hot keys under ``keep_together``, so sample more densely to detect them.
_COLOCATION_SAMPLE_DENSITY = 16


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    where: Column | None = None,
    keep_together: bool = False,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` with few rows per key and the same key column names.

    Spark broadcasts ``table`` only if it is small enough. Otherwise AQE splits the skewed partitions,
    but it can't if one side is already partitioned by the join key, as the output of an aggregation
    is. Null-safe equality partitions by different expressions, which gives each side the separate
    exchange that the skew join optimization requires.

    Use ``keep_together`` when ``rows`` is known to have no hot keys. Unless ``match_nulls`` is set, both sides
    are then partitioned by the join key itself, so an upstream or downstream aggregation on it shares the shuffle.
    """
    if not match_nulls:
        table = table.dropna(subset=[quoted(key) for key in keys])
    aliases = {key: f"__key_{index}" for index, key in enumerate(keys)}
    if keep_together and not match_nulls:
        conditions = [column(key) == column(alias) for key, alias in aliases.items()]
    else:
        conditions = [
            column(key).eqNullSafe(column(alias)) for key, alias in aliases.items()
        ]
    if where is not None:
        conditions.append(where)
    return rows.join(
        table.withColumnsRenamed(aliases), reduce(and_, conditions), how
    ).drop(*aliases.values())


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    where: Column | None = None,
    keep_together: bool = False,
) -> DataFrame:
    """Run :func:`lookup` with salted hot keys, for ``rows`` that may contain many exact duplicates.

    AQE detects skew by size in bytes and misses duplicates because they compress so well, so hot keys are
    found by sampling instead. Their rows are spread across salt buckets, and the matching ``table`` rows are
    replicated to each bucket. Other keys are unaffected. ``keep_together`` applies only if there are no hot keys.
    """
    hot_keys = _find_hot_keys(
        rows, keys, _COLOCATION_SAMPLE_DENSITY if keep_together else 1
    )
    if hot_keys is None:
        return lookup(
            rows,
            table,
            keys,
            how,
            match_nulls=match_nulls,
            where=where,
            keep_together=keep_together,
        )
    salt_count = F.coalesce(_SALT_COUNT_COLUMN, F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            lookup(df, F.broadcast(hot_keys), keys, match_nulls=True)
            .withColumn(_SALT_COLUMN, salt)
            .drop(_SALT_COUNT_COLUMN)
        )

    # Salt by input partition ID because, unlike a random number, it is stable across task retries.
    salted_rows = add_salt(rows, F.pmod(F.spark_partition_id(), salt_count))
    replicated_table = add_salt(table, F.explode(F.sequence(F.lit(0), salt_count - 1)))
    return lookup(
        salted_rows,
        replicated_table,
        [*keys, _SALT_COLUMN],
        how,
        match_nulls=match_nulls,
        where=where,
    ).drop(_SALT_COLUMN)


def anti_join(
    rows: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    *,
    has_copies: bool = False,
) -> DataFrame:
    """Return the rows with no match on ``keys`` in ``other_df``, using null-safe equality and preserving duplicates.

    Set ``has_copies`` if ``rows`` hasn't been deduplicated, which justifies an extra pass to detect hot keys.
    """
    existing_keys = other_df.select(*map(quoted, keys)).distinct()
    join_fn = salted_lookup if has_copies else lookup
    return join_fn(rows, existing_keys, keys, "left_anti", match_nulls=True)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, preserving duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], density: int
) -> DataFrame | None:
    """Return the hot keys, or None. Each gets one salt bucket per ``density`` sampled rows, which bounds the total."""
    sample = sample_if_large(rows, *map(quoted, keys), density=density)
    if sample is None:
        return None
    salt_count = F.ceil(F.count(F.lit(1)) / density).cast("int")
    sampled_keys = sample.groupBy(*map(quoted, keys)).agg(
        salt_count.alias(_SALT_COUNT_COLUMN)
    )
    # Collect to the driver so that both sides of the join, and any recomputation, use the same salt counts.
    hot_keys = sampled_keys.where(
        F.col(_SALT_COUNT_COLUMN) >= HOT_KEY_MIN_SAMPLES
    ).toArrow()
    return (
        rows.sparkSession.createDataFrame(hot_keys, sampled_keys.schema)
        if hot_keys.num_rows
        else None
    )
