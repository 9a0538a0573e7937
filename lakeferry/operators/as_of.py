"""As-of (point-in-time) join: match each fact to its key's latest version starting at or before the fact's time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.names import column, quoted
from lakeferry.operators.joins import lookup
from lakeferry.operators.sequences import OrderedSequences, last_before

# Up to this many versions per key, a range join is cheaper than sorting the facts.
MAX_SHORT_HISTORY = 128


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    at: Column,
    since: str,
    max_range_join_versions: int = MAX_SHORT_HISTORY,
) -> DataFrame:
    """Return each fact once, with the non-key columns of its matching version, or nulls if there is no match.

    ``at`` is the fact's timestamp and ``since`` names the valid-from column of ``versions``. Versions must
    be unique per key and start time. Null keys and timestamps never match.
    """
    versions = versions.dropna(subset=[*map(quoted, keys), quoted(since)])
    has_long_history = (
        not versions.groupBy(*map(quoted, keys))
        .count()
        .where(F.col("count") > max_range_join_versions)
        .isEmpty()
    )
    join_fn = _join_by_forward_fill if has_long_history else _join_by_validity_range
    return join_fn(facts, versions, keys, at, since)


def _join_by_validity_range(
    facts: DataFrame, versions: DataFrame, keys: Sequence[str], at: Column, since: str
) -> DataFrame:
    """Join facts to non-overlapping validity ranges. Facts aren't shuffled if ``versions`` can be broadcast."""
    version_window = Window.partitionBy(*map(quoted, keys)).orderBy(quoted(since))
    validity_ranges = versions.withColumn(
        "__until", F.lead(quoted(since)).over(version_window)
    )
    in_range = (column(since) <= at) & (
        F.col("__until").isNull() | (at < F.col("__until"))
    )
    return lookup(facts, validity_ranges, keys, where=in_range).drop("__until")


def _join_by_forward_fill(
    facts: DataFrame, versions: DataFrame, keys: Sequence[str], at: Column, since: str
) -> DataFrame:
    """Union facts and versions, sort them by time within each key, and forward-fill the versions."""
    version_columns = [quoted(name) for name in versions.columns if name not in keys]
    # On equal timestamps, versions sort first. Facts then sort by input partition ID so large groups of ties can be split.
    fact_events = facts.withColumns({"__at": at, "__turn": F.spark_partition_id()})
    version_events = versions.select(
        *map(quoted, keys),
        column(since).alias("__at"),
        F.lit(-1).alias("__turn"),
        F.struct(*version_columns).alias("__version"),
    )
    timeline = OrderedSequences.of(
        fact_events.unionByName(version_events, allowMissingColumns=True),
        keys,
        ["__at", "__turn"],
    )
    filled_facts = timeline.scan(in_force=last_before(F.col("__version"))).rows.where(
        F.col("__version").isNull()
    )
    return filled_facts.select(*map(quoted, facts.columns), "in_force.*")
