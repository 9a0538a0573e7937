"""Resolve chains of "merged into" links to the surviving record."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakeferry.functions.names import column
from lakeferry.operators.joins import lookup
from lakeferry.session import materialize
from lakeferry.storage.location import Location

RESOLVED = "resolved"
DANGLING = "dangling"
LOOP = "loop"

# Pointer jumps between materializations. Three jumps quadruple the path length in each iteration.
JUMPS_PER_ITERATION = 3


def resolve_links(
    records_df: DataFrame, id_column: str, link_column: str, workspace: Location
) -> DataFrame:
    """Return each record's ``outcome`` and, if ``resolved``, its ``survivor_id`` and the number of ``hops`` to it.

    The outcome is ``dangling`` if the path reaches an unknown id and ``loop`` if it enters a cycle. Ids
    must be unique. Pointer jumping keeps the iteration count logarithmic in the longest chain, and only
    linked records are iterated over. Each iteration is materialized in ``workspace``.
    """
    nodes_df = records_df.select(
        column(id_column).alias("id"), column(link_column).alias("target")
    )
    is_survivor = F.col("target").isNull()
    targets_df = nodes_df.select(
        F.col("id").alias("target"), is_survivor.alias("is_end")
    )
    initial_outcome = F.when(F.col("is_end"), RESOLVED).when(
        F.col("is_end").isNull(), DANGLING
    )
    paths_df = lookup(nodes_df.where(~is_survivor), targets_df, ["target"]).select(
        "id",
        "target",
        F.lit(1).cast("bigint").alias("hops"),
        initial_outcome.alias("outcome"),
    )

    previous_pending_count = None
    for iteration in count():
        observation = Observation()
        observed_df = paths_df.observe(
            observation, F.count_if(F.col("outcome").isNull()).alias("open")
        )
        paths_df = materialize(observed_df, workspace / f"step-{iteration}")
        # While acyclic paths remain, at least one terminates per iteration, so no progress means only cycles are left.
        if observation.get["open"] in (0, previous_pending_count):
            break
        previous_pending_count = observation.get["open"]
        paths_df = _extend_paths(paths_df)

    unlinked_df = nodes_df.where(is_survivor).select(
        "id", F.col("id").alias("target"), F.lit(0).alias("hops")
    )
    all_paths_df = paths_df.unionByName(
        unlinked_df.withColumn("outcome", F.lit(RESOLVED))
    )
    is_resolved = F.col("outcome") == RESOLVED
    return all_paths_df.select(
        F.col("id").alias(id_column),
        F.coalesce("outcome", F.lit(LOOP)).alias("outcome"),
        F.when(is_resolved, F.col("target")).alias("survivor_id"),
        F.when(is_resolved, F.col("hops")).cast("int").alias("hops"),
    )


def _extend_paths(paths_df: DataFrame) -> DataFrame:
    """Extend each pending path by repeatedly joining it to the path that starts at its current target."""
    is_pending = F.col("outcome").isNull()
    successors_df = paths_df.select(
        F.col("id").alias("target"),
        F.struct("target", "hops", "outcome").alias("onward"),
    )
    pending_df = paths_df.where(is_pending)
    for _ in range(JUMPS_PER_ITERATION):
        pending_df = lookup(
            pending_df, successors_df, ["target"], where=is_pending
        ).selectExpr(
            "id",
            "coalesce(onward.target, target) AS target",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(outcome, onward.outcome) AS outcome",
        )
    return paths_df.where(~is_pending).unionByName(pending_df)
