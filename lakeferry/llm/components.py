"""Distributed connected components for corpus-scale graphs."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.tasks import materialize
from lakeferry.operators.joins import lookup
from lakeferry.storage.location import Location


def find_connected_components(input_edges: DataFrame, workspace: Location) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component, given (``node``, ``other``) edges.

    Roots get no row of their own. Large-star and small-star steps alternate until the graph is a star
    forest, which takes a polylogarithmic number of iterations (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014). Adjacency lists are never collected, so high-degree nodes are safe.
    """
    edges = input_edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("root"),
    )
    for iteration in itertools.count():
        edges = materialize(
            edges.where(F.col("node") != F.col("root")).distinct(),
            workspace / f"round-{iteration}",
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(
            materialize(_large_star(edges), workspace / f"round-{iteration}-large")
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select("node", F.lit(1).alias("up")).union(
        edges.select("root", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("up").alias("up"), F.count(F.lit(1)).alias("degree")
    )
    return degrees.where((F.col("up") == 1) & (F.col("degree") > 1)).count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including itself."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return lookup(edges, min_neighbours, ["root"]).select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    relinked_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return lookup(edges, min_neighbours, ["node"], "inner").select(
        relinked_node.alias("node"), F.col("lowest").alias("root")
    )
