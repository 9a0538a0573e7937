"""Connect all 64-bit fingerprints that lie within a small Hamming distance, by multi-index hashing.

If two fingerprints differ in at most ``d`` bits, one of their two halves differs in at most ``d // 2``
(Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012). Each half is
therefore used as a hash table key. For each fingerprint, we enumerate the small Hamming ball around each
half, probe the matching buckets, and verify the full distance to their members.

Oversized buckets are split recursively rather than collected or truncated. Their members share the key,
so the same argument applies to the two halves of the remaining bits. The bits are exhausted after a few
levels, which bounds the bucket size regardless of data skew. Each bucket emits only enough edges to
preserve its connected components, never all pairs.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.arrays import to_list_array, sizes_to_offsets
from lakeferry.llm.tasks import add_computed_columns, materialize
from lakeferry.operators.joins import lookup, union_all
from lakeferry.storage.location import Location

# Buckets with more members than this are split. The value does not affect the resulting components.
BUCKET_SIZE = 512

# A bucket's ``key`` fixes all bits except a range that starts at ``free_from``, whose width depends on the level.
_BUCKET_COLUMNS = ["free_from", "key"]


def link_within_distance(
    fingerprints: DataFrame,
    distance: int,
    workspace: Location,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``(node, other)`` edges with the same connected components as all pairs within ``distance`` bits.

    ``fingerprints`` must have a single ``fingerprint`` column with no nulls or duplicates. The cost grows
    steeply with ``distance // 2``: the Hamming ball has 33 points up to a distance of 3, and 529 up to 5.
    """
    if distance < 0 or bucket_size < 2:
        raise ValueError(
            "the distance can't be negative, and a bucket needs room for two"
        )
    members = fingerprints.select(
        "fingerprint", F.lit(0).alias("free_from"), F.lit(0).cast("long").alias("key")
    )
    pending_probes, edges = None, []
    for width in (32, 16, 8, 4, 2, 1):
        probes = _build_probes(
            members if pending_probes is None else members.union(pending_probes),
            width,
            distance,
        )
        members = _split_buckets(members, width).drop("keyed_from")
        sizes = members.groupBy(_BUCKET_COLUMNS).count()
        oversized = materialize(
            sizes.where(F.col("count") > bucket_size).select(_BUCKET_COLUMNS),
            workspace / f"crowded-{width}",
        )
        if oversized.isEmpty():
            return union_all(
                [
                    *edges,
                    _link_to_leaders(
                        members, probes, distance, workspace / f"buckets-{width}"
                    ),
                ]
            )
        small_bucket_members = lookup(members, oversized, _BUCKET_COLUMNS, "left_anti")
        edges.append(
            _link_to_leaders(
                small_bucket_members, probes, distance, workspace / f"buckets-{width}"
            )
        )
        members = materialize(
            lookup(members, oversized, _BUCKET_COLUMNS, "left_semi"),
            workspace / f"members-{width}",
        )
        pending_probes = materialize(
            lookup(probes, oversized, _BUCKET_COLUMNS, "left_semi"),
            workspace / f"visitors-{width}",
        )
    raise ValueError("the fingerprints are not distinct")


def _split_buckets(df: DataFrame, width: int) -> DataFrame:
    """Emit each row twice, extending its key with each half of the free bits. ``keyed_from`` is that half's offset."""
    halves = df.withColumn("half", F.explode(F.array(F.lit(0), F.lit(width))))
    return halves.selectExpr(
        "fingerprint",
        f"free_from + {width} - half AS free_from",
        f"key | (fingerprint & shiftleft({(1 << width) - 1}L, free_from + half)) AS key",
        "free_from + half AS keyed_from",
    )


def _build_probes(queries: DataFrame, width: int, distance: int) -> DataFrame:
    """Return a probe for each sub-bucket that could contain a match for a query, excluding the query's own.

    When two members would probe each other's sub-bucket, only the one with the greater half does.
    """
    hamming_ball = (
        bits
        for size in range(distance // 2 + 1)
        for bits in combinations(range(width), size)
    )
    masks = ", ".join(f"{sum(1 << bit for bit in bits)}L" for bits in hamming_ball)
    candidates = _split_buckets(queries, width).withColumn(
        "flips", F.expr(f"explode(array({masks}))")
    )
    key_distance = F.expr(
        f"bit_count((fingerprint ^ key) & ~shiftleft({(1 << width) - 1}L, free_from))"
    )
    own_half = F.expr(f"shiftright(fingerprint, keyed_from) & {(1 << width) - 1}L")
    is_within_distance = key_distance + 2 * F.bit_count("flips") <= distance
    is_needed = (key_distance > 0) | (own_half.bitwiseXOR(F.col("flips")) < own_half)
    return candidates.where(is_within_distance & is_needed).selectExpr(
        "fingerprint", "free_from", "key ^ shiftleft(flips, keyed_from) AS key"
    )


def _link_to_leaders(
    members: DataFrame, probes: DataFrame, distance: int, folder: Location
) -> DataFrame:
    """Return edges from each member to its component leader, and from each probe to the leaders of its matches."""
    buckets = members.groupBy(_BUCKET_COLUMNS).agg(
        F.collect_list("fingerprint").alias("members")
    )
    buckets = materialize(
        add_computed_columns(
            buckets,
            F.col("members"),
            "leaders array<long>",
            partial(_find_bucket_leaders, distance),
        ),
        folder,
    )
    member_edges = buckets.where(F.size("members") > 1).select(
        F.inline(F.arrays_zip("members", "leaders"))
    )

    def get_leader_if_match(member: Column, leader: Column) -> Column:
        return F.when(
            F.bit_count(member.bitwiseXOR(F.col("fingerprint"))) <= distance, leader
        )

    matched_leaders = F.array_distinct(
        F.array_compact(F.zip_with("members", "leaders", get_leader_if_match))
    )
    # Spark's size estimate misses the dozens of probes per fingerprint, so without the hint it may broadcast them.
    probed_buckets = lookup(probes.hint("merge"), buckets, _BUCKET_COLUMNS, "inner")
    probe_edges = probed_buckets.select(
        "fingerprint", F.explode_outer(matched_leaders)
    ).dropna()
    return member_edges.union(probe_edges).toDF("node", "other")


def _find_bucket_leaders(distance: int, buckets: pa.Array) -> dict:
    """Return each member's leader: the smallest fingerprint in its connected component within the bucket."""
    members = buckets.flatten().to_numpy()
    offsets = sizes_to_offsets(pc.list_value_length(buckets).to_numpy())
    leaders = members.copy()
    for start, stop in pairwise(offsets.tolist()):
        unvisited = np.arange(start, stop) if stop - start > 1 else ()
        while len(unvisited) > 1:
            component = [unvisited[0]]
            unvisited = unvisited[1:]
            for index in component:
                is_neighbour = (
                    np.bitwise_count(
                        (members[unvisited] ^ members[index]).view(np.uint64)
                    )
                    <= distance
                )
                component.extend(unvisited[is_neighbour])
                unvisited = unvisited[~is_neighbour]
            leaders[component] = members[component].min()
    return {"leaders": to_list_array(leaders, offsets)}
