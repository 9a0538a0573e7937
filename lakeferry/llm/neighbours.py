"""Approximate nearest neighbour search by inner product, using a sharded index of proximity graphs.

Vectors are hash-partitioned into shards by id, so duplicate or clustered vectors cannot cause skew.
Each task loads one shard's graph and streams queries through it, and the per-shard results are merged.

Rows are skipped if the id is null, or if the vector is null, empty, all zeros, or has a null or non-finite
component. Rows with the same id and dimensionality are deduplicated to the lexicographically greatest vector.
Only vectors of the same dimensionality are compared. Other columns are ignored, and an empty index or query
table produces an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.names import column
from lakeferry.llm.arrays import (
    to_list_array,
    mix64,
    sizes_to_offsets,
    parent_indices,
    positions_in_runs,
    concat_ranges,
    find_run_starts,
)
from lakeferry.llm.proximity_graph import (
    GraphSettings,
    build_graph,
    search_graph,
    get_search_batch_size,
)
from lakeferry.llm.tasks import map_batches, map_groups
from lakeferry.operators.joins import lookup

# Search cost grows slowly with graph size. Within these bounds, shard size therefore scales with the
# square root of the row count, as does the number of shards searched per query.
MIN_SHARD_SIZE, MAX_SHARD_SIZE = 8192, 131_072
# To increase parallelism, each shard is replicated once per QUERY_BLOCK queries, up to MAX_COPIES times.
QUERY_BLOCK, MAX_COPIES = 16_384, 8

_INDEX_SCHEMA = "dimensions int, shard int, node int, ids array<long>, vector array<double>, edges array<int>"
_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_SEARCH_KEY_COLUMNS = ["dimensions", "shard", "block"]


class _Shard(NamedTuple):
    """An in-memory shard graph. ``ids`` is flattened across nodes, and ``id_offsets`` gives each node's start."""

    vectors: np.ndarray
    edges: np.ndarray
    ids: np.ndarray
    id_offsets: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table) -> _Shard:
        ids = pc.list_flatten(nodes["ids"]).to_numpy()
        counts = pc.list_value_length(nodes["ids"]).to_numpy()
        return cls(
            _to_matrix(nodes["vector"]),
            _to_matrix(nodes["edges"]),
            ids,
            sizes_to_offsets(counts),
        )


def build_index(
    embeddings: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    *,
    shard_size: int | None = None,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Build an index with one row per distinct vector in each shard, holding its ``ids``, ``vector`` and ``edges``.

    Every valid row is indexed. Write the result to storage before searching it to avoid recomputing the index.
    """
    rows = _filter_valid_vectors(embeddings, vec_id, vector)
    default_shard_size = F.least(
        F.greatest(32 * F.sqrt(F.count(F.lit(1))), F.lit(MIN_SHARD_SIZE)),
        F.lit(MAX_SHARD_SIZE),
    )
    sharded = lookup(
        rows,
        _count_partitions(rows, shard_size or default_shard_size, "shards"),
        ["dimensions"],
        "inner",
    )
    sharded = sharded.withColumn(
        "shard", F.pmod(F.xxhash64("id"), "shards").cast("int")
    )
    return map_groups(
        sharded, ["dimensions", "shard"], _INDEX_SCHEMA, partial(_build_shard, settings)
    )


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    query_id: str = "vec_id",
    vector: str = "embedding",
    *,
    beam: int = 160,
    exclude_own: bool = True,
    block_size: int = QUERY_BLOCK,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` nearest neighbours of each query.

    ``score`` is the inner product of the original vectors in double precision; ties go to the smaller
    id. ``exclude_own`` excludes the row with the query's own id. A wider ``beam`` improves recall.
    """
    query_rows = (
        _filter_valid_vectors(queries, query_id, vector)
        .groupBy("dimensions", "id")
        .agg(F.max("vector").alias("vector"))
    )
    shard_counts = _aggregate_by_dimensions(index, (F.max("shard") + 1).alias("shards"))
    block_counts = _count_partitions(query_rows, block_size, "blocks").withColumn(
        "blocks", F.least("blocks", F.lit(MAX_COPIES))
    )
    query_rows = lookup(
        lookup(query_rows, block_counts, ["dimensions"], "inner"),
        shard_counts,
        ["dimensions"],
        "inner",
    ).withColumns(
        {
            "block": F.pmod(F.xxhash64("id"), "blocks").cast("int"),
            "shard": F.explode(F.sequence(F.lit(0), F.col("shards") - 1)),
        }
    )
    index_rows = lookup(index, block_counts, ["dimensions"], "inner")
    index_rows = index_rows.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    combined = index_rows.drop("blocks").unionByName(
        query_rows.drop("blocks", "shards"), allowMissingColumns=True
    )
    sorted_rows = combined.repartition(*_SEARCH_KEY_COLUMNS).sortWithinPartitions(
        *_SEARCH_KEY_COLUMNS, F.asc_nulls_last("node")
    )
    candidates = map_batches(
        sorted_rows,
        _RESULT_SCHEMA,
        partial(_search_shards, k, max(beam, k + 1), exclude_own),
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(rows: DataFrame, id_column: str, vector: str) -> DataFrame:
    rows = rows.select(
        column(id_column).cast("long").alias("id"),
        column(vector).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return rows.where(is_valid).withColumn("dimensions", F.size("vector"))


def _aggregate_by_dimensions(rows: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate by vector length and broadcast the result, whose row count is at most the longest vector's length.

    All vectors usually have the same length, so a shuffle join on that key would send them all to one task.
    """
    return F.broadcast(rows.groupBy("dimensions").agg(agg_expr))


def _count_partitions(rows: DataFrame, size: int | Column, name: str) -> DataFrame:
    return _aggregate_by_dimensions(
        rows, F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _deduplicate_by_id(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order, with the lexicographically greatest vector for each."""
    ids = rows["id"].to_numpy()
    vectors = _to_matrix(rows["vector"])
    order = np.lexsort([*-vectors.T[::-1], ids])
    order = order[positions_in_runs(ids[order]) == 0]
    return ids[order], vectors[order]


def _build_shard(settings: GraphSettings, rows: pa.Table) -> dict:
    """Build a graph with one node per distinct vector, shuffled deterministically by a hash of each node's first id."""
    ids, vectors = _deduplicate_by_id(rows)
    _, first_indices, inverse = np.unique(
        vectors, axis=0, return_index=True, return_inverse=True
    )
    order = np.argsort(mix64(ids[first_indices].view(np.uint64)))
    node_by_row = np.argsort(order)[inverse.ravel()]
    vectors = vectors[first_indices[order]]
    edges = build_graph(vectors, settings)
    nodes = np.arange(len(order) + 1)
    return {
        "dimensions": rows["dimensions"][: len(order)],
        "shard": rows["shard"][: len(order)],
        "node": nodes[:-1],
        "ids": to_list_array(
            ids[np.argsort(node_by_row, kind="stable")],
            sizes_to_offsets(np.bincount(node_by_row)),
        ),
        "vector": to_list_array(vectors.ravel(), nodes * vectors.shape[1]),
        "edges": to_list_array(edges.ravel(), nodes * edges.shape[1]),
    }


def _search_shards(
    k: int, beam: int, exclude_own: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Search each shard, holding one query batch in memory at a time. A shard's nodes must precede its queries."""
    for _, chunks in groupby(_split_by_search_key(batches), key=itemgetter(0)):
        node_batches, shard = [], None
        for _, chunk in chunks:
            if not chunk["node"].null_count:
                node_batches.append(chunk)
            elif node_batches:
                shard = shard or _Shard.of(pa.Table.from_batches(node_batches))
                yield _search_shard(k, beam, exclude_own, shard, chunk)


def _split_by_search_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Split batches into (search key, chunk) pairs, where each chunk holds only nodes or only queries for that key."""
    for batch in batches:
        keys = [batch[name].to_numpy() for name in _SEARCH_KEY_COLUMNS]
        starts = find_run_starts(
            *keys, batch["node"].is_null().to_numpy(zero_copy_only=False)
        )
        for start, stop in pairwise([*starts.tolist(), len(batch)]):
            yield [key[start] for key in keys], batch[start:stop]


def _search_shard(
    k: int, beam: int, exclude_own: bool, shard: _Shard, block: pa.RecordBatch
) -> dict:
    vectors, edges, ids, id_offsets = shard
    query_ids = block["id"].to_numpy()
    queries = _to_matrix(block["vector"])
    batch_size = get_search_batch_size(vectors, edges.shape[1])
    results = []
    for start in range(0, len(queries), batch_size):
        candidates = search_graph(
            vectors, edges, queries[start : start + batch_size], beam
        )
        query_indices, nodes = (
            start + np.nonzero(candidates >= 0)[0],
            candidates[candidates >= 0],
        )
        # Sum from left to right so that scores don't depend on the machine's SIMD instructions.
        scores = sum(
            queries[query_indices, dim] * vectors[nodes, dim]
            for dim in range(vectors.shape[1])
        )
        counts = np.minimum(np.diff(id_offsets)[nodes], k + 1)
        pair_indices = parent_indices(counts)
        neighbour_ids = ids[concat_ranges(id_offsets[nodes], counts)]
        pair_query_ids = query_ids[query_indices[pair_indices]]
        scores = scores[pair_indices]
        order = np.lexsort([neighbour_ids, -scores, pair_query_ids])
        order = (
            order[neighbour_ids[order] != pair_query_ids[order]]
            if exclude_own
            else order
        )
        order = order[positions_in_runs(pair_query_ids[order]) < k]
        results.append((pair_query_ids[order], neighbour_ids[order], scores[order]))
    return dict(
        zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*results)))
    )
