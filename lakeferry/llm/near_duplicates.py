"""Group near-duplicate documents using circulant MinHash LSH, verifying candidates by exact Jaccard similarity.

1. Documents with the same shingle set are represented by the one with the smallest id.
2. Representatives that share a band key share a bucket. Overlapping buckets are grouped into cells,
   so that each text is shuffled about once rather than once per band.
3. A small cell is verified in one task. A large cell is hash-partitioned into blocks, each of which is
   compared with the cell's most central member. Members connected to it are resolved (``settled``);
   the unresolved (``open``) members are compared with the whole cell, one pair of blocks at a time.
4. If many members are unresolved, as with pages that share a template, the cell's texts are first re-bucketed
   by their rarest shingles. This prefix filter loses no matches and separates texts that share only the template.
5. Tasks return spanning star edges rather than all pairs, and a connected components step merges them.

The cost is therefore linear for very large groups of near-duplicate or templated texts. It is quadratic only for
texts that share their rarest shingles but fall below the threshold, and that work is split into bounded tasks.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.names import column
from lakeferry.llm.arrays import to_list_array, sizes_to_offsets
from lakeferry.llm.components import find_connected_components
from lakeferry.llm.shingles import (
    SimilarityConfig,
    compute_band_keys,
    cluster_similar_sets,
    compute_shingle_sets,
)
from lakeferry.llm.tasks import (
    add_computed_columns,
    map_groups,
    slices,
    materialize,
    text_of,
)
from lakeferry.operators.joins import lookup
from lakeferry.operators.latest import latest_per_key
from lakeferry.session import new_workspace
from lakeferry.storage.location import Location

# Target shingles per block. Each text counts as at least 1/1000 of this, which bounds the pairs per block.
BLOCK_SHINGLES = 500_000
# Apply the prefix filter to cells whose unresolved members need more blocks than this.
MAX_OPEN_BLOCKS = 3

_STAR_EDGES_SCHEMA = "cell long, id long, root long, settled boolean"


def group_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
    *,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return one row per document with its integer ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the document's connected component, and the document with that
    id is the one kept. A text that is null or has no words has no shingles and matches nothing.
    Rows with the same id are treated as one document, which can match on any of their texts. Rows with
    a null id are not compared: they have a null component and are kept. Texts are never truncated, other
    columns are ignored, and empty input produces an empty result.
    """
    workspace = new_workspace(documents.sparkSession, "near-duplicates")
    texts = documents.select(
        column(doc_id).cast("long").alias("id"), text_of(text).alias("text")
    )
    signatures = materialize(
        _compute_signatures(texts, similarity), workspace / "signatures"
    )
    roots = _find_component_roots(
        texts, signatures, similarity, block_shingles, workspace
    )
    component_id = F.coalesce("root", "id")
    return lookup(signatures.select("id", "size"), roots, ["id"]).select(
        F.col("id").alias(doc_id),
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the documents that :func:`group_near_duplicates` marks as kept, with all their columns.

    Rows with the same id are deduplicated to one row with the greatest text in sort order. Rows with a null id
    are all kept. The other columns may have any names.
    """
    row_struct = F.struct(*map(column, documents.columns)).alias("row")
    rows = documents.select(
        column(doc_id).cast("long").alias("id"), column(text).alias("text"), row_struct
    )
    groups = group_near_duplicates(rows, similarity, "id")
    id_stats = groups.groupBy("id").agg(
        F.min("kept").alias("kept"), F.count(F.lit(1)).alias("rows")
    )
    flagged_ids = id_stats.where("id IS NOT NULL AND (NOT kept OR rows > 1)")
    flagged_ids = materialize(
        flagged_ids,
        new_workspace(documents.sparkSession, "near-duplicates")
        / "dropped-or-repeated",
    )
    unique_rows = lookup(rows, flagged_ids, ["id"], "left_anti").select("row.*")
    duplicate_ids = flagged_ids.where("kept")
    if duplicate_ids.isEmpty():
        return unique_rows
    return unique_rows.union(
        latest_per_key(
            lookup(rows, duplicate_ids, ["id"], "left_semi"), ["id"], ["text"]
        ).select("row.*")
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def hash_batch(batch: pa.Array) -> dict:
        shingle_sets = compute_shingle_sets(batch, similarity.words)
        sizes = np.array(list(map(len, shingle_sets)))
        band_keys = compute_band_keys(
            [shingles for shingles in shingle_sets if len(shingles)], similarity
        )
        return {
            "size": sizes,
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "bands": to_list_array(
                band_keys.ravel(), sizes_to_offsets((sizes > 0) * similarity.bands)
            ),
        }

    return add_computed_columns(
        texts, F.col("text"), "size long, digest binary, bands array<long>", hash_batch
    ).drop("text")


def _find_component_roots(
    texts: DataFrame,
    signed: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
    workspace: Location,
) -> DataFrame:
    """Return ``id`` and ``root`` for each document that does not have the smallest id in its component."""
    valid_signatures = signed.where(F.col("id").isNotNull() & (F.col("size") > 0))
    representatives = valid_signatures.groupBy("digest").agg(
        F.min("id").alias("first"),
        F.max("size").alias("size"),
        F.any_value("bands").alias("bands"),
    )
    representatives = materialize(representatives, workspace / "classes")
    star_edges = _build_star_edges(
        representatives.withColumnRenamed("first", "id"),
        texts,
        similarity,
        block_shingles,
        workspace,
    )
    exact_matches = lookup(
        valid_signatures.select("id", "digest"),
        representatives.select("digest", "first"),
        ["digest"],
        "inner",
    )
    edges = (
        star_edges.select("id", "root")
        .union(exact_matches.select("id", "first"))
        .toDF("node", "other")
    )
    return find_connected_components(edges, workspace / "components").withColumnRenamed(
        "node", "id"
    )


def _build_star_edges(
    signatures: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
    workspace: Location,
    may_filter: bool = True,
) -> DataFrame:
    """Return (``id``, ``root``) edges that connect all similar texts sharing a key in ``bands``."""
    members = _assign_cells(signatures, block_shingles, workspace)
    members = materialize(
        lookup(members, texts, ["id"], "inner").distinct(), workspace / "members"
    )
    link_fn = partial(_link_tile, similarity)
    edges = materialize(
        map_groups(
            _build_centre_tiles(members), ["cell", "tile"], _STAR_EDGES_SCHEMA, link_fn
        ),
        workspace / "stars",
    )
    large_cells = members.where(F.col("blocks") > 1)
    if large_cells.isEmpty():
        return edges

    resolved = edges.where("settled").select("cell", "id", "settled").distinct()
    large_cells = lookup(large_cells, resolved, ["cell", "id"]).withColumn(
        "open", F.col("settled").isNull()
    )
    large_cells = materialize(
        large_cells.select("cell", "id", "weight", "text", "open"),
        workspace / "crowded",
    )
    block_counts = large_cells.groupBy("cell").agg(
        _count_blocks(F.col("open"), block_shingles).alias("open_blocks"),
        _count_blocks(~F.col("open"), block_shingles).alias("settled_blocks"),
    )
    is_oversized = F.col("open_blocks") > MAX_OPEN_BLOCKS
    if may_filter and not block_counts.where(is_oversized).isEmpty():
        texts_to_filter = (
            lookup(large_cells, block_counts.where(is_oversized), ["cell"], "left_semi")
            .select("id", "text")
            .distinct()
        )
        prefix_dir = workspace / "by-rare-shingles"
        prefixes = _select_prefix_shingles(texts_to_filter, similarity, prefix_dir)
        edges = edges.union(
            _build_star_edges(
                prefixes,
                texts_to_filter,
                similarity,
                block_shingles,
                prefix_dir,
                may_filter=False,
            )
        )
        block_counts = block_counts.where(~is_oversized)
    return edges.union(
        map_groups(
            _build_unresolved_tiles(large_cells, block_counts),
            ["cell", "low", "high"],
            _STAR_EDGES_SCHEMA,
            link_fn,
        )
    )


def _select_prefix_shingles(
    texts: DataFrame, similarity: SimilarityConfig, workspace: Location
) -> DataFrame:
    """Return ``id``, ``size`` and prefix shingles (as ``bands``), chosen so that similar texts share at least one.

    With every set sorted by ascending frequency, the first shingle that a similar pair shares lies in a prefix of
    both sets, and in a shorter prefix of the smaller one (Xiao et al., "Efficient Similarity Joins", 2008).
    """

    def shingle_batch(batch: pa.Array) -> dict:
        sets = compute_shingle_sets(batch, similarity.words)
        return {
            "shingles": to_list_array(
                np.concatenate(sets).view(np.int64),
                sizes_to_offsets(np.array(list(map(len, sets)))),
            )
        }

    sets = materialize(
        add_computed_columns(
            texts, F.col("text"), "shingles array<long>", shingle_batch
        ).drop("text"),
        workspace / "sets",
    )
    entries = sets.selectExpr(
        "id",
        "xxhash64(shingles) AS set",
        "size(shingles) AS size",
        "explode(shingles) AS band",
    )
    # Shingles that occur only once sort first, so dropping them doesn't change positions counted from the end.
    shared = lookup(
        entries, entries.groupBy("band").count().where("count > 1"), ["band"], "inner"
    )
    rank_from_end = F.row_number().over(
        Window.partitionBy("id", "set").orderBy(F.desc("count"), F.desc("band"))
    )
    max_overlap = F.col("from_end").cast("long")
    size = F.col("size").cast("long")
    prefixes = shared.withColumn("from_end", rank_from_end).where(
        similarity.reached(max_overlap, size + max_overlap)
    )
    prefixes = materialize(prefixes, workspace / "prefixes")
    short_prefix_keys = (
        prefixes.where(similarity.reached(max_overlap, 2 * size))
        .select("band")
        .distinct()
    )
    candidates = lookup(prefixes, short_prefix_keys, ["band"], "left_semi")
    return candidates.groupBy("id").agg(
        F.max(size).alias("size"), F.collect_set("band").alias("bands")
    )


def _assign_cells(
    signatures: DataFrame, block_shingles: int, workspace: Location
) -> DataFrame:
    """Return each candidate's ``cell``, ``id`` and ``weight``, with the cell's number of ``blocks`` and ``centre``.

    A bucket's ``head`` is its smallest member id. The bucket's cell id is the smallest head among all
    buckets containing that member, so a bucket is never split across cells.
    """
    entries = signatures.select("id", "size", F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(
        F.min("id").alias("head"), F.count(F.lit(1)).alias("members")
    )
    candidates = lookup(entries, buckets.where(F.col("members") > 1), ["band"], "inner")
    member_heads = candidates.groupBy("id", "head").agg(
        F.max("size").alias("size"), F.sum("members").alias("meetings")
    )
    member_heads = materialize(member_heads, workspace / "heads")

    cells = (
        member_heads.groupBy("id")
        .agg(F.min("head").alias("cell"))
        .withColumnRenamed("id", "head")
    )
    weight = F.greatest(F.max("size"), F.lit(max(1, block_shingles // 1000)))
    members = lookup(member_heads, cells, ["head"], "inner").groupBy("cell", "id")
    members = materialize(
        members.agg(weight.alias("weight"), F.sum("meetings").alias("meetings")),
        workspace / "cells",
    )
    cell_stats = members.groupBy("cell").agg(
        _count_blocks(F.lit(True), block_shingles).alias("blocks"),
        F.max_by("id", F.struct("meetings", "id")).alias("centre"),
    )
    return lookup(members.drop("meetings"), cell_stats, ["cell"], "inner")


def _count_blocks(chosen: Column, block_shingles: int) -> Column:
    """Return an aggregate for the number of blocks needed by the cell members where ``chosen`` is true."""
    blocks_by_weight = F.ceil(
        F.sum(F.when(chosen, F.col("weight")).otherwise(0)) / block_shingles
    )
    return F.least(blocks_by_weight, F.count_if(chosen)).cast("int")


def _build_centre_tiles(members: DataFrame) -> DataFrame:
    is_centre = F.col("id") == F.col("centre")
    hashed_tile = F.array(F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    tiles = F.when(is_centre, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        hashed_tile
    )
    return members.select(
        "cell",
        F.explode(tiles).alias("tile"),
        "id",
        "text",
        is_centre.alias("is_centre"),
    )


def _build_unresolved_tiles(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Reassign members to blocks, unresolved first, and replicate them to each block pair with an unresolved block."""
    n_unresolved = F.col("open_blocks")
    n_resolved = F.col("settled_blocks")
    id_hash = F.xxhash64("id")
    block = F.when(F.col("open"), F.pmod(id_hash, n_unresolved)).otherwise(
        n_unresolved + F.pmod(id_hash, n_resolved)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(F.col("open"), n_unresolved + n_resolved).otherwise(n_unresolved) - 1,
    )
    replicated = lookup(
        members, block_counts.where(n_unresolved > 0), ["cell"], "inner"
    ).select(
        "cell",
        "id",
        "text",
        block.cast("int").alias("block"),
        F.explode(paired_blocks).alias("partner"),
    )
    low = F.least("block", "partner")
    high = F.greatest("block", "partner")
    side = F.when(low != high, F.col("block"))
    return replicated.select(
        "cell", low.alias("low"), high.alias("high"), "id", "text", side.alias("side")
    )


def _link_tile(similarity: SimilarityConfig, tile: pa.Table) -> dict:
    """Return each linked member, the smallest id in its cluster in this tile, and whether it connects to the centre."""
    texts = tile["text"].combine_chunks()
    ids = tile["id"].to_numpy()
    shingle_sets = [
        shingles
        for chunk in slices(texts)
        for shingles in compute_shingle_sets(texts[chunk], similarity.words)
    ]
    has_sides = "side" in tile.column_names and not tile["side"].null_count
    labels = cluster_similar_sets(
        shingle_sets, similarity, tile["side"].to_numpy() if has_sides else None
    )
    roots = np.full(len(ids), ids.max())
    np.minimum.at(roots, labels, ids)
    centre_labels = (
        labels[tile["is_centre"].to_numpy()] if "is_centre" in tile.column_names else []
    )
    is_resolved = np.isin(labels, centre_labels)
    emit_mask = is_resolved | (roots[labels] != ids)
    return {
        "cell": tile["cell"].filter(emit_mask),
        "id": ids[emit_mask],
        "root": roots[labels][emit_mask],
        "settled": is_resolved[emit_mask],
    }
