"""Measure vocabulary divergence between corpus sources to detect spam, boilerplate and mislabelled feeds.

Each source is modelled as a smoothed distribution over its language's common terms, stored as integer
parts per billion so that all results are exact. Sources are compared by the L1 distance between their
distributions and characterized by their most overrepresented terms relative to the language average.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.llm.tasks import map_groups, materialize, text_of
from lakeferry.llm.term_counts import BATCH_BYTES, BY_TERM, count_common_terms
from lakeferry.operators.joins import lookup
from lakeferry.session import new_workspace

SHARE_SCALE = 1_000_000_000
# Approximate (terms per tile, sources per block). Distances are summed over tiles, each pairing two source blocks.
TILE_SHAPE = (2048, 128)

_GROUP_COLUMNS = ["lang", "source"]


def source_divergence(
    documents: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    *,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    batch_bytes: int = BATCH_BYTES,
    tile_shape: tuple[int, int] = TILE_SHAPE,
) -> DataFrame:
    """Return pairwise source distances and overrepresented terms for each language and source in the input.

    The output columns are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    A language's vocabulary is the V terms with a document frequency of at least ``min_documents``. In a
    source or language with N total occurrences of those terms, a term seen ``count`` times (possibly zero)
    has the share ``1 + floor(SHARE_SCALE * (count + smoothing) / (N + smoothing * V))``. Where ``part`` is
    ``pair``, ``item`` is another source in the language and ``value`` is the L1 distance between their
    shares. Where it is ``term``, ``item`` is one of the ``top_terms`` terms in the source whose share most
    exceeds the language's, and ``value`` is that excess. Rows are ranked by descending value, with ties
    broken by ``item`` in UTF-8 byte order.

    A null text, language or source is treated as empty, and sources without terms are still included.
    Every row counts as a document, including duplicates. Texts are never truncated, other columns are
    ignored, and empty input gives empty output. ``batch_bytes`` and ``tile_shape`` don't affect the result.
    """
    if min(min_documents, smoothing, *tile_shape) < 1:
        raise ValueError(
            "the number of documents, the smoothing and the sides of a tile must be at least 1"
        )
    workspace = new_workspace(documents.sparkSession, "source-divergence")
    texts = documents.select(*map(text_of, (lang, source, text))).toDF(
        *_GROUP_COLUMNS, "text"
    )
    counts = materialize(
        count_common_terms(texts, min_documents, workspace, batch_bytes),
        workspace / "counts",
    )
    vocabulary = materialize(
        counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count")),
        workspace / "vocabulary",
    )
    groups = materialize(_groups(texts, counts, vocabulary), workspace / "groups")

    def smoothed_share(count_expr: str, total_expr: str) -> Column:
        # Use DECIMAL because the product overflows 64 bits at about nine billion occurrences.
        scaled = f"CAST({count_expr} + {smoothing} AS DECIMAL(20)) * {SHARE_SCALE}"
        return F.expr(
            f"1 + coalesce({scaled} DIV nullif({total_expr} + {smoothing} * n_terms, 0), 0)"
        )

    groups = groups.withColumn("unused_share", smoothed_share("0", "total"))
    shares = lookup(counts, groups, _GROUP_COLUMNS, "inner").withColumn(
        "share", smoothed_share("count", "total")
    )
    excess = F.col("share") - smoothed_share("lang_count", "lang_total")
    overrepresented = (
        lookup(shares, vocabulary, BY_TERM, "inner")
        .withColumn("value", excess)
        .where("value > 0")
    )
    ranked_terms = _ranked(
        overrepresented.withColumnRenamed("term", "item"), "term"
    ).where(F.col("rank") <= top_terms)
    return _ranked(_compute_l1_distances(shares, groups, *tile_shape), "pair").union(
        ranked_terms
    )


def _groups(texts: DataFrame, counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each group's ``total`` term count, with its language's ``lang_total``, ``n_terms`` and ``n_sources``."""
    zero_counts = texts.select(*_GROUP_COLUMNS, F.lit(0).alias("count"))
    totals = (
        counts.select(*_GROUP_COLUMNS, "count")
        .union(zero_counts)
        .groupBy(_GROUP_COLUMNS)
        .agg(F.sum("count").alias("total"))
    )
    lang_stats = totals.groupBy("lang").agg(
        F.sum("total").alias("lang_total"), F.count(F.lit(1)).alias("n_sources")
    )
    lang_stats = lookup(
        lang_stats,
        vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms")),
        ["lang"],
    )
    return lookup(totals, lang_stats, ["lang"]).fillna({"n_terms": 0})


def _compute_l1_distances(
    shares: DataFrame, groups: DataFrame, terms_per_tile: int, sources_per_block: int
) -> DataFrame:
    """Compute the L1 distance (``value``) from each source to every other source (``item``) in its language.

    Only the shares of terms that occur in a source are shuffled; each tile fills in the rest. Every
    source also sends a marker row with a null term to all of its tiles, so each tile has its full source list.
    """
    num_term_blocks = F.greatest(F.ceil(F.col("n_terms") / terms_per_tile), F.lit(1))
    num_source_blocks = F.ceil(F.col("n_sources") / sources_per_block)
    term_rows = shares.withColumn(
        "term_block", F.pmod(F.xxhash64("term"), num_term_blocks)
    )
    marker_rows = groups.withColumn(
        "term_block", F.explode(F.sequence(F.lit(0), num_term_blocks - 1))
    )
    rows = term_rows.unionByName(marker_rows, allowMissingColumns=True).where(
        "n_sources > 1"
    )
    rows = rows.withColumn("block", F.pmod(F.xxhash64("source"), num_source_blocks))
    rows = rows.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_source_blocks - 1))
    )
    block_pair = F.least("block", "partner").alias("low"), F.greatest(
        "block", "partner"
    ).alias("high")
    rows = rows.select(
        *_GROUP_COLUMNS,
        "term",
        "share",
        "unused_share",
        "n_terms",
        "term_block",
        "block",
        *block_pair,
    )
    schema = "lang string, source string, item string, value long"
    partial_sums = map_groups(
        rows, ["lang", "term_block", "low", "high"], schema, _compute_tile_distances
    )
    return partial_sums.groupBy(*_GROUP_COLUMNS, "item").agg(
        F.sum("value").alias("value")
    )


def _compute_tile_distances(tile: pa.Table) -> dict:
    """Compute one tile's contribution to each pairwise distance.

    Term block 0 adds a baseline that treats every term as absent from both sources, and each tile
    corrects that baseline for its own terms.
    """
    sources = tile.filter(tile["term"].is_null())
    term_rows = tile.filter(tile["term"].is_valid())
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    unused_shares = sources["unused_share"].to_numpy()
    blocks = sources["block"].to_numpy()
    shares = np.repeat(unused_shares[:, None], len(terms.dictionary), axis=1)
    source_indices = pc.index_in(
        term_rows["source"], sources["source"].combine_chunks()
    ).to_numpy()
    shares[source_indices, terms.indices.to_numpy()] = term_rows["share"].to_numpy()

    metadata = sources.slice(0, 1).to_pylist()[0]
    unused_terms = (metadata["n_terms"] if metadata["term_block"] == 0 else 0) - len(
        terms.dictionary
    )
    distances = np.array([np.abs(shares - row).sum(axis=1) for row in shares])
    distances += unused_terms * np.abs(unused_shares - unused_shares[:, None])
    pairing_keys = (
        np.arange(len(blocks)) if metadata["low"] == metadata["high"] else blocks
    )
    left, right = np.nonzero(pairing_keys != pairing_keys[:, None])
    pair_columns = {
        "source": sources["source"].take(left),
        "item": sources["source"].take(right),
    }
    return {
        "lang": sources["lang"].take(left),
        **pair_columns,
        "value": distances[left, right],
    }


def _ranked(items: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(_GROUP_COLUMNS).orderBy(F.desc("value"), "item")
    )
    return items.select(
        *_GROUP_COLUMNS, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
