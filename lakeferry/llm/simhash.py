"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints (Charikar, 2002).

Texts are read once and never shuffled: each is reduced to an eight-byte fingerprint. Fingerprints are
deduplicated before the search, so any number of copies costs one row. :mod:`lakeferry.llm.hamming` then
links the distinct fingerprints with an exact Hamming distance search.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import column
from lakeferry.llm.arrays import sizes_to_offsets, concat_ranges
from lakeferry.llm.components import find_connected_components
from lakeferry.llm.hamming import BUCKET_SIZE, link_within_distance
from lakeferry.llm.tasks import add_computed_columns, materialize, text_of
from lakeferry.llm.words import TokenizedTexts, to_utf8_bytes
from lakeferry.operators.joins import lookup, salted_lookup
from lakeferry.session import new_workspace

SEED = 42
SHINGLE_WORDS = 3

_SHINGLE_BATCH_SIZE = 1 << 16


def group_by_simhash(
    documents: DataFrame,
    distance: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = SHINGLE_WORDS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return one row per input row with its integer ``doc_id``, ``fingerprint``, ``component_id`` and ``kept``.

    Fingerprints that differ in at most ``distance`` bits are linked. ``component_id`` is the minimum id in
    the row's connected component, and ``kept`` is true for rows with that id. Null texts and texts without
    words have fingerprint 0 and are linked like any other. Each row is fingerprinted from its own text, so
    duplicate rows get the same result. A row with a null id still connects other rows, but never determines
    ``component_id`` and is kept only if all ids in its component are null. Texts are never truncated, other
    columns are ignored, and empty input produces empty output.
    """
    workspace = new_workspace(documents.sparkSession, "simhash")
    texts = documents.select(
        column(doc_id).cast("long").alias("id"), column(text).alias("text")
    )
    fingerprints = materialize(
        add_fingerprints(texts, shingle_words=shingle_words).drop("text"),
        workspace / "fingerprints",
    )
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("rows")
    )
    distinct_fingerprints = materialize(distinct_fingerprints, workspace / "classes")

    edges = link_within_distance(
        distinct_fingerprints.select("fingerprint"),
        distance,
        workspace / "search",
        bucket_size,
    )
    roots = find_connected_components(
        edges, workspace / "components"
    ).withColumnRenamed("node", "fingerprint")
    with_roots = lookup(distinct_fingerprints, roots, ["fingerprint"]).withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    # Singleton components need no lookup entry, since they fall back to the document's own id.
    components = (
        with_roots.groupBy("root")
        .agg(F.min("first").alias("smallest"), F.sum("rows").alias("size"))
        .where("size > 1")
    )
    component_lookup = lookup(with_roots, components, ["root"], "inner").select(
        "fingerprint", "smallest"
    )
    component_id = F.coalesce("smallest", "id")
    return salted_lookup(
        fingerprints,
        materialize(component_lookup, workspace / "groups"),
        ["fingerprint"],
    ).select(
        F.col("id").alias(doc_id),
        "fingerprint",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def add_fingerprints(
    documents: DataFrame, text: str = "text", *, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add or overwrite a ``fingerprint`` column with each text's SimHash as a signed 64-bit integer; no shuffle.

    Texts are ASCII-lowercased and split on ASCII whitespace. Each shingle of ``shingle_words`` words (or the
    whole text, if shorter) is joined with spaces and hashed with XXH64. A fingerprint bit is set if it is set
    in more than half of these hashes, counting duplicates; ties resolve to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> dict:
        return {
            "fingerprint": _compute_majority_bits(
                *_compute_shingle_hashes(texts, shingle_words)
            ).view(np.int64)
        }

    return add_computed_columns(
        documents, text_of(text), "fingerprint long", compute_fingerprints
    )


def _compute_shingle_hashes(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of all texts and the number of shingles per text."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_size + 1, 1), 0
    )
    # Hash a shingle at every word position. Those that cross a text boundary are discarded below.
    hashes = np.zeros(len(words.spellings), np.uint64)
    separator = pa.scalar(" ", words.spellings.type)
    for start in range(0, len(hashes) - shingle_size + 1, _SHINGLE_BATCH_SIZE):
        stop = min(start + _SHINGLE_BATCH_SIZE, len(hashes) - shingle_size + 1)
        shifted = (
            words.spellings[start + shift : stop + shift]
            for shift in range(shingle_size)
        )
        hashes[start:stop] = _hash_shingles(
            pc.binary_join_element_wise(*shifted, separator)
        )
    is_short = (words.counts > 0) & (words.counts < shingle_size)
    short_texts = (
        words.where(np.repeat(is_short, words.counts)).joined().filter(is_short)
    )
    hashes[words.offsets[:-1][is_short]] = _hash_shingles(short_texts)
    return hashes[concat_ranges(words.offsets[:-1], shingle_counts)], shingle_counts


def _hash_shingles(shingles: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh64_intdigest, to_utf8_bytes(shingles), repeat(SEED)),
        np.uint64,
        len(shingles),
    )


def _compute_majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each text's hashes. Each pass counts two bits, one per 32-bit lane of a sum."""
    nonempty = np.flatnonzero(counts)
    starts = sizes_to_offsets(counts)[nonempty]
    thresholds = (counts[nonempty] // 2).astype(np.uint32)
    fingerprints = np.zeros(len(counts), np.uint64)
    lane_mask = np.uint64(1 << 32 | 1)
    for bit in np.arange(32, dtype=np.uint64):
        bit_counts = (
            np.add.reduceat(hashes >> bit & lane_mask, starts)
            .view(np.uint32)
            .reshape(-1, 2)
        )
        fingerprints[nonempty] |= (bit_counts > thresholds[:, None]).astype(
            np.uint32
        ).view(np.uint64).ravel() << bit
    return fingerprints
