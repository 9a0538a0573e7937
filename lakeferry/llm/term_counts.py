"""Count terms by language and source without running the tokenizer over the full corpus.

Terms never contain whitespace, so a text can be treated as a bag of whitespace-delimited chunks, each of which
always yields the same terms. Chunks are counted per document, each distinct chunk in the corpus is tokenized
once, and its terms are joined back to the counts.

Tasks pre-aggregate each batch of documents, so a frequent chunk produces only one row per batch. Occurrence
counts are additive, but document counts are not, since ``word`` and ``word,`` can appear in the same document.
If a chunk meets the document frequency threshold, so do all its terms. Other chunks keep their document IDs for
an exact distinct count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.arrays import to_list_array, sizes_to_offsets, find_run_starts
from lakeferry.llm.tasks import SLICE_BYTES, map_batches, slices, materialize
from lakeferry.llm.words import TokenizedTexts
from lakeferry.operators.joins import lookup
from lakeferry.operators.sampling import estimate_size_bytes
from lakeferry.storage.location import Location

# Matches ASCII letters and all non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
# Approximate bytes of text a task pre-aggregates at a time. Does not affect results.
BATCH_BYTES = 32 << 20

# Join key order matters: Spark sorts by a prefix of the first key and falls back to full row comparison on ties.
BY_CHUNK = ["chunk", "lang"]
BY_TERM = ["term", "lang"]

_CHUNK_BATCH_SIZE = 4096
_CHUNK_COUNTS_SCHEMA = (
    "chunk string, lang string, n_documents int, documents array<long>, "
    "occurrences array<struct<source: string, count: long>>"
)


def count_common_terms(
    documents: DataFrame,
    min_documents: int,
    workspace: Location,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Count occurrences of terms that appear in at least ``min_documents`` documents of their language.

    ``documents`` must have ``lang``, ``source`` and ``text`` columns, all non-null and valid UTF-8. ASCII letters
    are lowercased. The result has columns ``lang``, ``source``, ``term`` and ``count``.
    """
    documents = _coalesce_small_partitions(documents, batch_bytes)
    indexed_df = documents.select(
        F.monotonically_increasing_id().alias("document"), "lang", "source", "text"
    )
    chunk_counts_df = map_batches(
        indexed_df,
        _CHUNK_COUNTS_SCHEMA,
        partial(_count_chunks_in_batches, min_documents, batch_bytes),
    )
    chunk_counts_df = materialize(chunk_counts_df, workspace / "chunks")
    lexicon_df = materialize(
        _build_lexicon(chunk_counts_df, min_documents, workspace), workspace / "lexicon"
    )

    # Produce both per-source occurrence counts and document IDs in a single pass over the join.
    joined_df = lookup(chunk_counts_df, lexicon_df, BY_CHUNK, "inner")
    doc_ids = (
        F.when(F.col("is_doubtful"), F.col("documents"))
        .otherwise(F.array())
        .alias("documents")
    )
    joined_df = joined_df.select("lang", "term", "is_doubtful", "occurrences", doc_ids)
    array_index = F.explode(F.sequence(-F.size("documents"), F.size("occurrences") - 1))
    stats_df = joined_df.withColumn("place", array_index).selectExpr(
        "lang",
        "term",
        "is_doubtful",
        "get(occurrences, place) AS found",
        "get(documents, -place - 1) AS document",
    )
    stats_df = stats_df.groupBy(
        "lang", "term", "is_doubtful", F.col("found.source").alias("source"), "document"
    )
    stats_df = materialize(
        stats_df.agg(F.sum("found.count").alias("count")), workspace / "evidence"
    )

    doc_freq_df = (
        stats_df.where(F.col("document").isNotNull()).groupBy("lang", "term").count()
    )
    rare_terms_df = doc_freq_df.where(F.col("count") < min_documents).drop("count")
    counts_df = stats_df.where(F.col("source").isNotNull()).select(
        "lang", "source", "term", "count"
    )
    return lookup(counts_df, rare_terms_df, BY_TERM, "left_anti")


def _coalesce_small_partitions(documents: DataFrame, batch_bytes: int) -> DataFrame:
    """Coalesce small partitions, since every task emits its own rows for common chunks. Keeps all cores in use."""
    n_partitions = max(
        estimate_size_bytes(documents) // batch_bytes,
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    return documents.coalesce(min(n_partitions, np.iinfo(np.int32).max))


def _build_lexicon(
    chunk_counts_df: DataFrame, min_documents: int, workspace: Location
) -> DataFrame:
    """Map each ``lang`` and ``chunk`` to its candidate terms, with one row per occurrence in the chunk.

    ``is_doubtful`` marks terms that need an exact distinct count to tell whether they reach ``min_documents``.
    """
    chunks_df = (
        chunk_counts_df.select("chunk", "lang", "n_documents")
        .repartition("chunk")
        .groupBy("chunk", "lang")
    )
    chunks_df = chunks_df.agg(F.sum("n_documents").alias("n_documents")).groupBy(
        "chunk"
    )
    chunks_df = chunks_df.agg(
        F.collect_list(F.struct("lang", "n_documents")).alias("uses")
    )
    terms = F.regexp_extract_all("chunk", F.lit(TERM_PATTERN), 0)
    # With a plain explode, Spark would evaluate the regex a second time to filter out chunks without terms.
    terms_df = (
        chunks_df.withColumn("term", F.explode_outer(terms))
        .select("chunk", "term", F.inline("uses"))
        .dropna()
    )
    terms_df = materialize(terms_df, workspace / "terms")
    bounds_df = terms_df.groupBy("lang", "term").agg(
        F.max("n_documents").alias("least"), F.sum("n_documents").alias("most")
    )
    candidates_df = bounds_df.where(F.col("most") >= min_documents).withColumn(
        "is_doubtful", F.col("least") < min_documents
    )
    return lookup(terms_df, candidates_df, BY_TERM, "inner").select(
        "lang", "chunk", "term", "is_doubtful"
    )


def _count_chunks_in_batches(
    min_documents: int, batch_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    counter = _ChunkCounter()
    for batch in batches:
        for part in slices(batch["text"], min(batch_bytes, SLICE_BYTES)):
            counter.add(batch[part])
            if counter.bytes_added >= batch_bytes:
                yield from counter.tallies(min_documents)
                counter = _ChunkCounter()
    if counter.bytes_added:
        yield from counter.tallies(min_documents)


class _ChunkCounter:
    """Accumulates the chunks of a batch of documents, dictionary-encoded as four bytes each."""

    def __init__(self) -> None:
        self.bytes_added = 0
        self._documents: list[pa.RecordBatch] = []
        self._numbers: list[np.ndarray] = []
        self._spellings: list[pa.Array] = []

    def add(self, documents: pa.RecordBatch) -> None:
        chunks = TokenizedTexts.of(pc.ascii_lower(documents["text"]))
        codes, dictionary = chunks.numbered()
        # Copy with take(), since a zero-copy slice would keep the text buffers in memory.
        metadata = documents.drop_columns("text").take(np.arange(len(documents)))
        self._documents.append(metadata.append_column("size", pa.array(chunks.counts)))
        self._numbers.append(codes)
        self._spellings.append(dictionary)
        self.bytes_added += documents.nbytes

    def tallies(self, min_documents: int) -> Iterator[dict]:
        """Yield counts per chunk and language. ``documents`` is only populated for chunks below ``min_documents``."""
        documents = pa.concat_batches(self._documents)
        order = pc.sort_indices(
            documents, [("lang", "ascending"), ("source", "ascending")]
        ).to_numpy()
        chunks = pa.concat_arrays(self._spellings).dictionary_encode()
        keys = np.repeat(np.argsort(order), documents["size"].to_numpy())
        key_offset, dict_offset = 0, 0
        for codes, dictionary in zip(self._numbers, self._spellings, strict=True):
            keys[key_offset : key_offset + len(codes)] += (
                chunks.indices.to_numpy()[dict_offset + codes].astype(np.int64) << 32
            )
            key_offset = key_offset + len(codes)
            dict_offset = dict_offset + len(dictionary)
        # Sorting the packed keys orders them by chunk, language, source and document.
        keys.sort()
        documents = documents.take(order)
        langs, sources = (
            documents[name].dictionary_encode().indices.to_numpy()
            for name in ("lang", "source")
        )
        split_points = np.searchsorted(
            keys, np.arange(0, len(chunks.dictionary), _CHUNK_BATCH_SIZE) << 32
        )
        for key_batch in np.split(keys, split_points)[1:]:
            starts = find_run_starts(key_batch)
            chunk_idx = key_batch[starts] >> 32
            doc_idx = key_batch[starts] & 0xFFFFFFFF
            counts = np.diff(starts, append=len(key_batch))
            lang_starts = find_run_starts(chunk_idx, langs[doc_idx])
            source_starts = find_run_starts(chunk_idx, langs[doc_idx], sources[doc_idx])
            n_documents = np.diff(lang_starts, append=len(doc_idx))
            is_rare = n_documents < min_documents
            doc_ids = documents["document"].take(
                doc_idx[np.repeat(is_rare, n_documents)]
            )
            source = documents["source"].take(doc_idx[source_starts])
            occurrences = {
                "source": source,
                "count": np.add.reduceat(counts, source_starts),
            }
            occurrence_offsets = np.append(
                np.searchsorted(source_starts, lang_starts), len(source_starts)
            )
            yield {
                "chunk": chunks.dictionary.take(chunk_idx[lang_starts]),
                "lang": documents["lang"].take(doc_idx[lang_starts]),
                "n_documents": n_documents,
                "documents": to_list_array(
                    doc_ids, sizes_to_offsets(n_documents * is_rare)
                ),
                "occurrences": to_list_array(
                    pa.record_batch(occurrences).to_struct_array(), occurrence_offsets
                ),
            }
