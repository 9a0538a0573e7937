"""Exact substring deduplication: remove every passage repeated in the corpus, using a distributed suffix sort.

A suffix's sort key is its anchor token (see :mod:`lakeferry.llm.suffixes`) followed by its first
``length`` bytes, so equal suffixes are adjacent in sort order.

1. Filter out suffixes whose token is unique in the corpus, since they cannot have duplicates. This step
   shuffles only tokens, not text.
2. Extract the remaining suffixes as runs of overlapping suffixes, at about five bytes per suffix.
3. Range-partition them with sampled splitters into buckets whose size is bounded even for very frequent
   passages (see :mod:`lakeferry.llm.suffix_buckets`).
4. Sort each bucket with multikey quicksort, and compare its boundary suffixes with those of other buckets.

Hashes only determine how suffixes are partitioned. Duplicates are confirmed by comparing bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.names import column
from lakeferry.llm.arrays import (
    split_by_size,
    flatten_strings,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
)
from lakeferry.llm.suffix_buckets import (
    RUNS_PER_BUCKET,
    SUFFIXES_PER_BUCKET,
    REPEATS,
    TO_SORT,
    assign_runs_to_buckets,
    find_duplicates,
    plan_buckets,
)
from lakeferry.llm.suffixes import Runs, compute_minimizer_runs, sort_suffixes
from lakeferry.llm.tasks import map_batches, map_groups, slices, materialize
from lakeferry.operators.joins import lookup
from lakeferry.session import new_workspace
from lakeferry.storage.location import Location

_SORT_BATCH_SIZE = 1 << 16
# Rows are keyed by hashes of both id and text, so null or duplicate ids can't match the wrong text in a join.
_KEY_COLUMNS = ["id_hash", "text_hash"]
_POSITION_SCHEMA = "id_hash long, text_hash long, start int"
_RUN_SCHEMA = (
    f"{_POSITION_SCHEMA}, count int, token long, context binary, repeated boolean"
)
_SPAN_SCHEMA = f"{_POSITION_SCHEMA}, end int, border binary"


def remove_repeats(
    documents: DataFrame,
    length: int = 200,
    doc_id: str = "doc_id",
    text: str = "text",
    *,
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
    bucket_runs: int = RUNS_PER_BUCKET,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes.

    A byte of the UTF-8 text is removed if it is part of a ``length``-byte substring that also occurs at any
    other position in the input, including in the same document. All occurrences are removed, and matches
    never cross document boundaries. Spans are maximal and end-exclusive. They may split a multi-byte
    character, which is why ``kept`` is binary.

    Texts are never truncated, and null is treated as an empty string. Each row is a separate document
    regardless of its id, so duplicate rows count as repeats of each other. Other columns are ignored, and
    empty input produces empty output. Bucket sizes do not affect the result.
    """
    if length < 1:
        raise ValueError("length must be positive")
    workspace = new_workspace(documents.sparkSession, "repeats")
    content = F.coalesce(column(text).cast("binary"), F.lit(b""))
    texts = documents.select(
        column(doc_id).alias("id"),
        F.xxhash64(column(doc_id)).alias("id_hash"),
        F.xxhash64(content).alias("text_hash"),
        content.alias("content"),
    )
    candidates = materialize(
        _find_candidate_runs(texts.drop("id"), length, workspace),
        workspace / "candidates",
    )
    extracted_runs = map_batches(
        texts.drop("id").join(candidates, _KEY_COLUMNS),
        _RUN_SCHEMA,
        partial(_extract_run_bytes, length),
    )
    runs = materialize(extracted_runs, workspace / "runs")

    runs_to_sort = runs.where(F.col("context").isNotNull())
    bucket_plan = documents.sparkSession.sparkContext.broadcast(
        plan_buckets(runs_to_sort, length, bucket_suffixes, bucket_runs)
    )
    bucketed_runs = map_batches(
        runs_to_sort,
        f"{_RUN_SCHEMA}, bucket int, chosen binary",
        lambda batches: (
            part
            for batch in batches
            for part in assign_runs_to_buckets(batch, bucket_plan.value, length)
        ),
    )
    # Hash partitioning would give some tasks several full buckets. Buckets only share a partition when
    # they are configured to be smaller than the default.
    num_partitions = math.ceil(
        bucket_plan.value.total * min(bucket_suffixes / SUFFIXES_PER_BUCKET, 1)
    )
    bucketed_runs = bucketed_runs.repartitionById(num_partitions, "bucket")
    bucket_spans = materialize(
        map_groups(
            bucketed_runs,
            ["bucket"],
            _SPAN_SCHEMA,
            partial(_find_bucket_repeats, length),
        ),
        workspace / "spans",
    )

    duplicate_runs = runs.where("repeated").withColumn(
        "end", F.col("start") + F.col("count") + (length - 1)
    )
    boundary_spans = bucket_spans.where(F.col("border").isNotNull())
    boundary_spans = boundary_spans.withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("border"))
    ).where("n > 1")
    span_dfs = [
        df.select(*_KEY_COLUMNS, "start", "end")
        for df in (
            duplicate_runs,
            bucket_spans.where(F.col("border").isNull()),
            boundary_spans,
        )
    ]
    spans = span_dfs[0].union(span_dfs[1]).union(span_dfs[2]).groupBy(*_KEY_COLUMNS)
    spans = spans.agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    id_type = documents.select(column(doc_id)).schema[0].dataType.simpleString()
    output_schema = f"id {id_type}, n_bytes long, removed array<struct<start: int, end: int>>, kept binary"
    return map_batches(
        lookup(texts, spans, _KEY_COLUMNS), output_schema, _remove_spans_from_batches
    ).withColumnRenamed("id", doc_id)


def _find_candidate_runs(
    texts: DataFrame, length: int, workspace: Location
) -> DataFrame:
    """Return each text's ``runs`` of suffixes whose token occurs more than once, omitting texts with none."""

    def compute_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            chunks = list(
                compute_minimizer_runs(*flatten_strings(batch["content"]), length)
            )
            if chunks:
                runs = Runs(*map(np.concatenate, zip(*chunks)))
                columns = {
                    "start": runs.starts,
                    "count": runs.counts,
                    "token": runs.tokens,
                    "periodic": runs.periodic,
                }
                yield columns | {
                    name: batch[name].take(runs.texts) for name in _KEY_COLUMNS
                }

    runs = materialize(
        map_batches(
            texts,
            f"{_POSITION_SCHEMA}, count int, token long, periodic boolean",
            compute_runs,
        ),
        workspace / "tokens",
    )
    token_counts = runs.groupBy("token").agg(
        F.sum(F.col("periodic").cast("int") + 1).alias("n")
    )
    candidate_runs = lookup(
        runs.drop("periodic"),
        token_counts.where("n > 1").select("token"),
        ["token"],
        "left_semi",
    )
    return candidate_runs.groupBy(*_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set(F.struct("start", "count", "token"))).alias("runs")
    )


def _extract_run_bytes(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Extract each run's bytes. Identical runs in a batch are marked as repeated, and only the first is sorted later."""
    for batch in batches:
        runs, rows = (
            batch["runs"].flatten(),
            pc.list_parent_indices(batch["runs"]).to_numpy(),
        )
        starts = runs.field("start").to_numpy()
        counts = runs.field("count").to_numpy()
        contents = batch["content"].to_pylist()
        for chunk in split_by_size(counts + length, 8 << 20):
            byte_ranges = zip(
                rows[chunk].tolist(),
                starts[chunk].tolist(),
                (starts + counts + length - 1)[chunk].tolist(),
            )
            contexts = pa.array(
                [contents[row][start:end] for row, start, end in byte_ranges],
                pa.binary(),
            )
            is_first, has_duplicate = find_duplicates(contexts)
            yield {name: batch[name].take(rows[chunk]) for name in _KEY_COLUMNS} | {
                "start": starts[chunk],
                "count": counts[chunk],
                "token": runs.field("token")[chunk],
                "context": pc.if_else(is_first, contexts, None),
                "repeated": has_duplicate,
            }


def _find_bucket_repeats(length: int, bucket: pa.Table) -> dict:
    """Return the spans of suffixes repeated within the bucket, then its first and last suffix as ``border`` bytes."""
    bucket = bucket.sort_by("token").combine_chunks()
    content, offsets = flatten_strings(bucket["context"])
    suffix_flags, mask_offsets = flatten_strings(bucket["chosen"])
    tokens = bucket["token"].to_numpy()
    counts = np.diff(mask_offsets)
    already_repeated = bucket["repeated"].to_numpy()
    dedup_keys = pc.binary_join_element_wise(bucket["chosen"], bucket["context"], b"")
    is_first, has_duplicate = find_duplicates(dedup_keys.combine_chunks())
    is_repeat = (suffix_flags >= REPEATS) | (
        suffix_flags.astype(bool) & np.repeat(has_duplicate, counts)
    )

    distinct_runs, boundary_slots = (
        np.flatnonzero(is_first & (np.diff(offsets) > 0)),
        [],
    )
    token_starts = np.append(find_run_starts(tokens[distinct_runs]), len(distinct_runs))
    for chunk in split_by_size(
        np.diff(sizes_to_offsets(counts[distinct_runs])[token_starts]), _SORT_BATCH_SIZE
    ):
        runs = distinct_runs[token_starts[chunk.start] : token_starts[chunk.stop]]
        slots = concat_ranges(mask_offsets[runs], counts[runs])
        needs_sort = (suffix_flags[slots] & TO_SORT) > 0
        slots, run_ids = slots[needs_sort], np.repeat(runs, counts[runs])[needs_sort]
        order, has_equal = sort_suffixes(
            content, slots + (offsets - mask_offsets)[run_ids], tokens[run_ids], length
        )
        is_repeat[slots[order[has_equal]]] = True
        boundary_slots = [(boundary_slots or slots[order])[0], slots[order[-1]]]

    slots = np.flatnonzero(is_repeat & ~np.repeat(already_repeated, counts))
    run_ids = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    span_starts = np.flatnonzero(
        (np.diff(run_ids[slots], prepend=-1) != 0)
        | (np.diff(slots, prepend=0) > length)
    )
    boundary_slots = np.unique(np.array(boundary_slots, np.int64))
    first_slots = np.append(slots[span_starts], boundary_slots)
    last_slots = np.append(slots[np.roll(span_starts, -1) - 1], boundary_slots)
    runs = run_ids[first_slots]
    shift = bucket["start"].to_numpy()[runs] - mask_offsets[runs]
    boundary_suffixes = [
        content[pos : pos + length].tobytes()
        for pos in boundary_slots + (offsets - mask_offsets)[run_ids[boundary_slots]]
    ]
    return {name: bucket[name].take(runs) for name in _KEY_COLUMNS} | {
        "start": first_slots + shift,
        "end": last_slots + shift + length,
        "border": [None] * len(span_starts) + boundary_suffixes,
    }


def _remove_spans_from_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for chunk in slices(batch["content"]):
            contents = batch["content"][chunk].to_pylist()
            removed_spans = [
                _merge_spans(spans or ()) for spans in batch["spans"][chunk].to_pylist()
            ]
            kept_bytes = [
                _remove_spans(content, spans)
                for content, spans in zip(contents, removed_spans)
            ]
            yield {
                "id": batch["id"][chunk],
                "n_bytes": list(map(len, contents)),
                "removed": removed_spans,
                "kept": kept_bytes,
            }


def _merge_spans(sorted_spans: list[dict]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for span in sorted_spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], span["end"])
        else:
            merged.append((span["start"], span["end"]))
    return merged


def _remove_spans(content: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(content)]
    return b"".join(
        content[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
