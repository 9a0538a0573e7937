"""Range-partition suffixes into buckets that each fit in a single task.

Sampled splitters divide the sort order into ranges, but do not bound their size. The sample size is capped, so
ranges grow with very large corpora. Also, when a skewed token spans several ranges, each of its runs is replicated
to every range with its full context, even if only a few suffixes belong there. Range sizes are therefore measured,
and ranges with too many suffixes or runs are sub-partitioned by a hash that keeps equal suffixes together. Hashing
cannot separate duplicates of one suffix, so each batch forwards only one copy for sorting, and a suffix frequent
enough to fill entire ranges is itself a splitter.

A run is a row of ``id_hash``, ``text_hash``, ``start``, ``count`` (number of suffixes), ``token`` and ``context``.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.arrays import (
    split_by_size,
    unflatten_strings,
    flatten_strings,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from lakeferry.llm.suffixes import substring_view
from lakeferry.llm.tasks import map_batches

SUFFIXES_PER_BUCKET = 2_000_000
RUNS_PER_BUCKET = 250_000
# Caps the sample size, which also bounds the number of splitters and the size of the range statistics.
MAX_SAMPLES = 1 << 18
SAMPLES_PER_RANGE = 32

# Per-suffix bit flags in a run's mask: the bucket must sort this suffix; the suffix is a known duplicate.
TO_SORT, REPEATS = 1, 2


class BucketPlan(NamedTuple):
    """Mapping from ranges to buckets. ``tokens`` and ``suffixes`` hold the splitters in ascending order.

    Range ``i`` lies between splitters ``i - 1`` and ``i``, and maps to buckets ``firsts[i]:firsts[i + 1]``.
    """

    tokens: np.ndarray
    suffixes: np.ndarray
    firsts: np.ndarray

    @property
    def total(self) -> int:
        return int(self.firsts[-1])

    def widths(self, range_ids: np.ndarray) -> np.ndarray:
        return self.firsts[range_ids + 1] - self.firsts[range_ids]

    def pick(self, range_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return self.firsts[range_ids] + hashes % self.widths(range_ids)


def plan_buckets(
    runs: DataFrame, length: int, bucket_suffixes: int, bucket_runs: int
) -> BucketPlan:
    """Plan buckets of about ``bucket_suffixes`` suffixes (at most double) and up to a few times ``bucket_runs`` runs."""
    tokens, suffixes = _sample_splitters(runs, length, bucket_suffixes)
    lows, highs, n_runs, n_suffixes = (
        col.to_numpy() for col in _count_by_range(runs, tokens).toArrow().columns
    )
    spans = highs - lows + 1
    suffixes_per_range = n_suffixes / spans
    # For a token that spans ranges, sub-partitioning only reduces the runs per bucket once a bucket has fewer
    # suffixes than the token has runs.
    run_loads = np.where(
        spans == 1, n_runs, np.where(n_runs > bucket_runs, suffixes_per_range, 0)
    )
    load_factors = np.maximum(
        suffixes_per_range / (2 * bucket_suffixes), run_loads / bucket_runs
    )
    bucket_counts = np.ceil(
        np.bincount(
            concat_ranges(lows, spans), np.repeat(load_factors, spans), len(tokens) + 1
        )
    )
    return BucketPlan(
        tokens,
        suffixes,
        sizes_to_offsets(np.maximum(bucket_counts, 1).astype(np.int64)),
    )


def assign_runs_to_buckets(
    batch: pa.RecordBatch, plan: BucketPlan, length: int
) -> Iterator[dict]:
    """Assign each run to one bucket, or to several with a ``chosen`` suffix mask if its token spans ranges.

    Suffixes equal to a splitter can go to any bucket of the adjacent ranges, where they sort first or last.
    Duplicates of an earlier suffix in the batch need no sorting and go to any bucket without their context bytes.
    """
    tokens = batch["token"].to_numpy()
    counts = batch["count"].to_numpy()
    lows, highs = (
        np.searchsorted(plan.tokens, tokens, side) for side in ("left", "right")
    )

    def build_columns(
        runs: np.ndarray, bucket_ids: np.ndarray, masks: np.ndarray
    ) -> dict:
        columns = dict(zip(batch.column_names, batch.take(runs).columns))
        mask_offsets = sizes_to_offsets(counts[runs])
        needs_context = np.maximum.reduceat(masks & TO_SORT, mask_offsets[:-1]) > 0
        context = pc.if_else(needs_context, columns["context"], b"")
        return columns | {
            "context": context,
            "bucket": bucket_ids,
            "chosen": unflatten_strings(masks, mask_offsets),
        }

    single_range_runs = np.flatnonzero(lows == highs)
    bucket_ids = plan.pick(
        lows[single_range_runs],
        mix64(tokens[single_range_runs].view(np.uint64)).view(np.int64),
    )
    yield build_columns(
        single_range_runs,
        bucket_ids,
        np.full(counts[single_range_runs].sum(), TO_SORT, np.uint8),
    )

    content, offsets = flatten_strings(batch["context"])
    run_seeds = sum(
        batch[name].to_numpy().astype(np.int64)
        for name in ("id_hash", "text_hash", "start")
    )
    salts = (mix64(run_seeds.view(np.uint64)) >> np.uint64(1)).view(np.int64)
    for low in np.unique(lows[lows < highs]):
        multi_range_runs = np.flatnonzero((lows == low) & (lows < highs))
        splitters = plan.suffixes[low : highs[multi_range_runs[0]]]
        for part in split_by_size(
            counts[multi_range_runs].astype(np.int64) ** 2, 1 << 22
        ):
            runs = multi_range_runs[part]
            run_ids = runs[parent_indices(counts[runs])]
            suffix_starts = concat_ranges(offsets[runs], counts[runs])
            keys = substring_view(content, length)[suffix_starts]
            first = splitters.searchsorted(keys, "left")
            last = splitters.searchsorted(keys, "right")
            hashes, range_offsets = np.divmod(salts[run_ids], last - first + 1)
            range_ids = low + first + range_offsets
            to_hash = np.flatnonzero((first == last) & (plan.widths(range_ids) > 1))
            hashes[to_hash] = np.fromiter(
                map(zlib.crc32, keys[to_hash].tolist()), np.int64
            )
            key_array = unflatten_strings(
                keys.view(np.uint8), np.arange(len(keys) + 1) * length
            )
            is_first, has_duplicate = find_duplicates(key_array)
            bucket_ids = np.where(
                is_first, plan.pick(range_ids, hashes), salts[run_ids] % plan.total
            )
            pairs, pair_ids = np.unique(run_ids << 32 | bucket_ids, return_inverse=True)
            mask_offsets = sizes_to_offsets(counts[pairs >> 32])
            masks = np.zeros(mask_offsets[-1], np.uint8)
            masks[mask_offsets[pair_ids] + suffix_starts - offsets[run_ids]] = (
                is_first * TO_SORT + has_duplicate * REPEATS
            )
            yield build_columns(pairs >> 32, pairs & 0xFFFFFFFF, masks)


def find_duplicates(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return two boolean masks: first occurrences, and values that occur more than once."""
    codes = values.dictionary_encode().indices.to_numpy()
    is_first = np.zeros(len(codes), bool)
    is_first[np.unique(codes, return_index=True)[1]] = True
    return is_first, np.bincount(codes)[codes] > 1


def _sample_splitters(
    runs: DataFrame, length: int, bucket_suffixes: int
) -> tuple[np.ndarray, np.ndarray]:
    n_suffixes = runs.agg(F.sum("count")).first()[0] or 0
    n_ranges = min(math.ceil(n_suffixes / bucket_suffixes), MAX_SAMPLES)
    stride = max(
        1, n_suffixes // max(1, min(n_ranges * SAMPLES_PER_RANGE, MAX_SAMPLES))
    )
    sample_offset = F.pmod(F.xxhash64("id_hash", "text_hash", "start"), F.lit(stride))
    sampled_df = runs.withColumn("pick", sample_offset).where("pick < count")
    suffix = F.substring("context", F.col("pick").cast("int") + 1, F.lit(length))
    sample = (
        sampled_df.select("token", suffix.alias("suffix"))
        .limit(2 * MAX_SAMPLES)
        .toArrow()
    )
    sample = sample.sort_by([("token", "ascending"), ("suffix", "ascending")])
    splitters = sample.take(
        np.arange(1, n_ranges if sample.num_rows else 1)
        * sample.num_rows
        // max(n_ranges, 1)
    )
    return splitters["token"].to_numpy(), flatten_strings(splitters["suffix"])[0].view(
        f"S{length}"
    )


def _count_by_range(runs: DataFrame, splitter_tokens: np.ndarray) -> DataFrame:
    """Count ``runs`` and ``suffixes`` by the ranges (``low`` to ``high``) their token spans; two rows per splitter."""

    def assign_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            low, high = (
                splitter_tokens.searchsorted(batch["token"].to_numpy(), side)
                for side in ("left", "right")
            )
            yield {"low": low, "high": high, "count": batch["count"]}

    ranges_df = map_batches(
        runs.select("token", "count"), "low long, high long, count int", assign_ranges
    )
    return ranges_df.groupBy("low", "high").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("count").alias("suffixes")
    )
