"""Minimizer tokens and multikey quicksort for byte-string suffixes truncated to a fixed length."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

from lakeferry.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_starts,
)

# Number of bytes compared in each quicksort step.
KEY_BYTES = 40

_CHUNK_SIZE = 1 << 15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Runs(NamedTuple):
    """Runs of consecutive suffixes sharing a minimizer token. ``periodic`` marks runs in which the token repeats."""

    texts: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    tokens: np.ndarray
    periodic: np.ndarray


def compute_minimizer_runs(
    content: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[Runs]:
    """Yield runs covering all suffixes of at least ``length`` bytes in each text ``content[offsets[i]:offsets[i + 1]]``.

    A suffix's token is its minimizer: the smallest n-gram hash within its first ``length`` bytes, where n is
    two fifths of ``length``. The token depends only on those bytes, so equal suffixes have equal tokens, and
    it changes only every few dozen positions.
    """
    ngram_size = max(1, 2 * length // 5)
    position_mask = np.uint64((1 << (_CHUNK_SIZE + length).bit_length()) - 1)
    ends = offsets[1:] - length + 1
    boundaries = np.sort(np.concatenate([offsets, ends]))
    for base in range(0, len(content) - length + 1, _CHUNK_SIZE):
        hashes = _compute_ngram_hashes(
            content[base : base + _CHUNK_SIZE + length - 1],
            ngram_size,
            _CHUNK_SIZE + length,
        )
        minimizers = _sliding_minimum(
            hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64),
            length - ngram_size + 1,
        )
        split_points = (
            boundaries[
                slice(*np.searchsorted(boundaries, [base, base + len(minimizers)]))
            ]
            - base
        )
        starts = np.union1d(find_run_starts(minimizers), split_points)
        counts = np.diff(starts, append=len(minimizers))
        tokens = hashes[minimizers[starts] & position_mask].view(np.int64)
        text_ids = np.searchsorted(offsets, base + starts, "right") - 1
        in_bounds = base + starts < ends[text_ids]
        text_ids = text_ids[in_bounds]
        starts = starts[in_bounds]
        counts = counts[in_bounds]
        tokens = tokens[in_bounds]
        if len(text_ids):
            run_starts = find_run_starts(text_ids, tokens)
            periodic = np.diff(run_starts, append=len(text_ids)) > 1
            text_ids = text_ids[run_starts]
            starts = base + starts[run_starts] - offsets[text_ids]
            yield Runs(
                text_ids,
                starts,
                np.add.reduceat(counts, run_starts),
                tokens[run_starts],
                periodic,
            )


def substring_view(content: np.ndarray, length: int) -> np.ndarray:
    """Return a view whose element ``i`` is the ``length`` bytes at offset ``i``, compared as unsigned bytes."""
    return np.ndarray(len(content) - length + 1, f"S{length}", content, strides=1)


def sort_suffixes(
    content: np.ndarray, starts: np.ndarray, tokens: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by ``tokens``, which must already be ascending, and then by their first ``length`` bytes.

    Returns the sort indices and a mask, in sorted order, of suffixes equal to a neighbour. A radix pass on the
    token and leading bytes produces small segments. Multikey quicksort (Bentley and Sedgewick, 1997) then
    partitions each into keys less than, equal to and greater than a pivot, and only the equal partition advances
    to its next key. Each iteration is vectorized over all unsorted segments.
    """
    radix_keys = np.cumsum(np.concatenate([[0], tokens[1:] != tokens[:-1]]))
    for offset in range(min(4, length)):
        radix_keys = radix_keys << 8 | content[starts + offset]
    order = np.argsort(radix_keys)
    segment_starts = find_run_starts(radix_keys[order])
    sizes = np.diff(segment_starts, append=len(order))
    depths = np.zeros(len(segment_starts), np.int64)

    key_width = min(KEY_BYTES, length)
    rng = np.random.default_rng(0)
    key_view = substring_view(content, key_width)
    has_duplicate = np.zeros(len(order), bool)
    while True:
        is_tied = (sizes > 1) & (depths >= length)
        has_duplicate[concat_ranges(segment_starts[is_tied], sizes[is_tied])] = True
        is_active = (sizes > 1) & ~is_tied
        segment_starts = segment_starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        if not len(segment_starts):
            return order, has_duplicate
        positions = concat_ranges(segment_starts, sizes)
        segment_ids = parent_indices(sizes)
        suffix_ids = order[positions]
        keys = key_view[
            starts[suffix_ids] + np.minimum(depths, length - key_width)[segment_ids]
        ]
        pivots = np.repeat(
            keys[sizes_to_offsets(sizes)[:-1] + rng.integers(sizes)], sizes
        )
        partition_ids = 3 * segment_ids + 1
        unequal = np.flatnonzero(keys != pivots)
        partition_ids[unequal] += np.where(keys[unequal] < pivots[unequal], -1, 1)
        order[positions] = suffix_ids[np.argsort(partition_ids, kind="stable")]
        partition_sizes = np.bincount(partition_ids, minlength=3 * len(segment_starts))
        non_empty = np.flatnonzero(partition_sizes)
        segment_starts = positions[sizes_to_offsets(partition_sizes)[non_empty]]
        sizes = partition_sizes[non_empty]
        depths = depths[non_empty // 3] + key_width * (non_empty % 3 == 1)


def _compute_ngram_hashes(
    content: np.ndarray, ngram_size: int, capacity: int
) -> np.ndarray:
    """Compute a polynomial rolling hash of the n-gram at each position, using prefix sums modulo 2 ** 64."""
    powers, inverses = _compute_hash_powers(capacity)
    prefix_sums = np.zeros(len(content) + 1, np.uint64)
    np.cumsum(content * powers[: len(content)], out=prefix_sums[1:])
    return (prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]) * inverses[
        : len(prefix_sums) - ngram_size
    ]


@cache
def _compute_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    powers = np.cumprod(np.full(count, _HASH_MULTIPLIER, np.uint64))
    inverses = np.cumprod(np.full(count, pow(_HASH_MULTIPLIER, -1, 1 << 64), np.uint64))
    return powers, inverses * np.uint64(_HASH_MULTIPLIER)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
