"""Split word sequences into tiles for each octave of periods, and find the periodic fragments in a tile.

A word *matches* at period ``q`` if it equals the word ``q`` positions later. A run is a contiguous range
of matches followed by one more period. For each octave, boundaries are spaced closely enough that every
sufficiently long range contains one. A forward and a backward Z-function then give, for all periods in
the octave at once, how far the matches extend from a boundary (based on Main and Lorentz, 1984).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lakeferry.llm.arrays import mix64, parent_indices, concat_ranges, find_run_starts

# A tile's boundaries span at least this many of its shortest periods, which limits the overhead of its margins.
_PERIODS_PER_TILE = 8


@dataclass(frozen=True)
class Octave:
    """The periods in ``[low, 2 * low)``, where ``low`` is a power of two, for runs of at least ``min_length`` words."""

    low: int
    min_length: int

    @property
    def reach(self) -> int:
        """The minimum number of matches in a run, and the distance scanned on either side of a boundary."""
        return max(self.low, self.min_length - 2 * self.low + 1)

    @property
    def seed(self) -> int:
        """The seed length. Every run contains a boundary immediately followed by this many matches."""
        return 1 << max(self.reach.bit_length() - 2, 0)

    @property
    def stride(self) -> int:
        """The distance between boundaries."""
        return self.reach - self.seed + 1


class Tiles(NamedTuple):
    """Parallel arrays of each tile's text index, octave, word range ``[start, stop)``, and first and last boundary."""

    text: np.ndarray
    low: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    first: np.ndarray
    last: np.ndarray


def build_tiles(
    hashes: np.ndarray, offsets: np.ndarray, min_length: int, tile_words: int
) -> Tiles:
    """Build tiles, ordered by text, from the word ``hashes`` of texts that start at ``offsets``.

    A boundary whose seed doesn't recur at any period of its octave isn't needed to detect a run, so it needs
    no tile. This prunes nearly all ordinary prose. Hash collisions can only add tiles.
    """
    word_counts = np.diff(offsets)
    tile_arrays = [np.zeros((len(Tiles._fields), 0), np.int64)]
    octaves = [
        Octave(1 << power, min_length)
        for power in range((int(word_counts.max(initial=0)) // 2).bit_length())
    ]
    seed_hashes = np.concatenate(
        [hashes, np.zeros(2 * word_counts.max(initial=0), np.uint64)]
    )
    seed_length = 1
    for octave in sorted(octaves, key=lambda x: x.seed):
        while seed_length < octave.seed:
            seed_hashes[:-seed_length] = (
                mix64(seed_hashes[:-seed_length]) + seed_hashes[seed_length:]
            )
            seed_length *= 2
        text_indices, boundaries = _find_candidate_boundaries(
            seed_hashes, offsets, octave
        )
        if not len(text_indices):
            continue
        max_gap = 2 * (octave.reach + octave.low)
        cluster_ids = np.cumsum(np.diff(boundaries, prepend=0) > max_gap)
        group_starts = find_run_starts(
            text_indices,
            cluster_ids,
            boundaries // max(tile_words, _PERIODS_PER_TILE * octave.low),
        )
        text_indices = text_indices[group_starts]
        first = boundaries[group_starts]
        last = np.maximum.reduceat(boundaries, group_starts)
        start = np.maximum(first - octave.reach, 0)
        stop = np.minimum(
            last + 2 * octave.low + octave.reach, word_counts[text_indices]
        )
        tile_arrays.append(
            np.stack(
                [
                    text_indices,
                    np.full(len(text_indices), octave.low),
                    start,
                    stop,
                    first,
                    last,
                ]
            )
        )
    tiles = np.concatenate(tile_arrays, axis=1)
    return Tiles(*tiles[:, np.argsort(tiles[0], kind="stable")])


def find_tile_fragments(
    words: list[int], first: int, last: int, octave: Octave
) -> Iterator[tuple[int, int, int]]:
    """Yield (period, start, end) for each range of matches around the boundaries from ``first`` to ``last``.

    The fragments of a run overlap and together cover all its matches. Multiples of a shorter period of the
    same range are skipped, so each run is reported only at its smallest period.
    """
    low = octave.low
    reach = octave.reach
    seed = octave.seed
    open_fragments: dict[int, tuple[int, int]] = {}
    for boundary in range(first, last + 1, octave.stride):
        forward_z = z_function(words[boundary : boundary + 2 * low + reach], 2 * low)
        periods = _find_primitive_periods(forward_z, low, seed)
        if not periods:
            continue
        reversed_prefix = words[max(boundary - reach, 0) : boundary][::-1]
        backward_input = [
            *reversed_prefix,
            None,
            *words[boundary : boundary + periods[-1]][::-1],
            *reversed_prefix,
        ]
        origin = len(reversed_prefix) + 1 + periods[-1]
        backward_z = z_function(backward_input, origin - periods[0] + 1)
        for period in periods:
            start, end = (
                boundary - backward_z[origin - period],
                boundary + forward_z[period],
            )
            if end - start < reach:
                continue
            prev_start, prev_end = open_fragments.get(period, (start, end))
            if prev_end < start:
                yield period, prev_start, prev_end
                prev_start = start
            open_fragments[period] = prev_start, end
    yield from ((period, start, end) for period, (start, end) in open_fragments.items())


def z_function(values: Sequence, count: int) -> list[int]:
    """Return the common prefix length of ``values`` and ``values[i:]`` for each ``0 < i < count``, in linear time."""
    size = len(values)
    lengths = [0]
    left = 0
    right = 0
    for i in range(1, min(count, size)):
        if i < right and lengths[i - left] < right - i:
            lengths.append(lengths[i - left])
            continue
        left, right = i, max(right, i)
        while right < size and values[right] == values[right - left]:
            right += 1
        lengths.append(right - left)
    return lengths


def _find_candidate_boundaries(
    seed_hashes: np.ndarray, offsets: np.ndarray, octave: Octave
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and position of each boundary whose seed recurs in its text at a period of the octave."""
    max_boundary = np.diff(offsets) - octave.low - octave.seed
    counts = np.where(
        np.diff(offsets) >= max(2 * octave.low, octave.min_length),
        max_boundary // octave.stride + 1,
        0,
    )
    text_indices = parent_indices(counts)
    boundaries = concat_ranges(np.zeros_like(counts), counts) * octave.stride
    positions = offsets[text_indices] + boundaries
    seed_matches = (
        sliding_window_view(seed_hashes, octave.low)[positions + octave.low]
        == seed_hashes[positions, None]
    )
    candidates, period_offsets = np.divmod(np.flatnonzero(seed_matches), octave.low)
    selected = candidates[
        boundaries[candidates] + period_offsets
        <= max_boundary[text_indices[candidates]]
    ]
    selected = selected[find_run_starts(selected)]
    return text_indices[selected], boundaries[selected]


def _find_primitive_periods(forward_z: list[int], low: int, seed: int) -> list[int]:
    """Return the periods ``>= low`` with at least ``seed`` matches whose repeating unit is not itself a repetition."""
    periods, min_period = [], 1
    for period in range(low, len(forward_z)):
        if forward_z[period] >= seed:
            while min_period + forward_z[min_period] < period:
                min_period += 1
            if min_period == period or period % min_period:
                periods.append(period)
    return periods
