"""Vectorized byte-pair encoding (BPE): apply ranked merge rules to a batch of words."""

from __future__ import annotations

import heapq
from collections.abc import Iterable
from functools import cached_property

import numpy as np

from lakeferry.llm.arrays import concat_ranges

# Scanning for the lowest rank is quadratic in word length, so words longer than this use a heap.
SHORT_WORD_LENGTH = 64

_NO_RANK = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules. The lowest-ranked pair is merged first, and ties go to the leftmost occurrence."""

    def __init__(self, merges: Iterable[tuple[int, int, int]]) -> None:
        """Build the table from ``merges``, which are (left, right, merged) token ids in rank order."""
        table = np.array(list(merges), np.int64).reshape(-1, 3)
        self._pairs = table[:, 0] << 32 | table[:, 1]
        self._unions = table[:, 2].astype(np.int32)
        # Open-addressing hash table with a load factor low enough that nearly every lookup takes one probe.
        self._bits = max(4, (8 * len(table)).bit_length())
        self._slot_pairs = np.full(1 << self._bits, -1, np.int64)
        self._slot_ranks = np.full(1 << self._bits, _NO_RANK, np.int32)
        for rank, (pair, slot) in enumerate(
            zip(self._pairs.tolist(), self._slots(self._pairs).tolist())
        ):
            while self._slot_pairs[slot] not in (-1, pair):
                slot = (slot + 1) % len(self._slot_pairs)
            self._slot_pairs[slot], self._slot_ranks[slot] = pair, rank

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to each word ``symbols[offsets[i]:offsets[i + 1]]``; return the tokens and per-word counts.

        Words with the same number of parts are processed together, as rows of a matrix of parts and a matrix
        of adjacent-pair ranks. Each step merges the lowest-ranked pair in every row and recomputes the two
        neighbouring ranks. The merged rows are then batched with the words that are one part shorter.
        """
        starts = offsets[:-1]
        counts = np.diff(offsets)
        tokens = symbols.astype(np.int32)
        for word_idx in np.flatnonzero(counts > SHORT_WORD_LENGTH):
            merged = self._merge_long(
                tokens[offsets[word_idx] : offsets[word_idx + 1]].tolist()
            )
            (
                tokens[starts[word_idx] : starts[word_idx] + len(merged)],
                counts[word_idx],
            ) = merged, len(merged)

        sizes = np.diff(offsets)
        max_width = int(sizes[sizes <= SHORT_WORD_LENGTH].max(initial=1))
        active_words = np.zeros(0, np.int64)
        parts = np.zeros((0, max_width), np.int32)
        ranks = np.zeros((0, max_width - 1), np.int32)
        for width in range(max_width, 1, -1):
            new_words = np.flatnonzero(sizes == width)
            new_parts = tokens[starts[new_words, None] + np.arange(width)]
            active_words = np.concatenate([active_words, new_words])
            parts = np.concatenate([parts, new_parts])
            ranks = np.concatenate(
                [ranks, self._ranks(new_parts[:, :-1], new_parts[:, 1:])]
            )
            merge_positions = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(active_words)), merge_positions]
            done = min_ranks == _NO_RANK
            (
                tokens[starts[active_words[done], None] + np.arange(width)],
                counts[active_words[done]],
            ) = (parts[done], width)
            active_words = active_words[~done]
            pending = np.flatnonzero(~done)
            parts, ranks = self._delete_boundaries(
                parts[pending],
                ranks[pending],
                merge_positions[pending],
                min_ranks[pending],
            )
        tokens[starts[active_words]], counts[active_words] = parts[:, 0], 1
        return tokens[concat_ranges(starts, counts)], counts

    def _delete_boundaries(
        self,
        parts: np.ndarray,
        ranks: np.ndarray,
        merge_positions: np.ndarray,
        min_ranks: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        before_merge = np.arange(ranks.shape[1]) < merge_positions[:, None]
        parts = np.where(before_merge, parts[:, :-1], parts[:, 1:])
        ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
        parts[np.arange(len(merge_positions)), merge_positions] = self._unions[
            min_ranks
        ]
        for boundaries in (merge_positions - 1, merge_positions):
            rows = np.flatnonzero((boundaries >= 0) & (boundaries < ranks.shape[1]))
            cols = boundaries[rows]
            ranks[rows, cols] = self._ranks(parts[rows, cols], parts[rows, cols + 1])
        return parts, ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._slots(pairs)
        stored_pairs = self._slot_pairs[slots]
        collisions = np.flatnonzero((stored_pairs != pairs) & (stored_pairs != -1))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) % len(self._slot_pairs)
            stored_pairs = self._slot_pairs[slots[collisions]]
            collisions = collisions[
                (stored_pairs != pairs[collisions]) & (stored_pairs != -1)
            ]
        return self._slot_ranks[slots].reshape(left.shape)

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return (
            pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self._bits)
        ).view(np.int64)

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _merge_long(self, parts: list[int | None]) -> list[int]:
        """Apply merges to one long word using a linked list and a min-heap. Stale heap entries are skipped."""
        end, get_rank = len(parts), self._rank_by_pair.get
        next_idx = list(range(1, end + 1))
        prev_idx = list(range(-1, end - 1))

        def rank_at(left: int) -> int | None:
            if left < 0 or parts[left] is None or next_idx[left] == end:
                return None
            return get_rank(parts[left] << 32 | parts[next_idx[left]])

        heap = [
            (rank, left) for left in range(end) if (rank := rank_at(left)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = heapq.heappop(heap)
            if rank_at(left) != rank:
                continue
            right = next_idx[left]
            parts[left], parts[right], next_idx[left] = (
                int(self._unions[rank]),
                None,
                next_idx[right],
            )
            if next_idx[left] < end:
                prev_idx[next_idx[left]] = left
            for neighbour in (prev_idx[left], left):
                if (rank := rank_at(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        return [part for part in parts if part is not None]
