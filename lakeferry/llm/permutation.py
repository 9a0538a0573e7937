"""A keyed pseudorandom permutation of ``range(size)`` that any task can evaluate without a lookup table."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np

from lakeferry.llm.arrays import mix64

ROUNDS = 8


class FeistelPermutation:
    """A balanced Feistel network over the next power of four, reapplied until the result is in range (cycle walking).

    The domain is at most four times ``size``, so cycle walking takes few iterations on average.
    """

    def __init__(self, size: int, key: str) -> None:
        self.size = size
        self._half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
        self._keys = np.frombuffer(
            hashlib.blake2b(key.encode(), digest_size=8 * ROUNDS).digest(), "<u8"
        )

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, lambda values: self._network(values, self._keys))

    def backward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(
            indices, lambda values: self._network(values, self._keys[::-1])
        )

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Apply the Feistel rounds. The output halves are swapped, so reversing the round keys gives the inverse."""
        mask = (np.uint64(1) << self._half) - np.uint64(1)
        left, right = values >> self._half, values & mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right + key) & mask)
        return right << self._half | left

    def _walk(
        self, indices: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.array(indices, np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers below {self.size} have a place")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
