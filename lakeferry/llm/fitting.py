"""Shared training utilities for the small supervised models: bounded sampling and an optimizer."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import column

_HASH_RANGE = 1 << 52


def bounded_sample(examples: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` of the already distinct ``examples`` by lowest hash, independent of partitioning."""
    columns = [column(name) for name in examples.columns]
    hash_fraction = F.pmod(F.xxhash64(*columns), F.lit(_HASH_RANGE)) / _HASH_RANGE
    # Pre-filter so that each partition doesn't send a full ``limit`` rows to the final merge.
    candidates = examples.where(hash_fraction * examples.count() < 2 * limit)
    return candidates.orderBy(hash_fraction, *columns).limit(limit)


def minimize(
    gradient: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    num_iterations: int = 200,
) -> np.ndarray:
    """Minimize with Rprop: each step size grows while its gradient keeps its sign, and halves when the sign flips."""
    params = initial_params.astype(np.float64)
    step_sizes = np.full(len(initial_params), 0.02)
    prev_signs = np.zeros(len(initial_params))
    for _ in range(num_iterations):
        signs = np.sign(gradient(params))
        agreement = signs * prev_signs
        step_sizes = np.clip(
            step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1.0),
            1e-8,
            0.5,
        )
        prev_signs = np.where(agreement < 0, 0.0, signs)
        params -= prev_signs * step_sizes
    return params


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
