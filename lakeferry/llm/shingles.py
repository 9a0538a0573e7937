"""Word shingling, circulant MinHash signatures, and exact Jaccard clustering of a bounded set of texts."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from lakeferry.llm.arrays import mix64, sizes_to_offsets, parent_indices, concat_ranges

# Log2 of the size of both permutations. Hashing into this universe preserves the similarity of much smaller sets.
UNIVERSE_BITS = 21

_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold and LSH banding parameters.

    Two texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.
    The number of bands is chosen so that a pair exactly at the threshold shares no band with a
    probability below ``miss_rate``. This false negative rate drops steeply for more similar pairs.
    """

    percent: int = 80
    words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and self.words > 0
            and self.band_rows > 0
            and 0 < self.miss_rate < 1
        ):
            raise ValueError(f"out of range: {self}")

    @property
    def bands(self) -> int:
        band_miss_rate = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate) / math.log(band_miss_rate))
            if band_miss_rate
            else 1
        )

    def reached(
        self, intersection_size: np.ndarray, total_size: np.ndarray
    ) -> np.ndarray:
        """Return whether two sets meet the Jaccard threshold, where ``total_size`` is the sum of their sizes."""
        return 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``shingle_size``-word shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. Fewer than ``shingle_size`` words form one shingle.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    is_nonempty = pc.binary_length(tokens.flatten()).to_numpy() > 0
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()[is_nonempty]
    ]
    word_counts = np.bincount(
        parent_indices(pc.list_value_length(tokens).to_numpy())[is_nonempty],
        minlength=len(texts),
    )

    padded_counts = np.maximum(word_counts, shingle_size)
    starts = sizes_to_offsets(padded_counts)[:-1]
    padded_hashes = np.zeros(padded_counts.sum(), np.uint64)
    padded_hashes[concat_ranges(starts, word_counts)] = word_hashes
    shingles = np.zeros(len(padded_hashes) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        shingles = mix64(shingles + padded_hashes[shift : shift + len(shingles)])
    ends = starts + np.where(word_counts > 0, padded_counts - shingle_size + 1, 0)
    return [
        _distinct(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def compute_minhash_signature(
    shingles: np.ndarray, length: int, seed: int = 0
) -> np.ndarray:
    """Compute the circulant MinHash signature (Li and Li, "C-MinHash", 2021) of a non-empty set.

    An initial permutation randomizes the set. Coordinate ``k`` is then its minimum under a second permutation,
    circularly shifted by ``k``. All shifts of one element are contiguous in memory and are read as one row.
    """
    initial_permutation, shifts = _generate_permutations(length, seed)
    positions = initial_permutation[
        (shingles >> np.uint64(64 - UNIVERSE_BITS)).view(np.int64)
    ]
    batch_starts = range(0, len(positions), _SHINGLE_BATCH_SIZE)
    return np.minimum.reduce(
        [
            shifts[positions[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0)
            for start in batch_starts
        ]
    )


def compute_band_keys(
    shingle_sets: list[np.ndarray], similarity: SimilarityConfig
) -> np.ndarray:
    """Return one row per set with a 64-bit LSH key for each band of its signature. Sets must be non-empty."""
    bands = similarity.bands
    rows = similarity.band_rows
    signatures = np.array(
        [
            compute_minhash_signature(shingles, bands * rows, similarity.seed)
            for shingles in shingle_sets
        ],
        np.uint64,
    )
    keys = mix64(np.arange(1, bands + 1, dtype=np.uint64))
    for coordinates in signatures.reshape(len(shingle_sets), bands, rows).transpose(
        2, 0, 1
    ):
        keys = mix64(keys + coordinates)
    return keys.view(np.int64)


def cluster_similar_sets(
    shingle_sets: list[np.ndarray],
    similarity: SimilarityConfig,
    sides: np.ndarray | None = None,
) -> np.ndarray:
    """Label each set with its connected component, linking pairs whose exact Jaccard similarity meets the threshold.

    If ``sides`` is given, only pairs from different sides are linked. Shingles unique to one set are excluded
    from comparisons, which gives an upper bound on the overlap that prunes most pairs without comparing them.
    Sets already in the same component are not compared.
    """
    sizes = np.array(list(map(len, shingle_sets)))
    labels = np.arange(len(shingle_sets))
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    shared_counts = np.bincount(
        parent_indices(sizes)[is_shared], minlength=len(shingle_sets)
    )
    shingle_ids = shingle_ids[is_shared]
    offsets = sizes_to_offsets(shared_counts)
    in_current_set = np.zeros(len(doc_freqs), bool)
    candidates = np.flatnonzero(
        similarity.reached(shared_counts, sizes + shared_counts) & (shared_counts > 0)
    )
    for i, current in enumerate(candidates[:-1]):
        others = candidates[i + 1 :]
        others = others[labels[others] != labels[current]]
        if sides is not None:
            others = others[sides[others] != sides[current]]
        others = others[
            similarity.reached(
                np.minimum(shared_counts[others], shared_counts[current]),
                sizes[others] + sizes[current],
            )
        ]
        if not len(others):
            continue
        current_shingles = shingle_ids[offsets[current] : offsets[current + 1]]
        in_current_set[current_shingles] = True
        in_intersection = in_current_set[
            shingle_ids[concat_ranges(offsets[others], shared_counts[others])]
        ]
        in_current_set[current_shingles] = False
        intersection_sizes = np.add.reduceat(
            in_intersection,
            sizes_to_offsets(shared_counts[others])[:-1],
            dtype=np.int64,
        )
        matches = others[
            similarity.reached(intersection_sizes, sizes[others] + sizes[current])
        ]
        if len(matches):
            labels[np.isin(labels, labels[matches])] = labels[current]
    return labels


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


@cache
def _generate_permutations(length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Derive both permutations from the seed alone, so they are identical across processes and NumPy versions."""

    def make_permutation(salt: int) -> np.ndarray:
        keys = np.arange(1 << UNIVERSE_BITS, dtype=np.uint64) + np.uint64(
            xxhash.xxh64_intdigest(bytes([salt]), seed)
        )
        return np.argsort(mix64(keys)).astype(np.int32)

    circulant = make_permutation(2)
    return make_permutation(1), sliding_window_view(
        np.concatenate([circulant, circulant[: length - 1]]), length
    )
