"""Detect benchmark contamination in a corpus with a single-pass Aho-Corasick scan.

Documents and benchmark items are normalized the same way: ASCII letters are lowercased, and every
non-alphanumeric ASCII character is a word separator. The automaton indexes each item's n-grams of
``window`` words; a shorter item is indexed whole. A document word is a hit if any matching n-gram covers it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import column
from lakeferry.llm.arrays import (
    unflatten_strings,
    flatten_strings,
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from lakeferry.llm.automaton import UNKNOWN, WordAutomaton
from lakeferry.llm.mapped import MemoryMappedValue
from lakeferry.llm.tasks import add_computed_columns, text_of

_NORMALIZATION_TABLE = bytes(
    code if code >= 128 or chr(code).isalnum() else 32 for code in range(256)
).lower()
_PASSAGES_TYPE = "array<struct<start: int, end: int, first_word: int, end_word: int>>"
_SCAN_SCHEMA = f"n_words long, passages {_PASSAGES_TYPE}, item_ids array<string>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    *,
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    window: int = 13,
    min_percent: int = 5,
    automaton_bytes: int = 32 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``passages``, ``item_ids`` and ``contaminated`` to every document.

    ``item_texts`` names the benchmark columns to search for, such as a question and its answer.
    ``passages`` are the maximal runs of hit words, each with end-exclusive word indices and code point
    offsets into the original text. ``item_ids`` are deduplicated and sorted as strings. A document is
    contaminated if it has at least one hit and at least ``min_percent`` percent of its words are hits.

    The automaton is about 30 times the size of its items and is stored in memory-mapped files shared by
    an executor's workers. ``automaton_bytes`` limits how much of the benchmark the driver compiles at a
    time. Larger benchmarks are split into shards, which are all matched in a single pass over the corpus.

    Texts are never truncated; a null or empty text has no words, in either input. An item with a null
    id produces hits but isn't listed, and an empty benchmark produces none. Duplicate items count once,
    duplicate documents are kept, empty input gives empty output, and the new columns overwrite any of
    the same name. Documents are not shuffled.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = documents.sparkSession
    texts = F.explode(F.array(*map(text_of, item_texts)))
    items = benchmark.select(
        column(item_id).cast("string").alias("id"), texts.alias("text")
    ).distinct()
    num_shards = max(
        1,
        math.ceil(
            (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / automaton_bytes
        ),
    )
    shards = (
        items.where(
            F.pmod(F.xxhash64("id", "text"), F.lit(num_shards)) == shard_id
        ).toArrow()
        for shard_id in range(num_shards)
    )
    shard_indexes = [
        MemoryMappedValue(spark, _WindowIndex(shard, window)) for shard in shards
    ]
    scanned = add_computed_columns(
        documents, text_of(text), _SCAN_SCHEMA, partial(_scan, shard_indexes)
    )

    hit_count = F.aggregate(
        "passages",
        F.lit(0).cast("long"),
        lambda acc, passage: acc + passage.end_word - passage.first_word,
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )
    return scanned.withColumn("n_hit", hit_count).withColumn(
        "contaminated", is_contaminated
    )


class _NormalizedWords(NamedTuple):
    """A batch's flattened, normalized words and their byte offsets in ``spaced``, the space-delimited texts."""

    spellings: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    spaced: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> _NormalizedWords:
        data, offsets = flatten_strings(texts)
        spaced = np.insert(
            np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
            offsets,
            32,
        )
        in_word = spaced != 32
        text_starts = offsets + np.arange(1, len(offsets) + 1)
        starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T + 1
        words = unflatten_strings(spaced[in_word], sizes_to_offsets(ends - starts))
        return cls(
            words,
            np.searchsorted(starts, text_starts),
            starts,
            ends,
            spaced,
            text_starts,
        )

    def in_code_points(self, byte_offsets: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``spaced`` to code point offsets in the original texts, indexed by ``texts``."""
        continuations = np.flatnonzero(self.spaced >> 6 == 0b10)
        base_offsets = self.text_starts[texts]
        return (
            byte_offsets
            - base_offsets
            - (
                continuations.searchsorted(byte_offsets)
                - continuations.searchsorted(base_offsets)
            )
        )


class _WindowIndex:
    """An n-gram index of benchmark items: the automaton, its vocabulary, and a mapping from n-grams to item ids."""

    def __init__(self, items: pa.Table, size: int) -> None:
        words = _NormalizedWords.of(items["text"])
        dict_encoded = words.spellings.dictionary_encode()
        word_counts = np.diff(words.offsets)
        window_counts = np.maximum(word_counts - size + 1, np.minimum(word_counts, 1))
        row_indices = parent_indices(window_counts)
        starts = concat_ranges(words.offsets[:-1], window_counts)
        self._vocabulary = dict_encoded.dictionary
        self._automaton = WordAutomaton(
            dict_encoded.indices.to_numpy(),
            starts,
            np.minimum(word_counts, size)[row_indices],
        )
        self._ids = pc.unique(items["id"]).drop_null().sort()
        item_indices = (
            pc.index_in(items["id"], self._ids).fill_null(-1).to_numpy()[row_indices]
        )
        self._members = np.unique(
            (self._automaton.final_states.astype(np.int64) << 32 | item_indices)[
                item_indices >= 0
            ]
        )

    def scan(
        self, words: _NormalizedWords, text_indices: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return a hit mask over the word stream and the matched item ids for each text."""
        dict_encoded = words.spellings.dictionary_encode()
        # The vocabulary may be far larger than the batch, so hash the batch's words and probe with the vocabulary.
        batch_indices = (
            pc.index_in(self._vocabulary, dict_encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        word_ids = np.full(len(dict_encoded.dictionary), UNKNOWN, np.int32)
        word_ids[batch_indices[batch_indices >= 0]] = np.flatnonzero(batch_indices >= 0)
        stream = np.insert(
            word_ids[dict_encoded.indices.to_numpy()], words.offsets[1:], UNKNOWN
        )
        match_ends, states = self._automaton.scan(stream)
        match_starts = match_ends + 1 - self._automaton.lengths[states]
        coverage = np.cumsum(
            np.bincount(match_starts, minlength=len(stream))
            - np.bincount(match_ends + 1, minlength=len(stream))
        )
        return coverage > 0, self._item_ids(
            text_indices[match_ends], states, len(words.offsets) - 1
        )

    def _item_ids(
        self, texts: np.ndarray, states: np.ndarray, num_texts: int
    ) -> pa.Array:
        matches = np.unique(texts << 32 | states)
        starts, ends = (
            self._members.searchsorted(((matches & 0xFFFFFFFF) + step) << 32)
            for step in (0, 1)
        )
        item_indices = self._members[concat_ranges(starts, ends - starts)] & 0xFFFFFFFF
        pairs = np.unique(np.repeat(matches >> 32, ends - starts) << 32 | item_indices)
        return to_list_array(
            self._ids.take(pairs & 0xFFFFFFFF),
            (pairs >> 32).searchsorted(np.arange(num_texts + 1)),
        )


def _scan(parts: list[MemoryMappedValue[_WindowIndex]], texts: pa.Array) -> dict:
    words = _NormalizedWords.of(texts)
    # The stream has an UNKNOWN sentinel after each text so that matches and passages never span two texts.
    text_indices = parent_indices(np.diff(words.offsets) + 1)
    hit_masks, shard_item_ids = zip(
        *(shard.value.scan(words, text_indices) for shard in parts)
    )
    runs = (
        np.flatnonzero(np.diff(np.any(hit_masks, axis=0), prepend=False))
        .reshape(-1, 2)
        .T
    )
    run_text_indices = text_indices[runs[0]]
    first_word, end_word = runs - run_text_indices
    char_offsets = words.in_code_points(
        np.array([words.starts[first_word], words.ends[end_word - 1]]), run_text_indices
    )
    columns = [
        *char_offsets,
        first_word - words.offsets[run_text_indices],
        end_word - words.offsets[run_text_indices],
    ]
    passages = pa.StructArray.from_arrays(
        columns, ["start", "end", "first_word", "end_word"]
    )
    return {
        "n_words": np.diff(words.offsets),
        "passages": to_list_array(
            passages, run_text_indices.searchsorted(np.arange(len(texts) + 1))
        ),
        "item_ids": [
            sorted(set().union(*id_lists))
            for id_lists in zip(*(ids.to_pylist() for ids in shard_item_ids))
        ],
    }
