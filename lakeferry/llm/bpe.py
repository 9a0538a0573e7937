"""Encode and decode text with a byte-level BPE vocabulary in ``tokenizer.json`` format."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path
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
    gather_rows,
    to_list_array,
    sizes_to_offsets,
)
from lakeferry.llm.merges import MergeTable
from lakeferry.llm.tasks import add_computed_columns, text_of
from lakeferry.llm.word_splitting import BYTE_CHARACTERS, BYTE_VALUES, WordSplitter

# Larger batches have a lower proportion of distinct words, so deduplication saves more work.
ENCODE_BATCH_BYTES = 4 << 20
# Maximum total text size of the pieces whose tokens a process caches between calls.
REMEMBERED_BYTES = 12 << 20


class _EncodedPieces(NamedTuple):
    """Distinct text pieces with their flattened token ids and per-piece offsets."""

    spellings: pa.Array = pa.array([], pa.large_string())
    tokens: np.ndarray = np.zeros(0, np.int32)
    offsets: np.ndarray = np.zeros(1, np.int64)

    def extended(
        self, pieces: pa.Array, tokens: np.ndarray, offsets: np.ndarray
    ) -> _EncodedPieces:
        offsets = np.append(self.offsets, self.offsets[-1] + offsets[1:])
        return _EncodedPieces(
            pa.concat_arrays([self.spellings, pieces]),
            np.append(self.tokens, tokens),
            offsets,
        )


class Vocabulary:
    """A parsed tokenizer definition. Unsupported settings raise ``ValueError``.

    Truncation, padding and the post-processor are ignored, so encoding never drops or adds tokens.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
        _require_supported(
            model["type"] == "BPE" and not any(map(model.get, unsupported)), "model"
        )
        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        _require_supported(
            all(char in ids and char + suffix in ids for char in BYTE_CHARACTERS),
            "alphabet",
        )
        self._byte_ids = np.array([ids[char] for char in BYTE_CHARACTERS], np.int32)
        self._final_byte_ids = np.array(
            [ids[char + suffix] for char in BYTE_CHARACTERS], np.int32
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            (ids[left], ids[right], ids[left + right]) for left, right in pairs
        )
        self._splitter = WordSplitter(config["normalizer"], config["pre_tokenizer"])
        self._remembered = {True: _EncodedPieces(), False: _EncodedPieces()}

        added_tokens = config.get("added_tokens") or []
        unsupported_options = (
            "single_word",
            "lstrip",
            "rstrip",
            *["normalized"] * bool(config["normalizer"]),
        )
        _require_supported(
            all(
                token["special"] and " " not in token["content"]
                for token in added_tokens
            ),
            "added token",
        )
        _require_supported(
            not any(
                token[option]
                for token in added_tokens
                for option in unsupported_options
            ),
            "added token",
        )
        self.special_ids: dict[str, int] = {
            token["content"]: token["id"] for token in added_tokens
        }
        self.size = max([*ids.values(), *self.special_ids.values()]) + 1

        _require_supported(
            config["decoder"] is None or config["decoder"]["type"] == "ByteLevel",
            "decoder",
        )
        self._separator = b"" if config["decoder"] else b" "
        self._spellings: list[bytes | None] = [None] * self.size
        for token, token_id in (ids | self.special_ids).items():
            is_byte_level = config["decoder"] and all(
                char in BYTE_VALUES for char in token
            )
            self._spellings[token_id] = (
                bytes(map(BYTE_VALUES.get, token)) if is_byte_level else token.encode()
            )

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(
        self, texts: pa.Array, special_tokens: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets.

        Texts are split into pieces at spaces. Each distinct uncached piece is pre-tokenized once, and BPE
        merges are applied once per distinct word in those pieces.
        """
        data, offsets = flatten_strings(texts)
        is_boundary = self._splitter.safe_cuts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = (
            unflatten_strings(data, boundaries)
            .view(pa.large_string())
            .dictionary_encode()
        )
        ids, token_offsets = gather_rows(
            *self._recall_pieces(pieces.dictionary, special_tokens),
            pieces.indices.to_numpy(),
        )
        return ids, token_offsets[np.searchsorted(boundaries, offsets)]

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        token_bytes = self._spelling_array.take(
            np.where((flat_ids >= 0) & (flat_ids < self.size), flat_ids, self.size)
        )
        offsets = sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        if token_bytes.null_count:
            offsets = sizes_to_offsets(
                token_bytes.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            token_bytes = token_bytes.drop_null()
        joined = pc.binary_join(
            to_list_array(token_bytes, offsets), pa.scalar(self._separator)
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _recall_pieces(
        self, pieces: pa.Array, special_tokens: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up cached pieces, then encode and cache the misses. On overflow, keep only this batch, if it fits."""
        cache, row_indices = self._remembered[special_tokens], np.full(len(pieces), -1)
        piece_indices = pc.index_in(cache.spellings, pieces).fill_null(-1).to_numpy()
        row_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )
        misses = np.flatnonzero(row_indices < 0)
        row_indices[misses], uncached = len(cache.spellings) + np.arange(
            len(misses)
        ), pieces.take(misses)
        cache = cache.extended(uncached, *self._encode_pieces(uncached, special_tokens))
        batch = _EncodedPieces(
            pieces, *gather_rows(cache.tokens, cache.offsets, row_indices)
        )
        within_limit = (
            candidate
            for candidate in (cache, batch)
            if candidate.spellings.nbytes <= REMEMBERED_BYTES
        )
        self._remembered[special_tokens] = next(within_limit, _EncodedPieces())
        return batch.tokens, batch.offsets

    def _encode_pieces(
        self, pieces: pa.Array, special_tokens: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces. Plain ones are split in bulk; the few others take a per-piece slow path and are appended."""
        special_strings = (
            sorted(self.special_ids, key=len, reverse=True) if special_tokens else []
        )
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, special_strings))})"
            if special_strings
            else r"(?!)"
        )
        plain_pieces = pieces.to_numpy(zero_copy_only=False).tolist()
        joined_text = "".join(plain_pieces)
        starts = sizes_to_offsets(pc.utf8_length(pieces).to_numpy())
        slow_indices = set(
            _find_matching_pieces(self._splitter.unusual, joined_text, starts)
        )
        if special_strings:
            slow_indices.update(
                _find_matching_pieces(special_pattern, joined_text, starts)
            )

        slow_words = []
        slow_ends = []
        slow_special_ids = {}
        row_indices = np.arange(len(plain_pieces))
        for piece_index in slow_indices:
            for part_index, part in enumerate(
                special_pattern.split(plain_pieces[piece_index])
            ):
                if part_index % 2:
                    slow_special_ids[len(slow_words)] = self.special_ids[part]
                slow_words += (
                    [part] if part_index % 2 else self._splitter.split_any(part)
                )
            row_indices[piece_index], plain_pieces[piece_index] = (
                len(plain_pieces) + len(slow_ends),
                "",
            )
            slow_ends.append(len(slow_words))
        words, counts = self._splitter.split_plain(plain_pieces)
        word_offsets = np.append(
            sizes_to_offsets(counts), len(words) + np.array(slow_ends, np.int64)
        )
        special_ids = {
            len(words) + position: token_id
            for position, token_id in slow_special_ids.items()
        }
        tokens, token_offsets = self._encode_words(
            pa.concat_arrays([words, pa.array(slow_words, pa.string())]), special_ids
        )
        return gather_rows(tokens, token_offsets[word_offsets], row_indices)

    def _encode_words(
        self, words: pa.Array, special_ids: dict[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to words. ``special_ids`` maps word positions to token ids that override the result."""
        dict_encoded = words.dictionary_encode()
        data, offsets = flatten_strings(dict_encoded.dictionary)
        symbols = self._byte_ids[data]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self._final_byte_ids[data[last_positions]]
        tokens, counts = self._merges.apply(symbols, offsets)
        row_indices = dict_encoded.indices.to_numpy().copy()
        row_indices[list(special_ids)] = len(counts) + np.arange(len(special_ids))
        tokens = np.append(tokens, np.array(list(special_ids.values()), np.int32))
        return gather_rows(
            tokens,
            sizes_to_offsets(np.append(counts, np.ones(len(special_ids), np.int64))),
            row_indices,
        )

    @cached_property
    def _spelling_array(self) -> pa.Array:
        return pa.array([*self._spellings, None], pa.binary())


def encode_texts(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    *,
    special_tokens: bool = True,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each row's text into a ``token_ids`` column, without a shuffle.

    With ``special_tokens``, special token strings in the text map to their ids; otherwise they are
    encoded as plain text. ``decode`` also adds the output of :func:`decode_tokens`, avoiding a second
    Python worker per task. Texts are never truncated, and null or empty texts have no tokens. Duplicate
    rows are kept, empty input gives empty output, and new columns overwrite any of the same name.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array) -> dict:
        ids = to_list_array(*broadcast_vocab.value.encode(texts, special_tokens))
        return {
            "token_ids": ids,
            "decoded": broadcast_vocab.value.decode(ids) if decode else None,
        }

    schema = "token_ids array<int>" + ", decoded string" * decode
    return add_computed_columns(
        documents, text_of(text), schema, encode_batch, ENCODE_BATCH_BYTES
    )


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, token_ids: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column using the vocabulary's decoder, or by joining tokens with spaces if it has none.

    Special tokens are kept. Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    ids = F.coalesce(column(token_ids), F.array().cast("array<int>"))
    return add_computed_columns(
        df,
        ids,
        "decoded string",
        lambda batch: {"decoded": broadcast_vocab.value.decode(batch)},
        1 << 19,
    )


def _find_matching_pieces(
    pattern: re.Pattern[str], text: str, starts: np.ndarray
) -> Iterator[int]:
    """Yield the index of each piece of ``text`` in which a match begins, given the piece offsets ``starts``."""
    position = 0
    while match := pattern.search(text, position):
        piece_index = int(np.searchsorted(starts, match.start(), "right")) - 1
        yield piece_index
        position = starts[piece_index + 1]


def _require_supported(is_supported: bool, part: str) -> None:
    if not is_supported:
        raise ValueError(f"this tokenizer's {part} isn't supported")
