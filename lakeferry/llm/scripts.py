"""Tokenize texts into single-script words and compute hashed features for each word."""

from __future__ import annotations

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np

from lakeferry.llm.arrays import mix64, sizes_to_offsets

FEATURE_BITS = 18

# Code point ranges of the Unicode blocks of each script. Japanese words mix kana and Han, which count as two scripts.
SCRIPT_RANGES = {
    "latin": [
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "gurmukhi": [(0x0A00, 0x0A7F)],
    "gujarati": [(0x0A80, 0x0AFF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "telugu": [(0x0C00, 0x0C7F)],
    "kannada": [(0x0C80, 0x0CFF)],
    "malayalam": [(0x0D00, 0x0D7F)],
    "sinhala": [(0x0D80, 0x0DFF)],
    "thai": [(0x0E00, 0x0E7F)],
    "lao": [(0x0E80, 0x0EFF)],
    "tibetan": [(0x0F00, 0x0FFF)],
    "myanmar": [(0x1000, 0x109F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "ethiopic": [(0x1200, 0x139F)],
    "khmer": [(0x1780, 0x17FF)],
    "kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Script id 0 is reserved for non-word characters, and the last id for letters outside all listed ranges.
SCRIPT_COUNT = len(SCRIPT_RANGES) + 2

_MAX_LETTER_CODE_POINT = 0x323AF
_LOOKAHEAD = 1024


class Words(NamedTuple):
    """Parallel arrays with each word's source text index, span in code points, script id and letter count."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    letters: np.ndarray


class Features(NamedTuple):
    """Unigram and centred trigram hashes per word character, plus each word's hash and offset into those arrays."""

    characters: np.ndarray
    trigrams: np.ndarray
    words: np.ndarray
    offsets: np.ndarray


def extract_words(texts: list[str]) -> tuple[Words, Features]:
    """Extract words (runs of letters and marks of one script) and their case-insensitive features."""
    lowercase_table, script_table, is_letter = _build_character_tables()
    code_points = np.frombuffer(
        "\0".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    scripts = script_table.take(code_points, mode="clip")
    lowercased = lowercase_table.take(code_points, mode="clip")
    boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
    start_indices = np.flatnonzero(scripts[boundaries])
    starts = boundaries[start_indices]
    ends = boundaries[start_indices + 1]
    in_word = scripts[1:-1] > 0
    offsets = sizes_to_offsets(ends - starts)[:-1]

    char_hashes = lowercased * np.uint32(0x9E3779B1)
    trigram_hashes = (
        lowercased[:-2] * np.uint32(0x85EBCA6B)
        + char_hashes[1:-1]
        + lowercased[2:] * np.uint32(0xC2B2AE35)
    )
    trigram_hashes = trigram_hashes[in_word]
    trigram_hashes = (trigram_hashes ^ (trigram_hashes >> np.uint32(15))) * np.uint32(
        0x27D4EB2F
    )
    word_hashes = mix64(np.add.reduceat(trigram_hashes, offsets, dtype=np.uint64))
    shift = 32 - FEATURE_BITS
    feature_ids = (
        char_hashes[1:-1][in_word] >> np.uint32(shift),
        trigram_hashes >> np.uint32(shift),
        word_hashes >> np.uint64(32 + shift),
    )

    text_starts = (
        sizes_to_offsets(np.array([len(text) + 1 for text in texts], np.int64)) + 1
    )
    text_indices = np.searchsorted(text_starts, starts, "right") - 1
    letter_counts = np.add.reduceat(
        is_letter.take(code_points[1:-1][in_word], mode="clip"), offsets, dtype=np.int32
    )
    span_bounds = (
        (positions - text_starts[text_indices]).astype(np.int32)
        for positions in (starts, ends)
    )
    words = Words(
        text_indices.astype(np.int32), *span_bounds, scripts[starts], letter_counts
    )
    return words, Features(*(ids.astype(np.intp) for ids in feature_ids), offsets)


def next_word_boundary(text: str, position: int) -> int:
    """Return the first index at or after ``position`` that is not inside a word. ``position`` must be positive."""
    _, script_table, _ = _build_character_tables()
    while position < len(text):
        code_points = np.frombuffer(
            text[position - 1 : position + _LOOKAHEAD].encode("utf-32-le"), np.uint32
        )
        scripts = script_table.take(code_points, mode="clip")
        boundaries = np.flatnonzero((scripts[1:] != scripts[:-1]) | (scripts[1:] == 0))
        if len(boundaries):
            return position + int(boundaries[0])
        position += _LOOKAHEAD
    return len(text)


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lowercase, script id and is-letter lookup tables by code point. The last entry covers all higher ones."""
    characters = list(map(chr, range(_MAX_LETTER_CODE_POINT + 2)))
    categories = np.array([unicodedata.category(char)[0] for char in characters])
    scripts = np.full(len(characters), SCRIPT_COUNT - 1, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in blocks:
            scripts[first : last + 1] = script_id
    scripts[(categories != "L") & (categories != "M")] = 0
    lowercase = np.array([ord(char.lower()[0]) for char in characters], np.uint32)
    return np.where(scripts > 0, lowercase, np.uint32(0)), scripts, categories == "L"
