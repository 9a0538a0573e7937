"""Normalize and pre-tokenize text into the words that a byte-level BPE tokenizer merges independently."""

from __future__ import annotations

import itertools
import json
import re
import unicodedata
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

# The two standard pre-tokenization patterns: one preserves whitespace and the other drops it.
SPACED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
SPACELESS_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False}
_SPACELESS_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": SPACELESS_WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_NFC = {"type": "NFC"}
_LOWER_CASE = {"type": "Lowercase"}
# A Unicode noncharacter that delimits the text segments split in a single batch.
_END_SENTINEL = "\uffff"


def _build_byte_characters() -> list[str]:
    """Build the byte-to-character table: visible Latin-1 bytes map to themselves, the rest to U+0100 onwards."""
    fallback_codes = itertools.count(256)
    return [
        chr(code if chr(code).isprintable() and code != 32 else next(fallback_codes))
        for code in range(256)
    ]


BYTE_CHARACTERS = _build_byte_characters()
BYTE_VALUES = {character: code for code, character in enumerate(BYTE_CHARACTERS)}


class WordSplitter:
    """Pre-tokenizer with a batched fast path for standard tokenizer configurations.

    Libraries' Unicode tables disagree on newer characters. Segments containing those, and all text under
    other configurations, fall back to the reference ``tokenizers`` library, which is exact but slow.
    """

    def __init__(self, normalizer: dict | None, pre_tokenizer: dict | None) -> None:
        self._normalizing = _get_pipeline_steps(normalizer, "normalizers")
        split_steps = _get_pipeline_steps(pre_tokenizer, "pretokenizers")
        if not any(step["type"] == "ByteLevel" for step in split_steps):
            raise ValueError("only byte-level tokenizers are supported")
        model = {"type": "BPE", "vocab": {}, "merges": []}
        self._definition = json.dumps(
            {"normalizer": normalizer, "pre_tokenizer": pre_tokenizer, "model": model}
        )
        *leading_steps, last_step = split_steps
        self._pattern, supported_normalizers = None, [_NFC, _LOWER_CASE]
        if _BYTE_LEVEL.items() <= last_step.items():
            if not leading_steps and last_step.get("use_regex", True):
                self._pattern = SPACED_WORD_PATTERN
            elif leading_steps == [_SPACELESS_SPLIT] and not last_step.get(
                "use_regex", True
            ):
                self._pattern, supported_normalizers = SPACELESS_WORD_PATTERN, [
                    *supported_normalizers,
                    _COLLAPSE_SPACES,
                ]
        if not all(step in supported_normalizers for step in self._normalizing):
            self._pattern = None

    def safe_cuts(self, content: np.ndarray) -> np.ndarray:
        """Return a mask of the UTF-8 byte offsets, including the end, where splitting doesn't change the words.

        With standard configurations, it is safe to split before a space that follows a visible one- or two-byte character.
        """
        is_safe = np.zeros(len(content) + 1, bool)
        if self._pattern:
            prev_byte, lead_byte = content[1:-1], content[:-2]
            is_safe[2:-1] = (content[2:] == 32) & (
                (prev_byte > 32) & (prev_byte < 127)
                | (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
            )
        return is_safe

    @property
    def unusual(self) -> re.Pattern[str]:
        """A pattern that detects segments which must not be passed to :meth:`split_plain`."""
        return (
            _compile_newer_unicode_pattern() if self._pattern else re.compile("(?s).")
        )

    def split_plain(self, segments: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened words of all segments and the word count of each segment."""
        if not self._pattern:
            return pa.array([], pa.string()), np.zeros(len(segments), np.int64)
        text = _END_SENTINEL.join([*segments, ""])
        for step in self._normalizing:
            if step == _NFC:
                text = unicodedata.normalize("NFC", text)
            elif step == _LOWER_CASE:
                # Match per-character lowercasing by bypassing Python's special case for word-final sigma.
                text = text.replace("Σ", "σ").lower()
        words = pa.array(_compile_pattern(self._pattern).findall(text), pa.string())
        is_sentinel = pc.equal(words, _END_SENTINEL).to_numpy(zero_copy_only=False)
        return (
            words.filter(~is_sentinel),
            np.diff(np.flatnonzero(is_sentinel), prepend=-1) - 1,
        )

    def split_any(self, text: str) -> list[str]:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        words = pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(text) if normalizer else text
        )
        return [bytes(map(BYTE_VALUES.get, word)).decode() for word, _ in words]

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_str(self._definition)


def _get_pipeline_steps(config: dict | None, steps_key: str) -> list[dict]:
    return (
        []
        if config is None
        else config[steps_key] if config["type"] == "Sequence" else [config]
    )


@cache
def _compile_pattern(pattern: str) -> re.Pattern[str]:
    """Compile the pattern for the faster ``re`` module, expanding character classes into explicit ranges.

    ``_END_SENTINEL`` is excluded from every class and matches as a separate word.
    """
    bmp_chars = "".join(map(chr, range(ord(_END_SENTINEL))))

    def expand_class(class_match: re.Match[str]) -> str:
        runs = regex.finditer(class_match[0] + "+", bmp_chars)
        return (
            "["
            + "".join(f"\\u{run.start():04x}-\\u{run.end() - 1:04x}" for run in runs)
            + "]"
        )

    return re.compile(
        _END_SENTINEL + "|" + re.sub(r"\[[^]]+]|\\p\{\w}|\\[sS]", expand_class, pattern)
    )


@cache
def _compile_newer_unicode_pattern() -> re.Pattern[str]:
    """Compile a pattern matching characters outside the BMP, or added or reclassified since Unicode 3.2."""
    old_category = unicodedata.ucd_3_2_0.category
    new_category = unicodedata.category
    stable_chars = "".join(
        char
        for char in map(chr, range(0x10000))
        if old_category(char) != "Cn" and old_category(char)[0] == new_category(char)[0]
    )
    return re.compile(f"[^{re.escape(stable_chars)}]")
