"""Detect and redact credentials, including those nested in URL, Unicode, base64 and compression layers."""

from __future__ import annotations

import heapq
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import column
from lakeferry.llm.layers import MAX_WINDOW_BYTES, DecodedLayer, inner_layers
from lakeferry.llm.tasks import add_computed_columns, text_of

UNSCANNED = "unscanned"
MAX_DECODED_BYTES = 16 << 20
# An encoded span may decode to this multiple of the full text's size, in addition to the fixed budget.
MAX_EXPANSION_RATIO = 8


class Detector(NamedTuple):
    """A regex detection rule.

    The secret is the last capture group, or the whole match if the pattern has no groups. Secrets shorter
    than ``min_length`` are ignored.
    """

    kind: str
    pattern: re.Pattern[bytes]
    min_length: int


DETECTORS = (
    Detector(
        "assign",
        re.compile(
            rb"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    Detector("access", re.compile(rb"AKIA[A-Z0-9]+"), 20),
    Detector("hex", re.compile(rb"[0-9a-f]{24,}"), 24),
)

FINDING_KINDS = (*(detector.kind for detector in DETECTORS), UNSCANNED)

_FINDINGS_TYPE = "array<struct<kind: string, start: int, end: int, layers: array<string>, match_start: int>>"


class Finding(NamedTuple):
    """A secret's end-exclusive code point span in the original text, and the decoding steps that exposed it.

    The full match spans ``match_start`` to ``end``. For an assignment, it includes the key name.
    """

    kind: str
    start: int
    end: int
    layers: list[str]
    match_start: int


def scan_secrets(documents: DataFrame, text: str = "text", **limits: int) -> DataFrame:
    """Add a ``secrets`` column with each text's :class:`Finding` list, sorted by start, kind and end; no shuffle.

    Plaintext secrets have empty ``layers``. Texts are never truncated, and null or empty texts have no
    findings. Duplicate rows are preserved, empty input produces empty output, and an existing ``secrets``
    column is overwritten. See :func:`find_secrets` for the decoding ``limits``.
    """

    def scan_batch(texts: pa.Array) -> dict:
        return {
            "secrets": [
                find_secrets(content, **limits)
                for content in texts.cast(pa.binary()).to_pylist()
            ]
        }

    return add_computed_columns(
        documents, text_of(text), f"secrets {_FINDINGS_TYPE}", scan_batch
    )


def redact_secrets(
    documents: DataFrame, text: str = "text", *, mask: str = "[REDACTED]", **limits: int
) -> DataFrame:
    """Replace each finding in ``text`` with ``mask`` and add ``n_secrets``. Overlapping findings share one mask.

    Texts are never truncated, and those without findings, including nulls, are unchanged. Duplicate rows are
    preserved, empty input produces empty output, and an existing ``n_secrets`` column is overwritten.
    """
    temp_col = f"masked_{uuid.uuid4().hex}"

    def redact_batch(texts: pa.Array) -> dict:
        contents = texts.cast(pa.binary()).to_pylist()
        batch_findings = [find_secrets(content, **limits) for content in contents]
        masked = [
            _mask_findings(content.decode(), findings, mask) if findings else None
            for content, findings in zip(contents, batch_findings)
        ]
        return {temp_col: masked, "n_secrets": list(map(len, batch_findings))}

    redacted_df = add_computed_columns(
        documents, text_of(text), f"{temp_col} string, n_secrets int", redact_batch
    )
    return redacted_df.withColumn(text, F.coalesce(temp_col, column(text))).drop(
        temp_col
    )


def find_secrets(
    content: bytes,
    max_decoded_bytes: int = MAX_DECODED_BYTES,
    max_window_bytes: int = MAX_WINDOW_BYTES,
) -> list[Finding]:
    """Scan UTF-8 text for secrets, recursively decoding and scanning every nested layer.

    Layers already decoded from the same position are skipped, which breaks cycles such as an archive that
    contains itself. Decompression bombs are limited by a budget of ``max_decoded_bytes`` plus a multiple of
    the text's size; each layer costs its size in bytes plus the square of its depth. Each encoded span has
    its own budget, so a bomb does not affect findings elsewhere. Content that exceeds the budget, and archives
    that need a dictionary or a window larger than ``max_window_bytes``, are reported as ``unscanned``.
    """
    budget = max_decoded_bytes + MAX_EXPANSION_RATIO * len(content)
    budget_used = Counter()
    findings: dict[tuple[str, int, int], Finding] = {}
    # Ordered by position, so each span is fully scanned and its layers are freed before the next is decoded.
    worklist = [(0, 0, DecodedLayer(content))]
    seen = set()
    while worklist:
        *_, layer = heapq.heappop(worklist)
        for finding in _matches(layer):
            findings.setdefault(finding[:3], finding)
        for inner in inner_layers(
            layer, budget - budget_used[layer.place()], max_window_bytes
        ):
            span = inner.place()
            dedup_key = xxhash.xxh3_128_digest(inner.content), span[0], inner.complete
            if dedup_key in seen:
                continue
            seen.add(dedup_key)
            budget_used[span] += len(inner.content) + len(inner.steps()) ** 2
            if budget_used[span] > budget or not inner.complete:
                findings.setdefault(
                    (UNSCANNED, *span),
                    Finding(UNSCANNED, *span, inner.steps(), span[0]),
                )
            else:
                heapq.heappush(worklist, (span[1], len(seen), inner))
    return _to_code_point_offsets(content, list(findings.values())) if findings else []


def _matches(layer: DecodedLayer) -> Iterator[Finding]:
    """Yield the findings in this layer only, with byte offsets into the original text."""
    for kind, pattern, min_length in DETECTORS:
        for match in pattern.finditer(layer.content):
            start, end = match.span(pattern.groups)
            if end - start >= min_length:
                yield Finding(
                    kind,
                    *layer.origin(start, end),
                    layer.steps(),
                    layer.origin(*match.span())[0],
                )


def _to_code_point_offsets(content: bytes, found: list[Finding]) -> list[Finding]:
    continuation_offsets = np.flatnonzero(np.frombuffer(content, np.uint8) >> 6 == 0b10)
    offsets = np.array(
        [(finding.start, finding.end, finding.match_start) for finding in found]
    )
    offsets -= np.searchsorted(continuation_offsets, offsets)
    findings = [
        Finding(finding.kind, *row[:2], finding.layers, row[2])
        for finding, row in zip(found, offsets.tolist())
    ]
    return sorted(
        findings,
        key=lambda finding: (
            finding.start,
            FINDING_KINDS.index(finding.kind),
            finding.end,
        ),
    )


def _mask_findings(text: str, findings: list[Finding], mask: str) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            parts += text[cursor : finding.start], mask
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])
