"""Decode one layer of encoding at a time, tracking the source offsets of each decoded byte."""

from __future__ import annotations

import binascii
import bz2
import lzma
import re
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from html.entities import html5

import numpy as np
import zstandard

_ESCAPE = re.compile(
    rb"%(?P<url>[0-9A-Fa-f]{2})"
    rb"|\\x(?P<byte>[0-9A-Fa-f]{2})"
    rb"|(?:\\u|%u)(?P<unit>[0-9A-Fa-f]{4})|\\U(?P<wide>000[0-9A-Fa-f]{5})|&\#[xX](?P<hex>[0-9A-Fa-f]{1,5});"
    rb"|&\#(?P<decimal>[0-9]{1,6});"
    rb"|&(?P<entity>[a-z]{2,8};)"
    rb"|\\(?P<quoted>[\"'/\\nrt])"
    # Full-width forms of ASCII, then invisible characters: NUL, soft hyphen and zero-width characters.
    rb"|\xef(?P<full_width>\xbc[\x81-\xbf]|\xbd[\x80-\x9e])"
    rb"|\x00|\xc2\xad|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf"
)
_ESCAPE_LEAD_BYTES = b"%\\&\x00\xc2\xe2\xef"
_CONTROL_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t"}
# Form encoding writes a space as "+", so a plus next to a URL escape is decoded both ways.
_FORM_SPACE = re.compile(rb"\+%[0-9A-Fa-f]{2}|%[0-9A-Fa-f]{2}\+")
# Safe split points: no escape, encoded run or secret spans two plain words, or a character that can't start an escape.
# The pattern is symmetric, so it also works on reversed bytes.
_GAP = re.compile(rb"\s[A-Za-z]++ [A-Za-z]++\s|[\xc3-\xe1\xe3-\xee\xf0-\xf4]")

# The shortest secret takes 16 base64 characters. A run continues across a line break after a full line, as in MIME.
_BASE64 = re.compile(rb"[\w+/-]{16,}+(?:(?<=[\w+/-]{60})\r?\n[\w+/-]++)*+")
_URLSAFE_TO_STANDARD_BASE64 = bytes.maketrans(b"-_", b"+/")

# Magic bytes of each compression format; for zip, the fixed header of a deflated member.
_ARCHIVE = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<zstd>\x28\xb5\x2f\xfd)"
    rb"|(?P<bzip2>BZh[1-9]1AY)|(?P<xz>\xfd7zXZ\x00)|(?P<zip>PK\x03\x04(?s:.{4}\x08\x00.{20}))"
)
# The largest window size zstd supports. A window only uses memory as output fills it.
MAX_WINDOW_BYTES = 1 << 31
_DECOMPRESSORS = {
    "gzip": lambda max_window: zlib.decompressobj(zlib.MAX_WBITS | 16),
    "zlib": lambda max_window: zlib.decompressobj(),
    "zstd": lambda max_window: zstandard.ZstdDecompressor(
        max_window_size=min(max_window, MAX_WINDOW_BYTES)
    ).decompressobj(),
    "bzip2": lambda max_window: bz2.BZ2Decompressor(),
    "xz": lambda max_window: lzma.LZMADecompressor(memlimit=max_window),
    "zip": lambda max_window: zlib.decompressobj(-zlib.MAX_WBITS),
}
_DECOMPRESSION_ERRORS = (
    zlib.error,
    zstandard.ZstdError,
    lzma.LZMAError,
    OSError,
    EOFError,
    MemoryError,
)
# Matches errors where the archive may be valid, but the decoder lacks the memory or dictionary it needs.
_MEMORY_LIMIT_ERROR = re.compile("memory|dictionary", re.IGNORECASE)
# Input is fed in small chunks so that even a decompression bomb can't overshoot the output limit by much.
_COMPRESSED_CHUNK_BYTES = 32

# ASCII, its full-width forms and zero-width characters, as little-endian UTF-16.
_UTF16 = re.compile(rb"(?:[\x09-\x7e]\x00|[\x01-\x5e]\xff|[\x0b-\x0d]\x20){12,}")
# Decoded bytes are only scanned if they contain an archive or twelve consecutive text characters.
_TEXT = rb"(?:[\t-\r\x20-\x7e]|[\xc2\xe2\xef][\x80-\xbf]{1,2}){12}"
_TEXT_OR_ARCHIVE = re.compile(b"|".join([_TEXT, _UTF16.pattern, _ARCHIVE.pattern]))


@dataclass(frozen=True)
class DecodedLayer:
    """Bytes decoded from ``parent`` by ``step``, with a per-segment mapping to source offsets.

    Segment ``i`` begins at ``starts[i]`` in this layer and comes from ``sources[i]:source_ends[i]`` in the
    parent. If both have the same length the segment was copied; otherwise each of its bytes maps to the
    whole source range. ``complete`` is false if the source was only partially decoded.
    """

    content: bytes
    step: str = ""
    parent: DecodedLayer | None = None
    starts: np.ndarray | None = None
    sources: np.ndarray | None = None
    source_ends: np.ndarray | None = None
    complete: bool = True

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """Return the byte range in the outermost layer from which ``content[start:end]`` was decoded."""
        layer = self
        while layer.parent is not None:
            start = layer._source(start)[0]
            end = layer._source(end - 1)[1]
            layer = layer.parent
        return start, end

    def place(self) -> tuple[int, int]:
        """Return the :meth:`origin` of the whole layer."""
        return self.origin(0, max(len(self.content), 1))

    def steps(self) -> list[str]:
        """Return the decoding steps that produced this layer, outermost first."""
        layer, steps = self, []
        while layer.parent is not None:
            steps.append(layer.step)
            layer = layer.parent
        return steps[::-1]

    def _source(self, position: int) -> tuple[int, int]:
        segment = int(np.searchsorted(self.starts, position, "right")) - 1
        start = int(self.starts[segment])
        source_start = int(self.sources[segment])
        source_end = int(self.source_ends[segment])
        end = (
            self.starts[segment + 1]
            if segment + 1 < len(self.starts)
            else len(self.content)
        )
        if self.step in ("url", "unicode") and end - start == source_end - source_start:
            return source_start + position - start, source_start + position - start + 1
        return source_start, source_end


def inner_layers(
    layer: DecodedLayer, max_bytes: int, max_window: int = MAX_WINDOW_BYTES
) -> Iterator[DecodedLayer]:
    """Yield every layer produced by one more decoding step. Decompression stops shortly after ``max_bytes``."""
    for start, end in _find_escaped_spans(layer):
        yield from _unescape_span(layer, start, end)
        if _FORM_SPACE.search(layer.content, start, end):
            yield from _unescape_span(layer, start, end, plus=b" ")
    yield from _decode_base64_runs(layer)
    if layer.parent is not None:
        yield from _decode_utf16_runs(layer)
        yield from _extract_archives(layer, max_bytes, max_window)


def _find_escaped_spans(layer: DecodedLayer) -> Iterator[tuple[int, int]]:
    """Yield the spans to unescape, each as a unit, since a key and its value may be escaped differently.

    In the original text, spans run between ``_GAP`` matches, so deep nesting only reprocesses its own span
    and the surrounding prose is scanned once. A decoded layer may be binary, where gaps are meaningless,
    so it is treated as a single span.
    """
    content, size = layer.content, len(layer.content)
    if not any(lead_byte in content for lead_byte in _ESCAPE_LEAD_BYTES):
        return
    if layer.parent is not None:
        yield 0, size
        return
    reversed_content, end = content[::-1], 0
    while escape := _ESCAPE.search(content, end):
        gap_before = _GAP.search(reversed_content, size - escape.start())
        gap_after = _GAP.search(content, escape.end())
        end = gap_after.end() if gap_after else size
        yield size - gap_before.end() if gap_before else 0, end


def _unescape_span(
    layer: DecodedLayer, start: int, end: int, plus: bytes = b"+"
) -> Iterator[DecodedLayer]:
    content = layer.content
    segments = []
    source_offsets = [start]
    step = "unicode"
    for escape in _ESCAPE.finditer(content, start, end):
        segments += content[source_offsets[-1] : escape.start()].replace(
            b"+", plus
        ), _decode_escape(escape)
        source_offsets += escape.span()
        step = "url" if escape.lastgroup == "url" else step
    segments.append(content[source_offsets[-1] : end].replace(b"+", plus))
    decoded = b"".join(segments)
    if decoded and decoded != content[start:end]:
        sizes = np.fromiter(map(len, segments), np.int64)
        bounds = np.array([*source_offsets, end])
        non_empty = sizes > 0
        yield DecodedLayer(
            decoded,
            step,
            layer,
            (np.cumsum(sizes) - sizes)[non_empty],
            bounds[:-1][non_empty],
            bounds[1:][non_empty],
        )


def _decode_escape(escape: re.Match[bytes]) -> bytes:
    kind = escape.lastgroup
    if kind is None:
        return b""
    value = escape[kind]
    if kind in ("url", "byte"):
        return bytes([int(value, 16)])
    if kind == "quoted":
        return _CONTROL_ESCAPES.get(value, value)
    if kind == "entity":
        return html5.get(value.decode(), escape[0].decode()).encode()
    if kind == "full_width":
        return bytes([ord(escape[0].decode()) - 0xFEE0])
    return chr(int(value, 10 if kind == "decimal" else 16)).encode(errors="replace")


def _decode_base64_runs(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    """Yield each base64 run that decodes to text or an archive.

    All four alignments are tried, since unrelated characters may precede the payload.
    """
    for run in _BASE64.finditer(layer.content):
        encoded = run[0].translate(_URLSAFE_TO_STANDARD_BASE64, b"\r\n")
        for alignment in range(min(4, len(encoded) - 15)):
            usable_end = len(encoded) - ((len(encoded) - alignment) % 4 == 1)
            decoded = binascii.a2b_base64(encoded[alignment:usable_end] + b"==")
            if _TEXT_OR_ARCHIVE.search(decoded):
                source_offsets = (
                    np.flatnonzero(np.frombuffer(run[0], np.uint8) > 13)[
                        alignment:usable_end
                    ]
                    + run.start()
                )
                group_starts = np.arange(0, len(source_offsets), 4)
                source_ends = (
                    source_offsets[
                        np.minimum(group_starts + 3, len(source_offsets) - 1)
                    ]
                    + 1
                )
                yield DecodedLayer(
                    decoded,
                    "base64",
                    layer,
                    group_starts // 4 * 3,
                    source_offsets[group_starts],
                    source_ends,
                )


def _decode_utf16_runs(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    for run in _UTF16.finditer(layer.content):
        yield _build_single_segment_layer(
            run[0].decode("utf-16-le").encode(), "utf-16", layer, *run.span()
        )


def _extract_archives(
    layer: DecodedLayer, max_bytes: int, max_window: int
) -> Iterator[DecodedLayer]:
    """Yield each archive's content. Once the shared ``max_bytes`` soft limit is exceeded, each yields only a prefix."""
    for header in _ARCHIVE.finditer(layer.content):
        kind, start = header.lastgroup, header.start()
        if kind == "zip":
            start = header.end() + sum(struct.unpack("<HH", header[0][-4:]))
        decoded, end, complete = _decompress(
            kind, layer.content, start, max(max_bytes, 0), max_window
        )
        if decoded or not complete:
            max_bytes -= len(decoded)
            yield _build_single_segment_layer(
                decoded, kind, layer, header.start(), end, complete
            )


def _decompress(
    kind: str,
    content: bytes,
    start: int,
    max_bytes: int,
    max_window: int,
    chunk_size: int = _COMPRESSED_CHUNK_BYTES,
) -> tuple[bytes, int, bool]:
    """Return the content of the archive at ``start``, its end offset, and whether all recoverable data was read.

    A truncated or corrupt archive ends at the last chunk that produced output.
    """
    decompressor = _DECOMPRESSORS[kind](max_window)
    decoded = bytearray()
    end = start
    for chunk_start in range(start, len(content), chunk_size):
        chunk_end = min(chunk_start + chunk_size, len(content))
        try:
            output = decompressor.decompress(content[chunk_start:chunk_end])
        except _DECOMPRESSION_ERRORS as error:
            if _MEMORY_LIMIT_ERROR.search(repr(error)):
                return bytes(decoded), len(content), False
            # A failed chunk produces no output, so retry byte by byte to recover everything before the corruption.
            if chunk_size > 1:
                return _decompress(kind, content, start, max_bytes, max_window, 1)
            break
        decoded += output
        end = chunk_end if output else end
        if decompressor.eof:
            return bytes(decoded), chunk_end - len(decompressor.unused_data), True
        if len(decoded) > max_bytes:
            return bytes(decoded), len(content), False
    return bytes(decoded), end, True


def _build_single_segment_layer(
    content: bytes,
    step: str,
    parent: DecodedLayer,
    start: int,
    end: int,
    complete: bool = True,
) -> DecodedLayer:
    """Build a layer with one segment, for content whose bytes can't be mapped to individual source offsets."""
    return DecodedLayer(
        content, step, parent, *np.array([[0], [start], [end]]), complete
    )
