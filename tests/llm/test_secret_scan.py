"""Tests for secret scanning and redaction. All credentials are fake."""

import base64
import bz2
import gzip
import hashlib
import io
import json
import lzma
import re
import zipfile
import zlib
from unittest.mock import patch
from urllib.parse import quote, quote_plus

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from lakeferry.llm import layers, secret_scan
from lakeferry.llm.layers import DecodedLayer
from lakeferry.llm.secret_scan import (
    UNSCANNED,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from lakeferry.llm.tables import read_table
from tests.llm.support import documents, collect_ordered_column

SECRET = b"my password = 'Tr0ub4dor' ok"


def build_zip_archive(*contents):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for i, content in enumerate(contents):
            archive.writestr(zipfile.ZipInfo(f"{i}.env"), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


ENCODERS = {
    "form": lambda content: quote_plus(content).encode(),
    "url": lambda content: "".join(f"%{code:02x}" for code in content).encode(),
    "base64": base64.b64encode,
    "url-safe base64": lambda content: base64.urlsafe_b64encode(content).rstrip(b"="),
    "wrapped base64": lambda content: base64.encodebytes(b"." * 50 + content).strip(),
    "wrapped base64 in JSON": lambda content: json.dumps(
        base64.encodebytes(b"." * 50 + content).decode()
    ).encode(),
    "escapes": lambda content: "".join(f"\\u{code:04x}" for code in content).encode(),
    "entities": lambda content: "".join(f"&#{code};" for code in content).encode(),
    "full width": lambda content: "".join(
        chr(code + 0xFEE0 * (code > 32)) for code in content
    ).encode(),
    "zero width": lambda content: "\u200b".join(content.decode()).encode(),
    "utf-16": lambda content: base64.b64encode(content.decode().encode("utf-16-le")),
    "gzip": lambda content: base64.b64encode(gzip.compress(content, mtime=0)),
    "zlib": lambda content: quote(zlib.compress(content)).encode(),
    "zstd": lambda content: base64.b64encode(zstandard.compress(content)),
    "bzip2": lambda content: base64.b64encode(bz2.compress(content)),
    "xz": lambda content: base64.b64encode(lzma.compress(content)),
    "zip": lambda content: base64.b64encode(
        build_zip_archive(b"nothing here", content)
    ),
}


def find_plaintext_secrets(text, group=2):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    findings = [
        (*match.span(group), "assign")
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    findings += [
        (*match.span(), "access")
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    findings += [
        (*match.span(), "hex")
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(findings)


TEXT_FRAGMENTS = [
    "Token",
    "api_key",
    "ſecret",
    "=",
    ": ",
    "'",
    "AKIA",
    "ABCDEFGH",
    "0123456789ab",
    *"é😀 ",
    "%3D",
    '\\"',
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_plaintext_findings_match_reference_patterns(text):
    findings = [
        (finding.start, finding.end, finding.kind)
        for finding in find_secrets(text.encode())
        if not finding.layers
    ]
    assert sorted(findings) == find_plaintext_secrets(text)


@pytest.mark.parametrize("outer", ENCODERS)
def test_double_encoded_secret_is_detected_and_fully_redacted(outer):
    for inner in ENCODERS:
        if inner in ("full width", "zero width") and outer in (
            "escapes",
            "entities",
            "full width",
        ):
            continue
        payload = ENCODERS[outer](ENCODERS[inner](SECRET)).decode()
        text = f"é😀 {payload} end"
        findings = [
            finding
            for finding in find_secrets(text.encode())
            if finding.kind == "assign"
        ]
        assert findings and all(
            3 <= finding.start < finding.end <= 3 + len(payload) for finding in findings
        ), inner
        redacted_text = text[: findings[0].start] + "[]" + text[findings[0].end :]
        assert not [
            finding
            for finding in find_secrets(redacted_text.encode())
            if finding.kind == "assign"
        ], inner


def test_decoded_span_maps_to_exact_source_offsets():
    text = "é ?x=1&token%253D%2541bc%44efg&y=2"
    *_, deepest_finding = sorted(
        find_secrets(text.encode()), key=lambda finding: len(finding.layers)
    )
    assert (
        text[deepest_finding.start : deepest_finding.end],
        deepest_finding.layers,
    ) == ("%2541bc%44efg", ["url", "url"])


@given(
    st.lists(
        st.sampled_from(
            [
                *TEXT_FRAGMENTS,
                " the ",
                " token ",
                "abcdefg",
                "%2520",
                "&#58;",
                "＝",
                "\n",
            ]
        ),
        max_size=30,
    )
)
def test_segmented_unescaping_matches_full_text_unescaping(fragments):
    content = "".join(fragments).encode()
    with patch.object(layers, "_GAP", re.compile(rb"(?!)")):
        expected = find_secrets(content)
    assert [finding[:3] for finding in find_secrets(content)] == [
        finding[:3] for finding in expected
    ]


@pytest.mark.parametrize("words", ["plain words here ", "普通的文字"])
def test_deep_nesting_decodes_only_the_affected_segment_of_long_text(words):
    padding, nested_secret = words * 20_000, f"token&{'amp;' * 40}#61;abcdefg"
    text = f"{padding} {nested_secret} {padding}"
    [finding] = find_secrets(text.encode(), max_decoded_bytes=0)
    assert (finding.kind, text[finding.start : finding.end], len(finding.layers)) == (
        "assign",
        "abcdefg",
        41,
    )


def test_detects_base64_secret_at_any_alignment():
    for prefix in ("", "a", "a/", "ab/"):
        assert find_secrets(prefix.encode() + base64.b64encode(SECRET))


@pytest.mark.parametrize(
    "compress",
    [
        gzip.compress,
        zlib.compress,
        lzma.compress,
        zstandard.ZstdCompressor(write_checksum=True).compress,
    ],
)
def test_detects_secret_in_archive_with_invalid_checksum(compress):
    # The last byte is corrupted on purpose.
    *leading_bytes, last_byte = compress(b"ab" * 100 + SECRET)
    findings = find_secrets(base64.b64encode(bytes([*leading_bytes, last_byte ^ 1])))
    assert any(
        finding.kind == "assign" and len(finding.layers) == 2 for finding in findings
    )


def test_scan_terminates_when_layer_decodes_to_itself(monkeypatch):
    def identity_decoder(layer, *limits):
        yield DecodedLayer(layer.content, "gzip", layer, [0], [0], [len(layer.content)])

    monkeypatch.setattr(secret_scan, "inner_layers", identity_decoder)
    assert {finding.kind for finding in find_secrets(SECRET)} == {"assign"}


def test_decompression_bomb_is_reported_as_unscanned():
    bomb = base64.b64encode(gzip.compress(b" " * 5_000_000 + SECRET))
    assert [
        finding.kind for finding in find_secrets(bomb, max_decoded_bytes=10_000)
    ] == [UNSCANNED]
    assert [finding.kind for finding in find_secrets(bomb)] == ["assign"]


def wide_zstd(content):
    compressor = zstandard.ZstdCompressor(
        compression_params=zstandard.ZstdCompressionParameters(window_log=28)
    )
    compressor = compressor.compressobj()
    return compressor.compress(content) + compressor.flush()


def wide_xz(content):
    return lzma.compress(
        content, filters=[{"id": lzma.FILTER_LZMA2, "preset": 0, "dict_size": 1 << 28}]
    )


@pytest.mark.parametrize("compress", [wide_zstd, wide_xz])
def test_large_window_archive_is_scanned_or_reported_as_unscanned(compress):
    payload = base64.b64encode(compress(b"ab" * 100 + SECRET))
    assert any(
        finding.kind == "assign" and len(finding.layers) == 2
        for finding in find_secrets(payload)
    )
    assert UNSCANNED in {
        finding.kind for finding in find_secrets(payload, max_window_bytes=1 << 20)
    }


def test_decompression_bomb_does_not_affect_other_findings():
    bomb = base64.b64encode(gzip.compress(b" " * 20_000_000))
    for encoded_secret in (
        quote(quote(quote(SECRET))).encode(),
        ENCODERS["gzip"](ENCODERS["zlib"](SECRET)),
    ):
        *other_findings, bomb_finding = find_secrets(encoded_secret + b" " + bomb)
        assert (
            other_findings == find_secrets(encoded_secret) != []
            and bomb_finding.kind == UNSCANNED
        )


def test_excessive_nesting_reports_only_the_affected_segment_as_unscanned():
    padding = "plain words here " * 100
    nested_entity = f"&{'amp;' * 3000}"
    [finding] = find_secrets(f"{padding}{nested_entity} {padding}".encode())
    assert (
        finding.kind == UNSCANNED
        and 100 < len(finding.layers) < 500
        and finding.end - finding.start < len(nested_entity) + 30
    )


def test_archive_members_share_one_decompression_budget():
    archive = DecodedLayer(
        build_zip_archive(*[b" " * 1_000_000] * 50), "base64", DecodedLayer(b"")
    )
    member_sizes = [
        len(layer.content)
        for layer in layers.inner_layers(archive, 2_000_000)
        if layer.step == "zip"
    ]
    assert len(member_sizes) == 50 and sum(member_sizes) < 5_000_000


def test_redaction_merges_overlapping_spans_and_preserves_clean_texts(spark):
    long_text = "word " * 400_000
    texts = [
        None,
        "",
        "nothing",
        f"é token={'a1' * 12}-x, AKIA{'Z' * 16}",
        long_text + "passwd: hunter22",
    ]
    redacted_df = redact_secrets(documents(spark, texts))
    assert collect_ordered_column(redacted_df, "text") == [
        *texts[:3],
        "é token=[REDACTED], [REDACTED]",
        long_text + "passwd: [REDACTED]",
    ]
    assert collect_ordered_column(redacted_df, "n_secrets") == [0, 0, 0, 3, 1]
    assert collect_ordered_column(scan_secrets(redacted_df), "secrets") == [[]] * 5
