import bz2
import gzip
import lzma
import re
import zlib
from base64 import b64encode, encodebytes, urlsafe_b64encode
from hashlib import sha256

import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from readtrail.llm import jobs, layers
from readtrail.llm.secret_scan import (
    Finding,
    find_secrets,
    findings_in,
    mask_secrets,
    mask_text,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, sort_rows

# Fake credentials, used only in tests.
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
PASSWORD = "password=made-up-value"

ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "escapes": lambda text: "".join(f"\\u{ord(char):04x}" for char in text),
    "entities": lambda text: "".join(f"&#{ord(char)};" for char in text),
    "wide": lambda text: "".join(
        chr(ord(char) + 0xFEE0) if "!" <= char <= "~" else char for char in text
    ),
    "base64": lambda text: b64encode(text.encode()).decode(),
    "url-safe base64": lambda text: urlsafe_b64encode(text.encode())
    .decode()
    .rstrip("="),
    "mail base64": lambda text: encodebytes(text.encode()).decode().strip(),
    **{
        module.__name__: lambda text, compress=module.compress: b64encode(
            compress(text.encode())
        ).decode()
        for module in (gzip, zlib, bz2, lzma, zstandard)
    },
}


def reference_secret_spans(text: str) -> list[tuple[str, int, int]]:
    keyword_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_pattern = (
        keyword_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    matches = [
        *(
            ("assign", match)
            for match in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(match[2]) >= 6
        ),
        *(
            ("access", match)
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 20
        ),
        *(
            ("hex", match)
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 24
        ),
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


FRAGMENTS = [
    "Token",
    "api_key",
    "ſecret",
    "=",
    ":",
    " ",
    '"',
    "AKIA",
    "ABCD1234",
    "abcdef012345",
    "😀",
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_plaintext_findings_are_leftmost_regex_matches(text):
    assert [
        finding[:3] for finding in findings_in(text) if not finding.encodings
    ] == reference_secret_spans(text)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from(list(ENCODERS)), min_size=1, max_size=3))
def test_detects_secrets_in_nested_encodings_at_original_offsets(encodings):
    encoded = ACCESS_KEY
    for encoding in encodings:
        encoded = ENCODERS[encoding](encoded)
    text = f"é😀 before {encoded} after"

    # A compressor may store short input uncompressed, producing a second finding inside the span.
    findings = [finding for finding in findings_in(text) if finding.kind == "access"]
    assert findings[0].start == 10 and all(
        finding.end <= 10 + len(encoded) for finding in findings
    )
    assert mask_text(text).startswith("é😀 before [REDACTED]") and mask_text(
        text
    ).endswith(" after")
    assert findings_in(mask_text(text)) == []


def test_findings_report_original_spans_and_encodings():
    assert findings_in("?next=%C3%A9&password%3Dabc%64ef&x") == [
        Finding("assign", 13, 32, ["url"])
    ]
    assert findings_in("pass​word=abcdef!") == [Finding("assign", 0, 16, ["unicode"])]
    encoded = b64encode(f"ééé{PASSWORD}; more".encode()).decode()
    assert findings_in(f"see /d/{encoded}") == [Finding("assign", 15, 45, ["base64"])]
    compressed = ENCODERS["url"](ENCODERS["gzip"](PASSWORD))
    assert [finding.encodings for finding in findings_in(compressed)] == [
        ["url", "base64", "gzip"]
    ]


def test_reports_separate_span_for_each_secret_in_large_attachment():
    text = ENCODERS["mail base64"](f"é {ACCESS_KEY} and so" * 20_000)
    spans = [
        text[finding.start : finding.end].replace("\n", "")
        for finding in findings_in(text)
    ]
    assert spans == [ENCODERS["base64"](f"{ACCESS_KEY} ")[:27]] * 20_000


def test_benign_and_malformed_encodings_have_no_findings():
    malformed = b64encode(b"\x1f\x8b\x08 is not followed by a stream").decode()
    benign = ENCODERS["gzip"](random_text(1, 50))
    assert (
        findings_in(f"100%zz %ff \\ud800 &#9999999; \\U7fffffff {malformed} {benign}")
        == []
    )


def test_decoding_terminates_when_layer_decompresses_to_itself(monkeypatch):
    monkeypatch.setitem(
        layers._DECOMPRESSORS, "gzip", lambda data, max_bytes: bytes(data)
    )
    text = b64encode(b"\x1f\x8b\x08 " + PASSWORD.encode()).decode()

    assert len(list(layers.decode_layers(text))) < 10


def test_decompression_bomb_is_reported_as_opaque():
    bomb = b64encode(zstandard.compress("é".encode() * 25_000_000)).decode()
    assert [finding.kind for finding in findings_in(f"{bomb} {PASSWORD}")] == [
        "opaque",
        "assign",
    ]


def test_scans_and_masks_edge_case_rows(spark):
    long_text = random_text(1, 200_000)
    secret_rows = [
        (None, f"a {PASSWORD} b"),
        (50, ACCESS_KEY),
        (50, ACCESS_KEY),
        (51, f"{long_text} {ACCESS_KEY}"),
    ]
    masked_rows = [
        (None, "a [REDACTED] b"),
        (50, "[REDACTED]"),
        (50, "[REDACTED]"),
        (51, f"{long_text} [REDACTED]"),
    ]
    docs_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), *secret_rows], clashing=True
    )

    counts_df = find_secrets(docs_df).selectExpr("doc_id", "size(findings)")
    expected_counts = [
        *((doc_id, 0) for doc_id in range(len(EDGE_CASE_TEXTS))),
        *((doc_id, 1) for doc_id, _ in secret_rows),
    ]
    assert sort_rows(counts_df) == sort_rows(expected_counts)
    expected_masked_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), *masked_rows], clashing=True
    )
    assert sort_rows(mask_secrets(docs_df)) == sort_rows(expected_masked_df)
    assert find_secrets(mask_secrets(documents(spark, []))).collect() == []


def test_report_separates_plaintext_and_encoded_secrets(spark, tmp_path):
    text = f"😀 token: {'ab12' * 6} {ENCODERS['url'](ACCESS_KEY)}"
    documents(spark, [(1, text), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    plaintext_spans = "assign:2:33,hex:9:33"
    assert sort_rows(jobs.document_secrets(spark, str(tmp_path))) == [
        (
            1,
            1,
            0,
            1,
            sha256(plaintext_spans.encode()).hexdigest(),
            f"{plaintext_spans},access:34:94",
        ),
        (2, 0, 0, 0, sha256().hexdigest(), ""),
    ]
