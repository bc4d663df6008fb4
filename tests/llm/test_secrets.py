"""Tests for secret detection and redaction. All credentials in this file are fake."""

import base64
import bz2
import gzip
import lzma
import re
import zlib
from urllib.parse import quote

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from afterfill.llm import decoding
from afterfill.llm.corpus import DOCUMENT_COLUMNS
from afterfill.llm.secrets import DETECTORS, find_secrets, redact_secrets, scan_secrets
from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
)

FAKE_AWS_KEY = "AKIA" + "MADEUP0123456789"
REFERENCE_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)


def detect_secrets(text: str, decode_budget: int = 1 << 20) -> list[tuple]:
    return find_secrets(text, DETECTORS, decode_budget)


def encode_base64(data: bytes) -> str:
    return base64.b64encode(data).decode()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                "ToKen",
                "api_key",
                "ſecret",
                *"=: '\"\né",
                "AKIA",
                "ABCDEFG8",
                "0123abcd",
                "x",
            ]
        )
    )
)
def test_plaintext_findings_match_reference_rules(fragments):
    text = "".join(fragments)
    spans = sorted(
        (match.start(group), rule_index, match.end(group), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    assert [finding[:3] for finding in detect_secrets(text) if not finding[3]] == [
        (kind, start, end) for start, _, end, kind in spans
    ]


@pytest.mark.parametrize(
    "hidden, layers",
    [
        ("".join(f"%{byte:02X}" for byte in FAKE_AWS_KEY.encode()), ["url"]),
        (f"%252541{FAKE_AWS_KEY[1:]}", ["url"] * 3),
        (f"\\u0041&#75;&#x49;\\x41{FAKE_AWS_KEY[4:]}", ["unicode"]),
        (f"\uff21K\u200b{FAKE_AWS_KEY[2:]}", ["unicode"]),
        (quote(f"\uff21{FAKE_AWS_KEY[1:]}"), ["url", "unicode"]),
        (encode_base64(FAKE_AWS_KEY.encode()).rstrip("="), ["base64"]),
        (
            encode_base64(FAKE_AWS_KEY.encode("utf-16-le")).rstrip("="),
            ["base64", "unicode"],
        ),
    ],
)
def test_encoded_key_maps_to_exact_source_span(hidden, layers):
    assert detect_secrets(f"\U0001f600 é {hidden} end") == [
        ("access", 4, 4 + len(hidden), layers)
    ]


@pytest.mark.parametrize("name", ["gzip", "zlib", "bzip2", "xz", "zstd"])
def test_nested_encodings_are_fully_decoded(name):
    compress = {
        "gzip": gzip,
        "zlib": zlib,
        "bzip2": bz2,
        "xz": lzma,
        "zstd": zstandard,
    }[name].compress
    payload = encode_base64(
        compress(
            encode_base64(
                f"{generate_text(0, 200)} password = 'hunter-two'".encode()
            ).encode()
        )
    ).rstrip("=")
    url_encoded = "".join(f"%{byte:02x}" for byte in payload.encode())
    assert detect_secrets(f"see ?q={url_encoded}&x=1") == [
        ("assign", 7, 7 + len(url_encoded), ["url", "base64", name, "base64"])
    ]


def test_base64_is_decoded_across_lines_and_after_path_prefix():
    wrapped = base64.encodebytes(
        f"{'.' * 48}{FAKE_AWS_KEY}{'.' * 100}".encode()
    ).decode()
    assert detect_secrets(wrapped) == [("access", 64, 92, ["base64"])]
    assert detect_secrets(f"/v1/x/{encode_base64(FAKE_AWS_KEY.encode())}") == [
        ("access", 6, 33, ["base64"])
    ]


def test_decompression_bomb_is_reported_and_scan_continues():
    findings = detect_secrets(
        f"{encode_base64(gzip.compress(b' ' * (1 << 24)))} {encode_base64(encode_base64(encode_base64(FAKE_AWS_KEY.encode()).encode()).encode())}"
    )
    assert [kind for kind, *_ in findings] == ["opaque", "access"]


def test_decoding_terminates_on_cycle(monkeypatch):
    monkeypatch.setattr(
        decoding,
        "_decodings",
        lambda layer, _: [("mirror", layer.text[::-1], lambda *span: span)],
    )
    assert [layer.text for layer, _ in decoding.decode_layers("abc", 1 << 30)] == [
        "abc",
        "cba",
    ]


def test_benign_text_has_no_findings():
    assert (
        detect_secrets(
            f"{generate_text(0, 500)} 100%25 &#233; {encode_base64(generate_text(1, 50).encode())} token: none"
        )
        == []
    )


def test_redaction_removes_all_secrets(spark):
    private_key = f"-----BEGIN RSA PRIVATE KEY-----\n{'Made' * 16}\n{'Up' * 9}\n-----END RSA PRIVATE KEY-----"
    texts = [
        f'é token = "{"0a" * 20}" and {FAKE_AWS_KEY}.',
        f"{generate_text(0, 60_000)} {quote('secret=hunter2')}",
        private_key,
        "ok",
    ]
    redacted_df = redact_secrets(make_corpus(spark, texts))
    rows = collect_by_id(redacted_df)
    assert rows[0].text == 'é token = "[REDACTED]" and [REDACTED].' and rows[
        0
    ].n_chars == len(rows[0].text)
    assert (
        rows[1].text.endswith(" secret%3D[REDACTED]")
        and "\n[REDACTED]\n" in rows[2].text
        and rows[3].text == "ok"
    )
    assert scan_secrets(redacted_df).filter("size(findings) > 0").isEmpty()


def test_edge_case_rows_pass_through_unchanged(spark):
    docs = make_edge_case_corpus(spark)
    assert [row[:4] for row in redact_secrets(docs).collect()] == [
        row[:4] for row in docs.collect()
    ]
    empty_df = redact_secrets(make_corpus(spark, []))
    assert empty_df.isEmpty() and dict(empty_df.dtypes) == DOCUMENT_COLUMNS
