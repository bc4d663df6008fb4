"""Detect and redact credentials, including those nested in URL, Unicode, base64 or compression layers at any depth.

Each text is decoded with a worklist until no new layers appear. Every layer is scanned, and findings are mapped back
to code point offsets in the original text. Rows are processed independently, so no shuffle is needed.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from afterfill.llm.batches import slice_batches
from afterfill.llm.corpus import documents, replace_text
from afterfill.llm.decoding import decode_layers

# Finding kind for a span that expands beyond the decode budget and therefore cannot be verified as safe.
OPAQUE = "opaque"

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "layers": pa.list_(pa.string()),
    }
)
_ADDED_COLUMNS = "findings array<struct<kind string, start long, end long, layers array<string>>>, redacted string"


@dataclass(frozen=True)
class SecretDetector:
    """A regex rule for detecting one kind of secret.

    The secret is capture ``group`` of each leftmost, non-overlapping match of ``pattern``, and must have at least
    ``min_length`` characters. A finding spans only the secret or, with ``whole_match``, the entire match, such as a
    name and its value.
    """

    kind: str
    pattern: re.Pattern
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


ASSIGNMENT_PATTERN = r"""(?=[pstaPSTA])(?ai:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_DETECTORS = (
    SecretDetector("assign", re.compile(ASSIGNMENT_PATTERN), group=2, min_length=6),
    SecretDetector("access", re.compile(r"AKIA[A-Z0-9]{16,}")),
    SecretDetector("hex", re.compile(r"[0-9a-f][0-9a-f]{23,}")),
)
PRIVATE_KEY_PATTERN = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*([A-Za-z0-9+/=]+(?:\r?\n[A-Za-z0-9+/=]+)*)"
DETECTORS = (
    *BASE_DETECTORS,
    SecretDetector(
        "private_key", re.compile(PRIVATE_KEY_PATTERN), group=1, min_length=40
    ),
)


def scan_secrets(
    docs: DataFrame,
    detectors: Sequence[SecretDetector] = DETECTORS,
    mask: str = "[REDACTED]",
    decode_budget: int = 1 << 25,
) -> DataFrame:
    """Add a ``findings`` column and a ``redacted`` text column (null if there are no findings) to ``docs``.

    Each finding has a kind, start and end (code points, end exclusive) and its encoding ``layers``, outermost first.
    Findings are sorted by start, then by detector order. Nesting depth is unlimited. To guard against decompression
    bombs, a text may decode to at most ``decode_budget`` characters plus 16 times its own length; content beyond that
    is reported with the kind ``opaque`` rather than skipped. Null and empty texts have no findings. Duplicate rows and
    null ids are passed through.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = batch["text"].to_pylist()
            findings = [
                (
                    find_secrets(text, detectors, decode_budget + 16 * len(text))
                    if text
                    else []
                )
                for text in texts
            ]
            redacted = [
                _mask_findings(text, row_findings, mask) if row_findings else None
                for text, row_findings in zip(texts, findings)
            ]
            batch = batch.append_column(
                "findings", pa.array(findings, pa.list_(_FINDING_TYPE))
            )
            yield batch.append_column("redacted", pa.array(redacted, pa.string()))

    docs = documents(docs)
    return docs.mapInArrow(
        scan_batches, ", ".join([*map(" ".join, docs.dtypes), _ADDED_COLUMNS])
    )


def redact_secrets(
    docs: DataFrame, detectors: Sequence[SecretDetector] = DETECTORS
) -> DataFrame:
    """Return every row of the corpus, with each span detected by ``scan_secrets`` replaced by a mask."""
    return replace_text(scan_secrets(docs, detectors), "coalesce(redacted, text)")


def find_secrets(
    text: str, detectors: Sequence[SecretDetector], decode_budget: int
) -> list[tuple[str, int, int, list[str]]]:
    """Return (kind, start, end, layers) for each finding, keeping the shallowest if it appears in several layers."""
    kinds = [*(detector.kind for detector in detectors), OPAQUE]
    findings = {}
    for layer, is_complete in decode_layers(text, decode_budget):
        spans = (
            _find_matches(layer.text, detectors)
            if is_complete
            else [(len(detectors), 0, len(layer.text))]
        )
        for kind_index, *span in spans:
            (start, end), layers = layer.trace(*span)
            findings.setdefault((start, kind_index, end), layers)
    return [
        (kinds[kind_index], start, end, layers)
        for (start, kind_index, end), layers in sorted(findings.items())
    ]


def _find_matches(
    text: str, detectors: Sequence[SecretDetector]
) -> Iterator[tuple[int, int, int]]:
    for detector_index, detector in enumerate(detectors):
        for match in detector.pattern.finditer(text):
            start, end = match.span(detector.group)
            if end - start >= detector.min_length:
                yield detector_index, *(
                    match.span() if detector.whole_match else (start, end)
                )


def _mask_findings(text: str, findings: Sequence[tuple], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end, _ in findings:
        if start >= cursor:
            parts += text[cursor:start], mask
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
