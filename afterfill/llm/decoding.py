"""Decode the nested encodings in a text, mapping each decoded character back to its source offset."""

import binascii
import bz2
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass

import zstandard

Span = tuple[int, int]
SpanMap = Callable[[int, int], Span]

_URL_ESCAPE = re.compile(r"%([0-9A-Fa-f]{2})")
_UNICODE_ESCAPE = re.compile(
    r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#[Xx]([0-9A-Fa-f]{1,5});|&#(?P<decimal>[0-9]{1,6});"
    # Full-width and zero-width characters, both as code points and as UTF-8 bytes, and the null bytes in UTF-16.
    r"|[\uff01-\uff5e]|(?P<bytes>\xef[\xbc\xbd][\x80-\xbf])"
    r"|(?P<invisible>[\x00\u200b-\u200d\ufeff]|\xe2\x80[\x8b-\x8d])"
)
_UNICODE_HINT = re.compile(r"[\\&\x00\x80\xbc\xbd\u200b-\u200d\ufeff\uff01-\uff5e]")
_BASE64 = re.compile(
    r"[\w+/-]{16}(?:[\w+/-]{44,}+\r?\n(?:[\w+/-]{60,}+\r?\n)*+)?[\w+/-]*", re.ASCII
)
_URL_SAFE_TRANSLATION = str.maketrans("-_", "+/", "\r\n")

# Each format's magic bytes and a function that decompresses up to max_bytes of output.
_COMPRESSIONS = {
    "gzip": (
        rb"\x1f\x8b\x08",
        lambda data, max_bytes: zlib.decompressobj(31).decompress(data, max_bytes),
    ),
    "zlib": (
        rb"\x78[\x01\x5e\x9c\xda]",
        lambda data, max_bytes: zlib.decompressobj().decompress(data, max_bytes),
    ),
    "bzip2": (
        rb"BZh[1-9]1AY",
        lambda data, max_bytes: bz2.BZ2Decompressor().decompress(data, max_bytes),
    ),
    "xz": (
        rb"\xfd7zXZ\x00",
        lambda data, max_bytes: lzma.LZMADecompressor(memlimit=1 << 27).decompress(
            data, max_bytes
        ),
    ),
    "zstd": (
        rb"\x28\xb5\x2f\xfd",
        lambda data, max_bytes: zstandard.ZstdDecompressor()
        .stream_reader(data)
        .read(max_bytes),
    ),
}
_MAGIC_BYTES_PATTERN = re.compile(
    b"|".join(
        b"(?P<%s>%s)" % (name.encode(), magic)
        for name, (magic, _) in _COMPRESSIONS.items()
    )
)


@dataclass(frozen=True, eq=False)
class Layer:
    """The original text, or content decoded from ``parent`` using ``encoding``. Bytes are stored as Latin-1 text."""

    text: str
    encoding: str | None = None
    parent: "Layer | None" = None
    to_parent: SpanMap | None = None

    def trace(self, start: int, end: int) -> tuple[Span, list[str]]:
        """Map a span of this layer to the original text, and return it with its encodings, outermost first."""
        layer, encodings = self, []
        while layer.parent:
            start, end = layer.to_parent(start, end)
            encodings.append(layer.encoding)
            layer = layer.parent
        return (start, end), encodings[::-1]


def decode_layers(text: str, char_budget: int) -> Iterator[tuple[Layer, bool]]:
    """Yield the text and all its decoded layers, breadth first, until decoding produces nothing new.

    Layers are deduplicated by content and source span, which breaks cycles. Each layer is paired with a flag for
    whether it fit in the remaining ``char_budget``; one that did not is incomplete and is not decoded further.
    """
    worklist = deque([Layer(text)])
    seen = {(text, (0, len(text)))}
    while worklist:
        layer = worklist.popleft()
        yield layer, True
        for encoding, decoded, to_parent in _decodings(layer, lambda: char_budget + 1):
            child = Layer(decoded, encoding, layer, to_parent)
            if (
                not decoded
                or (dedup_key := (decoded, child.trace(0, len(decoded))[0])) in seen
            ):
                continue
            if len(decoded) > char_budget:
                char_budget //= 2
                yield child, False
                continue
            char_budget -= len(decoded)
            seen.add(dedup_key)
            worklist.append(child)


def _decodings(
    layer: Layer, get_max_bytes: Callable[[], int]
) -> Iterator[tuple[str, str, SpanMap]]:
    text = layer.text
    if "%" in text and _URL_ESCAPE.search(text):
        yield "url", *_unescape(text, _URL_ESCAPE)
    if _UNICODE_HINT.search(text) and _UNICODE_ESCAPE.search(text):
        yield "unicode", *_unescape(text, _UNICODE_ESCAPE)
    for run in _BASE64.finditer(text):
        is_plain_word = run[0].isalpha() and run[0][1:].islower()
        # Unrelated characters from the Base64 alphabet may precede the payload, so try all four alignments.
        for alignment in range(0 if is_plain_word else 4):
            yield "base64", *_decode_base64(run, alignment)
    if layer.parent:
        data = text.encode("latin-1", "replace")
        for magic in _MAGIC_BYTES_PATTERN.finditer(data):
            with suppress(zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError):
                decompressed = _COMPRESSIONS[magic.lastgroup][1](
                    memoryview(data)[magic.start() :], get_max_bytes()
                )
                yield magic.lastgroup, decompressed.decode(
                    "latin-1"
                ), lambda *_, offset=magic.start(): (offset, len(data))


def _unescape(text: str, pattern: re.Pattern) -> tuple[str, SpanMap]:
    parts = []
    decoded_starts = [0]
    source_starts = [0]
    cursor = 0
    decoded_length = 0
    for escape in pattern.finditer(text):
        parts += text[cursor : escape.start()], _decode_escape(escape)
        decoded_length += len(parts[-2]) + len(parts[-1])
        cursor = escape.end()
        decoded_starts.append(decoded_length)
        source_starts.append(cursor)

    def to_source_offset(position: int) -> int:
        segment = bisect_right(decoded_starts, position) - 1
        return source_starts[segment] + position - decoded_starts[segment]

    return "".join([*parts, text[cursor:]]), lambda start, end: (
        to_source_offset(start),
        to_source_offset(end),
    )


def _decode_escape(escape: re.Match) -> str:
    if escape.lastgroup == "invisible":
        return ""
    if escape.lastgroup == "bytes":
        return unicodedata.normalize("NFKC", escape[0].encode("latin-1").decode())
    if escape.lastindex:
        return chr(
            int(escape[escape.lastindex], 10 if escape.lastgroup == "decimal" else 16)
        )
    return unicodedata.normalize("NFKC", escape[0])


def _decode_base64(run: re.Match, alignment: int) -> tuple[str, SpanMap]:
    encoded = run[0].translate(_URL_SAFE_TRANSLATION)[alignment:]
    valid_length = len(encoded) - (len(encoded) % 4 == 1)
    line_breaks = [
        match.start() - count
        for count, match in enumerate(re.finditer(r"[\r\n]", run[0]))
    ]

    def to_source_offset(position: int) -> int:
        return (
            run.start()
            + alignment
            + position
            + bisect_right(line_breaks, alignment + position)
        )

    decoded = binascii.a2b_base64(encoded[:valid_length] + "==").decode("latin-1")
    return decoded, lambda start, end: (
        to_source_offset(start * 8 // 6),
        to_source_offset((end * 8 - 1) // 6) + 1,
    )
