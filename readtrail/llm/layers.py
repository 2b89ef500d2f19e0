"""Recursively decode text: URL escapes, Unicode obfuscation, base64 and compression, in any nesting.

Decoded bytes that are not valid UTF-8 are kept as surrogate escapes, so every layer is a string.
"""

import binascii
import bz2
import lzma
import re
import sys
import unicodedata
import zlib
from array import array
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import Self

import xxhash
import zstandard

Span = tuple[int, int]

# Limit on the decoded bytes per text: a fixed base plus an allowance per input character.
_BUDGET, _BUDGET_PER_CHARACTER = 16 << 20, 32

_PERCENT_ESCAPES = re.compile(r"%[0-9A-Fa-f]{2}(?:%[0-9A-Fa-f]{2})*+")
_CODE_POINT_ESCAPES = re.compile(
    r"\\(?:u\{([0-9A-Fa-f]{1,6})\}|u([0-9A-Fa-f]{4})|U([0-9A-Fa-f]{8})|x([0-9A-Fa-f]{2}))"
    r"|&#(?:[xX]([0-9A-Fa-f]{1,6})|(?P<decimal>[0-9]{1,7}));"
)

# Invisible characters, plus the fullwidth, circled and mathematical variants of ASCII.
_INVISIBLE_CHARACTERS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
_OBFUSCATED_CHARACTERS = re.compile(
    f"[{_INVISIBLE_CHARACTERS}\u3000\uff01-\uff5e\u2460-\u24ea\U0001d400-\U0001d7ff]"
)

# The shortest secret encodes to 16 characters. Long runs may wrap across lines, as in MIME.
_BASE64 = re.compile(r"[\w+/-]{16,}+(?:(?<=[\w+/-]{60})\r?\n[\w+/-]++)*+", re.ASCII)
_TO_STANDARD_BASE64 = str.maketrans("-_", "+/", "\r\n")

# Magic bytes and a size-limited decompressor for each compression format.
_COMPRESSION_SIGNATURES = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY)"
    rb"|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)"
)
_DECOMPRESSORS = {
    "gzip": lambda data, max_bytes: zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(
        data, max_bytes
    ),
    "zlib": lambda data, max_bytes: zlib.decompressobj().decompress(data, max_bytes),
    "bzip2": lambda data, max_bytes: bz2.BZ2Decompressor().decompress(data, max_bytes),
    "xz": lambda data, max_bytes: lzma.LZMADecompressor().decompress(data, max_bytes),
    "zstd": lambda data, max_bytes: zstandard.ZstdDecompressor()
    .stream_reader(data)
    .read(max_bytes),
}
_DECOMPRESSION_ERRORS = (zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError)


@dataclass(frozen=True, slots=True)
class DecodedLayer:
    """Decoded text and its mapping to the outer layer. ``text`` is None if it exceeds the budget."""

    text: str | None
    encoding: str = ""
    outer: Self | None = None
    to_outer: Callable[[int, int], Span] | None = None

    def trace(self, start: int, end: int) -> tuple[Span, list[str]]:
        """Return the span's position in the original document and its encodings, outermost first."""
        layer, encodings = self, []
        while layer.outer:
            start, end = layer.to_outer(start, end)
            encodings.append(layer.encoding)
            layer = layer.outer
        return (start, end), encodings[::-1]


def _as_text(data: bytes) -> str:
    return data.decode(errors="surrogateescape")


def _as_bytes(text: str) -> bytes:
    return text.encode(errors="surrogateescape")


def _constant_span_mapper(span: Span) -> Callable[[int, int], Span]:
    return lambda start, end: span


def _decode_percent_escapes(match: re.Match) -> list[tuple[str, int]]:
    decoded = _as_text(bytes.fromhex(match[0].replace("%", "")))
    return [(character, 3 * len(_as_bytes(character))) for character in decoded]


def _decode_code_point_escape(match: re.Match) -> list[tuple[str, int]]:
    code_point = int(match[match.lastindex], 10 if match["decimal"] else 16)
    is_valid = code_point <= sys.maxunicode and not 0xD800 <= code_point <= 0xDFFF
    return [(chr(code_point) if is_valid else "\ufffd", len(match[0]))]


def _normalise_character(match: re.Match) -> list[tuple[str, int]]:
    return [
        (
            (
                ""
                if match[0] in _INVISIBLE_CHARACTERS
                else unicodedata.normalize("NFKC", match[0])
            ),
            1,
        )
    ]


def _decode_matches(
    encoding: str, pattern: re.Pattern, decode: Callable, outer: DecodedLayer
) -> Iterator[DecodedLayer]:
    """Yield a layer with every match decoded in place, or nothing if there are no matches.

    ``decode`` returns pairs of a decoded string and the number of source characters it replaces.
    """
    parts, source_ranges, part_offsets, cursor = [], [], [0], 0

    def append_part(part: str, width: int) -> None:
        nonlocal cursor
        parts.append(part)
        source_ranges.append((cursor, width))
        part_offsets.append(part_offsets[-1] + len(part))
        cursor += width

    def get_source_span(position: int) -> Span:
        index = bisect_right(part_offsets, position, hi=len(parts)) - 1
        source_start, width = source_ranges[index]
        if width != len(parts[index]):
            return source_start, source_start + width
        source_start += position - part_offsets[index]
        return source_start, source_start + 1

    for match in pattern.finditer(outer.text):
        append_part(outer.text[cursor : match.start()], match.start() - cursor)
        for part, width in decode(match):
            append_part(part, width)
    if parts:
        append_part(outer.text[cursor:], len(outer.text) - cursor)
        yield DecodedLayer(
            "".join(parts),
            encoding,
            outer,
            lambda a, b: (get_source_span(a)[0], get_source_span(b - 1)[1]),
        )


@dataclass
class _Base64SpanMapper:
    """Maps a span of decoded ``text`` to the characters of ``run`` that encode any of its bits."""

    run: re.Match
    skipped: int
    text: str

    @cached_property
    def _byte_offsets(self) -> array:
        return array(
            "q",
            accumulate(
                (len(_as_bytes(character)) for character in self.text), initial=0
            ),
        )

    @cached_property
    def _digits_before_breaks(self) -> list[int]:
        return [
            match.start() - i
            for i, match in enumerate(re.finditer("[\r\n]", self.run[0]))
        ]

    def __call__(self, start: int, end: int) -> Span:
        if (start, end) == (0, len(self.text)):
            return self.run.start() + self.skipped, self.run.end()
        digit_bounds = (
            4 * self._byte_offsets[start] // 3,
            (4 * self._byte_offsets[end] - 1) // 3,
        )
        first, last = (
            self.run.start()
            + digit_index
            + bisect_right(self._digits_before_breaks, digit_index)
            for digit_index in (self.skipped + bound for bound in digit_bounds)
        )
        return first, last + 1


def _decode_base64_runs(outer: DecodedLayer) -> Iterator[DecodedLayer]:
    """Decode each base64 run at all four alignments, since it may be prefixed by a path or name."""
    for run in _BASE64.finditer(outer.text):
        digits = run[0].translate(_TO_STANDARD_BASE64)
        for offset in range(min(4, len(digits) - 15)):
            has_extra_digit = (len(digits) - offset) % 4 == 1
            text = _as_text(
                binascii.a2b_base64(
                    digits[offset : len(digits) - has_extra_digit] + "=="
                )
            )
            yield DecodedLayer(
                text, "base64", outer, _Base64SpanMapper(run, offset, text)
            )


def _decompress_streams(outer: DecodedLayer, max_bytes: int) -> Iterator[DecodedLayer]:
    """Decompress each stream in a layer, mapping it to the span from its start to the layer's end."""
    data = _as_bytes(outer.text)
    byte_offset = 0
    start = 0
    for signature in _COMPRESSION_SIGNATURES.finditer(data):
        try:
            content = _DECOMPRESSORS[signature.lastgroup](
                memoryview(data)[signature.start() :], max_bytes
            )
        except _DECOMPRESSION_ERRORS:
            continue
        start += len(_as_text(data[byte_offset : signature.start()]))
        byte_offset = signature.start()
        yield DecodedLayer(
            _as_text(content),
            signature.lastgroup,
            outer,
            _constant_span_mapper((start, len(outer.text))),
        )


def _decode_inner_layers(layer: DecodedLayer, max_bytes: int) -> Iterator[DecodedLayer]:
    yield from _decode_base64_runs(layer)
    yield from _decode_matches("url", _PERCENT_ESCAPES, _decode_percent_escapes, layer)
    yield from _decode_matches(
        "unicode", _CODE_POINT_ESCAPES, _decode_code_point_escape, layer
    )
    yield from _decode_matches(
        "unicode", _OBFUSCATED_CHARACTERS, _normalise_character, layer
    )
    if layer.outer:
        yield from _decompress_streams(layer, max_bytes)


def decode_layers(text: str) -> Iterator[DecodedLayer]:
    """Yield the text and every layer that can be decoded from it, outermost first.

    Layers are deduplicated by source span and content. This breaks cycles and avoids repeating work
    when independent encodings can be decoded in any order. A byte budget guards against
    decompression bombs: a layer that would exceed it is yielded with ``text`` set to None.
    """
    budget = _BUDGET + _BUDGET_PER_CHARACTER * len(text)
    worklist = deque([DecodedLayer(text)])
    seen = set()
    while worklist:
        yield (layer := worklist.popleft())
        for inner in _decode_inner_layers(layer, budget + 1):
            if not (content := _as_bytes(inner.text)):
                continue
            full_span = 0, len(inner.text)
            dedup_key = inner.trace(*full_span)[0], xxhash.xxh3_128_digest(content)
            if dedup_key in seen:
                continue
            seen.add(dedup_key)
            if len(content) > budget:
                yield DecodedLayer(
                    None,
                    inner.encoding,
                    layer,
                    _constant_span_mapper(inner.to_outer(*full_span)),
                )
            else:
                budget -= len(content)
                worklist.append(inner)
