"""Build, serialise and parse individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO, Self
from urllib.parse import quote

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_MAX_READ_BYTES = 1 << 24
_URL_RESERVED_CHARACTERS = ":/?#[]@!$&'()*+,;=%"


class CorruptArchiveError(ValueError):
    """Raised when a stream is truncated or does not contain valid WARC records."""


def _field_pattern(name: str) -> bytes:
    """Return a regex that matches a header field, including its continuation lines."""
    return rb"(?i)\n" + name.encode() + rb":(.*(?:\n[ \t].*)*)"


def _get_header_field(header: bytes, name: str) -> str | None:
    match = re.search(_field_pattern(name), header)
    return " ".join(match[1].decode(errors="replace").split()) if match else None


@dataclass(frozen=True)
class Record:
    """A WARC record: the raw version line and header fields, and the content block."""

    head: bytes
    block: bytes

    @classmethod
    def response(cls, record_id: str, url: str, date: str, html: bytes) -> Self:
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": quote(url, safe=_URL_RESERVED_CHARACTERS),
            "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(html).digest()).decode()}",
            "Content-Type": "application/http; msgtype=response",
        }
        http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        return cls(b"WARC/1.1\r\n", b"")._with(
            fields, http_header % len(html) + _BLANK_LINE + html
        )

    def _with(self, fields: dict[str, str | None], block: bytes) -> Self:
        """Return a copy with the given block and header fields. A value of None removes a field."""
        fields = {**fields, "Content-Length": str(len(block))}
        unchanged_lines = re.sub(
            _field_pattern(f"(?:{'|'.join(fields)})"), b"", self.head
        )
        new_lines = "".join(
            f"{name}: {value}\r\n" for name, value in fields.items() if value
        )
        return type(self)(unchanged_lines + new_lines.encode(), block)

    def as_revisit(self, original_id: str) -> Self:
        """Return a revisit record that omits the payload and refers to the original record."""
        fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original_id,
            "WARC-Block-Digest": None,
        }
        return self._with(fields, self.block[: len(self.block) - len(self.payload)])

    def __getitem__(self, name: str) -> str | None:
        return _get_header_field(self.head, name)

    def __bytes__(self) -> bytes:
        return b"".join((self.head, b"\r\n", self.block, _BLANK_LINE))

    @property
    def payload(self) -> bytes:
        """The content block without any leading HTTP headers."""
        is_http = (self["Content-Type"] or "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block

    @property
    def declared_length(self) -> int | None:
        """The full payload size from the HTTP headers, which revisit records retain."""
        length = (
            _get_header_field(self.block.partition(_BLANK_LINE)[0], "Content-Length")
            or ""
        )
        return int(length) if re.fullmatch("[0-9]{1,18}", length) else None

    @property
    def declared_digest(self) -> str | None:
        """The full payload's SHA-1 digest from the WARC header, hex-encoded."""
        match = re.fullmatch(
            "SHA1:([A-Z2-7]{32})", (self["WARC-Payload-Digest"] or "").upper()
        )
        return base64.b32decode(match[1]).hex() if match else None


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records one at a time from a decompressed stream, delimited only by Content-Length."""
    while version_line := stream.readline(_MAX_READ_BYTES):
        if version_line.isspace():
            continue
        if not version_line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"expected a record, found {version_line[:20]!r}")
        lines = [version_line]
        while (line := stream.readline(_MAX_READ_BYTES)).strip(b"\r\n"):
            lines.append(line)
        header = b"".join(lines)
        length = _get_header_field(header, "Content-Length") or ""
        if not (line and length.isdecimal()):
            raise CorruptArchiveError("a record's header is incomplete")
        block = bytearray()
        while remaining := int(length) - len(block):
            if not (chunk := stream.read(min(remaining, _MAX_READ_BYTES))):
                raise CorruptArchiveError("the last record is cut short")
            block += chunk
        yield Record(header, bytes(block))
