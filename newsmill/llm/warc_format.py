"""Streaming reader and writer for WARC 1.1 records (ISO 28500), using bounded buffers."""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = _WRITE_BYTES = 1 << 20
_GZIP_LEVEL, _GZIP_FRAMING = 3, 31


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, is not valid WARC, or has a payload digest mismatch."""


def write_record(
    stream: BinaryIO, headers: Mapping[str, object], *content: bytes
) -> None:
    """Append a record as a separate gzip member, omitting headers whose value is ``None``."""
    all_headers = {**headers, "Content-Length": sum(map(len, content))}
    lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_headers.items()
        if value is not None
    )
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_FRAMING)
    for part in (f"WARC/1.1\r\n{lines}\r\n".encode(), *content, _RECORD_END):
        for start in range(0, len(part), _WRITE_BYTES):
            if compressed := compressor.compress(part[start : start + _WRITE_BYTES]):
                stream.write(compressed)
    stream.write(compressor.flush())


class WarcRecord:
    """A WARC record with header fields keyed by lower-case name and a lazily read payload.

    For an HTTP message, the payload is the raw body that follows the HTTP headers.
    """

    def __init__(self, stream: io.BufferedReader) -> None:
        self._stream = stream
        self.fields = _read_fields(stream)
        if not self.fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record has no length")
        self.unread = int(self.fields["content-length"])
        if self.fields.get("content-type", "").startswith("application/http"):
            line = b"."
            while line.strip():
                line = stream.readline(min(self.unread, _MAX_HEADER_BYTES))
                self.unread -= len(line)

    def read(self, max_bytes: int) -> bytes:
        bytes_to_read = min(max_bytes, self.unread)
        if len(chunk := self._stream.read(bytes_to_read)) < bytes_to_read:
            raise CorruptArchiveError("a record is cut off")
        self.unread -= bytes_to_read
        return chunk


def read_records(stream: io.BufferedReader) -> Iterator[WarcRecord]:
    """Yield records from an uncompressed stream. Each is readable until the iterator advances."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.startswith(b"WARC/"):
            yield (record := WarcRecord(stream))
            while record.unread:
                record.read(_WRITE_BYTES)
        elif line.strip():
            raise CorruptArchiveError(f"a record begins with {line[:20]!r}")


def _read_fields(stream: io.BufferedReader) -> dict[str, str]:
    headers = {}
    name = ""
    remaining_bytes = _MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) not in (b"\r\n", b"\n"):
        if not line.endswith(b"\n"):
            raise CorruptArchiveError("a header is cut off or too long")
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            headers[name] += " " + text.strip(" \t\r\n")
        else:
            name, _, value = text.partition(":")
            headers[name := name.lower()] = value.strip(" \t\r\n")
    return headers
