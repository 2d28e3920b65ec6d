"""Byte-level serialization and parsing of WARC 1.1 records and the HTTP messages they contain."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

LINE_END = b"\r\n"
RECORD_END = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_LEVEL = 6
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

_CHUNKED_HEADER_PATTERN = re.compile(
    rb"(?im)^transfer-encoding:[^\r\n]*\bchunked[ \t]*\r?$"
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for the payload using chunked transfer encoding."""
    chunks = (
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    )
    return b"".join(
        [
            HTTP_HEAD,
            *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks),
            b"0\r\n\r\n",
        ]
    )


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the dechunked body of an HTTP message, or None if the headers or chunk framing are malformed."""
    headers, separator, body = message.partition(2 * LINE_END)
    if not separator:
        return None
    if not _CHUNKED_HEADER_PATTERN.search(headers):
        return body
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        start = size_match.end()
        end = start + int(size_match[1], 16)
        if end == start:
            return b"".join(chunks)
        if body[end : end + 2] != LINE_END:
            break
        chunks.append(body[start:end])
        offset = end + 2
    return None


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record without the trailing ``RECORD_END``. Fields set to None are omitted."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
    )


def compress_record(record: bytes) -> bytes:
    """Compress a record and its ``RECORD_END`` as a separate gzip member, so that readers can seek to it.

    The result always ends in a zero byte: the most significant byte of the member's uncompressed size.
    For records of 16 MB or more, an empty member is appended to provide that byte.
    """
    member = gzip.compress(record + RECORD_END, GZIP_LEVEL, mtime=0)
    return member + gzip.compress(b"", mtime=0) if member[-1] else member


def _read_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().rstrip(LINE_END).decode(errors="replace"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield ``(fields, block)`` for each record in a plain or gzipped archive, with lowercased field names.

    The block is None if the record is truncated or has no valid Content-Length, and parsing resumes at
    the next WARC version line. A decompression error ends the iteration with a final ``({}, None)``.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                fields = _read_fields(stream)
                content_length = fields.get("content-length", "")
                block = (
                    stream.read(int(content_length))
                    if re.fullmatch("[0-9]{1,9}", content_length)
                    else None
                )
                yield fields, (
                    block
                    if block is not None and len(block) == int(content_length)
                    else None
                )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {}, None
