"""Serialize and parse WARC records (ISO 28500) and the HTTP messages they contain."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(rb"(?im)^transfer-encoding:[^\r\n]*\bchunked[ \t\r]*$")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_MAX_LINE_BYTES = 1 << 24
_MAX_BLOCK_BYTES = (1 << 31) - 1


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return b"".join([header.encode(), block, b"\r\n\r\n"])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields, keyed by lowercase name, and block. Raise ``ValueError`` if malformed."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("A record does not start with its version.")
        fields, name = {}, None
        while (
            line := stream.readline(_MAX_LINE_BYTES)
            .decode(errors="replace")
            .rstrip("\r\n")
        ):
            if line[0] in " \t" and name:
                fields[name] = f"{fields[name]} {line.strip()}".strip()
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                fields[name] = value.strip(" \t")
        block_size = int(fields.get("content-length", -1))
        if (
            not 0 <= block_size <= _MAX_BLOCK_BYTES
            or len(block := stream.read(block_size)) < block_size
        ):
            raise ValueError("A record's block does not have its stated length.")
        yield fields, block


def encode_chunked(payload: bytes, chunk_size: int) -> bytes:
    """Encode a payload using HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_size]
        for start in range(0, len(payload), chunk_size)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the body of an HTTP message with chunk framing removed, or None if malformed.

    Chunk extensions and trailers are skipped. A content encoding such as gzip is part of the
    payload and is not decoded.
    """
    header_end = _HEADER_END.search(message)
    if not header_end:
        return None
    position = header_end.end()
    if not _CHUNKED.search(message, 0, position):
        return message[position:]
    chunks = []
    while size_line := _CHUNK_SIZE.match(message, position):
        chunk_end = size_line.end() + int(size_line[1], 16)
        if chunk_end == size_line.end():
            return b"".join(chunks)
        if chunk_end > len(message) or not (
            terminator := _LINE_END.match(message, chunk_end)
        ):
            break
        chunks.append(message[size_line.end() : chunk_end])
        position = terminator.end()
    return None
