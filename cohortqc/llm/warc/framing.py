"""Byte-level serialization and parsing of WARC records and the HTTP messages they contain."""

import re
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

VERSION_PREFIX = b"WARC/1."

_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD_PATTERN = re.compile(rb"HTTP/[0-9.]+ ([0-9]{3})(.*?)\r?\n\r?\n", re.DOTALL)
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"\ntransfer-encoding:[^\n]*chunked", re.IGNORECASE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class WarcRecord(NamedTuple):
    """A parsed record with lowercase header names. ``block`` is ``None`` when ``problem`` is set."""

    headers: dict[str, str]
    block: bytes | None
    problem: str | None = None


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting headers whose value is ``None``."""
    fields = {**headers, "Content-Length": len(block)}.items()
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + _BLANK_LINE


def parse_records(chunks: Iterable[bytes]) -> Iterator[WarcRecord]:
    """Parse the records of one file from a stream of byte chunks of any size."""
    buffer, headers = bytearray(), None
    for chunk in chunks:
        buffer += chunk
        while headers := headers or _pop_headers(buffer):
            length = headers.get("content-length", "")
            if not re.fullmatch("[0-9]{1,18}", length):
                yield WarcRecord(headers, None, "no content length")
            elif len(buffer) >= int(length):
                yield WarcRecord(headers, bytes(buffer[: int(length)]))
                del buffer[: int(length)]
            else:
                break
            headers = None
    if headers or VERSION_PREFIX in buffer:
        yield WarcRecord(headers or {}, None, "truncated record")


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode the payload with HTTP chunked transfer encoding."""
    chunks = (
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def parse_http_response(message: bytes) -> tuple[int, bytes]:
    """Return the status code and de-chunked body. Raise ``ValueError`` if the response is malformed."""
    head = _HTTP_HEAD_PATTERN.match(message)
    if head is None:
        raise ValueError("no HTTP head")
    if not _CHUNKED_ENCODING_PATTERN.search(head[2]):
        return int(head[1]), message[head.end() :]
    chunks, offset = [], head.end()
    while size_line := _CHUNK_SIZE_PATTERN.match(message, offset):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return int(head[1]), b"".join(chunks)
        if message[end : end + 2] != b"\r\n":
            break
        chunks.append(message[size_line.end() : end])
        offset = end + 2
    raise ValueError("broken chunk framing")


def _pop_headers(buffer: bytearray) -> dict[str, str] | None:
    """Consume the buffer through the next record's headers and return them, or ``None`` if incomplete."""
    start = buffer.find(VERSION_PREFIX)
    if start < 0 or (end := buffer.find(_BLANK_LINE, start)) < 0:
        return None
    header_text = re.sub(r"\r\n[ \t]+", " ", buffer[start:end].decode(errors="replace"))
    del buffer[: end + len(_BLANK_LINE)]
    version, *lines = header_text.split("\r\n")
    fields = (line.partition(":") for line in lines)
    return {"version": version} | {
        name.lower(): value.strip() for name, _, value in fields
    }
