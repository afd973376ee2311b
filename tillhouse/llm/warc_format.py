"""Serialize and parse WARC records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

import gzip
import hashlib
import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from uuid import NAMESPACE_URL, uuid5

RECORD_END = "\r\n\r\n"
HTTP_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_INTEGER_PATTERN = re.compile("[0-9]{1,18}")


class MalformedRecordError(ValueError):
    """Raised for malformed WARC or HTTP data. The message is the fault code."""


def sha1_digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def get_int_header(headers: Mapping[str, str], name: str) -> int | None:
    """Parse a header as a non-negative integer, returning None if it is missing or invalid."""
    value = headers.get(name, "")
    return int(value) if _INTEGER_PATTERN.fullmatch(value) else None


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = [
        *(
            payload[start : start + chunk_bytes]
            for start in range(0, len(payload), chunk_bytes)
        ),
        b"",
    ]
    return HTTP_RESPONSE_HEADERS + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, without chunked framing, chunk extensions or trailers."""
    header_end = _HEADER_END_PATTERN.search(message)
    if not header_end:
        raise MalformedRecordError("bad_http_head")
    if not _CHUNKED_ENCODING_PATTERN.search(message, 0, header_end.end()):
        return message[header_end.end() :]
    chunks, position = [], header_end.end()
    while size_line := _CHUNK_SIZE_PATTERN.match(message, position):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if message[end : end + 2] != b"\r\n":
            break
        chunks.append(message[size_line.end() : end])
        position = end + 2
    raise MalformedRecordError("bad_chunking")


def format_segments(
    headers: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Serialize a record, splitting an oversized block into continuation records. RECORD_END must follow each."""
    if len(block) <= segment_bytes:
        yield _format_record(headers, block)
        return
    yield _format_record({**headers, "WARC-Segment-Number": 1}, block[:segment_bytes])
    origin_id = headers["WARC-Record-ID"]
    for number, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, f'{origin_id}{number}').urn}>",
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield _format_record(continuation_headers, block[start : start + segment_bytes])


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (headers, block) for each record in a plain or gzipped archive. Header names are lowercased."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                headers = _parse_headers(stream)
                length = get_int_header(headers, "content-length")
                if (
                    length is None
                    or length >= 1 << 31
                    or len(block := stream.read(length)) < length
                ):
                    raise MalformedRecordError("bad_record_length")
                yield headers, block
            elif line.strip():
                raise MalformedRecordError("not_a_record")
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise MalformedRecordError("bad_compression") from error


def _parse_headers(lines: Iterator[bytes]) -> dict[str, str]:
    headers, name = {}, None
    for line in lines:
        if not (text := line.strip().decode(errors="replace")):
            break
        if name and line[0] in b" \t":
            headers[name] = f"{headers[name]} {text}".lstrip(" ")
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            headers[name] = value.lstrip(" \t")
    return headers


def _format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode() + block
