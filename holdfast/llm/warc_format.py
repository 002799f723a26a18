"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping

CRLF = b"\r\n"
_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class MalformedError(ValueError):
    """Raised when the input is not valid WARC or HTTP."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _fields(lines: list[bytes]) -> dict[str, str]:
    """Parse header fields, keyed by lowercase name. A line starting with a space or tab continues the previous one."""
    unfolded = (
        b"\n".join(lines)
        .replace(b"\n ", b" ")
        .replace(b"\n\t", b" ")
        .decode(errors="replace")
    )
    pairs = (line.partition(":") for line in unfolded.split("\n"))
    return {name.strip().lower(): value.strip(" \t") for name, _, value in pairs}


def build_http_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build an HTTP response with chunked transfer encoding, or only its header if ``payload`` is None."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if payload is None:
        return header
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return header + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b"")
    )


def extract_http_payload(response: bytes) -> bytes:
    """Return the response body, stripping any chunk sizes, extensions and trailers."""
    header, separator, body = response.partition(CRLF * 2)
    if not separator:
        raise MalformedError("the HTTP head doesn't end")
    if (
        "chunked"
        not in _fields(header.split(CRLF)[1:]).get("transfer-encoding", "").lower()
    ):
        return body
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEADER_PATTERN.match(body, offset):
        start = chunk_header.end()
        size = int(chunk_header[1], 16)
        if size == 0:
            return b"".join(chunks)
        offset = start + size + len(CRLF)
        if body[start + size : offset] != CRLF:
            break
        chunks.append(body[start : start + size])
    raise MalformedError("broken chunked framing")


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header.encode(),
        len(block),
        block,
    )


def serialize_segments(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield one record, or a first segment and continuation records if ``block`` exceeds ``segment_bytes``."""
    if len(block) <= segment_bytes:
        yield _serialize_record(fields, block)
        return
    yield _serialize_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    origin_id = fields["WARC-Record-ID"]
    for number, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{origin_id[:-1]}#{number}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": number,
        }
        if start + segment_bytes >= len(block):
            continuation["WARC-Segment-Total-Length"] = len(block)
        yield _serialize_record(continuation, block[start : start + segment_bytes])


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and block of each record in a plain or gzipped archive, decompressing on the fly."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    try:
        while version := stream.readline():
            lines = []
            while line := stream.readline().rstrip(CRLF):
                lines.append(line)
            fields = _fields(lines)
            length = fields.get("content-length", "")
            if not version.startswith(b"WARC/") or not re.fullmatch(
                r"[0-9]{1,9}", length
            ):
                raise MalformedError("no WARC record starts here")
            block = stream.read(int(length))
            if stream.read(4) != CRLF * 2:
                raise MalformedError("a record is cut off")
            yield fields, block
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise MalformedError(str(error)) from error
