"""Serialize and parse WARC 1.1 records (ISO 28500) and their HTTP responses on executors."""

from __future__ import annotations

import base64
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from itertools import groupby

BLANK_LINE = b"\r\n\r\n"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END_PATTERN = re.compile(rb"\r?\n")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/\S+ +([0-9]{3})")
_CHUNKED_ENCODING_PATTERN = re.compile(rb"(?im)^transfer-encoding:.*chunked")
_READ_BYTES = 1 << 20
_GZIP_MAGIC = b"\x1f\x8b\x08"
# Keep compressed reads small, since the data can expand about 1000x when decompressed.
_INFLATE_BYTES = 8 << 10

#: A record's header fields keyed by lower-case name, its block, and an error message or None.
Record = tuple[dict[str, str], bytes, str | None]


def record_id(*parts: object) -> str:
    """Build a deterministic record id from ``parts``, so a retried task writes the same bytes."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one record, omitting fields whose value is None."""
    fields = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )


def format_segments(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Serialize a record, splitting a block over ``segment_bytes`` into continuation records."""
    if len(block) <= segment_bytes:
        yield format_record(fields, block)
        return
    yield format_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(fields["WARC-Record-ID"], segment_number),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield format_record(continuation, block[start : start + segment_bytes])


def format_chunks(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def format_digest(hex_digest: str) -> str:
    return f"sha1:{base64.b32encode(bytes.fromhex(hex_digest)).decode()}"


def parse_digest(labelled_digest: str) -> str | None:
    """Convert a labelled Base32 or Base16 SHA-1 digest to plain hex; return None otherwise."""
    if match := re.fullmatch(
        "(?ai)sha-?1:(?:([a-z2-7]{32})|([0-9a-f]{40}))", labelled_digest
    ):
        return (
            base64.b32decode(match[1], casefold=True).hex()
            if match[1]
            else match[2].lower()
        )
    return None


class _ConcatenatedStream(io.RawIOBase):
    """Reads a sequence of non-empty byte strings as one stream."""

    def __init__(self, pieces: Iterator[bytes]):
        self._pieces, self._rest = pieces, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        pending = self._rest or memoryview(next(self._pieces, b""))
        n_bytes = min(len(buffer), len(pending))
        buffer[:n_bytes], self._rest = pending[:n_bytes], pending[n_bytes:]
        return n_bytes

    def unread(self, data: bytes) -> None:
        self._rest = memoryview(bytes(data) + self._rest)


def parse_compressed(pieces: Iterator[bytes]) -> Iterator[Record]:
    """Like :func:`parse_records`, but for a gzip file whose members may be truncated or corrupt.

    Each corrupt section is reported once: on the record it truncates, or else as a separate record.
    """
    error = None
    for is_valid, section in groupby(_inflate(_ConcatenatedStream(pieces)), bool):
        if is_valid:
            for fields, block, error in parse_records(section):
                yield fields, block, error
        elif not error:
            yield {}, b"", "damaged gzip member"


def _inflate(stream: _ConcatenatedStream) -> Iterator[bytes | None]:
    """Yield the decompressed content of gzip members, and None for each corrupt member.

    Content is buffered until the member's checksum is verified, unless it exceeds ``_READ_BYTES``.
    Decoding a corrupt member may consume valid ones after it, so the consumed bytes are rescanned
    for the next member.
    """
    data = b""
    while data or (data := stream.read(_INFLATE_BYTES)):
        if not (data := data.lstrip(b"\0")):
            continue
        decompressor = zlib.decompressobj(31)
        content = bytearray()
        consumed = bytearray()
        try:
            while data and not decompressor.eof:
                if len(content) > _READ_BYTES:
                    yield bytes(content)
                    content, consumed = bytearray(), bytearray()
                consumed += data
                content += decompressor.decompress(data)
                data = decompressor.unused_data or stream.read(_INFLATE_BYTES)
        except zlib.error:
            content.clear()
        if content:
            yield bytes(content)
        if not decompressor.eof:
            yield None
            data = b""
            _skip_to_member(stream, consumed[1:])


def _skip_to_member(stream: _ConcatenatedStream, data: bytes) -> None:
    """Position the stream at the next gzip magic number, searching the last-read ``data`` first."""
    while (start := data.find(_GZIP_MAGIC)) < 0 and (chunk := stream.read(_READ_BYTES)):
        data = data[1 - len(_GZIP_MAGIC) :] + chunk
    if start >= 0:
        stream.unread(data[start:])


def parse_records(pieces: Iterator[bytes]) -> Iterator[Record]:
    """Yield the records of an uncompressed WARC file.

    Each run of unparseable bytes is reported once, and parsing resumes at the next record.
    """
    stream = io.BufferedReader(_ConcatenatedStream(pieces))
    is_resyncing = False
    while line := stream.readline(_READ_BYTES):
        if line.startswith(b"WARC/"):
            fields = _parse_fields(stream)
            block, error = _read_block(stream, fields.get("content-length", ""))
            is_resyncing = error is not None
            yield fields, block, error
        elif line.strip() and not is_resyncing:
            is_resyncing = True
            yield {}, b"", "not a record"


def _parse_fields(stream: io.BufferedReader) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields


def _read_block(
    stream: io.BufferedReader, content_length: str
) -> tuple[bytes, str | None]:
    if not re.fullmatch("[0-9]{1,18}", content_length):
        return b"", "no content length"
    block, length = bytearray(), int(content_length)
    while chunk := stream.read(min(length - len(block), _READ_BYTES)):
        block += chunk
    return bytes(block), (
        None if stream.read(len(BLANK_LINE)) == BLANK_LINE else "cut off"
    )


def parse_response(block: bytes) -> tuple[int | None, bytes | None, str | None]:
    """Parse an HTTP response into its status code, de-chunked payload and any error message."""
    status_match = _STATUS_LINE_PATTERN.match(block)
    header_end = _HEADER_END_PATTERN.search(block)
    if not (status_match and header_end):
        return None, None, "not an HTTP response"
    body = block[header_end.end() :]
    if body and _CHUNKED_ENCODING_PATTERN.search(block, 0, header_end.start()):
        body = _decode_chunked_body(body)
    return int(status_match[1]), body, "bad chunk framing" if body is None else None


def _decode_chunked_body(body: bytes) -> bytes | None:
    """Decode a chunked body, ignoring chunk extensions and trailers; return None if malformed."""
    chunks, offset = [], 0
    while header := _CHUNK_HEADER_PATTERN.match(body, offset):
        end = header.end() + int(header[1], 16)
        if end == header.end():
            return b"".join(chunks)
        if not (line_end := _LINE_END_PATTERN.match(body, min(end, len(body)))):
            break
        chunks.append(body[header.end() : end])
        offset = line_end.end()
    return None
