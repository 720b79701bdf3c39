"""Encode and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import gzip
import hashlib
import itertools
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

CRLF = b"\r\n"
HEADER_TERMINATOR = 2 * CRLF
WARC_VERSION = b"WARC/1.1"
HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked"
    + HEADER_TERMINATOR
)
WARC_HEADER_PATTERN = re.compile(rb"(?:\r\n)*+WARC/1\.[01]\r\n(.*?)\r\n\r\n", re.DOTALL)
CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n")
COMPRESSION_LEVEL = 3
GZIP_START = b"\x1f\x8b\x08"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
# Bounds memory per call, since decompression expands data by at most about 1000x.
DECOMPRESS_CHUNK_BYTES = 16_384


class WarcRecord(NamedTuple):
    """A parsed record: header fields keyed by lowercase name, the content block, and an error message, if any."""

    fields: dict[str, str]
    block: bytes
    problem: str | None = None

    def number(self, name: str) -> int | None:
        value = self.fields.get(name, "")
        return (
            int(value)
            if re.fullmatch("-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
            else None
        )


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0"
        + HEADER_TERMINATOR
    )


def decode_chunked(body: bytes) -> bytes | None:
    """Decode chunked transfer encoding, discarding extensions and trailers. Return None if the body is malformed."""
    chunks, offset = [], 0
    while size_line := CHUNK_SIZE_PATTERN.match(body, offset):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        offset = size_line.end() + size + len(CRLF)
        if body[offset - len(CRLF) : offset] != CRLF:
            break
        chunks.append(body[size_line.end() : offset - len(CRLF)])
    return None


def parse_header_fields(lines: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", lines.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\r\n"))
    return {name.strip().lower(): value.strip(" \t") for name, _, value in pairs}


def extract_http_payload(block: bytes) -> bytes | None:
    """Return the body of an HTTP message with any chunked encoding decoded, or None if that encoding is malformed."""
    header, _, body = block.partition(HEADER_TERMINATOR)
    return (
        decode_chunked(body)
        if "chunked" in parse_header_fields(header).get("transfer-encoding", "").lower()
        else body
    )


def encode_gzip_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as its own gzip member so that reading can start at any record. Null fields are omitted."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ).encode()
    record = b"%b\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        WARC_VERSION,
        header_lines,
        len(block),
        block,
    )
    return gzip.compress(record, COMPRESSION_LEVEL, mtime=0)


def read_records(chunks: Iterable[bytes]) -> Iterator[WarcRecord]:
    """Parse the records of one archive from a stream of byte chunks, buffering one record at a time.

    Blocks are read by Content-Length, regardless of content. Each run of unparseable bytes is skipped and reported once.
    """
    buffer = bytearray()
    required_bytes = 0
    is_skipping = False
    for chunk in chunks:
        buffer += chunk
        while len(buffer) >= required_bytes and HEADER_TERMINATOR in buffer:
            header = WARC_HEADER_PATTERN.match(buffer)
            record = WarcRecord(parse_header_fields(header[1]), b"") if header else None
            content_length = record.number("content-length") if record else None
            if content_length is None or content_length < 0:
                next_start = buffer.find(b"WARC/1.", 1)
                skip_bytes = (
                    next_start
                    if next_start > 0
                    else buffer.index(HEADER_TERMINATOR) + len(HEADER_TERMINATOR)
                )
                if not is_skipping and buffer[:skip_bytes].strip():
                    is_skipping = True
                    yield WarcRecord({}, b"", "no record header")
                del buffer[:skip_bytes]
            elif len(buffer) >= (required_bytes := header.end() + content_length):
                yield record._replace(
                    block=bytes(buffer[header.end() : required_bytes])
                )
                del buffer[:required_bytes]
                required_bytes, is_skipping = 0, False
    if buffer.strip() and not (is_skipping and not required_bytes):
        header = WARC_HEADER_PATTERN.match(buffer)
        yield WarcRecord(
            parse_header_fields(header[1]) if header else {},
            b"",
            "archive ends inside the record",
        )


def _decompress_members(chunks: Iterable[bytes]) -> Iterator[bytes | None]:
    """Decompress concatenated gzip members, yielding None wherever the data is corrupt or truncated."""
    decompressor = None
    buffer = b""
    is_resyncing = False
    for chunk in chunks:
        buffer += chunk
        while buffer:
            if decompressor is None:
                skipped, magic, remainder = buffer.partition(GZIP_START)
                if not magic:
                    # Keep the trailing bytes in case the next member's magic number spans two chunks.
                    skipped = buffer[: 1 - len(GZIP_START)]
                    remainder = buffer[1 - len(GZIP_START) :]
                if skipped.strip(b"\0") and not is_resyncing:
                    is_resyncing = True
                    yield None
                buffer = magic + remainder
                if not magic:
                    break
                decompressor = zlib.decompressobj(GZIP_WINDOW)
            try:
                yield decompressor.decompress(buffer[:DECOMPRESS_CHUNK_BYTES])
            except zlib.error:
                yield from [None] * (not is_resyncing)
                decompressor, buffer, is_resyncing = None, buffer[1:], True
                continue
            buffer = decompressor.unused_data + buffer[DECOMPRESS_CHUNK_BYTES:]
            if decompressor.eof:
                decompressor, is_resyncing = None, False
    if (decompressor or buffer.strip(b"\0")) and not is_resyncing:
        yield None


def read_compressed_records(chunks: Iterable[bytes]) -> Iterator[WarcRecord]:
    """Parse records from gzip members. Each corrupt section is reported once, and reading resumes at the next valid member."""
    is_reported = False
    for is_corrupt, decompressed_chunks in itertools.groupby(
        _decompress_members(chunks), lambda chunk: chunk is None
    ):
        if is_corrupt and not is_reported:
            yield WarcRecord({}, b"", "compressed data is damaged or cut off")
        is_reported = False
        for record in () if is_corrupt else read_records(decompressed_chunks):
            is_reported = record.problem is not None
            yield record
