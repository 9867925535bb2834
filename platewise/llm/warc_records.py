"""Serialize and parse web archive (WARC 1.1) records, each stored as one gzip member."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa

from platewise.errors import PlatewiseError

# The magic bytes of a deflate-compressed gzip member, and the `wbits` value that selects the gzip format in zlib.
GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS

# Upper bound on a deflate stored block: the most payload bytes copied verbatim before the next block header.
_MAX_STORED_BLOCK = 2**16

_READ_BYTES = 2**20
_INFLATE_BYTES = 2**13
_BLANK_LINE = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/\d+\.\d+\r\n")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class CorruptArchiveError(PlatewiseError):
    """Raised when no complete record starts at an expected offset, or a payload does not match its digest."""


class WarcRecord(NamedTuple):
    """A parsed record and the byte range of its gzip member. Header names in `fields` are lowercase."""

    offset: int
    end: int
    fields: dict[str, str]
    block: bytes


def sha1_base32(payload: bytes) -> str:
    """Return the payload's base32 SHA-1 digest as used in WARC headers, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _serialize_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into headers and body, discarding the start line."""
    header_bytes, _, body = message.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }, body


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {date}')}>"


def build_page_member(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Build a page's gzipped record: a response, or a revisit with no payload if `refers_to` is set."""
    digest = sha1_base32(payload)
    is_revisit = refers_to is not None
    http_headers = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_headers if is_revisit else http_headers + payload
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\s\x00-\x1f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(refers_to, digest, date) if is_revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _serialize_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE,
        wbits=_GZIP_WBITS,
    )


class ArchiveReader:
    """Reads records from any offset of an open archive, holding only one record and one buffer in memory."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer_start, self._buffer = 0, b""

    def _bytes_at(self, offset: int) -> bytes:
        stop = min(offset + _INFLATE_BYTES, self._size)
        if offset < self._buffer_start or stop > self._buffer_start + len(self._buffer):
            self._buffer_start, self._buffer = offset, self._file.read_at(
                _READ_BYTES, offset
            )
        return self._buffer[offset - self._buffer_start : stop - self._buffer_start]

    def _record_at(self, offset: int) -> WarcRecord | None:
        """Parse the record at `offset`. Return None unless its checksum, version line and content length are valid."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        message = bytearray()
        position = offset
        while not decompressor.eof:
            compressed = self._bytes_at(position)
            try:
                message += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not b"WARC/".startswith(message[:5]):
                return None
            position += len(compressed)
        headers, body = split_message(bytes(message))
        block = body.removesuffix(_BLANK_LINE)
        if not _VERSION.match(message) or headers.get("content-length") != str(
            len(block)
        ):
            return None
        return WarcRecord(
            offset, position - len(decompressor.unused_data), headers, block
        )

    def _first_break(self, offset: int) -> int | None:
        """Return the first invalid record's offset, or None if records stay valid for one stored block or until EOF.

        An archive embedded in a payload can expose valid records, but not for longer than one stored block.
        """
        lookahead_end = min(offset + _MAX_STORED_BLOCK, self._size)
        while offset < lookahead_end:
            if (record := self._record_at(offset)) is None:
                return offset
            offset = record.end
        return None

    def _first_start(self, start: int, stop: int) -> int | None:
        position = start
        while position < stop:
            magic_index = self._bytes_at(position).find(GZIP_MAGIC)
            if magic_index < 0:
                position += _INFLATE_BYTES - len(GZIP_MAGIC) + 1
            elif (
                position + magic_index < stop
                and self._first_break(position + magic_index) is None
            ):
                return position + magic_index
            else:
                position += magic_index + 1
        return None

    def records(self, start: int, stop: int) -> Iterator[WarcRecord]:
        """Yield the records that start in the byte range `[start, stop)`, even if they extend past it.

        Corruption just after `stop` would make the next split skip valid records, so it also raises an error here.
        """
        stop = min(stop, self._size)
        offset = self._first_start(start, stop) if start else 0
        if offset is None:
            return
        while offset < stop and (record := self._record_at(offset)):
            yield record
            offset = record.end
        if (corrupt_offset := self._first_break(offset)) is not None:
            raise CorruptArchiveError(
                f"{self._name} has no whole record at byte {corrupt_offset}."
            )
