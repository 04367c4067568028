"""Serialize and parse WARC 1.1 (ISO 28500) records, each stored as a separate gzip member.

All headers are derived from the record's content, so the same page always produces the same bytes.
Two extension fields hold the page id and, for a revisit, the id of the page it duplicates.
"""

import hashlib
import uuid
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterable, Iterator, Mapping
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

INFO = "warcinfo"
RESPONSE = "response"
REVISIT = "revisit"
# Standard WARC profile for a revisit whose payload is identical to that of another record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_END_OF_HEADER = b"\r\n\r\n"
_INFLATE_BYTES = 1 << 13


class Capture(NamedTuple):
    """Metadata that identifies a record: page id, URL, and the full payload's size and SHA-1."""

    page_id: int
    url: str | None
    payload_bytes: int
    digest: bytes

    @property
    def target(self) -> str:
        """The target URI: the percent-encoded URL, or a URN from the page id if there is no URL."""
        return (
            quote(self.url, safe=punctuation)
            if self.url
            else f"urn:page:{self.page_id}"
        )

    @property
    def record_id(self) -> str:
        """The WARC record id, which is deterministic across runs."""
        return _make_record_id(f"{self.page_id} {self.url} {self.digest.hex()}")


class Record(NamedTuple):
    """A parsed page record. A revisit has no ``payload``, only its size and digest."""

    record_type: str
    page_id: int
    url: str
    payload: bytes | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None


class RecordBuilder(NamedTuple):
    """Builds gzipped WARC records with a fixed ``date`` and compression ``level``."""

    date: str
    level: int

    def info(self, file_name: str) -> bytes:
        """Build the ``warcinfo`` record that starts a file."""
        fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
        record_id = _make_record_id(f"{self.date} {file_name}")
        return self._member(
            INFO, record_id, fields, b"format: WARC File Format 1.1\r\n"
        )

    def response(self, page_id: int, url: str | None, payload: bytes) -> bytes:
        """Build a ``response`` record containing the page's payload."""
        page = Capture(page_id, url, len(payload), hashlib.sha1(payload).digest())
        return self._page(RESPONSE, page, {}, payload)

    def revisit(self, page: Capture, original: Capture) -> bytes:
        """Build a ``revisit`` record for a page with the same payload as ``original``."""
        fields = {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": self.date,
            "Refers-To-Page-ID": original.page_id,
        }
        return self._page(REVISIT, page, fields, b"")

    def _page(
        self,
        record_type: str,
        page: Capture,
        extra_fields: Mapping[str, object],
        payload: bytes,
    ) -> bytes:
        fields = {
            "WARC-Target-URI": page.target,
            "Page-ID": page.page_id,
            **extra_fields,
            "WARC-Payload-Digest": _format_digest(page.digest),
            "Content-Type": "application/http; msgtype=response",
        }
        http_headers = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": page.payload_bytes,
        }
        block = _serialize_header("HTTP/1.1 200 OK", http_headers) + payload
        return self._member(record_type, page.record_id, fields, block)

    def _member(
        self,
        record_type: str,
        record_id: str,
        extra_fields: Mapping[str, object],
        block: bytes,
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": self.date,
            **extra_fields,
            "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
            "Content-Length": len(block),
        }
        record = _serialize_header("WARC/1.1", fields) + block + _END_OF_HEADER
        return zlib.compress(record, self.level, _GZIP_WBITS)


def members(chunks: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each gzip member in a stream of file chunks."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    start = 0
    position = 0
    for chunk in map(memoryview, chunks):
        while chunk:
            compressed = chunk[:_INFLATE_BYTES]
            parts.append(decompressor.decompress(compressed))
            n_consumed = len(compressed) - len(decompressor.unused_data)
            chunk = chunk[n_consumed:]
            position = position + n_consumed
            if decompressor.eof:
                yield start, b"".join(parts)
                decompressor = zlib.decompressobj(_GZIP_WBITS)
                parts = []
                start = position
    if start != position:
        raise ValueError(f"The record at byte {start} is cut off")


def parse_record(member: bytes) -> Record | None:
    """Parse a response or revisit record, or return ``None`` for any other record type.

    Raises ``ValueError`` if the record's length or digests do not match its content.
    """
    fields, body = _split_header(member)
    block = body[: int(fields["Content-Length"])]
    digest_matches = fields["WARC-Block-Digest"] == _format_digest(
        hashlib.sha1(block).digest()
    )
    if not digest_matches or body[len(block) :] != _END_OF_HEADER:
        raise ValueError(f"The block of {fields['WARC-Record-ID']} is damaged")
    if (record_type := fields["WARC-Type"]) not in (RESPONSE, REVISIT):
        return None

    http_headers, payload = _split_header(block)
    digest = b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    page = (int(fields["Page-ID"]), fields["WARC-Target-URI"])
    if record_type == REVISIT:
        original_id = int(fields["Refers-To-Page-ID"])
        return Record(
            record_type,
            *page,
            None,
            int(http_headers["Content-Length"]),
            digest.hex(),
            original_id,
        )
    if hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"The payload of {fields['WARC-Record-ID']} is damaged")
    return Record(record_type, *page, payload, len(payload), digest.hex(), None)


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_digest(digest: bytes) -> str:
    return f"sha1:{b32encode(digest).decode()}"


def _serialize_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items())
    return "\r\n".join([first_line, *lines]).encode() + _END_OF_HEADER


def _split_header(content: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = content.partition(_END_OF_HEADER)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
