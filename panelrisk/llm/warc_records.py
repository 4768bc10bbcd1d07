"""Serialize and parse WARC 1.1 (ISO 28500) records."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Standard profile URI for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PLACEHOLDER_URL = "about:blank"
_HEADER_END = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class Capture(NamedTuple):
    """The identity of a captured page. ``copy`` distinguishes otherwise identical rows."""

    page_id: int | None
    url: str | None
    digest: bytes
    copy: int = 0

    @property
    def target(self) -> str:
        """The URL with whitespace, control and non-ASCII characters percent-encoded."""
        return quote(self.url or _PLACEHOLDER_URL, safe=string.punctuation)

    @property
    def record_id(self) -> str:
        """A deterministic ID, so a revisit can reference a record written by another task."""
        return _record_id(
            f"{self.page_id} {self.url!r} {self.digest.hex()} {self.copy}"
        )


class Record(NamedTuple):
    """A parsed response or revisit record. A revisit has no payload."""

    page_id: int | None
    url: str | None
    record_type: str
    record_id: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_record: str | None
    payload: bytes | None


def build_info_record(file_name: str, date: str) -> bytes:
    """Build the compressed warcinfo record that starts a file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{file_name} {date}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _compress_record(
        fields, b"software: panelrisk\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Capture,
    date: str,
    payload_bytes: int,
    payload: bytes,
    original: Capture | None,
) -> bytes:
    """Build a compressed response record, or a headers-only revisit if ``original`` is given."""
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": _format_digest(page.digest),
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original.page_id,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    return _compress_record(
        fields, _encode_header("HTTP/1.1 200 OK", http_headers) + payload
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield responses and revisits from a decompressed stream. Raise on a bad length or digest."""
    while version := stream.readline():
        if not version.startswith(b"WARC/1."):
            raise ValueError(f"Not the start of a WARC record: {version[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        is_complete = stream.read(len(_HEADER_END)) == _HEADER_END
        if not is_complete or fields["warc-block-digest"] != _format_digest(
            hashlib.sha1(block).digest()
        ):
            raise ValueError(f"Record {fields['warc-record-id']} is damaged")
        if fields["warc-type"] in ("response", "revisit"):
            yield _parse_record(fields, block)


def _parse_record(fields: Mapping[str, str], block: bytes) -> Record:
    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    http_headers, _, payload = block.partition(_HEADER_END)
    declared_digest = fields["warc-payload-digest"]
    if fields["warc-type"] == "revisit":
        length = int(http_headers.lower().partition(b"content-length:")[2].split()[0])
        payload = None
        digest = base64.b32decode(declared_digest.removeprefix("sha1:"))
    else:
        length = len(payload)
        digest = hashlib.sha1(payload).digest()
        if _format_digest(digest) != declared_digest:
            raise ValueError(
                f"Record {fields['warc-record-id']} has a wrong payload digest"
            )
    return Record(
        page_id=get_int_field("warc-page-id"),
        url=(
            None
            if fields["warc-target-uri"] == _PLACEHOLDER_URL
            else fields["warc-target-uri"]
        ),
        record_type=fields["warc-type"],
        record_id=fields["warc-record-id"],
        payload_bytes=length,
        payload_digest=digest.hex(),
        refers_to=get_int_field("warc-refers-to-page-id"),
        refers_to_record=fields.get("warc-refers-to"),
        payload=payload,
    )


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _format_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def _encode_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _HEADER_END


def _compress_record(fields: dict[str, object], block: bytes) -> bytes:
    """Compress a record as its own gzip member (with no timestamp) so readers can seek to it."""
    digest = _format_digest(hashlib.sha1(block).digest())
    fields = fields | {"WARC-Block-Digest": digest, "Content-Length": len(block)}
    return zlib.compress(
        _encode_header("WARC/1.1", fields) + block + _HEADER_END, wbits=_GZIP_WBITS
    )
