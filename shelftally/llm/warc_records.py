"""Serialize and parse individual WARC 1.1 records, including their headers and digests, as gzip members."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_CHUNK_BYTES = 1 << 14


class DamagedArchive(ValueError):
    """Raised when a file or record is corrupt or fails a length or digest check."""


class PageIdentity(NamedTuple):
    """The page id and URL that identify a record."""

    page_id: int | None
    url: str | None


class Record(NamedTuple):
    """A parsed response or revisit record. Length and digest describe the full payload, which a revisit omits."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    date: str
    payload_bytes: int
    payload_digest: str
    refers_to_record: str | None
    payload: bytes | None


def build_page_member(
    page: PageIdentity, payload: bytes, original: PageIdentity | None, date: str
) -> bytes:
    """Serialize a page as a response record, or as a revisit of ``original`` if given. The output is deterministic."""
    digest = _compute_digest(payload)
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _make_record_id(*page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page.url),
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if not original:
        return _build_gzip_member(headers, block + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(*original, digest),
        "WARC-Refers-To-Target-URI": _escape_target_uri(original.url),
        "WARC-Refers-To-Date": date,
    }
    return _build_gzip_member(headers | revisit_headers, block)


def build_warcinfo_member(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: shelftally\r\nformat: WARC File Format 1.1\r\n"
    )


def read_records(stream: BinaryIO, sha256: str) -> Iterator[tuple[int, Record]]:
    """Yield ``(offset, record)`` for each response and revisit in a file, verifying all digests while streaming."""
    file_hash = hashlib.sha256()
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    offset = bytes_read = 0
    while chunk := stream.read(_READ_CHUNK_BYTES):
        file_hash.update(chunk)
        bytes_read += len(chunk)
        while chunk:
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error as error:
                raise DamagedArchive(
                    f"the record at byte {offset} can't be decompressed"
                ) from error
            chunk = decompressor.unused_data
            if decompressor.eof:
                if record := _parse_record(b"".join(parts)):
                    yield offset, record
                offset = bytes_read - len(chunk)
                decompressor = zlib.decompressobj(_GZIP_WBITS)
                parts = []
    if parts or file_hash.hexdigest() != sha256:
        raise DamagedArchive("the file doesn't have the digest in its manifest")


def _parse_record(raw: bytes) -> Record | None:
    warc_header, _, body = raw.partition(_BLANK_LINE)
    headers = _fields(warc_header)
    block = body.removesuffix(_BLANK_LINE)
    record_id = headers["WARC-Record-ID"]
    record_type = headers["WARC-Type"]
    if (
        len(block) != int(headers["Content-Length"])
        or _compute_digest(block) != headers["WARC-Block-Digest"]
    ):
        raise DamagedArchive(f"record {record_id} doesn't have its length and digest")
    if record_type not in (RESPONSE, REVISIT):
        return None
    http_header, _, payload = block.partition(_BLANK_LINE)
    if (
        record_type == RESPONSE
        and _compute_digest(payload) != headers["WARC-Payload-Digest"]
    ):
        raise DamagedArchive(
            f"the payload of record {record_id} doesn't have its digest"
        )
    return Record(
        record_id,
        record_type,
        int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None,
        (
            None
            if headers["WARC-Target-URI"] == _PLACEHOLDER_URL
            else headers["WARC-Target-URI"]
        ),
        headers["WARC-Date"],
        (
            len(payload)
            if record_type == RESPONSE
            else int(_fields(http_header)["Content-Length"])
        ),
        base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
        headers.get("WARC-Refers-To"),
        payload if record_type == RESPONSE else None,
    )


def _fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])


def _build_gzip_member(headers: dict[str, object], block: bytes) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE,
        wbits=_GZIP_WBITS,
    )


def _compute_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(parts)).urn}>"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters so that the URL can't corrupt a header."""
    return quote(url, safe=_URL_SAFE_CHARS) if url else _PLACEHOLDER_URL
