"""Serialize and parse WARC 1.1 records (ISO 28500). Each is a separate gzip member, allowing access by offset."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for a null URL, since WARC requires a target URI.
NO_URL = "about:invalid"

_GZIP, _COMPRESSION_LEVEL = 16 + zlib.MAX_WBITS, 3
_READ_CHUNK_BYTES = 1 << 14
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_HEXADECIMAL_SHA1 = re.compile("[0-9A-F]{40}")
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """A parsed response or revisit record. A revisit has no ``payload``; its size and digest are the original's."""

    page_id: int | None
    url: str | None
    captured_at: datetime
    record_type: str
    payload_bytes: int | None
    payload_digest: str | None
    refers_to: int | None
    payload: bytes | None


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record that starts a WARC file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: starmart\r\nformat: WARC File Format 1.1\r\n"
    )


def build_capture_record(
    page: Mapping,
    original: Mapping | None,
    sha1: bytes,
    size: int,
    payload: bytes | None,
) -> bytes:
    """Build a response record, or a revisit record if ``original`` is given. Pages need ``id``, ``url`` and ``date``."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["id"], page["url"], page["date"], sha1),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "WARC-Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["id"], original["url"], original["date"], sha1
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Refers-To-Page-ID": original["id"],
        }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % size
    )
    return _build_gzip_member(headers, http_header + _BLANK_LINE + (payload or b""))


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _target_uri(url: str | None) -> str:
    return (
        NO_URL
        if url is None
        else _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url)
    )


def _build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header_bytes = f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}".encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, _COMPRESSION_LEVEL, _GZIP
    )


def members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and content of each gzip member. Raise ``ValueError`` if one is truncated."""
    offset, data = 0, b""
    while data := data or stream.read(_READ_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (data := data or stream.read(_READ_CHUNK_BYTES)):
                raise ValueError(f"the record at offset {offset} breaks off")
            chunks.append(decompressor.decompress(data))
            length += len(data) - len(decompressor.unused_data)
            data = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def parse_capture(record: bytes) -> Capture | None:
    """Parse a response or revisit record, validating its length and digest. Return ``None`` for other record types."""
    headers, body = _split_headers_and_body(record)
    if not record.startswith(b"WARC/1.") or len(body) != int(
        headers.get("content-length", -1)
    ) + len(_BLANK_LINE):
        raise ValueError("a gzip member does not hold exactly one WARC record")
    if headers["warc-type"] not in ("response", "revisit"):
        return None
    block = body[: -len(_BLANK_LINE)]
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    http_headers, payload = _split_headers_and_body(block) if is_http else ({}, block)
    digest = _parse_sha1_digest(headers.get("warc-payload-digest", ""))
    if headers["warc-type"] == "revisit":
        size = _parse_optional_int(http_headers.get("content-length"))
        payload = None
    else:
        size = len(payload)
        expected_digest = digest
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if expected_digest not in (None, digest):
            raise ValueError(
                f"the payload of {headers['warc-record-id']} does not match its digest"
            )
    # The WARC 1.0 spec showed URIs in angle brackets, and some crawlers write them that way.
    url = headers["warc-target-uri"].strip(
        "<>" if record.startswith(b"WARC/1.0") else ""
    )
    page_id = _parse_optional_int(headers.get("warc-page-id"))
    refers_to = _parse_optional_int(headers.get("warc-refers-to-page-id"))
    date = datetime.fromisoformat(headers["warc-date"])
    return Capture(
        page_id,
        None if url == NO_URL else url,
        date,
        headers["warc-type"],
        size,
        digest,
        refers_to,
        payload,
    )


def _parse_sha1_digest(header_value: str) -> str | None:
    """Normalize a base32 or hex SHA-1 digest to uppercase base32. Return ``None`` for other algorithms."""
    algorithm, _, digest = header_value.upper().partition(":")
    if algorithm not in ("SHA1", "SHA-1"):
        return None
    return (
        base64.b32encode(bytes.fromhex(digest)).decode()
        if _HEXADECIMAL_SHA1.fullmatch(digest)
        else digest
    )


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    """Return a message's headers, keyed by lowercase name, and its body. The start line is skipped."""
    header_bytes, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
