"""WARC 1.1 records for web pages, each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

# The version line and the identical-payload revisit profile, as defined by the WARC 1.1 standard.
_VERSION = b"WARC/1.1\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PLACEHOLDER_URL = "about:blank"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_BLANK_LINE = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """An archive differs from its manifest, or a record from its digests."""


def build_info_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    headers = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    block = b"software: wayfolk\r\nformat: WARC File Format 1.1\r\n"
    return _serialize_record(
        "warcinfo", _make_record_id(file_name, date), date, headers, block
    )


def build_page_record(
    page: dict, duplicate_idx: int, original: dict | None, date: str
) -> bytes:
    """Build a response record for the page, or a revisit record if an ``original`` with the same payload is given.

    ``duplicate_idx`` is the number of identical pages before this one, and keeps record ids unique.
    """
    digest = page["digest"]
    headers = {
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": _format_digest(digest),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}"
    record_id = _make_record_id(
        page["page_id"], page["url"], digest, duplicate_idx, date
    )
    block = http_headers.encode() + _BLANK_LINE
    if original is None:
        return _serialize_record(
            "response", record_id, date, headers, block + page["payload"]
        )
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(
            original["page_id"], original["url"], digest, 0, date
        ),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return _serialize_record("revisit", record_id, date, headers, block)


def compress_record(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member, omitting the timestamp so the output is deterministic."""
    return gzip.compress(record, level, mtime=0)


def read_pages(archive: BinaryIO) -> Iterator[dict]:
    """Yield the pages of a compressed archive, validating each against its digests."""
    with gzip.open(archive) as stream:
        while version_line := stream.readline():
            if version_line != _VERSION:
                raise CorruptArchiveError(f"A record starts with {version_line[:40]!r}")
            header_lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
            headers = dict(line.decode().split(": ", 1) for line in header_lines)
            block = stream.read(int(headers["Content-Length"]))
            if (
                stream.read(len(_BLANK_LINE)) != _BLANK_LINE
                or _compute_digest(block) != headers["WARC-Block-Digest"]
            ):
                raise CorruptArchiveError(
                    f"Record {headers['WARC-Record-ID']} differs from its block digest"
                )
            if headers["WARC-Type"] != "warcinfo":
                yield _parse_page(headers, block)


def _parse_page(headers: dict[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    is_response = headers["WARC-Type"] == "response"
    if is_response and _compute_digest(payload) != headers["WARC-Payload-Digest"]:
        raise CorruptArchiveError(
            f"Record {headers['WARC-Record-ID']} differs from its payload digest"
        )
    page_id, refers_to = (
        headers.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": (
            None
            if headers["WARC-Target-URI"] == _PLACEHOLDER_URL
            else headers["WARC-Target-URI"]
        ),
        "record_type": headers["WARC-Type"],
        "payload": payload if is_response else None,
        "payload_bytes": int(http_headers.rpartition(b"Content-Length: ")[2]),
        "payload_digest": base64.b32decode(
            headers["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex(),
        "refers_to": refers_to and int(refers_to),
    }


def _serialize_record(
    record_type: str, record_id: str, date: str, headers: dict, block: bytes
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **headers,
    }
    fields |= {
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([_VERSION, header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url or _PLACEHOLDER_URL)


def _compute_digest(content: bytes) -> str:
    return _format_digest(hashlib.sha1(content).digest())


def _format_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"
