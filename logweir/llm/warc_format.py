"""Read and write WARC 1.1 records (ISO 28500). Each record is a separate gzip member to allow random access."""

from __future__ import annotations

import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

# Extension headers that link a record to its source row and make a revisit readable without the original response.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"
PAYLOAD_LENGTH = "WARC-Payload-Length"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def sha256(data: bytes) -> str:
    """Return the SHA-256 digest as lowercase hex."""
    return hashlib.sha256(data).hexdigest()


@dataclass(frozen=True)
class Capture:
    """The fields that identify a page's record. ``copy`` is the number of preceding duplicate rows."""

    page_id: int | None
    url: str | None
    digest: str
    copy: int = 0

    @property
    def record_id(self) -> str:
        """A content-derived record ID that is deterministic across runs and tasks."""
        return _make_record_id(f"{self.page_id} {self.copy} {self.digest} {self.url!a}")

    @property
    def target(self) -> str:
        """The target URI, percent-encoded for use in a header line."""
        return quote(self.url or "about:blank", safe=string.punctuation)


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def build_warcinfo_record(first_capture: Capture, date: str) -> bytes:
    """Build the leading warcinfo record for the file whose first page is ``first_capture``."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(f"before {first_capture.record_id}"),
        "WARC-Date": date,
    }
    block = b"software: logweir\r\nformat: WARC File Format 1.1\r\n"
    return _serialize_record(
        headers | {"Content-Type": "application/warc-fields"}, block
    )


def build_page_record(
    capture: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Build a response record, or a revisit record without the payload if it duplicates that of ``original``."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": f"sha256:{capture.digest}",
        PAGE_ID: capture.page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    if not original:
        return _serialize_record(headers, http_headers + _BLANK_LINE + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
        REFERS_TO_PAGE_ID: original.page_id,
        PAYLOAD_LENGTH: len(payload),
    }
    return _serialize_record(headers | revisit_headers, http_headers + _BLANK_LINE)


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    headers = {
        **headers,
        "WARC-Block-Digest": f"sha256:{sha256(block)}",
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


def read_records(compressed: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the WARC headers and HTTP payload of each record. Raise on invalid framing or a digest mismatch."""
    with gzip.GzipFile(fileobj=compressed, mode="rb") as stream:
        while version := stream.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(
                    f"A record starts with {version[:40]!r} instead of its WARC version."
                )
            lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
            headers = dict(line.split(": ", 1) for line in lines)
            block = stream.read(int(headers["Content-Length"]))
            if (
                stream.read(len(_BLANK_LINE)) != _BLANK_LINE
                or headers["WARC-Block-Digest"] != f"sha256:{sha256(block)}"
            ):
                raise ValueError(f"The record {headers['WARC-Record-ID']} is damaged.")
            yield headers, block.partition(_BLANK_LINE)[2]
