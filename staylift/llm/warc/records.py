"""Serialization and parsing of WARC 1.1 records."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

BLANK_LINE = b"\r\n\r\n"
VERSION = "WARC/1.1"
# The standard WARC profile URI for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


class Record(NamedTuple):
    headers: dict[str, str]
    payload: bytes


def format_record(
    headers: Mapping[str, str], payload: bytes, refers_to: str | None
) -> bytes:
    """Serialize a response record with ``payload``, or a revisit record without it if ``refers_to`` is a response's id."""
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    block = http_header + BLANK_LINE + (b"" if refers_to else payload)
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        **headers,
        **(
            {"WARC-Refers-To": refers_to, "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE}
            if refers_to
            else {}
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        [VERSION, *(f"{name}: {value}" for name, value in fields.items())]
    )
    return warc_header.encode() + BLANK_LINE + block + BLANK_LINE


def parse_records(data: bytes) -> Iterator[Record]:
    """Parse the concatenated records in ``data``, validating each response payload against its digest."""
    offset = 0
    while offset < len(data):
        header_end = data.index(BLANK_LINE, offset)
        version, *lines = data[offset:header_end].decode().split("\r\n")
        if version != VERSION:
            raise ValueError(f"no {VERSION} record starts at offset {offset}")
        headers = dict(line.split(": ", 1) for line in lines)
        block_start = header_end + len(BLANK_LINE)
        block_end = block_start + int(headers["Content-Length"])
        record = Record(headers, data[block_start:block_end].partition(BLANK_LINE)[2])
        if headers["WARC-Type"] == "response" and hashlib.sha1(
            record.payload
        ).hexdigest() != payload_digest(record):
            raise ValueError(
                f"the payload of {headers['WARC-Record-ID']} does not match its digest"
            )
        yield record
        offset = block_end + len(BLANK_LINE)


def payload_digest(record: Record) -> str:
    """Return the SHA-1 from the ``WARC-Payload-Digest`` header as a hex string."""
    return base64.b32decode(
        record.headers["WARC-Payload-Digest"].removeprefix("sha1:")
    ).hex()
