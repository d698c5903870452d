"""Serialize and parse WARC 1.1 web page records and `.warc.zst` files, which hold one Zstandard frame per record."""

import base64
import hashlib
import io
import string
import struct
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import Any, BinaryIO
from urllib.parse import quote

import zstandard

# Constants defined by the WARC 1.1 and WARC Zstandard specifications.
VERSION_LINE = b"WARC/1.1\r\n"
RECORD_END = b"\r\n\r\n"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
SKIPPABLE_HEADER_FORMAT = "<II"

UNKNOWN_URL = "about:blank"


def digest(data: bytes) -> str:
    """Return the SHA-1 digest of the data in uppercase base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_page_record(page: Mapping[str, Any], date: str) -> bytes:
    """Build a page's response record, or a revisit record without the payload if the page refers to an `original`."""
    payload = (page["html"] or "").encode()
    payload_digest = digest(payload)
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Date": date,
        "Content-Type": "application/http; msgtype=response",
        "WARC-Record-ID": _record_id(
            page["page_id"], page["url"], payload_digest, date
        ),
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Page-ID": page["page_id"],
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if not original:
        return _serialize_record(headers, http_headers.encode() + payload)
    revisit_headers = {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Truncated": "length",
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], payload_digest, date
        ),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _serialize_record(headers | revisit_headers, http_headers.encode())


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo metadata record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Filename": file_name,
    }
    return _serialize_record(
        headers, b"software: pitchlake\r\nformat: WARC File Format 1.1\r\n"
    )


def _serialize_record(headers: Mapping[str, Any], block: bytes) -> bytes:
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        VERSION_LINE
        + f"{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + RECORD_END
    )


def _record_id(*key_parts: object) -> str:
    """Return a deterministic record id, so revisits can reference their response and task retries are idempotent."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url or UNKNOWN_URL, safe=string.punctuation)


def parse_page(headers: Mapping[str, str], block: bytes) -> dict[str, Any]:
    """Parse a response or revisit record into a page. Raise `ValueError` on a SHA-1 payload digest mismatch."""
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    algorithm, _, expected_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    page = {
        "page_id": _parse_optional_int(headers.get("page-id")),
        "url": headers.get("warc-target-uri"),
        "record_type": headers["warc-type"],
        "refers_to": _parse_optional_int(headers.get("refers-to-page-id")),
    }
    if page["record_type"] == "revisit":
        content_length = _parse_optional_int(
            _parse_header_fields(http_headers.splitlines()[1:]).get("content-length")
        )
        return page | {
            "payload_bytes": content_length,
            "payload_digest": expected_digest,
            "payload": None,
        }
    actual_digest = digest(payload)
    if algorithm == "sha1" and expected_digest != actual_digest:
        raise ValueError(
            f"the payload of record {headers['warc-record-id']} does not match its digest"
        )
    return page | {
        "payload_bytes": len(payload),
        "payload_digest": actual_digest,
        "payload": payload,
    }


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)


def _parse_header_fields(lines: Iterable[bytes]) -> dict[str, str]:
    parts = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in parts}


def train_dictionary(records: Sequence[bytes], max_bytes: int) -> bytes:
    """Train a Zstandard dictionary of at most `max_bytes`, falling back to raw content if there are too few records."""
    try:
        return zstandard.train_dictionary(
            max_bytes, list(records), k=200, d=8, steps=1, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[:max_bytes]


def write_file(
    stream: BinaryIO, records: Iterable[bytes], dictionary: bytes, level: int
) -> int:
    """Write the dictionary in a skippable frame, then one frame per record; return the record count."""
    stream.write(
        struct.pack(SKIPPABLE_HEADER_FORMAT, DICTIONARY_FRAME_MAGIC, len(dictionary))
        + dictionary
    )
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    n_records = 0
    for record in records:
        stream.write(compressor.compress(record))
        n_records += 1
    return n_records


def read_file(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (with lowercase names) and content block. Raise on a truncated or corrupt file."""
    for frame in _decompress_frames(stream):
        record = io.BytesIO(frame)
        version = record.readline()
        headers = _parse_header_fields(iter(lambda: record.readline().strip(), b""))
        block = record.read(int(headers.get("content-length", 0)))
        if not version.startswith(b"WARC/") or record.read() != RECORD_END:
            raise ValueError(
                "a frame of the archive does not hold exactly one WARC record"
            )
        yield headers, block


def _decompress_frames(stream: BinaryIO) -> Iterator[bytes]:
    magic, length = struct.unpack(
        SKIPPABLE_HEADER_FORMAT, stream.read(struct.calcsize(SKIPPABLE_HEADER_FORMAT))
    )
    if magic != DICTIONARY_FRAME_MAGIC:
        raise ValueError("the archive does not begin with a dictionary frame")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(stream.read(length))
    )
    chunk = stream.read(io.DEFAULT_BUFFER_SIZE)
    while chunk:
        frame_decoder = decompressor.decompressobj()
        parts = [frame_decoder.decompress(chunk)]
        while not frame_decoder.eof:
            chunk = stream.read(io.DEFAULT_BUFFER_SIZE)
            if not chunk:
                raise ValueError("the archive ends in the middle of a record")
            parts.append(frame_decoder.decompress(chunk))
        chunk = frame_decoder.unused_data or stream.read(io.DEFAULT_BUFFER_SIZE)
        yield b"".join(parts)
