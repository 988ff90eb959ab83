"""Serialization and parsing of WARC 1.1 (ISO 28500) ``response`` and ``revisit`` records."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_VERSION = b"WARC/1.1"
_LINE_END = b"\r\n"
_SECTION_END = 2 * _LINE_END
# The standard WARC profile URI for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_URL = "about:blank"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")


class Capture(NamedTuple):
    """A single fetch of a page. ``fetched_at`` is in UTC."""

    page_id: int | None
    url: str | None
    fetched_at: datetime


def digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in uppercase base32, the web archive convention."""
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def _target_uri(capture: Capture) -> str:
    return _UNSAFE_IN_URL.sub(
        lambda match: quote(match[0]), capture.url or _DEFAULT_URL
    )


def _warc_date(capture: Capture) -> str:
    return f"{capture.fetched_at.isoformat()}Z"


def _record_id(capture: Capture, payload_digest: str, duplicate_index: int) -> str:
    name = f"{capture.page_id} {_target_uri(capture)} {_warc_date(capture)} {payload_digest} {duplicate_index}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _http_headers(payload_bytes: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def _record(
    record_type: str,
    capture: Capture,
    payload_digest: str,
    duplicate_index: int,
    block: bytes,
    extra_fields: Mapping,
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(capture, payload_digest, duplicate_index),
        "WARC-Date": _warc_date(capture),
        "WARC-Target-URI": _target_uri(capture),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        **extra_fields,
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    )
    return _LINE_END.join([_VERSION, *lines]) + _SECTION_END + block + _SECTION_END


def response_record(capture: Capture, payload: bytes) -> bytes:
    """Serialize a response record containing ``payload``. Its id and digests are deterministic."""
    return _record(
        "response",
        capture,
        digest(payload),
        0,
        _http_headers(len(payload)) + payload,
        {},
    )


def revisit_record(
    capture: Capture,
    original: Capture,
    payload_digest: str,
    payload_bytes: int,
    duplicate_index: int,
) -> bytes:
    """Serialize a revisit record that references the response with the same payload.

    ``duplicate_index`` counts earlier records of the same capture and payload, to keep ids unique.
    """
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, payload_digest, 0),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": _warc_date(original),
        "WARC-Truncated": "length",
        "Refers-To-Page-ID": original.page_id,
    }
    return _record(
        "revisit",
        capture,
        payload_digest,
        duplicate_index,
        _http_headers(payload_bytes),
        revisit_fields,
    )


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    """Parse header fields up to the first blank line, keyed by lowercase name."""
    fields = {}
    for line in lines:
        if not line.strip():
            break
        name, _, value = line.partition(b":")
        fields[name.decode("latin-1").lower()] = value.strip().decode(errors="replace")
    return fields


def _verify_digest(data: bytes, fields: Mapping[str, str], field_name: str) -> str:
    actual = digest(data)
    expected = fields.get(field_name, "")
    if expected.startswith("sha1:") and expected != f"sha1:{actual}":
        raise ValueError(
            f"record {fields.get('warc-record-id')} does not match its {field_name}"
        )
    return actual


def _parse_optional_int(value: str | None) -> int | None:
    return None if value is None else int(value)


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield responses and revisits from an uncompressed stream. Corrupt records raise ValueError."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields = _fields(stream)
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(len(_SECTION_END)) != _SECTION_END:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        _verify_digest(block, fields, "warc-block-digest")
        http_headers, _, payload = block.partition(_SECTION_END)
        if fields["warc-type"] == "response":
            payload_bytes = len(payload)
            payload_digest = _verify_digest(payload, fields, "warc-payload-digest")
        elif fields["warc-type"] == "revisit":
            payload_bytes = _parse_optional_int(
                _fields(iter(http_headers.splitlines())).get("content-length")
            )
            payload = None
            payload_digest = fields["warc-payload-digest"].removeprefix("sha1:")
        else:
            continue
        yield {
            "page_id": _parse_optional_int(fields.get("page-id")),
            "url": (
                None
                if fields["warc-target-uri"] == _DEFAULT_URL
                else fields["warc-target-uri"]
            ),
            "fetched_at": datetime.fromisoformat(fields["warc-date"].removesuffix("Z")),
            "record_id": fields["warc-record-id"],
            "record_type": fields["warc-type"],
            "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
            "refers_to_record": fields.get("warc-refers-to"),
            "payload_bytes": payload_bytes,
            "payload_digest": payload_digest,
            "payload": payload,
        }
