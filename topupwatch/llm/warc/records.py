"""Build and parse WARC 1.1 (ISO 28500) records: warcinfo, response and revisit."""

import base64
import hashlib
import uuid

RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, "
    "record_id string, refers_to_record string, refers_to bigint, refers_to_url string, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the conventional format for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_info_record(first_record: bytes, date: str) -> bytes:
    """Build the warcinfo record that starts a WARC file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id("warcinfo", payload_digest(first_record)),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: topupwatch\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: dict, date: str) -> bytes:
    """Build a response from ``page_id``, ``url`` and ``payload``, or a revisit if the page has an ``original``."""
    payload = page["payload"]
    original = page["original"]
    digest = payload_digest(payload)
    http_header_bytes = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if not original:
        return _serialize_record(headers, http_header_bytes + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], digest, date
        ),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _serialize_record(headers | revisit_headers, http_header_bytes)


def parse_record(record: bytes) -> dict:
    """Parse a record into a :data:`RECORD_SCHEMA` row. Revisits have a payload size and digest but no payload.

    Raises ``ValueError`` if a response's payload does not match its digest.
    """
    header_bytes, _, body = record.partition(_BLANK_LINE)
    headers = _parse_headers(header_bytes)
    http_header_bytes, _, payload = body[: int(headers["content-length"])].partition(
        _BLANK_LINE
    )
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    is_revisit = headers["warc-type"] == "revisit"
    if not is_revisit and payload_digest(payload) != digest:
        raise ValueError(
            f"The payload of record {headers['warc-record-id']} is damaged."
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id,
        "url": headers["warc-target-uri"],
        "record_type": headers["warc-type"],
        "payload_bytes": (
            int(_parse_headers(http_header_bytes)["content-length"])
            if is_revisit
            else len(payload)
        ),
        "payload_digest": digest,
        "record_id": headers["warc-record-id"],
        "refers_to_record": headers.get("warc-refers-to"),
        "refers_to": refers_to,
        "refers_to_url": headers.get("warc-refers-to-target-uri"),
        "payload": None if is_revisit else payload,
    }


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts))).urn}>"


def _serialize_record(headers: dict, block: bytes) -> bytes:
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    header_text = "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    fields = (line.partition(":") for line in header_bytes.decode().split("\r\n")[1:])
    return {name.lower(): value.strip(" ") for name, _, value in fields}
