"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import string
import uuid
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# The standard profile URI for revisit records with an identical payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


def build_warcinfo_record(filename: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename),
        "WARC-Date": date,
        "WARC-Filename": filename.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: lorelake\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: dict, date: str) -> bytes:
    """Build a response record with the page's ``payload``, or a revisit record without it if ``refers_to`` is set."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
    fields = {
        "WARC-Type": RESPONSE if page["refers_to"] is None else REVISIT,
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if page["refers_to"] is None:
        return _serialize_record(
            fields, http_header.encode() + _BLANK_LINE + page["payload"]
        )
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            page["refers_to"], page["original_url"], page["digest"]
        ),
        "WARC-Refers-To-Target-URI": _target_uri(page["original_url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": page["refers_to"],
    }
    return _serialize_record(fields, http_header.encode() + _BLANK_LINE)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC header fields and the payload that follows the HTTP header."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = {
        name: value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or int(fields["Content-Length"]) + len(
        _BLANK_LINE
    ) != len(body):
        raise ValueError(f"not a whole WARC record: {record[:60]!r}")
    return fields, body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)[2]


def _serialize_record(fields: dict, block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _record_id(*key_parts) -> str:
    """Build a deterministic record ID, so a revisit can reference its response without reading it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"
