"""Derive metadata and plain-text records from WARC response records.

Each response produces a ``metadata`` record: JSON with all its WARC and HTTP headers, its digests
and their verification results, its title and its links. A response with a text payload also
produces a ``conversion`` record with the extracted text. Both reference the response in
``WARC-Refers-To`` and preserve its target URI and date.
"""

import base64
import hashlib
import json
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tilth.llm import warc
from tilth.llm.batches import Batches
from tilth.llm.html_blocks import parse_page

_DERIVED_SCHEMA = pa.schema(
    [
        (name, pa.string())
        for name in ("warc_type", "record_id", "refers_to", "target_uri", "head")
    ]
).append(pa.field("block", pa.binary()))
_HTML_TYPES = ("text/html", "application/xhtml+xml")
# Payloads that expand past this limit are treated as decompression bombs and reported as errors.
_MAX_DECOMPRESSED_BYTES = 2**28

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)


def _headers_to_dict(fields: list[tuple[str, str]]) -> dict[str, str]:
    return {name.lower(): value for name, value in reversed(fields)}


def _verify_digest(expected: str | None, content: bytes) -> bool | None:
    """Check content against a labelled base32 or hex digest; None if missing or unsupported."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") in (
        actual.hex(),
        base64.b32encode(actual).decode().lower().rstrip("="),
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body. Some crawlers store it already decoded; return it unchanged if so."""
    chunks, offset = [], 0
    while match := _CHUNK_SIZE_PATTERN.match(body, offset):
        size = int(match[1], 16)
        if not size:
            return b"".join(chunks)
        offset = min(match.end() + size, len(body))
        chunks.append(body[match.end() : offset])
    return body


def _decompress_payload(payload: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {encoding!r}")
    has_wrapper = payload.startswith((b"\x1f\x8b", b"\x78"))
    decompressor = zlib.decompressobj(
        zlib.MAX_WBITS + 32 if has_wrapper else -zlib.MAX_WBITS
    )
    content = decompressor.decompress(payload, _MAX_DECOMPRESSED_BYTES)
    if decompressor.unconsumed_tail:
        raise ValueError("the payload is too large when inflated")
    return content


def _decode_text(content: bytes, content_type: str) -> str:
    """Decode text with the charset declared by the response or page, falling back to UTF-8."""
    charset = _CHARSET_PATTERN.search(content_type.encode()) or _CHARSET_PATTERN.search(
        content, 0, 1024
    )
    try:
        text = content.decode(charset[1].decode() if charset else "utf-8", "replace")
    except (LookupError, UnicodeError):
        text = content.decode(errors="replace")
    return text.removeprefix("\ufeff")


def _read_payload(
    payload: bytes, http_headers: dict[str, str]
) -> tuple[str | None, dict]:
    """Return the payload's plain text, if any, and its metadata fields."""
    content_type = http_headers.get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type != "text/plain" and media_type not in _HTML_TYPES:
        return None, {}
    try:
        content = _decompress_payload(
            payload, http_headers.get("content-encoding", "").lower()
        )
    except (ValueError, zlib.error) as error:
        return None, {"error": str(error)}
    if media_type == "text/plain":
        return _decode_text(content, content_type), {}
    page = parse_page(_decode_text(content, content_type))
    text = "\n".join([block.text for block in page.blocks])
    return text, {"title": page.title, "links": page.link_targets()}


def _derive_rows(head: str, block: bytes) -> Iterator[dict]:
    """Yield the derived rows for a single WARC record."""
    warc_fields = warc.parse_header_fields(head)
    warc_headers = _headers_to_dict(warc_fields)
    if warc_headers.get("warc-type", "").lower() != "response":
        return
    source_id = warc_headers.get("warc-record-id") or warc.record_id(
        head + warc.digest(block)
    )
    target_uri = warc_headers.get("warc-target-uri")

    def build_record(warc_type: str, content_type: str, content: bytes) -> dict:
        record_id = warc.record_id(f"{source_id} {warc_type}")
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_id,
            "WARC-Refers-To": source_id,
            "WARC-Target-URI": target_uri,
            "WARC-Date": warc_headers.get("warc-date"),
            "WARC-Truncated": warc_headers.get("warc-truncated"),
            "Source-Block-Digest": warc_headers.get("warc-block-digest"),
            "Source-Payload-Digest": warc_headers.get("warc-payload-digest"),
            "Content-Type": content_type,
        }
        values = (
            warc_type,
            record_id,
            source_id,
            target_uri,
            warc.build_header(headers, content),
            content,
        )
        return dict(zip(_DERIVED_SCHEMA.names, values, strict=True))

    separator = (
        _HEADER_END_PATTERN.search(block) if block.startswith(b"HTTP/") else None
    )
    http_head, body = (
        (block[: separator.start()], block[separator.end() :])
        if separator
        else (b"", block)
    )
    http_fields = warc.parse_header_fields(http_head.decode("latin-1"))
    http_headers = _headers_to_dict(http_fields)
    payload = (
        _decode_chunked_body(body)
        if "chunked" in http_headers.get("transfer-encoding", "").lower()
        else body
    )
    text, payload_metadata = _read_payload(payload, http_headers)
    conversion = None
    if text is not None:
        text_bytes = text.encode(errors="replace")
        conversion = build_record("conversion", "text/plain; charset=utf-8", text_bytes)
    metadata = {
        "warc_fields": warc_fields,
        "http_status": http_head.partition(b"\n")[0].strip().decode("latin-1"),
        "http_fields": http_fields,
        "block_digest_holds": _verify_digest(
            warc_headers.get("warc-block-digest"), block
        ),
        "payload_digest_holds": _verify_digest(
            warc_headers.get("warc-payload-digest"), payload
        ),
        "payload_bytes": len(payload),
        "conversion_id": conversion and conversion["record_id"],
        **payload_metadata,
    }
    yield build_record("metadata", "application/json", json.dumps(metadata).encode())
    if conversion:
        yield conversion


def derive_records(records: DataFrame) -> DataFrame:
    """Return the derived records, ready for ``write_archives``, without a shuffle.

    The output has ``head``, ``block``, ``warc_type``, ``record_id``, ``refers_to`` and
    ``target_uri``. Non-response records and rows without a header are skipped. A null block is
    treated as empty. An undecodable payload produces only metadata, with an ``error`` field. IDs
    are derived from the response ID, or from its content if it has none, so duplicate responses
    produce duplicate rows.
    """

    def process_partition(batches: Batches) -> Batches:
        pairs = (
            pair
            for batch in batches
            for pair in zip(*batch.to_pydict().values(), strict=True)
        )
        rows = (
            row
            for head, block in pairs
            for row in _derive_rows(head or "", block or b"")
        )
        # Compressed payloads can expand 1000x, so rebatch by output size.
        return warc.batch_records(rows, _DERIVED_SCHEMA)

    schema_ddl = ", ".join(f"{field.name} {field.type}" for field in _DERIVED_SCHEMA)
    return records.select("head", "block").mapInArrow(process_partition, schema_ddl)
