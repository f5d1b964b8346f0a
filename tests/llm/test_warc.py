"""Tests for WARC file I/O and derived records. All captures are synthetic."""

import base64
import gzip
import hashlib
import json
import zlib

import pytest
from pyspark.errors import PythonException

from tests.comparing import assert_rows
from tilth.llm import warc
from tilth.llm.warc_derivatives import derive_records

PAGE = "<title>Café</title><h1>Menu</h1><p>Tea &amp; <a href='/cake'>cake</a></p>"


def sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def response(
    body: bytes, *http_fields: str, kind: str = "response"
) -> tuple[str, bytes]:
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_fields, "", ""]).encode() + body
    fields = [
        f"WARC-Type: {kind}",
        f"warc-record-id: <urn:test:{zlib.crc32(block)}>",
        "WARC-Target-URI: http://example.org/é",
        "WARC-Date: 2020-05-06T07:08:09Z",
        "X-Note: folded\r\n over two lines",
        f"WARC-Block-Digest: {sha1(block)}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(body).hexdigest()}",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(["WARC/1.0", *fields]), block


def serialise_record(header: str, block: bytes) -> bytes:
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def table(spark, *records):
    return spark.createDataFrame(records, "head string, block binary")


def test_derived_records_are_linked_and_preserve_source_fields_and_digests(spark):
    header, block = response(
        PAGE.encode(), "Content-Type: text/html", "Via: a", "Via: b"
    )
    metadata, conversion = derive_records(table(spark, (header, block))).collect()
    assert (
        conversion.block == b"Menu\nTea & cake"
        and metadata.record_id != conversion.record_id
    )
    for warc_type, record in (("metadata", metadata), ("conversion", conversion)):
        fields = dict(warc.parse_header_fields(record.head))
        assert fields["WARC-Type"] == record.warc_type == warc_type
        assert (
            fields["WARC-Refers-To"]
            == record.refers_to
            == f"<urn:test:{zlib.crc32(block)}>"
        )
        assert fields["WARC-Target-URI"] == "http://example.org/é"
        assert fields["WARC-Date"] == "2020-05-06T07:08:09Z"
        assert fields["Source-Block-Digest"] == sha1(block)
        assert fields["WARC-Block-Digest"] == sha1(record.block)
        assert int(fields["Content-Length"]) == len(record.block)
    payload = json.loads(metadata.block)
    assert len(payload["warc_fields"]) == 8
    assert ["X-Note", "folded over two lines"] in payload["warc_fields"]
    assert payload["http_fields"] == [
        ["Content-Type", "text/html"],
        ["Via", "a"],
        ["Via", "b"],
    ]
    assert payload["block_digest_holds"] and payload["payload_digest_holds"]
    assert (payload["title"], payload["links"]) == ("Café", ["/cake"])
    assert payload["conversion_id"] == conversion.record_id


def test_payloads_are_dechunked_decompressed_and_decoded(spark):
    content_type = "Content-Type: text/plain"
    gzipped = gzip.compress("café".encode())
    chunked = b"3;x\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:3],
        len(gzipped) - 3,
        gzipped[3:],
    )
    records = [
        response(
            chunked,
            content_type,
            "Transfer-Encoding: chunked",
            "Content-Encoding: GZIP",
        ),
        response("café".encode(), content_type, "Transfer-Encoding: chunked"),
        response(
            zlib.compress("café".encode())[2:-4],
            content_type,
            "Content-Encoding: deflate",
        ),
        response(b"caf\xe9", f"{content_type}; charset=ISO-8859-1"),
        response("café".encode(), f"{content_type}; charset=no-such-set"),
        response(b"<meta charset='cp1252'><p>caf\xe9", "Content-Type: TEXT/HTML"),
    ]
    conversions_df = derive_records(table(spark, *records)).filter(
        "warc_type = 'conversion'"
    )
    assert [row.block.decode() for row in conversions_df.collect()] == ["café"] * len(
        records
    )


def test_malformed_or_unsupported_records_yield_only_metadata_or_are_skipped(spark):
    # The second record is deliberately corrupted, and the third is not valid gzip.
    image, (header, block) = response(b"\x89PNG", "Content-Type: image/png"), response(
        b"sound"
    )
    invalid_gzip = response(
        b"plain", "Content-Type: text/html", "Content-Encoding: gzip"
    )
    minimal = ("WARC/1.1\r\nWARC-Type: response", None)
    skipped = [response(b"", kind="request"), (None, b"x"), ("", None)]
    df = table(
        spark, image, (header, block + b"!"), invalid_gzip, minimal, minimal, *skipped
    )
    rows = derive_records(df.selectExpr("*", "1 AS warc_type")).collect()
    assert [row.warc_type for row in rows] == ["metadata"] * 5 and rows[3] == rows[4]
    metadata = [json.loads(row.block) for row in rows]
    assert [entry["block_digest_holds"] for entry in metadata] == [
        True,
        False,
        True,
        None,
        None,
    ]
    assert ["error" in entry for entry in metadata] == [
        False,
        False,
        True,
        False,
        False,
    ]


def test_header_values_are_escaped_to_prevent_crlf_injection():
    header = warc.build_header(
        {"WARC-Target-URI": "a\r\nWARC-Type: x", "WARC-Date": None}, b""
    )
    assert warc.parse_header_fields(header)[:-2] == [
        ("WARC-Target-URI", "a%0D%0AWARC-Type: x")
    ]


@pytest.mark.parametrize("compress", [True, False])
def test_records_round_trip_through_archives(spark, tmp_path, compress):
    records = [
        response(b""),
        response(serialise_record(*response(b"\r\n\r\n"))),
        response(bytes(9**7)),
    ]
    warc.write_archives(table(spark, *records).coalesce(2), f"{tmp_path}/a b", compress)
    stored = b"".join(path.read_bytes() for path in sorted(tmp_path.glob("a b/part-*")))
    expected = b"".join(serialise_record(*record) for record in records)
    assert (gzip.decompress(stored) if compress else stored) == expected
    actual_df = warc.read_archives(spark, f"{tmp_path}/a b")
    assert_rows(actual_df.select("head", "block"), records)
    fields_df = actual_df.select(
        warc.get_header_field("warc-type"), warc.get_header_field("Absent")
    )
    assert_rows(fields_df, [("response", None)] * 3)
    with pytest.raises(FileExistsError):
        warc.write_archives(actual_df, f"{tmp_path}/a b")


def test_empty_input_writes_empty_archive(spark, tmp_path):
    warc.write_archives(table(spark), f"{tmp_path}/none")
    assert derive_records(warc.read_archives(spark, f"{tmp_path}/none")).isEmpty()


# Each function deliberately corrupts the file.
CORRUPTIONS = [
    lambda data: data[:-9],
    lambda data: data + b"junk",
    lambda data: gzip.compress(data)[:10] + b"\xff" * 40,
]


@pytest.mark.parametrize("damage", CORRUPTIONS)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, damage):
    (tmp_path / "bad.warc").write_bytes(
        damage(serialise_record(*response(b"some words")))
    )
    with pytest.raises(PythonException, match="bad.warc is no sound archive"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_reads_archives_recursively_and_rejects_hidden_files(spark, tmp_path):
    names = ["top.warc", "segment 1/warc/same.warc", "day=2/same.warc", "é%41/a+b.warc"]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(serialise_record(*response(name.encode())))
    actual_df = warc.read_archives(spark, f"{tmp_path}/").select("warc_file", "block")
    assert_rows(actual_df, [(name, response(name.encode())[1]) for name in names])
    (tmp_path / "_late.warc").write_bytes(serialise_record(*response(b"late")))
    with pytest.raises(ValueError, match="rename .*_late.warc"):
        warc.read_archives(spark, str(tmp_path))


def test_large_records_are_batched_by_size_without_data_loss(spark):
    gzipped = gzip.compress(b"a" * 2**20)
    record = response(gzipped, "Content-Type: text/plain", "Content-Encoding: gzip")
    batches = list(
        warc.batch_records({"head": "", "block": bytes(2**20)} for _ in range(20))
    )
    assert [len(batch) for batch in batches] == [8, 8, 4]
    derived_df = derive_records(table(spark, *[record] * 20).coalesce(1))
    lengths_df = derived_df.filter("warc_type = 'conversion'").selectExpr(
        "length(block)"
    )
    assert_rows(lengths_df, [(2**20,)] * 20)
