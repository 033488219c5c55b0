"""Tests for WARC file round trips and the records derived from responses. All records are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import tracemalloc

import pytest

from ebbwatch.llm import warc
from ebbwatch.llm.__main__ import main
from ebbwatch.llm.archive_streams import SkippedBytes, read_records
from ebbwatch.llm.warc import build_derivatives, read_warc, write_warc
from ebbwatch.llm.web_records import decode_text
from ebbwatch.sources.scratch import literal_frame
from tests.llm.corpora import with_conflicting_columns

PAGE = "<title>Café</title><nav><a href='/a?x&amp;y'>Home</a></nav><p>One &amp; two<script>no</script>".encode()


def sha1(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def make_warc_response(
    name: str,
    body: bytes = PAGE,
    headers: str = "Content-Type: text/html",
    kind: str = "response",
) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{name}>\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
        f"WARC-Target-URI: http://a.org/{name}\r\nWARC-Block-Digest: {sha1(block)}\r\n"
        f"WARC-Payload-Digest: {sha1(body)}\r\ncontent-length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def make_records(spark, values):
    return literal_frame(spark, [(value,) for value in values], "record binary")


def opened(record: bytes) -> tuple[dict, bytes]:
    """Parse a record into its header fields and content block, validating its framing and block digest."""
    warc_header, rest = record.split(b"\r\n\r\n", 1)
    fields = dict(
        line.split(": ", 1) for line in warc_header.decode().split("\r\n")[1:]
    )
    length = int(fields.get("Content-Length") or fields["content-length"])
    block, terminator = rest[:length], rest[length:]
    assert terminator == b"\r\n\r\n" and fields["WARC-Block-Digest"] == sha1(block)
    return fields, block


def test_derivatives_are_linked_and_preserve_source_headers_and_digests(spark):
    source = make_warc_response(
        "1", headers="Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b,\r\n\tc"
    )
    rows = build_derivatives(
        with_conflicting_columns(
            make_records(
                spark, [source, make_warc_response("2", kind="request"), source]
            ),
            "problem",
        )
    ).collect()
    assert rows[:2] == rows[2:]
    (conversion, text), (metadata, content) = (opened(row.record) for row in rows[:2])
    for fields in (conversion, metadata):
        assert (
            fields["WARC-Refers-To"] == "<urn:1>"
            and fields["WARC-Target-URI"] == "http://a.org/1"
        )
        assert fields["WARC-Date"] == "2020-01-02T03:04:05Z" and fields[
            "WARC-Refers-To-Payload-Digest"
        ] == sha1(PAGE)
    assert (
        metadata["WARC-Concurrent-To"]
        == conversion["WARC-Record-ID"]
        != metadata["WARC-Record-ID"]
    )
    assert text == b"Home\nOne & two"
    parsed_metadata = json.loads(content)
    assert dict(parsed_metadata["WARC-Headers"]) == opened(source)[0]
    assert parsed_metadata["HTTP-Headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b, c"],
    ]
    assert (parsed_metadata["HTML"], parsed_metadata["Problems"]) == (
        {"Title": "Café", "Links": ["/a?x&y"]},
        [],
    )


def test_decodes_payloads_and_reports_corruption(spark):
    gzipped = gzip.compress(b"<p>caf\xe9")
    text_header = "Content-Type: text/plain"
    chunked = b"5\r\n%s\r\n%x;x\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    encoding_headers = "Content-Type: text/html; charset=latin-1\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked"
    cases = {
        "layers": (
            make_warc_response("layers", chunked, encoding_headers),
            "café",
            None,
        ),
        "empty": (make_warc_response("empty", b""), "", None),
        "long": (
            make_warc_response("long", b"x" * 3_000_000, text_header),
            "x" * 3_000_000,
            None,
        ),
        "charset": (
            make_warc_response("charset", b"a\xff", f"{text_header}; charset=none"),
            "a\ufffd",
            None,
        ),
        "image": (
            make_warc_response("image", b"\x89PNG", "Content-Type: image/png"),
            None,
            None,
        ),
        "bomb": (
            make_warc_response(
                "bomb",
                gzip.compress(bytes(5000)),
                f"{text_header}\r\nContent-Encoding: gzip",
            ),
            None,
            "compressed body is cut short or too large",
        ),
        "altered": (
            make_warc_response("altered", b"true", text_header).replace(
                b"true", b"fake"
            ),
            "fake",
            "wrong block digest; wrong payload digest",
        ),
        "cut": (
            make_warc_response("cut", b"whole", text_header)[:-6],
            "who",
            "cut short; wrong block digest; wrong payload digest",
        ),
    }
    sources = [case[0] for case in cases.values()]
    rows = build_derivatives(
        make_records(spark, [*sources, None, b"", b"WARC/1.0\r\n"]),
        max_inflated_bytes=1000,
    ).collect()
    for name, (_, expected_text, expected_problem) in cases.items():
        rows_by_type = {
            row.record_type: row for row in rows if row.refers_to == f"<urn:{name}>"
        }
        assert rows_by_type["metadata"].problem == expected_problem
        assert (
            opened(rows_by_type["conversion"].record)[1].decode()
            if "conversion" in rows_by_type
            else None
        ) == expected_text
    assert [row.problem for row in rows if row.record is None] == [
        "not a WARC record"
    ] * 3


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_records_round_trip_byte_for_byte(spark, tmp_path, compression):
    records = [
        make_warc_response("1"),
        make_warc_response("2", bytes(range(256)) + make_warc_response("inner")),
        make_warc_response("3", b""),
        make_warc_response("1"),
    ]
    write_warc(
        make_records(spark, [*records, None]),
        str(tmp_path / "out"),
        compression,
        records_per_file=3,
    )
    rows = (
        read_warc(spark, str(tmp_path / "out")).orderBy("file", "record_no").collect()
    )
    assert [(row.record_no, row.record) for row in rows] == list(
        zip([0, 1, 2, 0], records, strict=True)
    )


def test_corrupt_file_yields_intact_records_and_reports_skipped_bytes(spark, tmp_path):
    members = [
        gzip.compress(data)
        for data in (
            make_warc_response("1"),
            b"stray bytes\r\n",
            make_warc_response("2"),
            make_warc_response("3"),
        )
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members)[:-60])
    rows = read_warc(spark, str(tmp_path)).collect()
    assert [row.record for row in rows[:3]] == [
        make_warc_response("1"),
        None,
        make_warc_response("2"),
    ]
    assert make_warc_response("3").startswith(rows[3].record)
    assert [row.skipped for row in rows if row.record is None] == [
        "not a WARC record (13 bytes)",
        f"damaged compression ({len(members[3]) - 60} bytes)",
    ]


def parse_warc_bytes(content: bytes, max_record_bytes: int = 1 << 20) -> list:
    return list(read_records(io.BytesIO(content), max_record_bytes))


@pytest.mark.parametrize("place", [0, 3, 40, 200, -6, -1])
def test_corrupt_gzip_member_skips_only_its_own_record(place):
    records = [make_warc_response(str(i)) for i in range(100)]
    members = [bytearray(gzip.compress(record)) for record in records]
    members[1][place] ^= 0xFF
    assert parse_warc_bytes(b"".join(members)) == [
        records[0],
        SkippedBytes(len(members[1]), "damaged compression"),
        *records[2:],
    ]


@pytest.mark.parametrize(
    "stray", [b"x", b"\xef\xbb\xbf", b"WARC" * 16_383, bytes(200_000)], ids=len
)
def test_non_warc_bytes_are_reported_without_losing_records(stray):
    skipped = SkippedBytes(len(stray), "not a WARC record")
    assert parse_warc_bytes(stray) == [skipped]
    assert parse_warc_bytes((stray + make_warc_response("1")) * 2 + stray) == [
        skipped,
        make_warc_response("1"),
    ] * 2 + [skipped]


@pytest.mark.parametrize(
    ("length", "problem"),
    [(900, "cut short"), (10**14, "cut short"), (7, "longer than declared")],
)
def test_wrong_content_length_is_reported_without_losing_later_records(
    spark, length, problem
):
    malformed = (
        b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\njust twenty bytes :)\r\n\r\n"
        % length
    )
    valid_records = [make_warc_response(str(i)) for i in range(4)]
    assert parse_warc_bytes(malformed + b"".join(valid_records)) == [
        malformed,
        *valid_records,
    ]
    assert (
        build_derivatives(make_records(spark, [malformed])).first().problem == problem
    )


def test_oversized_record_is_skipped_and_reported():
    oversized = make_warc_response("large", bytes(5000))
    assert parse_warc_bytes(oversized + make_warc_response("1"), 1000) == [
        SkippedBytes(len(oversized), "record too long"),
        make_warc_response("1"),
    ]


def test_memory_does_not_grow_with_file_size():
    file = io.BytesIO(gzip.compress(make_warc_response("1", bytes(100_000)) * 50) * 20)
    tracemalloc.start()
    count, (_, peak) = (
        sum(1 for _ in read_records(file, 1 << 30)),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert count == 1000 and peak < 8 << 20


def test_reads_file_larger_than_2_gib(spark, tmp_path):
    with open(tmp_path / "with a hole.warc", "wb") as file:
        file.write(make_warc_response("1"))
        file.seek(1 << 31, io.SEEK_CUR)
        file.write(make_warc_response("2"))
    actual = [
        row.record or row.skipped for row in read_warc(spark, str(tmp_path)).collect()
    ]
    assert actual == [
        make_warc_response("1"),
        f"not a WARC record ({1 << 31} bytes)",
        make_warc_response("2"),
    ]


def test_falls_back_to_spark_reader_for_non_arrow_schemes(spark, tmp_path, monkeypatch):
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(make_warc_response("1")) * 2)
    monkeypatch.setattr(warc, "_ARROW_SCHEMES", ())
    assert [row.record for row in read_warc(spark, str(tmp_path)).collect()] == [
        make_warc_response("1")
    ] * 2


def test_meta_charset_is_detected_only_in_first_kib():
    html = b"<meta charset=latin-1>\xe9"
    assert [
        decode_text(b" " * padding + html, "text/html")[-1] for padding in (1000, 1024)
    ] == ["é", "\ufffd"]


def test_cli_writes_derivative_archives(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(make_warc_response("1") + make_warc_response("2"))
    main(
        [
            "archive_derivatives",
            "--input",
            str(tmp_path / "a.warc"),
            "--output",
            str(tmp_path / "out"),
        ],
        spark,
    )
    headers = [
        opened(row.record)[0]
        for row in read_warc(spark, str(tmp_path / "out")).collect()
    ]
    assert [(fields["WARC-Refers-To"], fields["WARC-Type"]) for fields in headers] == [
        (source_id, record_type)
        for source_id in ("<urn:1>", "<urn:2>")
        for record_type in ("conversion", "metadata")
    ]


def test_empty_table(spark, tmp_path):
    write_warc(make_records(spark, []), str(tmp_path / "out"))
    assert build_derivatives(read_warc(spark, str(tmp_path / "out"))).collect() == []
