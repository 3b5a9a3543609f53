"""Test ARC parsing and ARC-to-WARC conversion using hand-written ARC files."""

import gzip
import hashlib
import uuid
import zlib
from pathlib import Path

import pytest

from tallyhouse.llm import warc
from tallyhouse.llm.arc import read_arc

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"
# This payload contains header-like bytes, so it can only be delimited by its declared length.
PAGE_BODY = (
    b"\x00\xff\r\n\r\nWARC/1.1\r\n\nhttp://fake/ 1.1.1.1 19990101000000 text/html 3\n"
    * 3
)


def record(header: str, block: bytes) -> bytes:
    return f"{header} {len(block)}\n".encode() + block + b"\n"


ARC_V1_HEADER = record(
    "filedesc://a.arc 0.0.0.0 19990101000000 text/plain", b"1 0 Crawl\nURL ...\n"
)
ARC_V2_HEADER = record(
    "filedesc://b.arc 0 20010101000000 text/plain 200 - - 0 b.arc", b"2 0 Crawl\nURL\n"
)


@pytest.fixture
def crawl(tmp_path):
    def write_arc_files(**files: bytes) -> str:
        (tmp_path / "arc").mkdir()
        for name, content in files.items():
            (tmp_path / "arc" / name).write_bytes(content)
        return str(tmp_path / "arc")

    return write_arc_files


@pytest.fixture
def converted(spark, tmp_path):
    def convert(source: str) -> tuple[list, list]:
        errors = warc.convert_arc(spark, source, f"{tmp_path}/warc").collect()
        return warc.read_warc(spark, f"{tmp_path}/warc").collect(), errors

    return convert


def read_archive_members(warc_dir: Path) -> list[bytes]:
    members = []
    for path in warc_dir.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    return members


def test_parses_arc_v1_and_v2_header_fields(spark, crawl):
    v1_record = record(
        "http://x/a b/é 10.0.0.1 199901020304 text/html; charset=x",
        HTTP_HEADER + PAGE_BODY,
    )
    v2_record = record(
        "http://y/ - 20010203040506 - 302 c0ffee http://z/ 77 b.arc", b"no head"
    )
    source = crawl(
        both=b"".join(
            map(gzip.compress, [ARC_V1_HEADER, v1_record, ARC_V2_HEADER, v2_record])
        )
    )
    _, v1_row, _, v2_row = read_arc(spark, source).collect()
    assert (v1_row.version, v1_row.offset, v1_row.status) == (
        1,
        len(ARC_V1_HEADER),
        None,
    )
    assert (v1_row.url, v1_row.content_type) == (
        "http://x/a%20b/%C3%A9",
        "text/html; charset=x",
    )
    assert (v1_row.http_head, v1_row.payload) == (HTTP_HEADER, PAGE_BODY)
    assert (v2_row.version, v2_row.ip, v2_row.content_type) == (2, None, None)
    assert (v2_row.status, v2_row.checksum, v2_row.location) == (
        "302",
        "c0ffee",
        "http://z/",
    )
    assert (v2_row.http_head, v2_row.payload) == (None, b"no head")


def test_derives_record_types_timestamps_ids_and_digests(crawl, converted, tmp_path):
    page = record("http://x/ 10.0.0.1 199901020304 text/html", HTTP_HEADER + PAGE_BODY)
    dns_record = record("dns:x 10.0.0.2 19990231000000 text/dns", b"x. A 10.0.0.1")
    ftp_record = record("ftp://x/f 0.0.0.0 19990102030405 -", b"")
    records, errors = converted(crawl(a=ARC_V1_HEADER + page + dns_record + ftp_record))
    assert not errors
    assert [(row.record_type, row.date, row.ip) for row in records] == [
        ("warcinfo", "1999-01-01T00:00:00Z", None),
        ("response", "1999-01-02T03:04:00Z", "10.0.0.1"),
        ("response", warc.UNKNOWN_DATE, "10.0.0.2"),
        ("resource", "1999-01-02T03:04:05Z", None),
    ]
    assert len({uuid.UUID(row.record_id.strip("<>")) for row in records}) == 4
    header = (
        f"WARC/1.1\nWARC-Type: response\nWARC-Record-ID: {records[1].record_id}\n"
        "WARC-Date: 1999-01-02T03:04:00Z\nWARC-Target-URI: http://x/\nWARC-IP-Address: 10.0.0.1\n"
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(PAGE_BODY).hexdigest()}\n"
        f"WARC-Block-Digest: sha256:{hashlib.sha256(HTTP_HEADER + PAGE_BODY).hexdigest()}\n"
        f"Content-Type: application/http; msgtype=response\nContent-Length: {len(HTTP_HEADER + PAGE_BODY)}\n\n"
    )
    expected = (
        header.replace("\n", "\r\n").encode() + HTTP_HEADER + PAGE_BODY + b"\r\n\r\n"
    )
    assert read_archive_members(tmp_path / "warc")[1] == expected


def test_deduplicates_long_payloads_as_revisits_of_earliest_capture(crawl, converted):
    def make_capture(year: int, payload: bytes) -> bytes:
        return record(
            f"http://{year}/ 10.0.0.1 {year}0101000000 text/html", HTTP_HEADER + payload
        )

    short_payload = b"s" * 99
    long_payload = b"l" * 100
    source = crawl(
        a=ARC_V1_HEADER
        + make_capture(2003, long_payload) * 2
        + make_capture(2004, short_payload),
        b=ARC_V1_HEADER
        + make_capture(2002, long_payload)
        + make_capture(2005, short_payload),
    )
    first, *others = sorted(
        (r for r in converted(source)[0] if r.url), key=lambda row: row.date
    )
    assert (first.record_type, first.payload) == ("response", long_payload)
    assert [(row.record_type, row.refers_to, row.payload) for row in others] == [
        *[("revisit", first.record_id, b"")] * 2,
        *[("response", None, short_payload)] * 2,
    ]
    assert (others[0].http_head, others[0].payload_digest) == (
        HTTP_HEADER,
        first.payload_digest,
    )
    assert (others[0].refers_to_url, others[0].refers_to_date) == (
        first.url,
        first.date,
    )


def test_reports_corruption_without_dropping_valid_records(crawl, converted):
    # These files are corrupted on purpose.
    page = record("http://x/ 10.0.0.1 19990101000000 text/html", HTTP_HEADER)
    source = crawl(
        stray=ARC_V1_HEADER + b"stray\nlines\n" + page,
        cut=ARC_V1_HEADER + page + page[:-9],
        unpackable=gzip.compress(ARC_V1_HEADER + page) + gzip.compress(page)[:12],
        empty=b"",
    )
    records, errors = converted(source)
    assert [row.record_type for row in records].count("response") == 3
    assert sorted(Path(row.file).name for row in errors) == [
        "cut",
        "stray",
        "unpackable",
    ]


def test_preserves_large_payload(crawl, converted):
    payload = b"0123456789abcdef" * (2**20 + 1)
    page = record("http://x/ 10.0.0.1 19990101000000 text/html", HTTP_HEADER + payload)
    records, _ = converted(
        crawl(a=gzip.compress(ARC_V1_HEADER + page + ARC_V2_HEADER, 1))
    )
    assert len(records) == 3 and records[1].payload == payload


def test_empty_directory_returns_no_records(crawl, converted):
    assert converted(crawl()) == ([], [])
