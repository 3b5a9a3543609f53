"""Read web crawls in the legacy ARC format, versions 1 and 2.

An ARC file is a sequence of records. Each has a header line ending in a length, followed by that
many bytes. The first record, ``filedesc://``, declares the version, which determines the fields of
subsequent headers.
"""

import re
import string
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.archive_records import MAX_LINE_BYTES, read_block, read_records

# Old crawlers left spaces in URLs and content types, so the pattern anchors on the date field.
_HEADER_PREFIX = rb"(?>(?P<url>[A-Za-z][\w+.-]*+:.*?) (?P<ip>\S++) (?P<date>\d{8,17}) )(?P<content_type>.*?)"
_VERSION_2_FIELDS = (
    rb" (?P<status>\d{1,3}|-) (?P<checksum>\S++) (?P<location>\S++) (?:\d++|-) \S++"
)
_HEADER_SUFFIX = rb" (?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX + _HEADER_SUFFIX),
    2: re.compile(_HEADER_PREFIX + _VERSION_2_FIELDS + _HEADER_SUFFIX),
}
_RECORD_SCHEMA = (
    "offset long, version int, url string, ip string, date string, content_type string,"
    " status string, checksum string, location string, http_head binary, payload binary"
)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped ARC files at ``path`` into one row per record.

    Each row has its ``file``, its ``offset`` in the decompressed file, the ``version`` and the
    header fields as strings. A dash becomes null, and only version 2 has ``status``, ``checksum``
    and ``location``. The content is split into ``http_head`` (HTTP responses only) and ``payload``.

    Nothing is skipped silently. Consecutive lines that fail to parse as a header produce one row
    with ``problem`` set, and parsing resumes at the next valid header. Empty files produce no rows.
    """
    return read_records(spark, path, _parse_records, _RECORD_SCHEMA)


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    version, position, resyncing = 1, 0, False
    while line := stream.readline(MAX_LINE_BYTES):
        offset, position = position, position + len(line)
        if line.isspace():
            continue
        is_file_header = line.startswith(b"filedesc:")
        # The version 1 pattern is loose enough to extract the length from either version's header.
        header = _HEADER_PATTERNS[1 if is_file_header else version].fullmatch(line)
        if not header:
            if not resyncing:
                yield {
                    "offset": offset,
                    "problem": f"no version {version} header: {line[:80]!r}",
                }
            resyncing = True
            continue
        length, resyncing = int(header["length"]), False
        content = read_block(stream, length, line[:4].lower() == b"http")
        position += length
        if is_file_header:
            version = 2 if content["payload"].startswith(b"2 ") else 1
            header = _HEADER_PATTERNS[version].fullmatch(line) or header
        yield {"offset": offset, "version": version, **_fields(header), **content}


def _fields(header: re.Match) -> dict[str, str]:
    present = {
        name: value
        for name, value in header.groupdict().items()
        if value not in (b"", b"-")
    }
    escaped = {
        name: quote(value, string.punctuation + " ") for name, value in present.items()
    }
    return {**escaped, "url": escaped["url"].replace(" ", "%20")}
