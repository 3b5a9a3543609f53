"""Convert ARC crawls to WARC 1.1, and read and write WARC files.

ARC has no identifiers, record types or digests, so the converter derives them. Payloads are
deduplicated: a repeat capture becomes a revisit record that refers to the original. Duplicate
detection shuffles only digests and ids.
"""

from collections.abc import Iterator, Sequence
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    ifnull,
    isnotnull,
    isnull,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    rpad,
    sha2,
    struct,
    when,
)

from tallyhouse.llm.arc import read_arc
from tallyhouse.llm.archive_records import MAX_LINE_BYTES, read_block, read_records
from tallyhouse.llm.files import write_gzip_members
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.workspace import materialize

MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 10_000
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# The WARC header field for each column, and the standard profile for revisit records.
_WARC_FIELD_BY_COLUMN = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip": "WARC-IP-Address",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "payload_digest": "WARC-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
    "content_type": "Content-Type",
}
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_COLUMN_BY_WARC_FIELD = {
    field.lower(): column for column, field in _WARC_FIELD_BY_COLUMN.items()
}


def convert_arc(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    precedence: Sequence[Column] = (),
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Convert the ARC files at ``source_path`` to WARC files in the new directory ``output_dir``.

    Among responses with the same payload of at least ``min_revisit_bytes``, the first keeps it and
    the rest become revisits. Responses are ordered by ``precedence`` (expressions over the columns
    of ``to_warc_records``), with date, file and offset breaking all ties. Empty and very large
    payloads are converted like any other, and empty input produces no records.

    Returns ``(file, offset, problem)`` for any unreadable input, which is not converted.
    """
    records = to_warc_records(read_arc(spark, source_path))
    sort_keys = [*precedence, col("date"), col("file"), col("offset")]
    meets_min_size = octet_length("payload") >= min_revisit_bytes
    index = records.select(
        *("file", "offset", "problem", "record_id", "url", "date", "payload_digest"),
        struct(*(key.alias(f"key{n}") for n, key in enumerate(sort_keys))).alias(
            "order"
        ),
        ((col("record_type") == "response") & meets_min_size).alias("shareable"),
    )
    index = materialize(index, "captures")
    revisits = materialize(_find_revisits(index.filter("shareable")), "revisits")
    valid_records = records.filter(isnull("problem"))
    joined = valid_records.join(broadcast_if_small(revisits), "record_id", "left")
    is_revisit = isnotnull("refers_to")
    revisit_updates = {
        "record_type": when(is_revisit, "revisit").otherwise(col("record_type")),
        "profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "payload": when(~is_revisit, col("payload")),
    }
    write_warc(joined.withColumns(revisit_updates), output_dir)
    return index.filter(isnotnull("problem")).select("file", "offset", "problem")


def to_warc_records(captures: DataFrame) -> DataFrame:
    """Add WARC record fields to the output of ``read_arc``.

    The file header becomes ``warcinfo``, HTTP and DNS responses ``response`` and everything else
    ``resource``. The id is a UUID derived from the record's file, offset and content, so it is
    deterministic across runs. Invalid dates become ``UNKNOWN_DATE``.
    """
    is_info = col("url").startswith("filedesc:")
    is_http = isnotnull("http_head")
    is_response = is_http | col("url").startswith("dns:")
    record_type = (
        when(is_info, "warcinfo").when(is_response, "response").otherwise("resource")
    )
    declared_type = ifnull("content_type", lit("application/octet-stream"))
    content_type = when(is_http, "application/http; msgtype=response").otherwise(
        declared_type
    )
    digest = _prefixed_sha256("payload")
    return captures.withColumns(
        {
            "record_type": record_type,
            "record_id": _uuid_v8(
                concat_ws(" ", "file", "offset", "url", "date", digest)
            ),
            "date": _to_iso_timestamp(col("date")),
            "url": when(~is_info, col("url")),
            "ip": when(~is_info, nullif("ip", lit("0.0.0.0"))),
            "payload_digest": when(~is_info, digest),
            "content_type": content_type,
        }
    )


def write_warc(
    records: DataFrame,
    output_dir: str,
    gzip_level: int = 4,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write ``.warc.gz`` files to a new directory, with one gzip member per record.

    ``records`` has ``http_head``, ``payload`` and any of the other columns of ``read_warc``. Null
    fields are omitted, and the content length and block digest are computed.
    """
    block = concat(*(ifnull(part, lit(b"")) for part in ("http_head", "payload")))
    df = records.withColumn("block", block).withColumn(
        "block_digest", _prefixed_sha256("block")
    )
    field_lines = [
        concat(lit(f"{field}: "), regexp_replace(column, "[\r\n]+", " "))
        for column, field in _WARC_FIELD_BY_COLUMN.items()
        if column in df.columns
    ]
    length_line = concat(lit("Content-Length: "), octet_length("block").cast("string"))
    header = concat_ws("\r\n", lit("WARC/1.1"), *field_lines, length_line).cast(
        "binary"
    )
    separator = lit(b"\r\n\r\n")
    serialized = df.select(
        concat(header, separator, "block", separator).alias("record")
    )
    write_gzip_members(serialized, output_dir, ".warc.gz", gzip_level, records_per_file)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC records as rows of header fields, ``http_head`` and ``payload``.

    A malformed section produces one row with ``problem`` set, and parsing resumes after it.
    """
    fields = ", ".join(f"{column} string" for column in _WARC_FIELD_BY_COLUMN)
    return read_records(
        spark, path, _parse_records, f"{fields}, http_head binary, payload binary"
    )


def _prefixed_sha256(col_name: str) -> Column:
    return concat(lit("sha256:"), sha2(col_name, 256))


def _uuid_v8(name: Column) -> Column:
    """Build a name-based UUID URN. Version 8 is the layout for names hashed with SHA-256."""
    pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(sha2(name, 256), pattern, "<urn:uuid:$1-$2-8$3-a$4-$5>")


def _to_iso_timestamp(arc_date: Column) -> Column:
    pattern = "(....)(..)(..)(..)(..)(..)"
    timestamp = regexp_replace(rpad(arc_date, 14, "0"), pattern, "$1-$2-$3T$4:$5:$6Z")
    return when(timestamp.try_cast("timestamp").isNotNull(), timestamp).otherwise(
        UNKNOWN_DATE
    )


def _find_revisits(responses: DataFrame) -> DataFrame:
    """Map each record with a duplicate payload to the original record."""
    first = F.min(struct("order", "record_id", "url", "date")).alias("first")
    originals = responses.groupBy("payload_digest").agg(
        first, count("*").alias("captures")
    )
    originals = materialize(originals.filter(col("captures") > 1), "originals")
    duplicates = responses.join(originals, "payload_digest")
    return duplicates.filter(col("record_id") != col("first.record_id")).select(
        "record_id",
        col("first.record_id").alias("refers_to"),
        col("first.url").alias("refers_to_url"),
        col("first.date").alias("refers_to_date"),
    )


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    is_resyncing = False
    while line := stream.readline(MAX_LINE_BYTES):
        if line.isspace():
            continue
        fields = _parse_header(stream) if line.startswith(b"WARC/") else {}
        length = fields.get("content-length", "")
        if length.isdecimal() and len(length) < 19:
            is_resyncing = False
            is_http = fields.get("content-type", "").startswith("application/http")
            row = {
                _COLUMN_BY_WARC_FIELD[name]: fields[name]
                for name in fields.keys() & _COLUMN_BY_WARC_FIELD
            }
            yield {**row, **read_block(stream, int(length), is_http)}
        elif not is_resyncing:
            is_resyncing = True
            yield {"problem": f"no record with a length: {line[:80]!r}"}


def _parse_header(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the next blank line. Indented lines continue the previous field."""
    fields, name = {"": ""}, ""
    while (line := stream.readline(MAX_LINE_BYTES).decode(errors="replace")).strip():
        if line[0] in " \t":
            fields[name] += f" {line.strip()}"
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.strip().lower()
            fields[name] = value.strip()
    return fields
