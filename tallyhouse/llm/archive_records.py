"""Shared helpers for reading length-prefixed ARC and WARC records in batches."""

import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.files import open_content, prepare_workers, read_files

MAX_LINE_BYTES = 2**24

_BATCH_BYTES = 8 * 2**20
_ROW_BYTES = 512
_READ_BYTES = 2**24
_HTTP_HEADER_PATTERN = re.compile(rb"HTTP/.*?\n\r?\n", re.DOTALL)


def read_records(
    spark: SparkSession,
    path: str,
    parse: Callable[[BinaryIO], Iterator[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``parse`` to each file and return its records with ``file`` and ``problem`` columns.

    ``problem`` is null for valid records. If a file is truncated or cannot be decompressed, the
    records read so far are kept, followed by a row describing the error.
    """
    prepare_workers(spark)
    schema = StructType.fromDDL(f"file string, {schema_ddl}, problem string")
    arrow_schema = to_arrow_schema(schema)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in _capture_read_errors(
                    parse(open_content(content.as_py()))
                ):
                    rows.append({"file": file_path, **record})
                    buffered_bytes += _ROW_BYTES + len(record.get("payload", b""))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return read_files(spark, path).mapInArrow(parse_files, schema)


def read_block(stream: BinaryIO, length: int, is_http: bool) -> dict:
    """Read ``length`` bytes as ``payload`` and any ``http_head``, including its final blank line."""
    # A corrupt length can be huge, so read in chunks instead of allocating it up front.
    chunks, remaining = [], length
    while remaining and (chunk := stream.read(min(remaining, _READ_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise EOFError(f"a record declares {length} bytes but has {length - remaining}")
    block = b"".join(chunks)
    if is_http and (header := _HTTP_HEADER_PATTERN.match(block)):
        return {"http_head": header[0], "payload": block[header.end() :]}
    return {"payload": block}


def _capture_read_errors(records: Iterator[dict]) -> Iterator[dict]:
    try:
        yield from records
    except (EOFError, OSError, zlib.error) as error:
        yield {"problem": f"broken file: {error}"}
