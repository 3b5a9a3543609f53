"""Read and write binary files on any file system that Spark supports."""

import gzip
import io
from pathlib import Path
from typing import BinaryIO
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import tallyhouse
from tallyhouse.llm.arrays import SLICE_BYTES
from tallyhouse.workspace import new_scratch_path

_GZIP_MAGIC = b"\x1f\x8b"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PREPARED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def distribute_file(spark: SparkSession, content: bytes, purpose: str) -> str:
    """Distribute a file to all current and future executors and return its ``SparkFiles`` name."""
    location = _write_new_file(spark, new_scratch_path(spark, purpose), content)
    spark.sparkContext.addFile(location)
    return location.rpartition("/")[2]


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the session's Python workers and limit the Arrow batch size.

    Batches are kept small because several copies of each exist off-heap at once, and the
    operators slice them anyway. An explicitly configured batch size is not overridden.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 2 * SLICE_BYTES)
    if spark.sparkContext in _PREPARED_CONTEXTS:
        return
    package = Path(tallyhouse.__file__).parent
    zip_buffer = io.BytesIO()
    # If the library runs from an archive, spark-submit has already shipped it.
    if package.is_dir():
        with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module in package.rglob("*.py"):
                archive.write(module, module.relative_to(package.parent))
        location = f"{new_scratch_path(spark, package.name)}.zip"
        spark.sparkContext.addPyFile(
            _write_new_file(spark, location, zip_buffer.getvalue())
        )
    _PREPARED_CONTEXTS.add(spark.sparkContext)


def write_gzip_members(
    records: DataFrame,
    output_dir: str,
    suffix: str,
    level: int,
    records_per_file: int = 0,
) -> None:
    """Write a binary column to files in a new directory, with one gzip member per value.

    Uses Spark's text writer so that a lost executor leaves no partial or duplicate files. That
    writer appends a separator to every row. A gzip member ends with the most significant byte of
    its size, normally zero, so that byte is stripped from the row and used as the separator.
    """

    @arrow_udf("binary")
    def compress_records(values: pa.Array) -> pa.Array:
        members = (gzip.compress(value.as_buffer(), level, mtime=0) for value in values)
        # At 16 MiB and above the last byte is nonzero, so append an empty member to end on zero.
        terminated = (m + gzip.compress(b"", mtime=0) if m[-1] else m for m in members)
        return pa.array([member[:-1] for member in terminated], pa.binary())

    lines = records.select(compress_records(records.columns[0]).cast("string"))
    writer = lines.write.option("maxRecordsPerFile", records_per_file)
    writer.text(output_dir, compression="none", lineSep="\x00")
    pattern, fs = _hadoop_path(records.sparkSession, f"{output_dir}/part-*.txt")
    for status in fs.globStatus(pattern):
        source_path = status.getPath()
        target_path = source_path.toString().removesuffix(".txt") + suffix
        if not fs.rename(
            source_path, _hadoop_path(records.sparkSession, target_path)[0]
        ):
            raise OSError(f"Could not rename {source_path.toString()} to {target_path}")


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files as ``(path, content)`` rows. Spark loads each whole and rejects any over 2 GB."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def open_content(content: bytes) -> BinaryIO:
    """Open file content as a stream, decompressing it incrementally if it is gzipped."""
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content.startswith(_GZIP_MAGIC) else stream


def _write_new_file(spark: SparkSession, location: str, content: bytes) -> str:
    path, fs = _hadoop_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return fs.makeQualified(path).toUri().toString()


def _hadoop_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())
