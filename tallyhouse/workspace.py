"""Utilities for materializing, caching and sharing intermediate results between steps."""

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Without this, a cached result keeps all its shuffle partitions, however small or skewed.
_ADAPTIVE_CACHING_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
_SETTINGS_LOCK = threading.RLock()

# Compressed data can expand to 30x its stored size when a task sorts or groups it.
TASK_BYTES = 16 * 2**20
_TASK_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": TASK_BYTES,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
    # Match Spark's default ratio of up to 32 small files per task.
    "spark.sql.files.openCostInBytes": TASK_BYTES // 32,
}
_active_context_counts: Counter[SparkSession] = Counter()
_original_task_sizes: dict[SparkSession, dict[str, str | None]] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder that lasts as long as the
    process. A cluster must name one, because no machine's own disk outlives its executor.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so downstream joins broadcast the result only if it is small.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the target size of input and shuffle partitions at ``TASK_BYTES``.

    Larger inputs then produce more tasks rather than larger ones. Contexts may overlap, including
    across threads. The original config is restored when the last one exits.
    """
    with _SETTINGS_LOCK:
        original_sizes = _original_task_sizes.setdefault(spark, {})
        for key, limit in _TASK_SIZE_CONF.items():
            if _parse_bytes(spark.conf.get(key)) > limit:
                original_sizes[key] = spark.conf.get(key, None)
                spark.conf.set(key, limit)
        _active_context_counts[spark] += 1
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                for key, size in _original_task_sizes.pop(spark).items():
                    if size is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, size)


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within the context and unpersist it on exit, even after an error."""
    with default_settings(df.sparkSession, _ADAPTIVE_CACHING_CONF):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that the Spark jobs run concurrently.

    Results are returned in input order. The threads inherit the caller's job group and
    tags, so cancelling the caller cancels their jobs too.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def create_summary_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame of metrics, such as one row per model. Missing fields are null."""
    struct_type = StructType.fromDDL(schema)
    columns = {name: [row.get(name) for row in rows] for name in struct_type.names}
    return spark.createDataFrame(pa.table(columns), struct_type)


def _parse_bytes(size: str) -> int:
    """Parse a Spark size string, such as ``128m`` or ``1GB``, into a number of bytes."""
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
