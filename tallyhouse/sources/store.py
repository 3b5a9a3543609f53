"""File-based result tables with atomic overwrites and upserts by key."""

import json
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ifnull, lit
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tallyhouse.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    build_key_filter,
)
from tallyhouse.sources.folders import encode_partition_value, decode_partition_value
from tallyhouse.sources.versions import Version, VersionedFolder
from tallyhouse.workspace import small_tasks

# Version kinds: a delta of changed rows, a set of compacted buckets, or a full snapshot.
_CHANGES = "changes"
_FOLDED = "folded"
_WHOLE = "whole"
_BUCKET_COL = "_bucket"

# A delta version holds the upserted rows, plus a tombstone (_placeholder) for each cleared key.
_CHANGE_FIELDS = [
    StructField("_version", LongType()),
    StructField("_placeholder", BooleanType()),
]

_FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
FILE_FORMATS = tuple(_FORMAT_OPTIONS)


def range_bucket_expr(expr: str, width: int, num_buckets: int = 1024) -> str:
    """Build a ``bucket_by`` expression mapping ranges of ``width`` values to ``num_buckets``."""
    return f"pmod({expr} div {width}, {num_buckets})"


class _VersionMetadata(NamedTuple):
    """Metadata needed to read a version, stored alongside its data files."""

    file_format: str
    key: list[str]
    partition_by: list[str]
    bucket_by: str | None
    columns: dict | None

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)

    @property
    def bucket(self) -> Column:
        return ifnull(F.expr(self.bucket_by).cast("long"), lit(0))


class _Partition(NamedTuple):
    """One bucket of a version, or the whole version if the table is not bucketed."""

    version: Version
    bucket: int | None

    @property
    def path(self) -> str:
        return self.version.path + (
            "" if self.bucket is None else f"/{_BUCKET_COL}={self.bucket}"
        )


class StoredTable:
    """A versioned table in its own directory. Writes are atomic.

    The table layout and schema are stored with every version, so readers and upsert-only jobs
    need only the path.

    Args:
        key: The columns that ``replace`` upserts on and that files are sorted by.
            Keys need not be unique.
        partition_by: Non-null string columns, written as ``by_<column>=`` partition directories.
            The data files also keep these columns, because directory names have to be encoded.
        bucket_by: A SQL expression over key columns that yields a bounded set of integers, with
            one directory each. Lookups read, and compactions rewrite, only the affected buckets,
            so keys that change at about the same time should share a bucket.
        schema: Allows reading the table as an empty DataFrame before its first write.
        compact_after: The number of upserts after which deltas are compacted, which bounds the
            number of directories that a reader has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        bucket_by: str | None = None,
        file_format: str = "parquet",
        schema: StructType | str | None = None,
        compact_after: int = 30,
    ):
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"file_format must be one of {FILE_FORMATS}, not {file_format!r}"
            )
        if key and file_format != "parquet":
            raise ValueError("A table with a key is stored as Parquet.")
        self.key = list(key)
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._new_layout = _VersionMetadata(
            file_format, self.key, list(partition_by), bucket_by, None
        )
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._compact_after = compact_after

    def version(self) -> int | None:
        """Return the latest committed version number, or None before the first write."""
        versions = self._folder.since_last(_WHOLE)
        return versions[-1].number if versions else None

    def has_version(self, number: int) -> bool:
        """Return whether the table has reached the given version. Versions start at 1."""
        return number <= (self.version() or 0)

    def current_paths(self) -> list[str]:
        """Return the table's current data directories. After ``write``, any tool can read them."""
        base_parts, delta_parts = self._parts(self._folder.since_last(_WHOLE))
        return [part.path for part in base_parts + delta_parts]

    def superseded_paths(self) -> list[str]:
        """Return the directories that a retention job can safely delete.

        The state before the latest write is retained for in-flight readers and batch replays.
        """
        previous_versions = self._folder.since_last(_WHOLE, before=self.version())
        if not previous_versions:
            return []
        retained_parts = {
            part for parts in self._parts(previous_versions) for part in parts
        }
        retained_versions = {part.version for part in retained_parts}
        older_versions = self._folder.older_than(previous_versions[-1].number)
        stale_parts = {
            part for version in retained_versions for part in self._parts_of(version)
        } - retained_parts
        return sorted(
            item.path
            for item in [*(set(older_versions) - retained_versions), *stale_parts]
        )

    def write(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._write_whole(rows, (self.version() or 0) + 1)

    def replace(
        self,
        rows: DataFrame,
        cleared: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all stored rows that have a matching key.

        Only the delta is written. New columns are null in all other rows. Keys in ``cleared``
        have their stored rows deleted even if there are no replacements. For idempotent writes,
        such as a replayed micro-batch, pass a monotonically increasing ``version``; the write is
        skipped if the table has already reached it.
        """
        versions = self._folder.since_last(_WHOLE)
        metadata = self._layout(versions[-1]) if versions else self._new_layout
        key = metadata.key or self.key
        if not key:
            raise ValueError("Rows can be replaced only in a table with a key.")
        if not versions:
            self._write_whole(rows, version or 1)
            return
        number = version or versions[-1].number + 1
        if number <= versions[-1].number:
            return
        new_fields = [
            field for field in rows.schema if field.name not in metadata.schema.names
        ]
        schema_json = (
            StructType([*metadata.schema, *new_fields]).toNullable().jsonValue()
        )
        delta_df = rows.withColumn("_placeholder", lit(False))
        if cleared is not None:
            tombstones = cleared.select(*key, lit(True).alias("_placeholder"))
            delta_df = delta_df.unionByName(tombstones, allowMissingColumns=True)
        delta_df = delta_df.withColumn("_version", lit(number).cast("long"))
        self._save(
            delta_df, number, _CHANGES, metadata._replace(key=key, columns=schema_json)
        )
        if len(_pending_change_versions(versions)) >= self._compact_after:
            self._compact()

    def read(
        self, keys: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to rows that match ``keys`` on key columns.

        ``keys`` must include the columns used by ``bucket_by``. With ``before``, read the table
        as it was before that version was written.
        """
        versions = self._folder.since_last(_WHOLE, before)
        if not versions:
            return self._empty(self._schema)
        metadata = self._layout(versions[-1])
        base_parts, delta_parts = self._parts(versions)
        if keys is None:
            return self._combined(base_parts, delta_parts, metadata)
        if len({part.bucket for part in base_parts + delta_parts}) > 1:
            buckets = set(
                keys.select(metadata.bucket).distinct().toArrow()[0].to_pylist()
            )
            base_parts, delta_parts = _filter_by_buckets(
                base_parts, buckets
            ), _filter_by_buckets(delta_parts, buckets)
        return self._combined(base_parts, delta_parts, metadata, build_key_filter(keys))

    def written_in(self, number: int) -> DataFrame:
        """Return only the rows written by the given version."""
        # A compaction shares its version number with the delta that triggered it, and sorts last.
        version = self._folder.numbered(number)[0]
        parts = self._parts_of(version)
        metadata = self._layout(version)
        if version.kind == _CHANGES:
            return _get_upserted_rows(self._load(parts, metadata, _CHANGE_FIELDS))
        return self._load_settled(parts, metadata)

    def _write_whole(self, rows: DataFrame, number: int) -> None:
        schema_json = rows.schema.toNullable().jsonValue()
        self._save(rows, number, _WHOLE, self._new_layout._replace(columns=schema_json))

    def _compact(self) -> None:
        versions = self._folder.since_last(_WHOLE)
        number = versions[-1].number
        metadata = self._layout(versions[-1])
        base_parts, delta_parts = self._parts(versions)
        changed_buckets = {part.bucket for part in delta_parts}
        rows = self._combined(
            _filter_by_buckets(base_parts, changed_buckets), delta_parts, metadata
        )
        if not metadata.bucket_by:
            self._save(rows, number, _WHOLE, metadata)
            return
        rebalanced_df = rows.withColumn(_BUCKET_COL, metadata.bucket).hint(
            "rebalance", _BUCKET_COL
        )
        # A bucket that is now empty still needs a directory to supersede its previous version.
        self._save(
            rebalanced_df,
            number,
            _FOLDED,
            metadata,
            [f"{_BUCKET_COL}={n}" for n in changed_buckets],
        )

    def _save(
        self,
        rows: DataFrame,
        number: int,
        kind: str,
        metadata: _VersionMetadata,
        subfolders: Sequence[str] = (),
    ) -> None:
        partition_cols = {_BUCKET_COL: metadata.bucket} if metadata.bucket_by else {}
        if kind != _CHANGES:
            partition_cols |= {
                f"by_{name}": encode_partition_value(name)
                for name in metadata.partition_by
            }
        rows = rows.withColumns(partition_cols)
        if metadata.key:
            rows = rows.sortWithinPartitions(*partition_cols, *metadata.key)
        target = self._folder.begin(number, kind)
        self._folder.prepare(target, json.dumps(metadata._asdict()), subfolders)
        options = _FORMAT_OPTIONS[metadata.file_format]
        # Keep tasks small: each buffers all its output rows to sort by partition, key or window.
        with small_tasks(rows.sparkSession):
            rows.write.save(
                target.path,
                metadata.file_format,
                "append",
                list(partition_cols),
                **options,
            )
        self._folder.finish(target)

    def _layout(self, version: Version) -> _VersionMetadata:
        return _VersionMetadata(**json.loads(self._folder.description(version)))

    def _parts_of(self, version: Version) -> list[_Partition]:
        if not self._layout(version).bucket_by:
            return [_Partition(version, None)]
        return [
            _Partition(version, bucket)
            for bucket in self._folder.subfolders(version, _BUCKET_COL)
        ]

    def _parts(
        self, versions: list[Version]
    ) -> tuple[list[_Partition], list[_Partition]]:
        """Return the latest base partition per bucket and the uncompacted delta partitions."""
        base_versions = (version for version in versions if version.kind != _CHANGES)
        base_by_bucket = {
            part.bucket: part
            for version in base_versions
            for part in self._parts_of(version)
        }
        delta_parts = [
            part
            for version in _pending_change_versions(versions)
            for part in self._parts_of(version)
        ]
        return list(base_by_bucket.values()), delta_parts

    def _combined(
        self,
        base_parts: list[_Partition],
        delta_parts: list[_Partition],
        metadata: _VersionMetadata,
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        base_df = key_filter(self._load_settled(base_parts, metadata))
        if not delta_parts:
            return base_df
        delta_df = key_filter(self._load(delta_parts, metadata, _CHANGE_FIELDS))
        latest_versions = delta_df.groupBy(*metadata.key).agg(
            F.max("_version").alias("_version")
        )
        latest_versions = broadcast_if_small(latest_versions)
        changed_df = join_null_safe(
            delta_df, latest_versions, latest_versions.columns, "left_semi"
        )
        unchanged_df = join_null_safe(
            base_df, latest_versions, metadata.key, "left_anti"
        )
        return unchanged_df.unionByName(_get_upserted_rows(changed_df))

    def _load_settled(
        self, parts: list[_Partition], metadata: _VersionMetadata
    ) -> DataFrame:
        """Load base data, deriving partition columns from paths to enable partition pruning."""
        if not (parts and metadata.partition_by):
            return self._load(parts, metadata)
        partition_fields = [
            StructField(f"by_{name}", StringType()) for name in metadata.partition_by
        ]
        scans = (
            self._reader(metadata, partition_fields)
            .option("basePath", version.path)
            .load([part.path for part in parts if part.version == version])
            for version in {part.version for part in parts}
        )
        decoded_cols = {
            name: decode_partition_value(f"by_{name}") for name in metadata.partition_by
        }
        return (
            reduce(DataFrame.union, scans)
            .withColumns(decoded_cols)
            .select(*metadata.schema.names)
        )

    def _load(
        self,
        parts: list[_Partition],
        metadata: _VersionMetadata,
        extra_fields: Sequence[StructField] = (),
    ) -> DataFrame:
        if not parts:
            return self._empty(StructType([*metadata.schema, *extra_fields]))
        reader = self._reader(metadata, extra_fields).option(
            "recursiveFileLookup", True
        )
        return reader.load([part.path for part in parts])

    def _reader(
        self, metadata: _VersionMetadata, extra_fields: Sequence[StructField]
    ) -> DataFrameReader:
        reader = self._spark.read.schema(StructType([*metadata.schema, *extra_fields]))
        return reader.format(metadata.file_format).options(
            **_FORMAT_OPTIONS[metadata.file_format]
        )

    def _empty(self, schema: StructType | None) -> DataFrame:
        if schema is None:
            raise FileNotFoundError(f"No finished version under {self._folder.path}")
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins on it.
        return self._spark.createDataFrame([], schema).limit(0)


def _pending_change_versions(versions: list[Version]) -> list[Version]:
    """Return the delta versions written since the last snapshot or compaction."""
    base_indices = [i for i, version in enumerate(versions) if version.kind != _CHANGES]
    return versions[max(base_indices, default=-1) + 1 :]


def _filter_by_buckets(
    parts: list[_Partition], buckets: set[int | None]
) -> list[_Partition]:
    return [part for part in parts if part.bucket in buckets]


def _get_upserted_rows(delta_df: DataFrame) -> DataFrame:
    return delta_df.filter(~col("_placeholder")).drop("_version", "_placeholder")
