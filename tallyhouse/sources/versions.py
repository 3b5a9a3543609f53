"""Versioned directories, updated by adding a numbered version instead of overwriting.

Each write attempt gets its own subdirectory, which is committed only once it contains a
``_SUCCESS`` marker. As a result, an interrupted job never exposes partial output, a job can
read the directory that it is about to update, and nothing is ever deleted. Concurrent writers
to the same directory are not supported.
"""

import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"
_METADATA_FILE = "_layout.json"
_VERSION_DIR_PATTERN = re.compile(r"/(v(\d+)-([a-z]+)-[0-9a-f]+)[,}]")


@dataclass(frozen=True, order=True)
class Version:
    number: int
    kind: str
    path: str


class VersionedFolder:
    """Manages the versions under a path, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._java = spark._jvm
        self._hadoop_path = self._java.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        # Committed versions are immutable, so cache lookups to save I/O in long-running streams.
        self._finished: set[Version] = set()
        self._descriptions: dict[Version, str] = {}
        self._listings: dict[Version, str] = {}

    def is_in_use(self) -> bool:
        """Return whether the path contains any version directory, committed or not."""
        return bool(self._attempts())

    def since_last(self, kind: str, before: int | None = None) -> list[Version]:
        """Return the committed versions from the latest one of ``kind`` onward, oldest first."""
        versions = []
        for version in sorted(self._attempts(), reverse=True):
            if (before is None or version.number < before) and self._is_finished(
                version
            ):
                versions.append(version)
                if version.kind == kind:
                    break
        return versions[::-1]

    def numbered(self, number: int) -> list[Version]:
        """Return the committed versions with the given number, sorted by kind."""
        attempts = (version for version in self._attempts() if version.number == number)
        return sorted(filter(self._is_finished, attempts))

    def begin(self, number: int, kind: str) -> Version:
        """Allocate a new version with a unique path. Readers ignore it until it is committed."""
        return Version(
            number, kind, f"{self.path}/v{number:08d}-{kind}-{uuid.uuid4().hex[:12]}"
        )

    def prepare(
        self, version: Version, metadata: str, subfolders: Iterable[str] = ()
    ) -> None:
        """Create a version's directories and metadata file before its data is written."""
        stream = self._files.create(
            self._hadoop_path(version.path, _METADATA_FILE), False
        )
        try:
            stream.write(metadata.encode())
        finally:
            stream.close()
        for name in subfolders:
            self._files.mkdirs(self._hadoop_path(version.path, name))

    def description(self, version: Version) -> str:
        """Return the contents of a committed version's metadata file."""
        if version not in self._descriptions:
            stream = self._files.open(self._hadoop_path(version.path, _METADATA_FILE))
            try:
                self._descriptions[version] = stream.readAllBytes().decode()
            finally:
                stream.close()
        return self._descriptions[version]

    def subfolders(self, version: Version, column: str) -> list[int]:
        """Return the values of a committed version's ``<column>=<number>`` partitions."""
        if version not in self._listings:
            self._listings[version] = self._listing(version.path)
        return [
            int(n)
            for n in re.findall(rf"/{column}=(-?\d+)[,}}]", self._listings[version])
        ]

    def finish(self, version: Version) -> None:
        """Commit a version by writing its success marker, unless Spark has already written it."""
        if not self._is_finished(version):
            self._files.create(self._hadoop_path(version.path, _SUCCESS_MARKER)).close()

    def older_than(self, number: int) -> list[Version]:
        """Return all versions before ``number``, including uncommitted attempts."""
        return sorted(
            version for version in self._attempts() if version.number < number
        )

    def _is_finished(self, version: Version) -> bool:
        if version in self._finished:
            return True
        if self._files.exists(self._hadoop_path(version.path, _SUCCESS_MARKER)):
            self._finished.add(version)
        return version in self._finished

    def _attempts(self) -> list[Version]:
        return [
            Version(int(number), kind, f"{self.path}/{name}")
            for name, number, kind in _VERSION_DIR_PATTERN.findall(
                self._listing(self.path)
            )
        ]

    def _listing(self, path: str) -> str:
        """List a directory as a single ``{a,b,...}`` string to avoid JVM calls for each entry."""
        folder = self._hadoop_path(path)
        if not self._files.isDirectory(folder):
            return ""
        paths = self._java.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(folder)
        )
        return self._java.org.apache.commons.lang3.ArrayUtils.toString(paths)
