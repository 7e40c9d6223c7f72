"""Small-file I/O through the Hadoop FileSystem API: local disk, HDFS or object store."""

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any, Self

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path, accessed through a Spark session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Self:
        """The parent directory."""
        return type(self)(self.spark, self.path.rstrip("/").rpartition("/")[0] or ".")

    def qualified(self) -> Self:
        """Return the fully qualified location (scheme and absolute path) for use on other nodes."""
        fs, path = self._hadoop()
        return type(self)(self.spark, fs.makeQualified(path).toString())

    def new_run(self) -> Self:
        """Return a unique, timestamped subdirectory path for output that each run appends to."""
        return self / f"run={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    def next_numbered(self) -> Self:
        """Return the path of the next sequentially numbered subdirectory, starting at 1."""
        latest = self.last("[0-9]*")
        return self / f"{int(latest.name) + 1 if latest else 1:08d}"

    def exists(self) -> bool:
        """Return whether the file or directory exists."""
        fs, path = self._hadoop()
        return fs.exists(path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory or glob."""
        fs, path = self._hadoop()
        statuses = fs.globStatus(path) or []
        return sum(
            fs.getContentSummary(status.getPath()).getLength() for status in statuses
        )

    def glob(self, pattern: str) -> list[Self]:
        """List the matches of a Hadoop glob pattern under this directory, sorted by path."""
        fs, path = (self / pattern)._hadoop()
        matches = sorted(
            status.getPath().toString() for status in fs.globStatus(path) or []
        )
        return [type(self)(self.spark, match) for match in matches]

    def last(self, pattern: str) -> Self | None:
        """Return the last :meth:`glob` match in sort order, or ``None`` if nothing matches."""
        fs, path = (self / pattern)._hadoop()
        statuses = fs.globStatus(path)
        return (
            type(self)(self.spark, statuses[-1].getPath().toString())
            if statuses
            else None
        )

    def data_files(self) -> Iterator[Self]:
        """Yield this file or this directory's files, excluding those Spark treats as hidden."""
        fs, path = self._hadoop()
        for status in fs.listStatus(path):
            entry = type(self)(self.spark, status.getPath().toString())
            if not entry.name.startswith(("_", ".")):
                yield entry

    def read_bytes(self, limit: int | None = None) -> bytes:
        """Read the entire file, or its first ``limit`` bytes."""
        fs, path = self._hadoop()
        stream = fs.open(path)
        try:
            return bytes(
                stream.readAllBytes() if limit is None else stream.readNBytes(limit)
            )
        finally:
            stream.close()

    def publish_bytes(self, content: bytes) -> None:
        """Write a new file atomically. The file must not already exist."""
        staging = self.draft()
        fs, path = staging._hadoop()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(staging)

    def draft(self) -> Self:
        """Return a hidden sibling path for staging a write before calling :meth:`publish`."""
        return self.parent / f".draft-{uuid.uuid4().hex}"

    def publish(self, staging: Self) -> None:
        """Commit a staged write by renaming it to this path, which must not already exist."""
        fs, path = self._hadoop()
        if fs.exists(path) or not fs.rename(staging._hadoop()[1], path):
            raise FileExistsError(
                f"{self.path} already exists; is another job writing here?"
            )

    def read_json(self) -> Any:
        """Read a JSON file."""
        return json.loads(self.read_bytes())

    def publish_json(self, content: Any) -> None:
        """Write a new JSON file atomically using :meth:`publish_bytes`."""
        self.publish_bytes(json.dumps(content, indent=1).encode())

    def _hadoop(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
