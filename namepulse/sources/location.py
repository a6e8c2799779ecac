"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path``, since Spark readers treat paths as patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def pattern_of_uri(uri: str) -> str:
    """Convert a file URI reported by Spark to a decoded, glob-escaped path for a reader."""
    return escape_glob(unquote(uri))


class StoragePath:
    """A file or directory path. Publishing relies on atomic renames, as Spark checkpoints do."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> StoragePath:
        return StoragePath(self.spark, self.path.rpartition("/")[0] or ".")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, for code without access to the Hadoop configuration."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def is_local(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def glob(self, pattern: str) -> list[StoragePath]:
        """Return the sorted paths under this directory that match ``pattern``."""
        statuses = self._fs.globStatus((self / pattern)._hadoop_path) or []
        paths = sorted(status.getPath().toString() for status in statuses)
        return [StoragePath(self.spark, path) for path in paths]

    def set_modified(self, millis: int) -> None:
        self._fs.setTimes(self._hadoop_path, millis, -1)

    def make_folder(self) -> StoragePath:
        self._fs.mkdirs(self._hadoop_path)
        return self

    def move_to(self, target: StoragePath) -> None:
        """Rename to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        target.parent.make_folder()
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self} to {target}")

    def remove(self) -> None:
        """Delete recursively. Use only on paths that the caller created during this run."""
        self._fs.delete(self._hadoop_path, True)

    def draft(self) -> StoragePath:
        """Return a unique sibling staging path, hidden from Spark readers until it is renamed."""
        return self.parent / f"_draft-{uuid.uuid4().hex}"

    def publish_bytes(self, content: bytes) -> None:
        """Atomically create this file with the given content."""
        staging_file = self.draft()
        stream = self._fs.create(staging_file._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        staging_file.move_to(self)

    def publish_json(self, value: object) -> None:
        self.publish_bytes(json.dumps(value, indent=1, sort_keys=True).encode())

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self):
        return json.loads(self.read_bytes())
