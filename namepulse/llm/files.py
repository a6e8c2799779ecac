"""Direct file I/O from tasks, for formats that Spark has no writer for.

Each task attempt writes to unique file names and returns them as rows, which Spark commits as a
manifest. Readers only open files in the manifest, so failed, retried or speculative attempts are
harmless.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")


def task_attempt_file_name(file_index: int, extension: str) -> str:
    """Return a unique file name for this task attempt. Names sort by partition, then file index."""
    return f"{TaskContext.get().partitionId():07d}-{file_index:05d}-{uuid.uuid4().hex}.{extension}"


def create(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve(uri)
    return filesystem.open_output_stream(path, compression=None, buffer_size=2**20)


def open_seekable(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve(uri)
    return filesystem.open_input_file(path)
