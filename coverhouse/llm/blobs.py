"""Binary files that tasks write and read themselves, on a shared mount, HDFS, S3 or GCS.

Paths must be qualified with their scheme. Every attempt of a task writes under a name of its own
and reports it in its output rows, so the files of failed or repeated attempts are never read.
"""

from __future__ import annotations

import posixpath
import re
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def task_attempt_file_name(prefix: str) -> str:
    """A file name that sorts by partition and that no other task attempt uses."""
    return f"{prefix}-{TaskContext.get().partitionId():06d}-{uuid4().hex[:12]}"


def create(path: str) -> pa.NativeFile:
    system, location = _resolve_filesystem(path)
    system.create_dir(posixpath.dirname(location))
    return system.open_output_stream(location, compression=None, buffer_size=1 << 20)


def open_for_seeking(path: str) -> pa.NativeFile:
    """A file for random access. On a mounted file system it is memory-mapped."""
    system, location = _resolve_filesystem(path)
    return system.open_input_file(location)
