"""Read and write binary files directly from Spark tasks, on any file system that Arrow supports."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from keepstep.session import new_id


def create_output_dir(spark: SparkSession, folder: str) -> str:
    """Create ``folder``, which must be new or empty, and return its fully qualified URI."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if filesystem.exists(path) and filesystem.listStatusIterator(path).hasNext():
        raise FileExistsError(f"{folder} is not empty")
    filesystem.mkdirs(path)
    return filesystem.makeQualified(path).toString()


def part_file_name(file_index: int, suffix: str) -> str:
    """Return a part file name for the current task. Names sort in row order and are stable across retries."""
    return f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}{suffix}"


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file that is renamed on success, so a lost executor never commits a partial file."""
    filesystem, path = _locate(f"{folder}/{name}")
    temp_path = posixpath.join(posixpath.dirname(path), f".{new_id()}.draft")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open the file at a fully qualified URI for random-access reads."""
    filesystem, path = _locate(uri)
    return filesystem.open_input_file(path)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
