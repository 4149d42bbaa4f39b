"""Read and write individual small files, such as config and watermark files, on any file system Spark supports.

Spark's writers only produce directories of part files, so this module uses the Hadoop FileSystem API directly.
"""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession

from keepstep.session import new_id


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with the scheme and authority of its file system."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def find_first_data_file(spark: SparkSession, path: str) -> str:
    """Return the path of the first non-empty data file if ``path`` is a directory, otherwise ``path`` itself."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.isDirectory(hadoop_path):
        return path
    non_empty = (
        entry.getPath().getName()
        for entry in fs.listStatus(hadoop_path)
        if entry.isFile() and entry.getLen()
    )
    name = min(
        (name for name in non_empty if not name.startswith(("_", "."))),
        default="part-00000",
    )
    return f"{path.rstrip('/')}/{name}"


def read_text(
    spark: SparkSession, path: str, *, first_line: bool = False
) -> str | None:
    """Read the file at ``path`` as UTF-8, or return ``None`` if it doesn't exist.

    With ``first_line``, read up to and including the first CR or LF and ignore the rest.
    """
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return None
    if fs.isDirectory(hadoop_path):
        raise ValueError(f"{path} is not a file")
    stream = fs.open(hadoop_path)
    content = bytearray()
    try:
        while chunk := bytes(stream.readNBytes(1 << 16)):
            if first_line and (line_break := re.search(rb"[\r\n]", chunk)):
                content += chunk[: line_break.end()]
                break
            content += chunk
    finally:
        stream.close()
    return content.decode("utf-8-sig")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to ``path`` as UTF-8. See ``write_bytes``."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically overwrite the file at ``path``, so readers never see a partial write."""
    fs, hadoop_path = _locate(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(hadoop_path.getParent(), f".{new_id()}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    # A plain rename only replaces an existing file on the local file system; others need Rename.OVERWRITE.
    if not fs.rename(temp_path, hadoop_path):
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            temp_path, hadoop_path, options
        )


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    # Bypass checksums: these files are edited by hand, and a stale checksum would be reported as corruption.
    if is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
    ):
        fs = fs.getRawFileSystem()
    return fs, hadoop_path
