"""File system helpers for moving and deleting files written by a run. Table data is only deleted through Spark SQL."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

Item = TypeVar("Item")

# File system calls are I/O-bound, so process many directories concurrently.
_THREADS = 16


class HadoopFileSystems:
    """Wrapper around the Hadoop FileSystem API that uses a Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession) -> None:
        hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = hadoop.Path
        self._paths_of = hadoop.FileUtil.stat2Paths
        self._copy = hadoop.FileUtil.copy
        self._sequence = spark._jvm.scala.runtime.ScalaRunTime.genericWrapArray
        self._settings = spark._jsc.hadoopConfiguration()

    def names(self, directory: str) -> list[str]:
        """List the entry names in ``directory``, if it exists. They are fetched from the JVM as a single string."""
        fs, path = self._locate(directory)
        listing = (
            self._sequence(self._paths_of(fs.listStatus(path))).mkString("\0")
            if fs.exists(path)
            else ""
        )
        return [entry.rpartition("/")[2] for entry in listing.split("\0") if entry]

    def data_files(self, directory: str) -> list[str]:
        """List the entry names in ``directory``, excluding hidden entries that readers ignore."""
        return [
            name for name in self.names(directory) if not name.startswith(("_", "."))
        ]

    def move(self, source: str, target: str) -> None:
        """Move the data files from directory ``source`` to ``target``. If interrupted, a retry moves the rest."""
        (source_fs, _), (target_fs, target_dir) = self._locate(source), self._locate(
            target
        )
        target_fs.mkdirs(target_dir)
        is_same_fs = source_fs.getUri().equals(target_fs.getUri())
        for name in self.data_files(source):
            source_path = self._path(f"{source}/{name}")
            target_path = self._path(f"{target}/{name}")
            # A rename also fails if an interrupted copy left a partial file at the target.
            if not (is_same_fs and source_fs.rename(source_path, target_path)):
                self._copy(
                    source_fs,
                    source_path,
                    target_fs,
                    target_path,
                    True,
                    True,
                    self._settings,
                )

    def remove_staging(self, directory: str, run_id: str) -> None:
        """Delete a staging directory after checking that its name matches ``run_id``."""
        if not directory.endswith(staging_suffix(run_id)):
            raise ValueError(f"{directory} is not a staging folder of run {run_id}")
        fs, path = self._locate(directory)
        fs.delete(path, True)

    def remove_placeholders(
        self, directory: str, prefix: str, *, keep_folder: bool = False
    ) -> None:
        """Delete the placeholder files that an overwrite just wrote with ``prefix``.

        If the directory held only placeholders, delete it too, unless ``keep_folder`` is set.
        """
        fs, path = self._locate(directory)
        names = self.names(directory)
        placeholders = [name for name in names if name.startswith(prefix)]
        for name in placeholders:
            fs.delete(self._path(f"{directory}/{name}"), False)
        if placeholders and placeholders == names and not keep_folder:
            fs.delete(path, False)

    def _locate(self, directory: str) -> tuple[JavaObject, JavaObject]:
        path = self._path(directory)
        return path.getFileSystem(self._settings), path


def staging_suffix(run_id: str) -> str:
    """Return the name suffix of a run's staging directory."""
    return f".keepstep-{run_id}"


def parallel_map(func: Callable[[Item], object], items: Iterable[Item]) -> list:
    """Apply an I/O-bound ``func`` to ``items`` in a thread pool and return the results in order."""
    with ThreadPoolExecutor(_THREADS) as pool:
        return list(pool.map(func, items))
