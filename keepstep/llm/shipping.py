"""Distribute this library so that the executors' Python workers can import it."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from keepstep.llm.scratch import new_scratch_path
from keepstep.sources import small_files

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}.zip"


def ship_library(spark: SparkSession) -> None:
    """Zip the library and ship it to the executors, unless it was already shipped or was loaded from an archive."""
    sc = spark.sparkContext
    if not _PACKAGE_DIR.is_dir() or any(
        name.endswith(f"/{_ARCHIVE_NAME}") for name in sc.listFiles
    ):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(source_path, source_path.relative_to(_PACKAGE_DIR.parent))
    archive_path = f"{new_scratch_path(spark, 'code')}/{_ARCHIVE_NAME}"
    small_files.write_bytes(spark, archive_path, zip_buffer.getvalue())
    sc.addPyFile(small_files.qualify_path(spark, archive_path))
