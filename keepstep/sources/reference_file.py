"""Read and write the high watermark of an incremental load, stored as the first line of a reference file.

The path may also be another job's output directory, in which case its first data file is used.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from keepstep.functions.text import FIRST_LINE_PATTERN
from keepstep.sources import small_files


def read_watermark(spark: SparkSession, path: str) -> str | None:
    """Return the untrimmed first line of the file, or ``None`` if the file is missing or empty."""
    text = small_files.read_text(
        spark, small_files.find_first_data_file(spark, path), first_line=True
    )
    return re.match(FIRST_LINE_PATTERN, text)[0] if text else None


def write_reference(spark: SparkSession, path: str, value: str) -> None:
    """Overwrite the file with the watermark ``value``, creating parent directories as needed."""
    small_files.write_text(
        spark, small_files.find_first_data_file(spark, path), value + "\n"
    )
