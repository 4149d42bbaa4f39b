"""Reading and parsing of unquoted, comma-separated exports.

Spark's CSV reader would interpret quotes, convert empty fields to nulls, skip blank lines and pad
short ones. None of that is correct for these files, so they are read as text and split with column expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keepstep.functions.numbers import whole_number
from keepstep.functions.partitions import fits_partition_dir_name
from keepstep.functions.text import count_fields, nth_field


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` into ``file_name`` and ``raw_line`` columns, one row per line."""
    return _with_file_name(spark.read.text(path))


def stream_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Like ``read_lines``, but stream files as they arrive at ``path``."""
    return _with_file_name(spark.readStream.options(**options).text(path))


def _with_file_name(text_df: DataFrame) -> DataFrame:
    # Spark returns the file name URI-encoded. Escape plus signs so they aren't decoded as spaces.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return text_df.select(
        file_name.alias("file_name"), F.col("value").alias("raw_line")
    )


@dataclass(frozen=True)
class LineFormat:
    """Ordered field schema of a delimited line. ``number_fields`` are 64-bit integers; the rest are strings.

    A line is rejected if it has too few fields, or if its ``partition_field`` value is too long for a directory name.
    The methods accept any batch or streaming DataFrame with a ``raw_line`` column.
    """

    fields: tuple[str, ...]
    number_fields: tuple[str, ...] = ()
    separator: str = ","
    partition_field: str | None = None

    def __post_init__(self) -> None:
        if len(self.separator.encode()) != 1:
            raise ValueError(
                f"the separator must be one ASCII character, not {self.separator!r}"
            )

    def accepted(self, lines_df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Parse the loadable lines into typed columns, followed by ``passthrough_columns``.

        Values are not trimmed, extra fields are ignored and malformed numbers default to 0.
        """
        loadable_df = lines_df.filter(self._loadable())
        split_df = loadable_df.select(
            *passthrough_columns,
            F.split("raw_line", re.escape(self.separator)).alias("_fields"),
        )
        values = {
            name: F.get("_fields", position)
            for position, name in enumerate(self.fields)
        }
        values |= {
            name: F.zeroifnull(whole_number(values[name]))
            for name in self.number_fields
        }
        return split_df.select(
            *(value.alias(name) for name, value in values.items()), *passthrough_columns
        )

    def rejected(self, lines_df: DataFrame) -> DataFrame:
        """Return the lines that ``accepted`` filters out, unchanged."""
        return lines_df.filter(~self._loadable())

    def faults(self, lines_df: DataFrame) -> DataFrame:
        """Return the malformed lines with their ``field_count`` and their first validation error as ``fault``.

        The error is ``too_few_fields``, ``too_many_fields``, or ``bad_<field>`` for a malformed number field.
        """
        field_count = F.col("field_count")
        expected_count = len(self.fields)
        is_invalid = field_count != expected_count
        error_code = F.when(field_count < expected_count, "too_few_fields").when(
            field_count > expected_count, "too_many_fields"
        )
        for name in self.number_fields:
            raw_value = nth_field(
                F.col("raw_line"), self.separator, self.fields.index(name) + 1
            )
            is_malformed = whole_number(raw_value).isNull()
            is_invalid = is_invalid | is_malformed
            error_code = error_code.when(is_malformed, f"bad_{name}")
        return (
            lines_df.withColumn("field_count", self._field_count())
            .filter(is_invalid)
            .withColumn("fault", error_code)
        )

    def _loadable(self) -> Column:
        has_all_fields = self._field_count() >= len(self.fields)
        if self.partition_field is None:
            return has_all_fields
        partition_value = nth_field(
            F.col("raw_line"),
            self.separator,
            self.fields.index(self.partition_field) + 1,
        )
        return has_all_fields & fits_partition_dir_name(
            partition_value, self.partition_field
        )

    def _field_count(self) -> Column:
        return count_fields(F.col("raw_line"), self.separator)
