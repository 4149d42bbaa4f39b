"""String helpers for parsing manually edited settings and delimited lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_LINE_PATTERN = r"\A[^\r\n]*"


def is_null_or_empty(text: Column) -> Column:
    """Check whether ``text`` is null or empty. Whitespace-only strings are not considered empty."""
    return text.isNull() | (text == "")


def first_line(text: Column) -> Column:
    """Return ``text`` up to the first CR or LF, untrimmed. Return null for null or empty input."""
    return F.when(text != "", F.regexp_extract(text, FIRST_LINE_PATTERN, 0))


def count_fields(line: Column, separator: str) -> Column:
    """Count the fields in an unquoted line without building an array. Trailing empty fields are ignored."""
    # Trimming is slow, and few lines need it.
    trimmed = F.when(
        line.endswith(separator), F.rtrim(line, F.lit(separator))
    ).otherwise(line)
    separator_count = F.octet_length(trimmed) - F.octet_length(
        F.replace(trimmed, F.lit(separator))
    )
    return separator_count + (trimmed != "").cast("int")


def nth_field(line: Column, separator: str, position: int) -> Column:
    """Extract the field at the 1-based ``position`` without splitting the rest of the line. The field must exist."""
    return F.substring_index(
        F.substring_index(line, separator, position), separator, -1
    )
