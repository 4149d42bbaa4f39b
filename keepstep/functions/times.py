"""Timestamp parsing and formatting for warehouse tables and watermark files.

These use casts instead of ``date_format``, which converts ``timestamp_ntz`` values through the session
time zone and shifts any that fall in a daylight saving time gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
_FRACTION_PATTERN = r"(\.[0-9]{1,6})?"


def day_text(time: Column) -> Column:
    """Format ``time`` as yyyy-MM-dd."""
    return time.cast("date").cast("string")


def month_text(time: Column) -> Column:
    """Format ``time`` as yyyy-MM."""
    return F.substring_index(day_text(time), "-", 2)


def second_text(time: Column) -> Column:
    """Format ``time`` as yyyy-MM-dd HH:mm:ss, truncating fractional seconds."""
    return F.substring_index(time.cast("string"), ".", 1)


def format_timestamp_micros(time: Column) -> Column:
    """Format ``time`` as yyyy-MM-dd HH:mm:ss.SSSSSS, always with six fractional digits."""
    fraction = F.split_part(time.cast("string"), F.lit("."), F.lit(2))
    return F.concat(second_text(time), F.lit("."), F.rpad(fraction, 6, "0"))


def leading_day(text: Column) -> Column:
    """Return the first ten characters of ``text`` if they form a valid yyyy-MM-dd date, otherwise null."""
    date_prefix = F.substring(text, 1, 10)
    return F.when(
        date_prefix.rlike(_DATE_PATTERN) & date_prefix.try_cast("date").isNotNull(),
        date_prefix,
    )


def parse_timestamp_strict(text: Column, *, fraction: bool = True) -> Column:
    """Parse a valid yyyy-MM-dd HH:mm:ss string as ``timestamp_ntz``. Return null for any other input.

    If ``fraction`` is true, a decimal point and one to six digits may follow the seconds.
    """
    pattern = _TIMESTAMP_PATTERN + (_FRACTION_PATTERN if fraction else "") + r"\z"
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))
