"""Helpers for column names from databases and settings, which may contain dots or spaces."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each of ``names`` as a Spark SQL identifier."""
    return [quote_identifier(name) for name in names]


def column(name: str) -> Column:
    """Return the column ``name``, treating dots and other special characters literally."""
    return F.col(quote_identifier(name))


def distinct_names(names: Iterable[str | None]) -> list[str]:
    """Drop missing names and deduplicate case-insensitively, e.g. when a key is also the partition column."""
    return list({name.lower(): name for name in names if name}.values())
