"""Strict numeric parsing. Spark's built-in casts also accept whitespace, ``NaN`` and type suffixes."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def whole_number(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign as ``data_type``. Return null for other input or on overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def decimal_number(text: Column) -> Column:
    """Parse a decimal number as a finite double, allowing a fraction, an exponent and surrounding spaces."""
    return finite_or_null(F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double")))


def finite_or_null(value: Column) -> Column:
    """Return ``value``, or null if it is infinite or NaN."""
    return F.when(F.abs(value) < math.inf, value)
