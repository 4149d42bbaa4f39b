"""Exact size and value range statistics for a batch, used to plan lookups against a large table.

Spark estimates from compressed file sizes, which can be 100 times smaller than the in-memory size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DecimalType, IntegralType, StringType

from keepstep.functions.names import column, quote_identifier
from keepstep.session import get_conf_bytes, checkpoint_frame

# Default limit, used when the session doesn't configure a broadcast threshold.
MAX_BROADCAST_BYTES = 32 << 20
_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"

# Fixed memory overhead per row and per value, excluding variable-length data.
_ROW_BYTES = 16
_VALUE_BYTES = 16


@dataclass(frozen=True)
class ProfiledFrame:
    """A DataFrame that returns the same rows on every read, with its ``profile_aggregates`` statistics."""

    rows: DataFrame
    figures: Mapping[str, Any]

    @property
    def row_count(self) -> int:
        """The number of rows."""
        return self.figures["rows"]

    def may_hold(self, keys: Sequence[str]) -> Column:
        """Build a min/max range predicate that covers every key in this DataFrame.

        It is pushed down to the scan, where file statistics skip most of a table with sequential keys.
        """
        condition = F.lit(self.row_count > 0)
        for key in keys:
            if bounds := self.figures.get(f"range of {key.lower()}"):
                condition &= column(key).between(*bounds)
        return condition

    def fits_broadcast(self, columns: Sequence[str]) -> bool:
        """Return whether the estimated size of ``columns`` is within the session's broadcast threshold."""
        variable_bytes = sum(
            self.figures.get(f"bytes of {name.lower()}") or 0 for name in columns
        )
        estimated_bytes = (
            self.row_count * (_ROW_BYTES + _VALUE_BYTES * len(columns)) + variable_bytes
        )
        return estimated_bytes <= _get_broadcast_threshold(self.rows.sparkSession)


def max_broadcast_rows(spark: SparkSession, n_columns: int) -> int:
    """Return the maximum number of rows with ``n_columns`` numeric columns that can be broadcast."""
    return max(0, _get_broadcast_threshold(spark)) // (
        _ROW_BYTES + _VALUE_BYTES * n_columns
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return (
        get_conf_bytes(spark, _BROADCAST_THRESHOLD_KEY)
        if spark.conf.get(_BROADCAST_THRESHOLD_KEY, None)
        else MAX_BROADCAST_BYTES
    )


def profile_aggregates(df: DataFrame) -> list[Column]:
    """Build aggregates for the row count, integral/decimal column ranges and string/binary column byte sizes."""
    aggregates = {"rows": "count(*)"}
    for field in df.schema:
        name = quote_identifier(field.name)
        if isinstance(field.dataType, IntegralType | DecimalType):
            aggregates[f"range of {field.name.lower()}"] = (
                f"array(min({name}), max({name}))"
            )
        elif isinstance(field.dataType, StringType | BinaryType):
            aggregates[f"bytes of {field.name.lower()}"] = f"sum(octet_length({name}))"
    return [
        F.expr(f"{aggregate} AS {quote_identifier(alias)}")
        for alias, aggregate in aggregates.items()
    ]


def profile_frame(df: DataFrame) -> ProfiledFrame:
    """Profile ``df`` without materializing it. Its data must be immutable, such as the files of a micro-batch."""
    return ProfiledFrame(df, df.agg(*profile_aggregates(df)).first().asDict())


def materialize_and_profile(df: DataFrame) -> ProfiledFrame:
    """Eagerly checkpoint and profile ``df``, so a second pass can read only the matching stored rows."""
    return profile_frame(checkpoint_frame(df))
