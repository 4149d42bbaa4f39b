"""Count rows against multiple bounds in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepstep.functions.names import column


def count_above(rows: DataFrame, name: str, bounds: Sequence[Column]) -> DataFrame:
    """Count the rows where column ``name`` is strictly greater than each of the ascending constant ``bounds``.

    Output columns: ``bound_no`` (1-based), ``bound``, ``row_count`` and ``greatest`` (the maximum matching value).
    Bounds with no matching rows are omitted.
    """
    candidates = rows.filter(column(name) > bounds[0])
    return _count_by_range(
        candidates, name, bounds, F.sequence(F.lit(1), F.col("_range"))
    )


def count_up_to(rows: DataFrame, name: str, bounds: Sequence[Column]) -> DataFrame:
    """Count the rows where column ``name`` is less than or equal to each bound. See ``count_above``."""
    candidates = rows.filter(column(name) <= bounds[-1])
    return _count_by_range(
        candidates, name, bounds, F.sequence(F.col("_range") + 1, F.lit(len(bounds)))
    )


def _count_by_range(
    rows: DataFrame, name: str, bounds: Sequence[Column], bound_numbers: Column
) -> DataFrame:
    """Aggregate each bucket between adjacent bounds once, then roll it up into each of its ``bound_numbers``."""
    bucket_counts = rows.groupBy(
        _count_bounds_below(column(name), bounds).alias("_range")
    ).agg(F.count("*").alias("row_count"), F.max(column(name)).alias("greatest"))
    return (
        bucket_counts.withColumn("bound_no", F.explode(bound_numbers))
        .groupBy(
            "bound_no", F.element_at(F.array(*bounds), F.col("bound_no")).alias("bound")
        )
        .agg(F.sum("row_count").alias("row_count"), F.max("greatest").alias("greatest"))
    )


def _count_bounds_below(
    value: Column, bounds: Sequence[Column], offset: int = 0
) -> Column:
    """Build a binary search expression that counts the ascending ``bounds`` strictly less than ``value``."""
    if not bounds:
        return F.lit(offset)
    mid = len(bounds) // 2
    upper_branch = _count_bounds_below(value, bounds[mid + 1 :], offset + mid + 1)
    return F.when(value > bounds[mid], upper_branch).otherwise(
        _count_bounds_below(value, bounds[:mid], offset)
    )
