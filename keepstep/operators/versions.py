"""Deduplicate row versions that share a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepstep.functions.names import quote_identifiers, column
from keepstep.operators.matching import Match, has_key, semi_join_unique
from keepstep.operators.measures import ProfiledFrame


def keep_latest(df: DataFrame, group: Sequence[str], order: str) -> DataFrame:
    """Return the rows with the maximum ``order`` value in each group.

    Ties are kept and rows with a null ``order`` value are dropped. Null is a valid grouping value.

    The maximums are aggregated map-side and joined back. A window would send an entire group, or at least
    all its tied rows, to a single task.
    """
    if order in group:
        return df.filter(column(order).isNotNull())
    max_per_group = df.groupBy(*quote_identifiers(group)).agg(
        F.max(column(order)).alias(order)
    )
    return semi_join_unique(df, max_per_group, [order], null_safe=group)


def find_groups_with_stale_rows(
    df: DataFrame, group: Sequence[str], order: str, having: Column | None = None
) -> DataFrame:
    """Return the groups in which ``keep_latest`` would drop a row, for use with ``match_stale_rows``.

    If ``having`` is given, only groups with at least one row satisfying it are returned.
    """
    order_value = column(order)
    has_stale_rows = (F.count(order_value) < F.count("*")) | (
        F.min(order_value) < F.max(order_value)
    )
    if having is not None:
        has_stale_rows &= F.bool_or(having)
    keys = [column(name).alias(f"_group_{i}") for i, name in enumerate(group)]
    groups = df.groupBy(*keys).agg(
        F.max(order_value).alias("_newest"), has_stale_rows.alias("_contested")
    )
    return groups.filter("_contested").drop("_contested")


def match_stale_rows(
    stale_groups: ProfiledFrame, group: Sequence[str], order: str
) -> Match:
    """Match the rows ``keep_latest`` would drop, given the materialized result of ``find_groups_with_stale_rows``.

    In a mostly deduplicated table there are few enough such groups to broadcast, which avoids shuffling wide rows.
    """
    same_group = [
        column(name).eqNullSafe(F.col(f"_group_{i}")) for i, name in enumerate(group)
    ]
    is_stale = column(order).isNull() | (column(order) < F.col("_newest"))
    can_broadcast = stale_groups.fits_broadcast(stale_groups.rows.columns)
    lookup = (
        F.broadcast(stale_groups.rows)
        if can_broadcast
        else stale_groups.rows.hint("merge")
    )
    return Match(
        [*group, order], lookup, [*same_group, is_stale], F.lit(True), can_broadcast
    )


def collapse_upsert_batches(
    df: DataFrame, keys: Sequence[str], delivery: str
) -> DataFrame:
    """Return the rows that would remain after upserting each batch in ``delivery`` order.

    Keeps each key's rows from its latest batch, plus all rows with a null key, which are never replaced.
    """
    key_not_null = has_key(keys)
    return keep_latest(df.filter(key_not_null), keys, delivery).unionByName(
        df.filter(~key_not_null)
    )


def collapse_overwrite_batches(
    df: DataFrame, keys: Sequence[str], partition_column: str, delivery: str
) -> DataFrame:
    """Return the rows that would remain after each batch overwrites its keys and partitions in ``delivery`` order."""
    latest_per_partition = df.groupBy(column(partition_column)).agg(
        F.max(column(delivery)).alias(delivery)
    )
    return semi_join_unique(
        collapse_upsert_batches(df, keys, delivery),
        latest_per_partition,
        [delivery],
        null_safe=[partition_column],
    )
