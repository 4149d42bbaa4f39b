"""Key lookups between DataFrames that avoid join fan-out and skewed tasks.

A null in any of ``keys`` never matches. The ``null_safe`` columns are compared with null-safe equality.

Keys from a small ``ProfiledFrame`` are broadcast, so the other side isn't shuffled. All other keys are first
deduplicated with a map-side aggregate, which reduces a hot key to one row. Adaptive query execution splits a
hot key on the other side across tasks. It detects skew by compressed size and so misses hot keys in rows
that have no other columns; use ``Match.tally`` for those lookups.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepstep.functions.names import quote_identifiers, column, distinct_names
from keepstep.operators.measures import ProfiledFrame

_KEY = "_matched_key"


@dataclass(frozen=True)
class Match:
    """A join specification that selects rows whose ``columns`` satisfy ``condition`` for some row of ``lookup``.

    ``within`` is a plain predicate that all matching rows satisfy, which lets scans skip files. If
    ``is_broadcast`` is true, the input isn't shuffled. Otherwise, the lookup's keys are unique.

    If ``verdict`` is set, each row joins to at most one lookup row, and that expression decides whether it matches,
    even if it joins to none. A pure equi-join on ``columns`` may expose its key values as ``keys``.
    """

    columns: Sequence[str]
    lookup: DataFrame
    condition: list[Column]
    within: Column
    is_broadcast: bool
    verdict: Column | None = None
    keys: DataFrame | None = None

    def picked(self, df: DataFrame) -> DataFrame:
        """Return the matching rows of ``df``."""
        if self.verdict is not None:
            return self._judged(df.filter(self.within), self.verdict)
        return df.filter(self.within).join(self.lookup, self.condition, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the unmatched rows of ``df``."""
        if self.verdict is not None:
            return self._judged(df, ~self.verdict.eqNullSafe(True))
        return df.join(self.lookup, self.condition, "left_anti")

    def tally(self, df: DataFrame, partition_col: str | None) -> DataFrame:
        """Count the matching rows of ``df`` as ``_rows``, grouped by ``columns`` and ``partition_col``."""
        group_cols = quote_identifiers(distinct_names([*self.columns, partition_col]))
        row_count = F.count("*").alias("_rows")
        if self.is_broadcast or self.verdict is not None:
            return self.picked(df).groupBy(*group_cols).agg(row_count)
        # Aggregate first to reduce skew. Spark may push a semi join below the aggregate, but not an inner join.
        counts_df = df.filter(self.within).groupBy(*group_cols).agg(row_count)
        return counts_df.join(self.lookup, self.condition).select(*group_cols, "_rows")

    def _judged(self, df: DataFrame, predicate: Column) -> DataFrame:
        return (
            df.join(self.lookup, self.condition, "left")
            .filter(predicate)
            .select(*quote_identifiers(df.columns))
        )


def has_key(keys: Sequence[str]) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return reduce(operator.and_, (column(key).isNotNull() for key in keys))


def match_by_keys(
    other: DataFrame | ProfiledFrame, keys: Sequence[str], null_safe: Sequence[str] = ()
) -> Match:
    """Build a ``Match`` for rows whose key exists in ``other``."""
    join_cols = [*keys, *null_safe]
    condition = _join_conditions(keys, null_safe)
    if not isinstance(other, ProfiledFrame):
        return Match(
            join_cols,
            _select_key_struct(other, keys, null_safe).distinct(),
            condition,
            F.lit(True),
            False,
        )
    keys_df = _select_key_struct(other.rows, keys, null_safe)
    can_broadcast = other.fits_broadcast(join_cols)
    lookup_df = (
        F.broadcast(keys_df) if can_broadcast else keys_df.distinct().hint("merge")
    )
    return Match(
        join_cols,
        lookup_df,
        condition,
        other.may_hold(keys),
        can_broadcast,
        keys=keys_df.select(f"{_KEY}.*"),
    )


def semi_join(
    df: DataFrame,
    other: DataFrame | ProfiledFrame,
    keys: Sequence[str],
    null_safe: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other``."""
    return match_by_keys(other, keys, null_safe).picked(df)


def semi_join_unique(
    df: DataFrame, other: DataFrame, keys: Sequence[str], null_safe: Sequence[str] = ()
) -> DataFrame:
    """Like ``semi_join``, but assume the keys in ``other`` are already unique, which saves a shuffle."""
    return df.join(
        _select_key_struct(other, keys, null_safe),
        _join_conditions(keys, null_safe),
        "left_semi",
    )


def anti_join(
    df: DataFrame,
    other: DataFrame | ProfiledFrame,
    keys: Sequence[str],
    null_safe: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of ``df`` whose key does not exist in ``other``."""
    return match_by_keys(other, keys, null_safe).others(df)


def prefilter_by_keys(
    table_df: DataFrame,
    batch: ProfiledFrame,
    keys: Sequence[str],
    null_safe: Sequence[str] = (),
) -> DataFrame:
    """Filter ``table_df`` to the keys in ``batch`` as far as possible without a shuffle. Unmatched rows may remain."""
    match = match_by_keys(batch, keys, null_safe)
    return (
        match.picked(table_df) if match.is_broadcast else table_df.filter(match.within)
    )


def anti_join_large_table(
    batch: ProfiledFrame,
    table_df: DataFrame,
    keys: Sequence[str],
    null_safe: Sequence[str] = (),
) -> DataFrame:
    """Anti-join ``batch`` against a ``table_df`` that may be much larger.

    An anti join can't broadcast its left side, so the table is prefiltered by the batch's keys.
    """
    return anti_join(
        batch.rows, prefilter_by_keys(table_df, batch, keys, null_safe), keys, null_safe
    )


def flag_matching_keys(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    null_safe: Sequence[str] = (),
) -> DataFrame:
    """Add a non-null boolean ``flag_col`` indicating whether each row's key exists in ``other``."""
    match = match_by_keys(other, keys, null_safe)
    key_not_null = has_key(keys)
    # Keep null keys out of the join: they never match and would all be shuffled to one task.
    joined_df = df.filter(key_not_null).join(match.lookup, match.condition, "left")
    flagged_df = joined_df.withColumn(flag_col, F.col(_KEY).isNotNull()).drop(_KEY)
    return flagged_df.union(df.filter(~key_not_null).withColumn(flag_col, F.lit(False)))


def has_same_rows(df: DataFrame, other: DataFrame) -> bool:
    """Return whether both DataFrames contain the same multiset of rows, comparing columns by position."""
    combined_df = df.selectExpr("struct(*) AS row", "1 AS sign").union(
        other.selectExpr("struct(*)", "-1")
    )
    return (
        combined_df.groupBy("row")
        .agg(F.sum("sign").alias("excess"))
        .filter("excess <> 0")
        .isEmpty()
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key. Grouping by a struct still lets Spark split a skewed upstream join."""
    return (
        df.withColumn(_KEY, F.struct(*quote_identifiers(keys)))
        .dropDuplicates([_KEY])
        .drop(_KEY)
    )


def _select_key_struct(
    df: DataFrame, keys: Sequence[str], null_safe: Sequence[str]
) -> DataFrame:
    # Spark splits a skewed join only if both sides come directly from a shuffle. The join would reuse the
    # shuffle of a distinct on the plain key columns, preventing the split. Using a struct avoids that reuse.
    if not keys and not null_safe:
        raise ValueError("matching needs at least one key column")
    valid_df = df.filter(has_key(keys)) if keys else df
    return valid_df.select(
        F.struct(*quote_identifiers(distinct_names([*keys, *null_safe]))).alias(_KEY)
    )


def _join_conditions(keys: Sequence[str], null_safe: Sequence[str]) -> list[Column]:
    lookup_key = F.col(_KEY)
    key_conditions = [column(name) == lookup_key[name] for name in keys]
    return key_conditions + [
        column(name).eqNullSafe(lookup_key[name]) for name in null_safe
    ]
