"""Exact bitmap-based lookups for key sets that are too large to broadcast directly.

Keys that differ only in the low six bits of an integer column form a block, and each key is one bit in the
block's bitmap. This compresses sequential keys by up to 64x before they are shuffled or broadcast. Without
an integer column, each key is its own block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from keepstep.functions.names import quote_identifiers, column, quote_identifier
from keepstep.operators.matching import Match
from keepstep.operators.measures import ProfiledFrame


class KeyBlocks:
    """Bitmap block encoding of the lookup keys of ``match``. Requires ``match.keys`` to be set."""

    def __init__(self, match: Match) -> None:
        self._match = match
        integer_cols = (
            field.name
            for field in match.keys.schema
            if isinstance(field.dataType, IntegralType)
        )
        integer_col = next(integer_cols, None)
        self._parts = {
            f"_part_{i}": (
                F.shiftright(column(name), 6) if name == integer_col else column(name)
            )
            for i, name in enumerate(match.keys.columns)
        }
        bit_position = (
            f"int(coalesce({quote_identifier(integer_col)} & 63, 0))"
            if integer_col
            else "0"
        )
        self._bit = F.expr(f"shiftleft(1L, {bit_position})")

    def suit(self, df: DataFrame) -> bool:
        """Return whether the key types in ``df`` match the lookup's, so that equal keys map to the same block."""
        keys_df = self._match.keys
        return df.select(*quote_identifiers(keys_df.columns)).dtypes == keys_df.dtypes

    def census(self, df: DataFrame, partition_col: str | None) -> DataFrame:
        """Return bitmaps of matched (``_matched``) and unmatched (``_other``) keys per block and partition."""
        group_cols = quote_identifiers([partition_col] if partition_col else [])
        bitmaps_df = self._bitmaps(df.filter(self._match.within), "_held", group_cols)
        joined_df = bitmaps_df.join(
            self._bitmaps(self._match.keys, "_sought").hint("merge"), "_block", "left"
        )
        matched_expr = "_held & coalesce(_sought, 0)"
        return joined_df.selectExpr(
            "_block.*",
            *group_cols,
            f"{matched_expr} AS _matched",
            f"_held ^ ({matched_expr}) AS _other",
        )

    def match(
        self,
        blocks: ProfiledFrame,
        partition_col: str | None,
        fallback_condition: Column,
    ) -> Match:
        """Build an equivalent ``Match`` from the ``_matched`` bitmaps in ``blocks``, per ``partition_col`` if given.

        A row whose block is not in ``blocks`` matches only if it satisfies ``fallback_condition``.
        """
        join_keys = self._parts | (
            {"_partition": column(partition_col)} if partition_col else {}
        )
        blocks_df = (
            blocks.rows.withColumnRenamed(partition_col, "_partition")
            if partition_col
            else blocks.rows
        )
        can_broadcast = blocks.fits_broadcast(blocks.rows.columns)
        scan_filter = self._match.within
        is_bit_set = F.col("_matched").bitwiseAND(self._bit) != 0
        return Match(
            self._match.columns,
            F.broadcast(blocks_df) if can_broadcast else blocks_df.hint("merge"),
            [expr.eqNullSafe(F.col(name)) for name, expr in join_keys.items()],
            scan_filter,
            can_broadcast,
            verdict=F.coalesce(is_bit_set, fallback_condition & scan_filter),
        )

    def _bitmaps(
        self, df: DataFrame, bitmap_col: str, group_cols: Sequence[str] = ()
    ) -> DataFrame:
        block_key = F.struct(*(expr.alias(name) for name, expr in self._parts.items()))
        return df.groupBy(block_key.alias("_block"), *group_cols).agg(
            F.bit_or(self._bit).alias(bitmap_col)
        )
