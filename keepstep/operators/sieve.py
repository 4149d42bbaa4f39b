"""Bloom filter for prefiltering a table without a shuffle when there are too many keys to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import functions as F

from keepstep.functions.names import quote_identifiers
from keepstep.operators.matching import Match
from keepstep.operators.measures import ProfiledFrame, max_broadcast_rows

_BITS_PER_KEY = 3

# Beyond this many keys per word, the false positive rate reaches about 50%.
_KEYS_PER_WORD = 32


def build_bloom_filter(build_side: ProfiledFrame, keys: Sequence[str]) -> Match | None:
    """Build a broadcast Bloom filter on the keys of ``build_side``, or return ``None`` if it would be ineffective.

    Each key's hash sets a few bits in one 64-bit word; the broadcast threshold caps the number of words. A row
    matches if all of its key's bits are set, so false positives are possible. Key types must match on both sides.
    """
    key_columns = quote_identifiers(keys)
    n_words = min(
        build_side.row_count, max_broadcast_rows(build_side.rows.sparkSession, 2)
    )
    # Strings that are equal under a collation may hash differently.
    has_collation = any(
        "collate" in dtype for _, dtype in build_side.rows.select(*key_columns).dtypes
    )
    if has_collation or not 0 < build_side.row_count <= n_words * _KEYS_PER_WORD:
        return None
    hash_sql = f"xxhash64({', '.join(key_columns)})"
    word_index = F.expr(
        f"shiftrightunsigned({hash_sql}, {6 * _BITS_PER_KEY}) % {n_words}"
    )
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {6 * i}) & 63))"
            for i in range(_BITS_PER_KEY)
        )
    )
    bloom_filter = build_side.rows.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    range_filter = build_side.may_hold(keys)
    conditions = [
        word_index == F.col("_word"),
        F.col("_bits").bitwiseAND(bitmask) == bitmask,
        range_filter,
    ]
    return Match(keys, F.broadcast(bloom_filter), conditions, range_filter, True)
