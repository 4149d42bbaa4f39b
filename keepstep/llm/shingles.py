"""Documents as sets of hashed word shingles, and a cheap screen for those that may resemble another."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepstep.llm.frames import shuffle_partitions
from keepstep.llm.words import (
    LOWER_CASE,
    TokenizedTexts,
    hash_words,
    rechunk_batches,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

PROFILE_TYPE = "struct<size: bigint, digest: binary>"

# A set's head is its prefix, lengthened by one in so many of its shingles.
_PREFIX_EXTENSION = 8
_POSTINGS_PER_BUCKET = 1_000_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Shingling:
    """Sets of ``width``-word shingles, which are similar if their Jaccard index is at least ``percent`` / 100.

    Words are split at ASCII white space, with A-Z lower-cased. A text of fewer words is one shingle, and
    one without words is the empty set. A shingle is known by its 64-bit hash.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"width must be positive and percent from 1 to 100: {self}"
            )

    def overlap(self, size: np.ndarray | int) -> np.ndarray | int:
        """The fewest shingles that a set of ``size`` shares with any similar one."""
        return (size * self.percent + 99) // 100

    def overlap_column(self, size: str) -> Column:
        """``overlap`` of the column ``size``."""
        return F.expr(f"({size} * {self.percent} + 99) DIV 100")

    def sets(self, texts: pa.Array) -> pa.ListArray:
        """The distinct shingles of each text, in ascending order."""
        words = TokenizedTexts.of(texts, LOWER_CASE)
        n_words = np.diff(words.offsets)
        # Zeros after each text keep the only shingle of a short one from reaching into the next.
        starts = lengths_to_offsets(n_words + self.width - 1)
        padded = np.zeros(starts[-1] + self.width, np.uint64)
        padded[concat_ranges(starts[:-1], n_words)] = hash_words(words.vocabulary)[
            words.codes
        ]
        windows = np.zeros(starts[-1], np.uint64)
        for shift in range(self.width):
            windows += padded[shift : shift + len(windows)]
            windows *= _HASH_MULTIPLIER
            windows ^= windows >> np.uint64(32)

        counts = np.maximum(n_words - self.width + 1, n_words > 0)
        shingles = windows[concat_ranges(starts[:-1], counts)].view(np.int64)
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        distinct = run_start_mask(shingles)
        distinct[offsets[:-1][counts > 0]] = True
        return pa.ListArray.from_arrays(
            lengths_to_offsets(distinct)[offsets].astype(np.int32), shingles[distinct]
        )

    def profiles(self, texts: pa.Array) -> pa.StructArray:
        """The ``size`` of each text's set, and a 128-bit ``digest`` that equal sets share."""
        sets = self.sets(texts)
        offsets = sets.offsets.to_numpy().astype(np.int64)
        digests = [
            xxhash.xxh3_128_digest(part.tobytes())
            for part in np.split(sets.values.to_numpy(), offsets[1:-1])
        ]
        return pa.StructArray.from_arrays(
            [np.diff(offsets), pa.array(digests, pa.binary())], ["size", "digest"]
        )


def filter_candidate_sets(
    docs: DataFrame, sets: DataFrame, n_shingles: int, shingling: Shingling
) -> DataFrame:
    """Those ``sets`` (``set_id``, the id of one of the ``docs``, and ``size``) that may be similar to another.

    No similar set is lost. If two sets share T shingles, the k-th smallest of those is among the first
    size - T + k of each. So a set whose head has too few shingles in other heads has no partner. That rules
    out most of a corpus with ``n_shingles`` in all, for a shuffle of a third of them at four bytes each.
    """
    head_share = 1 - shingling.percent / 100 + 1 / _PREFIX_EXTENSION
    n_buckets = max(
        shuffle_partitions(docs.sparkSession),
        math.ceil(n_shingles * head_share / _POSTINGS_PER_BUCKET),
    )

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_prefix_postings(batch, shingling, n_buckets)
            for batch in rechunk_batches(batches)
        )

    postings = docs.mapInArrow(
        post, "bucket bigint, keys array<int>, holders array<bigint>"
    )
    sharing = postings.groupBy("bucket").applyInArrow(
        _find_sets_with_shared_keys, "set_id bigint"
    )
    shared = sharing.groupBy("set_id").agg(F.count("*").alias("n_shared"))
    # A partner has no fewer shingles than the overlap, which bounds the extension of its head from below.
    needed = 1 + F.floor(shingling.overlap_column("size") / _PREFIX_EXTENSION)
    return (
        sets.join(shared, "set_id").filter(F.col("n_shared") >= needed).drop("n_shared")
    )


def _build_prefix_postings(
    batch: pa.RecordBatch, shingling: Shingling, n_buckets: int
) -> pa.RecordBatch:
    """One row for each bucket: its shingles in the heads of a chunk's documents, and who holds each."""
    sets = shingling.sets(batch["text"])
    offsets = sets.offsets.to_numpy().astype(np.int64)
    sizes = np.diff(offsets)
    lengths = np.minimum(
        sizes, sizes - shingling.overlap(sizes) + 1 + sizes // _PREFIX_EXTENSION
    )
    ids = batch["doc_id"].to_numpy()
    shingles, holders = sets.values.to_numpy()[
        concat_ranges(offsets[:-1], lengths)
    ].view(np.uint64), np.repeat(ids, lengths)

    # A shingle's bucket gets one posting from a chunk. Repeats within the chunk meet under a salted key,
    # so a shingle that is in every document is spread over all buckets.
    order = np.argsort(shingles, kind="stable")
    shingles, holders = shingles[order], holders[order]
    first = run_start_mask(shingles)
    repeated = ~(first & np.roll(first, -1))
    salt = np.uint64(xxhash.xxh3_64_intdigest(ids.tobytes()))
    shingles = np.concatenate((shingles[first], shingles[repeated] + salt))
    holders = np.concatenate((holders[first], holders[repeated]))

    # The high half picks the bucket and the low half is the key in it. A collision only lets a set pass.
    buckets = (shingles >> np.uint64(32)).astype(np.int64) % n_buckets
    order = np.lexsort((holders, buckets))
    starts = np.flatnonzero(run_start_mask(buckets[order]))
    bounds = np.append(starts, len(order)).astype(np.int32)
    lists = [
        pa.ListArray.from_arrays(bounds, part[order])
        for part in (shingles.astype(np.int32), holders)
    ]
    return pa.RecordBatch.from_arrays(
        [buckets[order][starts], *lists], ["bucket", "keys", "holders"]
    )


def _find_sets_with_shared_keys(bucket: pa.Table) -> pa.Table:
    """The holder of each posting whose key comes more than once in the bucket."""
    keys, holders = (
        pc.list_flatten(bucket[name]).to_numpy() for name in ("keys", "holders")
    )
    order = np.argsort(keys)
    first = run_start_mask(keys[order])
    return pa.table({"set_id": holders[order[~(first & np.roll(first, -1))]]})
