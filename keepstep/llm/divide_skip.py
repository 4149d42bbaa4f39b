"""T-occurrence search with DivideSkip (Li, Lu and Lu, 2008): find sets containing at least T query elements.

The query's posting lists are divided into long and short lists. The short lists are merged with a heap,
skipping entries that can't occur in enough of them. Only the remaining candidates are looked up in the long
lists, using binary search.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

from keepstep.llm.words import offsets_to_segment_ids, concat_ranges, run_start_mask

# Sets per block. Each posting is a bitmap over one block, so large near-duplicate clusters need few heap operations.
BLOCK_SIZE = 64

# Cost of a binary search probe relative to a heap operation. Determines the split into long and short lists.
PROBE_COST = 0.0085


class InvertedIndex:
    """Inverted index over the sets ``elements[offsets[i]:offsets[i + 1]]``. Requires at least one set.

    Elements that occur in exactly the same sets, such as those of a shared passage, share one posting list.
    During a search, each list is weighted by the number of query elements that map to it.
    """

    def __init__(self, elements: np.ndarray, offsets: np.ndarray) -> None:
        n_sets = len(offsets) - 1
        order = np.argsort(elements, kind="stable")
        elements = elements[order]
        set_ids = offsets_to_segment_ids(offsets)[order]
        starts = np.flatnonzero(run_start_mask(elements))
        self._elements = elements[starts]

        set_hashes = np.random.default_rng(0).integers(
            1 << 64, size=n_sets, dtype=np.uint64
        )
        signatures = np.add.reduceat(set_hashes[set_ids], starts)
        _, first_indices, self._list_of = np.unique(
            signatures, return_index=True, return_inverse=True
        )
        self._lengths = np.diff(starts, append=len(elements))[first_indices]
        postings = set_ids[concat_ranges(starts[first_indices], self._lengths)]

        # Entries are sorted by a composite key of posting list and block.
        self._n_blocks = n_sets // BLOCK_SIZE + 1
        keys = (
            np.repeat(np.arange(len(first_indices)), self._lengths) * self._n_blocks
            + postings // BLOCK_SIZE
        )
        entry_starts = np.flatnonzero(run_start_mask(keys))
        self._keys = keys[entry_starts]
        self._bitmaps = np.bitwise_or.reduceat(
            np.uint64(1) << (postings % BLOCK_SIZE).astype(np.uint64), entry_starts
        )
        self._blocks = (self._keys % self._n_blocks).tolist()
        self._bounds = np.searchsorted(
            self._keys, np.arange(len(first_indices) + 1) * self._n_blocks
        )

    def search(
        self, query: np.ndarray, threshold: int, id_limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the set ids below ``id_limit`` that overlap ``query`` by at least ``threshold``, and their overlaps."""
        list_ids, weights = self._lists_for(query)
        set_ids = [np.zeros(0, np.int64)]
        overlaps = [np.zeros(0, np.int64)]
        if weights.sum() >= threshold:
            max_long_weight = min(
                threshold - 1,
                int(
                    threshold / (PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1)
                ),
            )
            n_long = np.searchsorted(np.cumsum(weights), max_long_weight, side="right")
            min_weight = threshold - int(weights[:n_long].sum())
            for block, counts in self._merge_skip(
                list_ids[n_long:], weights[n_long:], min_weight, id_limit
            ):
                candidates = np.flatnonzero(
                    counts[: id_limit - block * BLOCK_SIZE] >= min_weight
                )
                if len(candidates):
                    counts += self._probe(list_ids[:n_long], weights[:n_long], block)
                    matches = candidates[counts[candidates] >= threshold]
                    set_ids.append(block * BLOCK_SIZE + matches)
                    overlaps.append(counts[matches])
        return np.concatenate(set_ids), np.concatenate(overlaps)

    def _lists_for(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and weights of the query's posting lists, longest list first."""
        positions = np.searchsorted(self._elements, query) % len(self._elements)
        list_ids, weights = np.unique(
            self._list_of[positions[self._elements[positions] == query]],
            return_counts=True,
        )
        order = np.argsort(-self._lengths[list_ids], kind="stable")
        return list_ids[order], weights[order]

    def _merge_skip(
        self, list_ids: np.ndarray, weights: np.ndarray, min_weight: int, id_limit: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each block whose posting lists total at least ``min_weight``, with its per-set overlap counts."""
        blocks = self._blocks
        cursors = zip(
            self._bounds[list_ids].tolist(),
            self._bounds[list_ids + 1].tolist(),
            weights.tolist(),
        )
        heap = [(blocks[pos], pos, end, weight) for pos, end, weight in cursors]
        heapq.heapify(heap)
        while heap and (block := heap[0][0]) * BLOCK_SIZE < id_limit:
            popped, popped_weight = [], 0
            while heap and heap[0][0] == block:
                popped_weight += heap[0][3]
                popped.append(heapq.heappop(heap))
            if popped_weight >= min_weight:
                _, entries, _, entry_weights = zip(*popped)
                yield block, self._counts(np.array(entries), np.array(entry_weights))
                target = block + 1
            else:
                # Skip to the head of the list that brings the total to ``min_weight``; no earlier block can qualify.
                while heap and popped_weight + heap[0][3] < min_weight:
                    popped_weight += heap[0][3]
                    popped.append(heapq.heappop(heap))
                if not heap:
                    return
                target = heap[0][0]
            for _, pos, end, weight in popped:
                if (pos := bisect_left(blocks, target, pos, end)) < end:
                    heapq.heappush(heap, (blocks[pos], pos, end, weight))

    def _probe(
        self, list_ids: np.ndarray, weights: np.ndarray, block: int
    ) -> np.ndarray:
        """Return a block's per-set overlap counts across ``list_ids``, using one binary search per list."""
        lookup_keys = list_ids * self._n_blocks + block
        positions = np.searchsorted(self._keys, lookup_keys) % len(self._keys)
        is_present = self._keys[positions] == lookup_keys
        return self._counts(positions[is_present], weights[is_present])

    def _counts(self, entries: np.ndarray, weights: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(
            self._bitmaps[entries].astype("<u8").view(np.uint8), bitorder="little"
        )
        return weights @ bits.reshape(-1, BLOCK_SIZE)
