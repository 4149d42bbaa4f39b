"""Sparse feature matrices for the classifiers, with conversion to and from Arrow."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from keepstep.llm.words import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    sum_segments,
)

SPARSE_TYPE = "struct<columns: array<int>, values: array<float>>"


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row ``i`` is the slice ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def counting(
        cls, columns: np.ndarray, row_indices: np.ndarray, n_rows: int
    ) -> SparseRows:
        """Build a count matrix from the parallel index arrays ``columns`` and ``row_indices``."""
        packed_pairs = np.sort(row_indices << 32 | columns.astype(np.int64))
        run_starts = np.flatnonzero(run_start_mask(packed_pairs))
        counts = np.diff(run_starts, append=len(packed_pairs)).astype(np.float32)
        distinct_pairs = packed_pairs[run_starts]
        return cls(
            distinct_pairs.astype(np.int32),
            counts,
            np.searchsorted(distinct_pairs, np.arange(n_rows + 1) << 32),
        )

    @classmethod
    def from_arrow(cls, rows: pa.ChunkedArray) -> SparseRows:
        """Build a matrix from an Arrow column of ``SPARSE_TYPE``."""
        columns, values = rows.combine_chunks().flatten()
        lengths = columns.value_lengths().to_numpy()
        return cls(
            columns.flatten().to_numpy(),
            values.flatten().to_numpy(),
            lengths_to_offsets(lengths),
        )

    def to_arrow(self) -> pa.StructArray:
        """Convert the matrix to an Arrow array of ``SPARSE_TYPE``."""
        offsets = self.offsets.astype(np.int32)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, array)
            for array in (self.columns, self.values)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Select rows by index."""
        lengths = np.diff(self.offsets)[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            self.columns[entry_indices],
            self.values[entry_indices],
            lengths_to_offsets(lengths),
        )

    def only(self, column_mask: np.ndarray) -> SparseRows:
        """Return a copy with only the entries in columns where ``column_mask`` is true."""
        entry_indices = np.flatnonzero(column_mask[self.columns])
        return SparseRows(
            self.columns[entry_indices],
            self.values[entry_indices],
            np.searchsorted(entry_indices, self.offsets),
        )

    def extended(self, columns: np.ndarray, values: np.ndarray) -> SparseRows:
        """Return a copy with the entries in row ``i`` of the 2-D ``columns`` and ``values`` appended to row ``i``."""
        width = columns.shape[1]
        insert_positions = np.repeat(self.offsets[1:], width)
        offsets = self.offsets + width * np.arange(len(self.offsets))
        all_columns = np.insert(self.columns, insert_positions, columns.ravel())
        return SparseRows(
            all_columns,
            np.insert(self.values, insert_positions, values.ravel()),
            offsets,
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``, or with each row of ``weights`` if it is 2-D."""
        return sum_segments(
            np.take(weights, self.columns, axis=-1) * self.values, self.offsets
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
