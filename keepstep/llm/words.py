"""Vectorized tokenization of text batches within a task, without creating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from keepstep.llm.shipping import ship_library

# Texts are processed in chunks of about this size to bound task memory regardless of the batch size.
CHUNK_BYTES = 2 << 20


def build_translation_table(separator_pattern: bytes = rb"\s", *, lower: bool) -> bytes:
    """Build a byte table that lowercases A-Z if ``lower``, then maps matches of ``separator_pattern`` to spaces."""
    all_bytes = bytes(range(256))
    return re.sub(separator_pattern, b" ", all_bytes.lower() if lower else all_bytes)


PRESERVE_CASE = build_translation_table(lower=False)
LOWER_CASE = build_translation_table(lower=True)
WITHOUT_PUNCTUATION = build_translation_table(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", lower=True
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the last axis. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((*values.shape[:-1], len(non_empty)), values.dtype)
    if non_empty.any():
        sums[..., non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], axis=-1)
    return sums


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. Nulls are treated as empty strings."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data_buffer[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens. The tokens of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
        """Normalize ``texts`` with ``translation_table`` and split on ASCII whitespace. Nulls have no tokens."""
        data, byte_offsets = to_utf8_buffer(texts)
        buffers = pa.py_buffer(byte_offsets), pa.py_buffer(
            data.translate(translation_table)
        )
        tokens = pc.ascii_split_whitespace(
            pa.LargeStringArray.from_buffers(len(texts), *buffers)
        )
        non_empty = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(non_empty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()],
        )


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Iterate over consecutive slices of ``texts`` of about ``chunk_bytes`` each, never splitting a text."""
    starts = lengths_to_offsets(pc.fill_null(pc.binary_length(texts), 0).to_numpy())[
        :-1
    ]
    boundaries = [
        *np.flatnonzero(run_start_mask(starts // chunk_bytes)).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def rechunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks with about ``chunk_bytes`` in their ``text`` column."""
    yield from (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], chunk_bytes)
    )
    release_memory()


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the OS. A worker would otherwise retain it even when idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: DataType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of a text column and of any additional columns."""
    ship_library(spark)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = iter_chunk_slices(columns[0], chunk_bytes)
        results = pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )
        release_memory()
        return results

    return F.arrow_udf(apply_in_chunks, return_type)
