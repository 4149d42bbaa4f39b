"""Token file format based on directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each token id is replaced by its frequency rank, which is split into chunks. Level 0 stores the first chunk
of every token, level 1 the second chunk of tokens that need one, and so on. A continuation bitmap per level
marks the tokens that have another chunk, and the number of set bits before a token's bit is its index in the
next level. A rank directory returns that count in constant time, allowing random access to any token.

The file consists of a header (magic number and the byte length of each section) followed by these sections,
all little-endian: the token ids in rank order; the document ids, null flags and end offsets; and the chunks,
bitmap and rank directory of each level.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from keepstep.llm.words import lengths_to_offsets

MAGIC = b"KSDAC\x00\x00\x01"

# Chunk width in bits at each level. Each width divides a byte evenly, and together they cover 32-bit values.
CHUNK_BITS = (8, 4, 4, 8, 8)

# Bitmap block size in bytes. The rank directory stores the number of set bits before each block.
_RANK_BLOCK_SIZE = 64

_SECTIONS = {"ids": "<u4", "doc_ids": "<i8", "unnamed": "u1", "ends": "<i8"} | {
    f"{part} {level}": dtype
    for level in range(len(CHUNK_BITS))
    for part, dtype in (("chunks", "u1"), ("bitmap", "u1"), ("directory", "<u4"))
}
_HEADER = struct.Struct(f"<8s{len(_SECTIONS)}Q")


@dataclass(frozen=True)
class TokenBlock:
    """The concatenated ``tokens`` of a batch of documents, with their ``doc_ids`` and ``lengths``."""

    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: np.ndarray


def encode(block: TokenBlock) -> bytes:
    """Serialize ``block`` to the token file format."""
    # Count in place, because ``bincount`` would first copy all tokens to a 64-bit array.
    counts = np.zeros(int(block.tokens.max(initial=0)) + 1, np.int64)
    np.add.at(counts, block.tokens, 1)
    ids_by_frequency = np.argsort(-counts, kind="stable")
    remaining = np.argsort(ids_by_frequency).astype(np.uint32)[block.tokens]
    sections = [
        ids_by_frequency[: np.count_nonzero(counts)],
        block.doc_ids.fill_null(0).to_numpy(),
        block.doc_ids.is_null().to_numpy(zero_copy_only=False),
        np.cumsum(block.lengths),
    ]
    for bits in CHUNK_BITS:
        has_next_chunk = remaining >= 1 << bits
        bitmap = np.packbits(has_next_chunk, bitorder="little")
        directory = lengths_to_offsets(np.bitwise_count(bitmap))[:-1:_RANK_BLOCK_SIZE]
        sections += [_pack_bits(remaining.astype(np.uint8), bits), bitmap, directory]
        remaining = remaining[has_next_chunk] >> bits
    buffers = [
        section.astype(dtype).tobytes()
        for section, dtype in zip(sections, _SECTIONS.values(), strict=True)
    ]
    return b"".join([_HEADER.pack(MAGIC, *map(len, buffers)), *buffers])


class TokenFileReader:
    """Random-access reader for an open token file. Only the header is read on construction."""

    def __init__(self, file: pa.NativeFile) -> None:
        magic, *sizes = _HEADER.unpack(
            file.read_at(_HEADER.size, 0).ljust(_HEADER.size, b"\0")
        )
        if magic != MAGIC or _HEADER.size + sum(sizes) != file.size():
            raise ValueError("not a whole token file")
        self._file = file
        self._places = dict(
            zip(
                _SECTIONS,
                zip((_HEADER.size + lengths_to_offsets(sizes)).tolist(), sizes),
            )
        )

    def __len__(self) -> int:
        return self._places["chunks 0"][1]

    def __getitem__(self, position: int) -> int:
        """Return the token id at ``position``, reading only a few bytes from each level it uses."""
        if not 0 <= position < len(self):
            raise IndexError(position)
        rank = shift = 0
        for level, bits in enumerate(CHUNK_BITS):
            byte, offset = divmod(position * bits, 8)
            rank |= (int(self._read(f"chunks {level}", byte, 1)[0]) >> offset) % (
                1 << bits
            ) << shift
            block, bit = divmod(position, 8 * _RANK_BLOCK_SIZE)
            flags = int.from_bytes(
                self._read(
                    f"bitmap {level}", block * _RANK_BLOCK_SIZE, bit // 8 + 1
                ).tobytes(),
                "little",
            )
            if not flags >> bit & 1:
                break
            position = (
                int(self._read(f"directory {level}", block, 1)[0])
                + (flags % (1 << bit)).bit_count()
            )
            shift += bits
        return int(self._read("ids", rank, 1)[0])

    def read_all(self) -> TokenBlock:
        """Read all documents, decoding one level at a time."""
        doc_ids = pa.array(
            self._read("doc_ids"), mask=self._read("unnamed").astype(bool)
        )
        lengths = np.diff(self._read("ends"), prepend=0)
        return TokenBlock(
            doc_ids, lengths, self._read("ids")[self._values(0, len(self))]
        )

    def _values(self, level: int, count: int) -> np.ndarray:
        values = _unpack_bits(self._read(f"chunks {level}"), CHUNK_BITS[level])[
            :count
        ].astype(np.uint32)
        continuation_indices = np.flatnonzero(
            np.unpackbits(self._read(f"bitmap {level}"), bitorder="little").view(bool)
        )
        if len(continuation_indices):
            values[continuation_indices] |= (
                self._values(level + 1, len(continuation_indices)) << CHUNK_BITS[level]
            )
        return values

    def _read(
        self, section: str, start: int = 0, count: int | None = None
    ) -> np.ndarray:
        (offset, size), dtype = self._places[section], np.dtype(_SECTIONS[section])
        size = size if count is None else count * dtype.itemsize
        return np.frombuffer(
            self._file.read_at(size, offset + start * dtype.itemsize) if size else b"",
            dtype,
        )


def _pack_bits(chunks: np.ndarray, bits: int) -> np.ndarray:
    """Pack the low ``bits`` of each value into bytes, with ``8 // bits`` values per byte."""
    per_byte = 8 // bits
    padded = np.pad(chunks & (1 << bits) - 1, (0, -len(chunks) % per_byte))
    return np.bitwise_or.reduce(
        [padded[slot::per_byte] << slot * bits for slot in range(per_byte)]
    )


def _unpack_bits(packed: np.ndarray, bits: int) -> np.ndarray:
    return np.column_stack(
        [packed >> shift & (1 << bits) - 1 for shift in range(0, 8, bits)]
    ).ravel()
