"""The Zstandard WARC (ISO 28500) format: a dictionary in a leading skippable frame, then one frame per record."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

import zstandard

# A frame is skippable if its magic number differs from this one only in the low four bits.
DICTIONARY_MAGIC = 0x184D2A5D

_SKIPPABLE_FRAME_HEADER = struct.Struct("<II")
_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_HEADER_FIELD_PATTERN = re.compile(r"([!-9;-~]+):(.*)", re.DOTALL)
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 8 << 10


class WarcError(ValueError):
    """Raised when a record or frame is malformed."""


@dataclass(frozen=True)
class Record:
    """The record at ``offset``: its ``headers`` (keyed by lowercase name) and ``block``, or an error in ``fault``."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""
    fault: str | None = None


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the leading skippable frame that stores ``dictionary``. Return empty bytes for an empty dictionary."""
    compressed = zstandard.compress(dictionary)
    return (
        _SKIPPABLE_FRAME_HEADER.pack(DICTIONARY_MAGIC, len(compressed)) + compressed
        if dictionary
        else b""
    )


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting ``None`` headers and adding the length and digest of ``block``."""
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    lines = [
        _SUPPORTED_VERSIONS[-1],
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(("\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE))


def parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Parse exactly one record into headers and block, validating its version, fields, length and block digest."""
    raw_header, separator, body = content.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")
    ).split("\r\n")
    if version not in _SUPPORTED_VERSIONS:
        raise WarcError("unknown version")
    field_matches = [_HEADER_FIELD_PATTERN.fullmatch(line) for line in lines]
    if not separator or not all(field_matches):
        raise WarcError("malformed header")
    headers = {match[1].lower(): match[2].strip() for match in field_matches}
    if missing := [name for name in _REQUIRED_HEADERS if not headers.get(name)]:
        raise WarcError(f"missing {missing[0]}")

    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body) or not re.fullmatch(
        r"\d{1,18}", headers["content-length"]
    ):
        raise WarcError("wrong length")
    if int(headers["content-length"]) != len(block):
        raise WarcError("wrong length")
    algorithm, declared_digest = parse_digest(headers.get("warc-block-digest", ""))
    if (
        algorithm in ("sha1", "sha256")
        and hashlib.new(algorithm, block).hexdigest() != declared_digest
    ):
        raise WarcError("wrong block digest")
    return headers, block


def parse_digest(labelled_digest: str) -> tuple[str, str]:
    """Parse a hex or Base32 digest such as ``sha1:...`` into its algorithm and lowercase hex value."""
    algorithm, _, value = labelled_digest.partition(":")
    if (
        len(value) in (32, 56)
        and re.fullmatch("[A-Z2-7]{32}|[A-Z2-7]{52}====", value)
        and algorithm.lower() != "md5"
    ):
        value = base64.b32decode(value).hex()
    return algorithm.lower(), value.lower()


def read_archive(stream: BinaryIO) -> Iterator[Record]:
    """Stream records from a seekable archive one at a time. After a corrupt frame, resume at the next frame."""
    decompressor = zstandard.ZstdDecompressor()
    while prefix := stream.read(_SKIPPABLE_FRAME_HEADER.size):
        offset = stream.tell() - len(prefix)
        magic, length = _SKIPPABLE_FRAME_HEADER.unpack(
            prefix.ljust(_SKIPPABLE_FRAME_HEADER.size, b"\xff")
        )
        try:
            if magic >> 4 != DICTIONARY_MAGIC >> 4:
                yield Record(
                    offset, *parse_record(_read_frame(stream, prefix, decompressor))
                )
            elif len(content := stream.read(length)) < length:
                raise WarcError("truncated frame")
            elif magic == DICTIONARY_MAGIC:
                decompressor = _create_decompressor(content)
        except WarcError as error:
            yield Record(offset, fault=str(error))
        except zstandard.ZstdError:
            yield Record(offset, fault="damaged frame")
            _seek_frame(stream, offset + 1)


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def _read_frame(
    stream: BinaryIO, prefix: bytes, decompressor: zstandard.ZstdDecompressor
) -> bytes:
    """Decompress the frame that begins with ``prefix``, leaving the stream positioned just after the frame."""
    decoder = decompressor.decompressobj()
    parts = [decoder.decompress(prefix)]
    while not decoder.eof:
        if not (chunk := stream.read(_READ_BYTES)):
            raise zstandard.ZstdError("the frame doesn't end")
        parts.append(decoder.decompress(chunk))
    stream.seek(-len(decoder.unused_data), io.SEEK_CUR)
    return b"".join(parts)


def _seek_frame(stream: BinaryIO, offset: int) -> None:
    """Seek to the first frame that starts at or after ``offset``, or to EOF if there is none."""
    stream.seek(offset)
    window = b""
    while chunk := stream.read(_READ_BYTES):
        window = window[1 - len(zstandard.FRAME_HEADER) :] + chunk
        if (index := window.find(zstandard.FRAME_HEADER)) >= 0:
            stream.seek(index - len(window), io.SEEK_CUR)
            return
