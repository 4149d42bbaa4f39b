"""Read and write web pages as Zstandard-compressed WARC archives, with payload deduplication."""

from __future__ import annotations

import hashlib
import io
import re
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keepstep.llm import warc_format
from keepstep.llm.files import create_output_dir, create_file, open_file, part_file_name
from keepstep.llm.frames import bounded_sample, deduplicate_by_id
from keepstep.llm.scratch import Scratch
from keepstep.llm.shipping import ship_library
from keepstep.llm.words import CHUNK_BYTES, iter_chunk_slices

SUFFIX = ".warc.zst"
RECORD_TYPE = (
    "archive string, offset bigint, fault string, record_type string, page_id bigint, refers_to bigint, url string, "
    "payload_bytes bigint, payload_digest string, payload binary, headers map<string, string>"
)

# Dictionary training limits. Only the head and tail of a page are sampled, as they hold the shared boilerplate.
_DICTIONARY_BYTES = 64 << 10
_SAMPLE_RECORDS = 1_000
_SAMPLE_END_BYTES = 2 << 10

_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\ncontent-length: *(\d{1,18})", re.IGNORECASE)
_PAGE_ID_PATTERN = re.compile(r"-?\d{1,19}")


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 16 << 20,
) -> DataFrame:
    """Write one record per page to a new ``output_dir`` and return each ``archive`` with its ``n_records``.

    The payload is the full ``html`` as UTF-8, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` gets a response record and the rest get revisit
    records. A null ``url`` becomes ``about:blank``. For duplicate IDs, the row with the greatest ``html`` is kept.
    A page with a null ID is always a response. Other columns are ignored, and empty input produces no archives.
    """
    spark = pages_df.sparkSession
    output_dir = create_output_dir(spark, output_dir)
    ship_library(spark)
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    pages_df = deduplicate_by_id(
        pages_df.select(F.col("page_id").cast("bigint"), "url", "html"),
        "page_id",
        "html",
    )
    payloads_df = pages_df.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    dictionary = _train_dictionary(payloads_df, warc_date)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compression_dict = (
            zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        )
        compressor = zstandard.ZstdCompressor(
            dict_data=compression_dict, write_checksum=True
        )
        rows = (
            row
            for batch in batches
            for chunk in iter_chunk_slices(batch["payload"])
            for row in batch[chunk].to_pylist()
        )
        frames = (
            compressor.compress(_format_page_record(warc_date, **row)) for row in rows
        )
        for file_index, first_frame in zip(count(), frames):
            file_name = part_file_name(file_index, SUFFIX)
            n_records = 0
            with create_file(output_dir, file_name) as stream:
                stream.write(warc_format.build_dictionary_frame(dictionary))
                for frame in chain([first_frame], frames):
                    stream.write(frame)
                    n_records += 1
                    if stream.tell() >= archive_bytes:
                        break
            yield pa.record_batch({"archive": [file_name], "n_records": [n_records]})

    with Scratch(spark) as scratch:
        hashed_df = payloads_df.withColumn("digest", F.sha2("payload", 256))
        by_digest = hashed_df.where(F.length("payload") >= min_revisit_bytes).groupBy(
            "digest"
        )
        duplicates_df = scratch.store(
            by_digest.agg(
                F.min("page_id").alias("first"), F.count("*").alias("n")
            ).where("n > 1")
        )
        refers_to = F.when(F.col("page_id") > F.col("first"), F.col("first")).alias(
            "refers_to"
        )
        records_df = hashed_df.join(duplicates_df, "digest", "left").select(
            *hashed_df.columns, refers_to
        )
        # Sort deterministically so that a retried task splits its archives at the same records.
        sorted_df = records_df.sortWithinPartitions("page_id", "digest")
        return scratch.result(
            sorted_df.mapInArrow(write_partition, "archive string, n_records bigint")
        )


def read_archives(
    spark: SparkSession, path: str, *, strict: bool = True, whole_bytes: int = 32 << 20
) -> DataFrame:
    """Read the records of all ``.warc.zst`` files at ``path`` into a DataFrame with schema ``RECORD_TYPE``.

    ``payload`` is the block without its HTTP header, and ``payload_digest`` is its SHA-256 in hex. A revisit record
    has no payload but reports the length and digest of the original. A corrupt frame or a record with invalid
    headers, length or digest fails the read if ``strict``, and otherwise produces a row with the error in ``fault``.

    Archives of up to ``whole_bytes`` are loaded in full by Spark; larger ones are streamed one record at a time.
    """
    ship_library(spark)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_TYPE))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive_path, record in _iter_records(batches):
            row = _record_to_row(record)
            if strict and row["fault"]:
                raise warc_format.WarcError(
                    f"{archive_path} at byte {record.offset}: {row['fault']}"
                )
            rows.append({"archive": archive_path, "offset": record.offset, **row})
            buffered_bytes += len(record.block) + 1024
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files_df = spark.read.load(path, "binaryFile", pathGlobFilter=f"*{SUFFIX}")
    small_files_df = files_df.where(F.col("length") <= whole_bytes).select(
        "path", "content"
    )
    large_files_df = files_df.where(F.col("length") > whole_bytes).select(
        "path", F.lit(None).cast("binary")
    )
    return small_files_df.union(large_files_df).mapInArrow(read_partition, RECORD_TYPE)


def _format_page_record(
    warc_date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    refers_to: int | None,
) -> bytes:
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _make_record_id(warc_date, page_id, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if refers_to is None:
        return warc_format.format_record(headers, http_header.encode() + payload)
    headers["WARC-Profile"] = (
        "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    )
    headers["WARC-Refers-To"] = _make_record_id(warc_date, refers_to, digest)
    headers["Refers-To-Page-ID"] = refers_to
    return warc_format.format_record(headers, http_header.encode())


def _make_record_id(warc_date: str, page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_date}/{page_id}/{digest}').urn}>"


def _train_dictionary(payloads_df: DataFrame, warc_date: str) -> bytes:
    """Train a compression dictionary on a sample of ``payloads_df``. Return empty bytes if the sample is too small."""
    n_bytes = _SAMPLE_END_BYTES
    head_and_tail = F.concat(
        F.substring("payload", 1, n_bytes), F.substring("payload", -n_bytes, n_bytes)
    )
    truncated_df = payloads_df.withColumn(
        "payload",
        F.when(F.length("payload") > 2 * n_bytes, head_and_tail).otherwise(
            F.col("payload")
        ),
    )
    sample_df = bounded_sample(
        truncated_df, _SAMPLE_RECORDS, "page_id", "url"
    ).withColumn("digest", F.sha2("payload", 256))
    records = sorted(
        _format_page_record(warc_date, refers_to=None, **row)
        for row in sample_df.toArrow().to_pylist()
    )
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, records, k=512, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _iter_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, warc_format.Record]]:
    for batch in batches:
        for archive_path, content in zip(batch["path"].to_pylist(), batch["content"]):
            file = (
                pa.BufferReader(content.as_buffer())
                if content.is_valid
                else open_file(archive_path)
            )
            with io.BufferedReader(file, 1 << 20) as stream:
                yield from (
                    (archive_path, record)
                    for record in warc_format.read_archive(stream)
                )


def _record_to_row(record: warc_format.Record) -> dict[str, Any]:
    if record.fault:
        return {"fault": record.fault}
    headers = record.headers
    http_header = b""
    payload = record.block
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = record.block.partition(b"\r\n\r\n")
    algorithm, declared_digest = warc_format.parse_digest(
        headers.get("warc-payload-digest", "")
    )
    if headers["warc-type"] == "revisit":
        length_match = _CONTENT_LENGTH_PATTERN.search(http_header)
        size = length_match and int(length_match[1])
        digest = declared_digest if algorithm == "sha256" else None
        payload = None
    else:
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
        if algorithm == "sha256" and declared_digest != digest:
            return {"fault": "wrong payload digest"}
    return {
        "fault": None,
        "record_type": headers["warc-type"],
        "page_id": _parse_page_id(headers.get("page-id", "")),
        "refers_to": _parse_page_id(headers.get("refers-to-page-id", "")),
        "url": headers.get("warc-target-uri"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
        "headers": headers,
    }


def _parse_page_id(text: str) -> int | None:
    return (
        int(text)
        if _PAGE_ID_PATTERN.fullmatch(text) and -(1 << 63) <= int(text) < 1 << 63
        else None
    )
