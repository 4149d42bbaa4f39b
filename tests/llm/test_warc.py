"""Tests for exact WARC round trips and for reading hand-built or deliberately corrupted archives."""

import base64
import hashlib
import io
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from keepstep.llm import warc_format
from keepstep.llm.warc import read_archives, write_archives
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text
from tests.support import as_multiset

DDL = "page_id bigint, url string, html string"
RECORD_HEADER = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:made-up>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\n"
VALID_RECORD = (
    RECORD_HEADER + b"content-length: 5\r\nNote: two\r\n  lines\r\n\r\nhello\r\n\r\n"
)


def faults(archive):
    return [record.fault for record in warc_format.read_archive(io.BytesIO(archive))]


@pytest.mark.parametrize("whole_bytes", [1 << 20, 0], ids=["fetched", "streamed"])
def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, tmp_path, whole_bytes
):
    texts = [
        f"<html><body>{generate_text(seed, 80)}</body></html>" for seed in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        *["é" * 50] * 30,
        *["x" * 99] * 2,
        generate_text(1, 200_000),
        VALID_RECORD.decode(),
    ]
    rows = [
        (page_id, f"https://example.com/{page_id}", text)
        for page_id, text in enumerate(texts)
    ]
    output_dir = tmp_path / "odd name%20"
    manifest_df = write_archives(
        make_df(spark, rows, DDL), str(output_dir), archive_bytes=20_000
    )

    expected = []
    for page_id, url, text in rows:
        payload = (text or "").encode()
        original_id = (
            texts.index(text)
            if len(payload) >= 100 and texts.index(text) < page_id
            else None
        )
        type_and_payload = (
            ("response", payload) if original_id is None else ("revisit", None)
        )
        expected.append(
            (
                page_id,
                url,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                original_id,
                *type_and_payload,
            )
        )
    columns = (
        "page_id",
        "url",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "record_type",
        "payload",
    )
    assert as_multiset(
        read_archives(spark, str(output_dir), whole_bytes=whole_bytes).select(*columns)
    ) == as_multiset(expected)

    assert (
        sum(row.n_records for row in manifest_df.collect()) == len(rows)
        and manifest_df.count() > 3
    )
    content = (output_dir / manifest_df.first().archive).read_bytes()
    magic, length = struct.unpack_from("<II", content)
    assert (
        magic == 0x184D2A5D
        and zstandard.get_frame_parameters(content[8 + length :]).dict_id
    )


def test_handles_edge_case_ids_and_urls(spark, tmp_path):
    shared_html = "s" * 100
    rows = [
        (1, None, shared_html),
        (1, None, shared_html),
        (-2, "http://a/\r\nWARC-Type: é", "b"),
        (-2, "", "a"),
        (None, "", shared_html),
    ]
    write_archives(make_df(spark, rows, DDL), str(tmp_path))
    assert as_multiset(
        read_archives(spark, str(tmp_path)).select("page_id", "url", "payload")
    ) == as_multiset(
        [
            (1, "about:blank", shared_html.encode()),
            (-2, "http://a/%0D%0AWARC-Type:%20%C3%A9", b"b"),
            (None, "about:blank", shared_html.encode()),
        ]
    )


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_archives(make_df(spark, [], DDL), str(tmp_path)).collect() == []
    assert read_archives(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("packed", [False, True], ids=["plain", "compressed"])
def test_reads_zstd_dictionary_from_leading_frame(packed):
    dictionary = zstandard.train_dictionary(
        2_000, [VALID_RECORD + generate_text(seed, 20).encode() for seed in range(200)]
    )
    dict_bytes = (
        zstandard.compress(dictionary.as_bytes()) if packed else dictionary.as_bytes()
    )
    record_frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(VALID_RECORD)
    extension_frame = b"\x50\x2a\x4d\x18\x01\0\0\0x"
    archive = (
        struct.pack("<II", 0x184D2A5D, len(dict_bytes))
        + dict_bytes
        + record_frame
        + extension_frame
        + record_frame
    )

    actual = [
        (record.headers["note"], record.block)
        for record in warc_format.read_archive(io.BytesIO(archive))
    ]
    assert actual == [("two lines", b"hello")] * 2
    assert faults(record_frame) == ["damaged frame"]


@pytest.mark.parametrize(
    "old, new, fault",
    [
        (b"WARC/1.0", b"WARC/9.9", "unknown version"),
        (b"Note: two", b"Note two", "malformed header"),
        (b"WARC-Date", b"Other-Date", "missing warc-date"),
        (b"length: 5", b"length: 4", "wrong length"),
        (b"length: 5", b"length: +5", "wrong length"),
        (b"hello\r\n\r\n", b"hello", "wrong length"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + VALID_RECORD, "wrong length"),
        (
            b"Note",
            b"WARC-Block-Digest: sha1:" + b"A" * 32 + b"\r\nNote",
            "wrong block digest",
        ),
        (
            b"Note",
            b"WARC-Block-Digest: sha1:"
            + base64.b32encode(hashlib.sha1(b"hello").digest())
            + b"\r\nNote",
            None,
        ),
    ],
)
def test_validates_record_without_affecting_adjacent_records(old, new, fault):
    assert faults(
        b"".join(
            map(
                zstandard.compress,
                [VALID_RECORD, VALID_RECORD.replace(old, new), VALID_RECORD],
            )
        )
    ) == [None, fault, None]


def test_corruption_raises_in_strict_mode_and_is_reported_in_lenient_mode(
    spark, tmp_path
):
    valid_frame = zstandard.ZstdCompressor(write_checksum=True).compress(VALID_RECORD)
    bad_digest_frame = zstandard.compress(
        VALID_RECORD.replace(b"Note", b"WARC-Payload-Digest: sha256:00\r\nNote")
    )
    (tmp_path / "a.warc.zst").write_bytes(
        valid_frame[:-1]
        + b"?"
        + valid_frame
        + b"noise"
        + bad_digest_frame
        + valid_frame[:20]
    )

    actual = [
        row.fault
        for row in read_archives(spark, str(tmp_path), strict=False)
        .orderBy("offset")
        .collect()
    ]
    assert actual == [
        "damaged frame",
        None,
        "damaged frame",
        "wrong payload digest",
        "damaged frame",
    ]
    with pytest.raises(PythonException, match="at byte 0: damaged frame"):
        read_archives(spark, str(tmp_path)).collect()
