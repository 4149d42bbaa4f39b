"""Store a tokenized corpus as directly addressable code (DAC) files, with an index of their start positions."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepstep.llm import dac
from keepstep.llm.encoding import Encoder
from keepstep.llm.files import create_output_dir, create_file, open_file, part_file_name
from keepstep.llm.frames import running_total, shuffle_partitions
from keepstep.llm.scratch import Scratch
from keepstep.llm.shipping import ship_library
from keepstep.llm.words import rechunk_batches, lengths_to_offsets, run_start_mask
from keepstep.sources.small_files import qualify_path

_INDEX_DIR = "index"
_INDEX_SCHEMA = "file string, n_tokens bigint, start bigint"

# Positions are matched to files with an equi-join on buckets of this many tokens.
_POSITION_BUCKET_SIZE = 1 << 20


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    encoder: Encoder,
    eos_id: int,
    tokens_per_file: int = 1 << 22,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id`` and write the tokens to a new ``output_dir`` in ``doc_id`` order.

    Returns the index, with each ``file``, its ``n_tokens`` and its first token's position as ``start``.
    The index is written last, so its presence marks the output as complete. Documents never span files.

    Each row is one document, and null text is treated as empty. Rows with duplicate IDs are ordered by text,
    and null IDs sort first. Other columns are ignored. Empty input produces an empty index.
    """
    spark = docs_df.sparkSession
    output_dir = create_output_dir(spark, output_dir)
    ship_library(spark)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core, so the tokenizer's default of one thread per host core would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        chunks = _encode_file_chunks(
            batches, broadcast_encoder.value, eos_id, tokens_per_file
        )
        for file_number, file_chunks in groupby(chunks, lambda chunk: chunk[0]):
            yield _write_file(
                output_dir,
                part_file_name(file_number, ".dac"),
                _concat_chunks(file_chunks),
            )

    texts_df = docs_df.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    with Scratch(spark) as scratch:
        files_df = scratch.store(
            sorted_df.mapInArrow(write_partition, "file string, n_tokens bigint")
        )
        cumulative_df = running_total(scratch, files_df, ["file"], F.col("n_tokens"))
        cumulative_df.selectExpr(
            "file", "n_tokens", "total - n_tokens AS start"
        ).write.parquet(f"{output_dir}/{_INDEX_DIR}")
    return _read_index(spark, output_dir).drop("address")


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` position, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index_entry in (row for batch in batches for row in batch.to_pylist()):
            with open_file(index_entry["address"]) as file:
                block = dac.TokenFileReader(file).read_all()
            offsets = lengths_to_offsets(block.lengths)
            buffers = [
                None,
                pa.py_buffer((4 * offsets).astype(np.int32)),
                pa.py_buffer(block.tokens),
            ]
            token_ids = pa.Array.from_buffers(pa.binary(), len(block.lengths), buffers)
            columns = [
                block.doc_ids,
                index_entry["start"] + offsets[:-1],
                block.lengths,
                token_ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    ship_library(spark)
    index_df = _read_index(spark, corpus_dir).repartition(
        shuffle_partitions(spark), "file"
    )
    return index_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def lookup_tokens(positions_df: DataFrame, corpus_dir: str) -> DataFrame:
    """Look up the ``token_id`` at each distinct in-range ``position`` without decoding entire files."""

    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids = []
            for path, rows in groupby(batch.to_pylist(), lambda row: row["address"]):
                with open_file(path) as file:
                    reader = dac.TokenFileReader(file)
                    token_ids += [
                        reader[row["position"] - row["start"]] for row in rows
                    ]
            yield pa.record_batch(
                {
                    "position": batch["position"],
                    "token_id": pa.array(token_ids, pa.int64()),
                }
            )

    ship_library(positions_df.sparkSession)
    buckets_expr = f"explode(sequence(start DIV {_POSITION_BUCKET_SIZE}, (start + n_tokens - 1) DIV {_POSITION_BUCKET_SIZE})) AS stretch"
    file_buckets_df = _read_index(positions_df.sparkSession, corpus_dir).selectExpr(
        "*", buckets_expr
    )
    distinct_positions_df = positions_df.select(
        F.col("position").cast("bigint")
    ).distinct()
    joined_df = distinct_positions_df.withColumn(
        "stretch", F.expr(f"position DIV {_POSITION_BUCKET_SIZE}")
    ).join(file_buckets_df, "stretch")
    in_range_df = joined_df.filter(
        "position >= start AND position < start + n_tokens"
    ).select("position", "address", "start")
    return in_range_df.sortWithinPartitions("position").mapInArrow(
        lookup_partition, "position bigint, token_id bigint"
    )


def _concat_chunks(
    chunks: Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]],
) -> dac.TokenBlock:
    _, doc_ids, lengths, tokens = zip(*chunks)
    return dac.TokenBlock(
        pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(tokens)
    )


def _write_file(
    output_dir: str, file_name: str, block: dac.TokenBlock
) -> pa.RecordBatch:
    """Write one file and return its index row. Its tokens are freed before the next file is buffered."""
    # Arrow's pool would otherwise retain the memory used to split the texts, which the DAC encoder can't reuse.
    pa.default_memory_pool().release_unused()
    with create_file(output_dir, file_name) as stream:
        stream.write(dac.encode(block))
    return pa.record_batch({"file": [file_name], "n_tokens": [len(block.tokens)]})


def _read_index(spark: SparkSession, corpus_dir: str) -> DataFrame:
    qualified_dir = qualify_path(spark, corpus_dir)
    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{qualified_dir}/{_INDEX_DIR}")
    return index_df.withColumn("address", F.concat(F.lit(f"{qualified_dir}/"), "file"))


def _encode_file_chunks(
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    eos_id: int,
    tokens_per_file: int,
) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Yield (file number, document IDs, lengths, tokens) chunks. File numbers are independent of batch size."""
    token_offset = 0
    for batch in rechunk_batches(batches):
        token_ids, offsets = encoder.encode(batch["text"])
        tokens = np.insert(token_ids, offsets[1:], eos_id)
        offsets = offsets + np.arange(len(offsets))
        file_numbers = (token_offset + offsets[:-1]) // tokens_per_file
        boundaries = [
            *np.flatnonzero(run_start_mask(file_numbers)).tolist(),
            len(batch),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            chunk_offsets = offsets[start : end + 1]
            doc_ids = batch["doc_id"].take(np.arange(start, end))
            yield int(file_numbers[start]), doc_ids, np.diff(chunk_offsets), tokens[
                chunk_offsets[0] : chunk_offsets[-1]
            ]
        token_offset += len(tokens)
