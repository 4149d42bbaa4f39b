"""Cross-document line deduplication using only built-in Spark functions.

Only line hashes are sorted, never the text. The output is a compressed keep bitmap per document, which
can be stored alongside the corpus and applied at read time.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepstep.llm.frames import deduplicate_by_id, shuffle_partitions
from keepstep.llm.scratch import Scratch

WORD_BITS = 64

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def split_lines(text: Column | str) -> Column:
    """Split the text on line feeds. Null or empty text yields a single empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return the dropped line count (``n_dropped``) and the ``keep`` bitmap for each ``doc_id``.

    Lines are normalised by trimming ASCII whitespace and lower-casing A-Z, then compared by two 64-bit hashes.
    A normalised line of at least ``min_length`` code points that appears in ``min_documents`` or more documents
    is kept only in the document with the largest id, which retains all of its occurrences.

    ``keep`` maps a word index w to a 64-bit mask, in which bit b is set if line 64 * w + b is kept. All-ones words
    are omitted, so a document with no dropped lines, such as a null or empty one, has an empty map.
    For duplicate ids, the row with the greatest text is used. Rows with a null id are excluded.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text").filter("doc_id IS NOT NULL"))
    with Scratch(docs.sparkSession) as scratch:
        # Materialise so that sampling the range partition bounds doesn't split every text a second time.
        lines = scratch.store(_hash_lines(docs, min_length))
        duplicates = _find_duplicate_lines(lines, min_documents)
        bit_mask = F.expr(f"shiftleft(1L, position % {WORD_BITS})")
        words = duplicates.groupBy(
            "doc_id", F.expr(f"int(position DIV {WORD_BITS})").alias("word")
        ).agg(F.bitwise_not(F.bit_or(bit_mask)).alias("bits"), F.count("*").alias("n"))
        keep = F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("word", "bits")))
        )
        bitmaps = scratch.result(
            words.groupBy("doc_id").agg(
                F.sum("n").alias("n_dropped"), keep.alias("keep")
            )
        )
    return (
        docs.select("doc_id")
        .join(bitmaps, "doc_id", "left")
        .withColumns(_fill_bitmap_defaults())
    )


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by id and join in ``n_dropped`` and ``keep``, replacing any columns with those names.

    Documents without a bitmap, such as those with a null id, keep all their lines.
    """
    nonempty_bitmaps = bitmaps.filter("n_dropped > 0")
    return (
        deduplicate_by_id(docs)
        .drop("n_dropped", "keep")
        .join(nonempty_bitmaps, "doc_id", "left")
        .withColumns(_fill_bitmap_defaults())
    )


def apply_keep_bitmap(
    text: Column | str = "text", keep: Column | str = "keep"
) -> Column:
    """Return the lines of ``text`` selected by the ``keep`` bitmap, joined by line feeds. Runs in linear time."""

    def get_unset_positions(word: Column) -> Column:
        positions = F.sequence(word.key * WORD_BITS, (word.key + 1) * WORD_BITS - 1)
        return F.filter(
            positions, lambda position: F.bit_get(word.value, position % WORD_BITS) == 0
        )

    def join_kept_lines(lines: Column) -> Column:
        dropped_positions = F.flatten(
            F.transform(F.map_entries(keep), get_unset_positions)
        )
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
        )
        return F.array_join(
            F.transform(kept_positions, lambda position: F.get(lines, position)), "\n"
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per kept line.
    filtered_text = F.transform(F.array(split_lines(text)), join_kept_lines)[0]
    return F.when(F.size(keep) > 0, filtered_text).otherwise(
        F.coalesce(text, F.lit(""))
    )


def _fill_bitmap_defaults() -> dict[str, Column]:
    empty_bitmap = F.create_map().cast("map<int, bigint>")
    return {
        "n_dropped": F.coalesce("n_dropped", F.lit(0)),
        "keep": F.coalesce("keep", empty_bitmap),
    }


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    lines = docs.select(
        "doc_id", F.posexplode(split_lines("text")).alias("position", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(_WHITE_SPACE))).filter(
        F.length("line") >= min_length
    )
    normalised = trimmed.withColumn(
        "key", F.translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    hashes = F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low")
    return normalised.select(*hashes, "doc_id", "position")


def _find_duplicate_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return lines whose key appears in at least ``min_documents`` documents, excluding the top-ranked document.

    Keys can be heavily skewed (one may appear in a third of all documents), so they are first salted with
    ``stripe`` and ranked per stripe. Only the top documents of each stripe are re-ranked under the unsalted
    key. The rest are already known to be duplicates and remain salted.
    """
    n_stripes = 4 * shuffle_partitions(lines.sparkSession)
    salted = _rank_documents(
        lines.withColumn("stripe", F.pmod(F.hash("doc_id"), F.lit(n_stripes)))
    )
    reranked = _rank_documents(
        salted.withColumn(
            "stripe", F.when(F.col("rank") > min_documents, F.col("stripe"))
        )
    )
    with_counts = reranked.withColumn(
        "n_documents", F.max("rank").over(Window.partitionBy("high", "low", "stripe"))
    )
    is_duplicate = (F.col("rank") > 1) & (F.col("n_documents") >= min_documents)
    return with_counts.filter(F.col("stripe").isNotNull() | is_duplicate).select(
        "doc_id", "position"
    )


def _rank_documents(lines: DataFrame) -> DataFrame:
    """Range-partition by hash and stripe, sort by document and position, and dense-rank documents by descending id."""
    keys = ["high", "low", "stripe"]
    doc_order = F.desc("doc_id")
    sorted_lines = (
        lines.drop("rank")
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys, doc_order, "position")
    )
    return sorted_lines.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy(*keys).orderBy(doc_order))
    )
