"""Detect and remove benchmark contamination in training documents.

Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. Each document's words are
streamed through a suffix automaton built from the benchmark items, so the search never shuffles the corpus.
A benchmark too large for one automaton is split into blocks, and the corpus is scanned once per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepstep.llm.frames import broadcast_if_small, document_key
from keepstep.llm.scratch import Scratch
from keepstep.llm.suffix_automaton import SuffixAutomaton
from keepstep.llm.words import WITHOUT_PUNCTUATION, TokenizedTexts, make_text_udf

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_LEAK_TYPE = "struct<n_words: bigint, longest_match: bigint, spans: array<struct<start: int, end: int>>, items: array<string>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


@dataclass(frozen=True)
class LeakThresholds:
    """A match counts as a leak if it has at least ``words`` words or covers ``item_percent`` of its item's words.

    Each automaton is built from about ``block_bytes`` of item text, which bounds broadcast size and task memory.
    """

    words: int = 10
    item_percent: int = 100
    block_bytes: int = 1 << 20

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.item_percent <= 100:
            raise ValueError(
                f"words must be positive and item_percent from 1 to 100: {self}"
            )

    def window(self, n_words: int) -> int:
        """Return the minimum number of consecutive words that counts as a leak for an item of ``n_words``."""
        return min(self.words, (n_words * self.item_percent + 99) // 100)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, thresholds: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Find leaks of ``benchmark`` (``item_id``, ``text``) in the full text of each document in ``docs``.

    Each output row has ``doc_id``, ``n_words``, the merged ``spans`` of leaked words (zero-based ``start``, exclusive
    ``end``), their total word count ``n_hit``, the ``longest_match`` that counts as a leak, and the sorted ids of
    the matched ``items``.

    Null text has no words, and an item without words matches nothing. Items with a null id are matched but
    not listed; duplicate item ids are listed once. Documents are deduplicated on id and text, including
    those with a null id. Other columns are ignored. Either input may be empty.
    """
    return (
        _collect_leaks_per_document(docs, _build_match_exprs(benchmark, thresholds))
        .select("key.doc_id", "*")
        .drop("key")
    )


def remove_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    max_leak_ratio: float = 0.5,
) -> DataFrame:
    """Remove the spans reported by ``find_leaks`` from ``docs``, keeping all columns. Clean rows are unchanged.

    A document is dropped if more than ``max_leak_ratio`` of its words are leaked, or if the words around a removed
    span form a new leak, so the result contains no leaks. If present, ``n_chars`` is recomputed for modified rows.
    """
    match_exprs = _build_match_exprs(benchmark, thresholds)
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    with Scratch(docs.sparkSession) as scratch:
        leaks = scratch.result(
            _collect_leaks_per_document(docs, match_exprs).filter("n_hit > 0")
        )
        leak_keys = broadcast_if_small(leaks.select("key"))
        removable_leaks = leaks.filter(
            F.col("n_hit") <= max_leak_ratio * F.col("n_words")
        )
        docs_to_trim = keyed_docs.join(leak_keys, "key", "left_semi").join(
            removable_leaks, "key"
        )
        trimmed_row = F.col("row").withField(
            "text", _remove_spans(F.col("row.text"), F.col("spans"))
        )
        trimmed = scratch.store(
            docs_to_trim.select(trimmed_row.alias("row")).select("row.*")
        )
        if "n_chars" in trimmed.columns:
            trimmed = trimmed.withColumn(
                "n_chars", F.length("text").cast(trimmed.schema["n_chars"].dataType)
            )
        new_leak_keys = (
            _collect_leaks_per_document(trimmed, match_exprs)
            .filter("n_hit > 0")
            .select("key")
        )
        cleaned = trimmed.select(
            document_key().alias("key"), F.struct("*").alias("row")
        ).join(new_leak_keys, "key", "left_anti")
        return (
            keyed_docs.join(leak_keys, "key", "left_anti")
            .select("row.*")
            .union(scratch.result(cleaned.select("row.*")))
        )


class _LeakMatcher:
    """Matches texts against one block of benchmark items.

    The automaton is built lazily in each task, because the items are much smaller to broadcast.
    """

    def __init__(self, items: pa.Table, thresholds: LeakThresholds) -> None:
        words = TokenizedTexts.of(items["text"].combine_chunks(), WITHOUT_PUNCTUATION)
        self._vocabulary = words.vocabulary
        self._items = np.split(words.codes, words.offsets[1:-1])[: len(items)]
        self._item_ids = items["item_id"].to_pylist()
        self._windows = [thresholds.window(len(item)) for item in self._items]

    def build(self) -> SuffixAutomaton:
        """Build the suffix automaton for this block's items."""
        return SuffixAutomaton([item.tolist() for item in self._items], self._windows)

    def find(self, automaton: SuffixAutomaton, texts: pa.Array) -> pa.StructArray:
        """Return the leaks in each text as an array of ``_LEAK_TYPE``."""
        words = TokenizedTexts.of(texts, WITHOUT_PUNCTUATION)
        tokens = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        longest = np.zeros(len(texts), np.int64)
        spans = [[] for _ in longest]
        items = [set() for _ in longest]
        for row, run_start, run_end in self._runs(tokens, words.offsets):
            for end, window, match_length, item_indices in automaton.scan(
                tokens[run_start:run_end].tolist()
            ):
                end += run_start - int(words.offsets[row])
                start = end - window
                while spans[row] and spans[row][-1][1] >= start:
                    start = min(start, spans[row].pop()[0])
                spans[row].append((start, end))
                items[row] |= item_indices
                longest[row] = max(longest[row], match_length)
        item_ids = [
            list({self._item_ids[index] for index in item_indices} - {None})
            for item_indices in items
        ]
        columns = [
            np.diff(words.offsets),
            longest,
            pa.array(spans, _SPANS_ARROW_TYPE),
            pa.array(item_ids, pa.list_(pa.string())),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_words", "longest_match", "spans", "items"]
        )

    def _runs(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return ``(row, start, end)`` for each run of in-vocabulary words long enough to contain a leak.

        No match can span an out-of-vocabulary word.
        """
        oov_positions = np.flatnonzero(tokens < 0)
        starts = np.sort(
            np.concatenate((oov_positions + 1, offsets[:-1])), kind="stable"
        )
        ends = np.sort(np.concatenate((oov_positions, offsets[1:])), kind="stable")
        is_long_enough = ends - starts >= min(filter(None, self._windows), default=1)
        rows = np.searchsorted(offsets, starts[is_long_enough], side="right") - 1
        return zip(
            rows.tolist(),
            starts[is_long_enough].tolist(),
            ends[is_long_enough].tolist(),
        )


def _build_match_exprs(
    benchmark: DataFrame, thresholds: LeakThresholds
) -> list[Column]:
    """Build one expression per benchmark block that finds the block's leaks in the ``text`` column."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    n_blocks = max(
        1,
        math.ceil(
            (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
            / thresholds.block_bytes
        ),
    )
    match_exprs = []
    for block_id in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        ).toArrow()
        match_fn = partial(
            _match_leaks,
            spark.sparkContext.broadcast(_LeakMatcher(block, thresholds)),
            [],
        )
        match_exprs.append(make_text_udf(spark, match_fn, _LEAK_TYPE)("text"))
    return match_exprs


def _match_leaks(
    finder: Broadcast, built: list[SuffixAutomaton], texts: pa.Array
) -> pa.StructArray:
    """Find leaks in ``texts``, caching the task's automaton in ``built`` for reuse across batches."""
    if not built:
        built.append(finder.value.build())
    return finder.value.find(built[0], texts)


def _collect_leaks_per_document(
    docs: DataFrame, match_exprs: list[Column]
) -> DataFrame:
    """Return one row per document ``key``, merging the leaks from all blocks."""
    block_results = (
        docs.select(document_key().alias("key"), expr.alias("leak"))
        for expr in match_exprs
    )
    merged = (
        reduce(DataFrame.union, block_results)
        .groupBy("key")
        .agg(
            F.max("leak.n_words").alias("n_words"),
            _merge_spans(F.sort_array(F.flatten(F.collect_set("leak.spans")))).alias(
                "spans"
            ),
            F.max("leak.longest_match").alias("longest_match"),
            F.sort_array(
                F.array_distinct(F.flatten(F.collect_set("leak.items")))
            ).alias("items"),
        )
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.start,
    )
    return merged.withColumn("n_hit", n_hit)


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping ``spans``, which must already be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end", F.greatest(last.end, span.end))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(last.end >= span.start, merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(
        spans, F.array().cast("array<struct<start: int, end: int>>"), merge_span
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words in ``spans`` and their trailing separators from ``text``."""
    # Prepend a space so that segment 0 is whatever precedes the first word and segment i + 1 starts with word i.
    segments = F.split(
        F.concat(F.lit(" "), text), f"(?<=[{_SEPARATORS}])(?=[^{_SEPARATORS}])"
    )
    clean_segments = F.filter(
        segments,
        lambda _, i: ~F.exists(spans, lambda span: i.between(span.start + 1, span.end)),
    )
    return F.substr(F.array_join(clean_segments, ""), F.lit(2))
