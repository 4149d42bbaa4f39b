"""Tests for line deduplication, checked against an in-memory reference implementation."""

import random
from collections import defaultdict

import pytest

from keepstep.llm.line_dedup import build_keep_bitmaps, apply_keep_bitmap, with_bitmaps
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    ascii_lower,
    generate_text,
)
from tests.support import as_multiset, physical_plan

FOOTER = "All rights reserved by nobody"


def expected_deduplication(texts, min_length, min_documents):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    lines_by_doc = [(text or "").split("\n") for text in texts]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in enumerate(lines_by_doc):
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= min_length and len(ids) >= min_documents
    }
    retained_lines = [
        [line for line in lines if owner_by_line.get(normalize(line), doc_id) == doc_id]
        for doc_id, lines in enumerate(lines_by_doc)
    ]
    return {
        doc_id: (len(lines_by_doc[doc_id]) - len(lines), "\n".join(lines))
        for doc_id, lines in enumerate(retained_lines)
    }


def run_line_dedup(docs, *limits):
    return with_bitmaps(docs, build_keep_bitmaps(docs, *limits)).select(
        "doc_id", "n_dropped", apply_keep_bitmap()
    )


@pytest.mark.parametrize("limits", [(20, 3), (0, 1), (5, 40)])
def test_line_dedup_matches_reference_implementation(spark, limits):
    rng = random.Random(1)
    common_lines = [
        FOOTER,
        f" {FOOTER.upper()}\t\r",
        f" {FOOTER}",
        "",
        "é" * 19,
        "É" * 20,
        "é" * 20,
        "\U0001f600" * 10,
    ]
    rare_lines = [generate_text(seed, 6) for seed in range(300)]
    texts = [
        "\n".join(rng.choices(common_lines, k=3) + rng.choices(rare_lines, k=2))
        for _ in range(400)
    ]
    texts = [
        "\n".join(rng.choices(common_lines + rare_lines[:20], k=20_000)),
        *texts,
        *EDGE_CASE_TEXTS,
        f"{FOOTER}\n{FOOTER}",
    ]
    assert collect_by_id(
        run_line_dedup(documents(spark, texts), *limits)
    ) == expected_deduplication(texts, *limits)


def test_bitmap_stores_only_64_bit_words_with_dropped_lines(spark):
    docs = documents(spark, ["\n" * 127 + FOOTER + "\n" * 500, FOOTER, FOOTER])
    assert collect_by_id(build_keep_bitmaps(docs)) == {
        0: (1, {1: 2**63 - 1}),
        1: (1, {0: -2}),
        2: (0, {}),
    }


def test_duplicate_ids_count_once_and_null_id_rows_are_unchanged(spark):
    rows = [(1, FOOTER), (1, FOOTER), (1, "A lesser text"), (2, FOOTER), (None, FOOTER)]
    assert as_multiset(run_line_dedup(make_df(spark, rows))) == as_multiset(
        [(1, 0, FOOTER), (2, 0, FOOTER), (None, 0, FOOTER)]
    )


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    result = run_line_dedup(documents(spark, []))
    assert result.collect() == [] and "Python" not in physical_plan(result)
