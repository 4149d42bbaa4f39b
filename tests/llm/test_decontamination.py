"""Tests for detecting and removing benchmark contamination, checked against a brute-force n-gram lookup."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keepstep.llm.decontamination import LeakThresholds, find_leaks, remove_leaks
from keepstep.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    ascii_lower,
    generate_text,
)
from tests.support import as_multiset

ITEMS_DDL = "item_id bigint, text string"
QUESTION = "what is the tenth word of this rather long test question"


def normalized_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def ngrams(tokens, width):
    return [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]


def expected_contamination(text, items, limits):
    tokens = normalized_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        if width := limits.window(len(normalized_words(item))):
            item_ngrams = set(ngrams(normalized_words(item), width))
            starts = [
                start
                for start, ngram in enumerate(ngrams(tokens, width))
                if ngram in item_ngrams
            ]
            hit_positions |= {
                start + offset for start in starts for offset in range(width)
            }
            item_ids |= {str(item_id)} if starts and item_id is not None else set()
    return len(tokens), sorted(hit_positions), len(hit_positions), sorted(item_ids)


TOKENS = st.lists(st.integers(0, 2), min_size=1, max_size=12)


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.lists(st.tuples(TOKENS, st.integers(1, 5)), max_size=5),
    st.lists(st.integers(0, 3), max_size=30),
)
def test_suffix_automaton_finds_all_ngrams_and_longest_match(cases, tokens):
    items = [item for item, _ in cases]
    widths = [min(len(item), width) for item, width in cases]
    substrings = {
        ngram
        for item in items
        for width in range(1, 13)
        for ngram in ngrams(item, width)
    }

    def longest_match_length(end):
        return max(
            end - start
            for start in range(end)
            if tuple(tokens[start:end]) in substrings
        )

    expected = {
        (start + width, width, longest_match_length(start + width), item_index)
        for item_index, (item, width) in enumerate(zip(items, widths))
        for start, ngram in enumerate(ngrams(tokens, width))
        if ngram in ngrams(item, width)
    }
    matches = SuffixAutomaton(items, widths).scan(tokens)
    assert {
        (*match, item_index)
        for *match, item_indices in matches
        for item_index in item_indices
    } == expected


@pytest.mark.parametrize(
    "limits",
    [LeakThresholds(), LeakThresholds(block_bytes=300), LeakThresholds(6, 50)],
    ids=str,
)
def test_find_leaks_matches_brute_force_ngram_lookup(spark, limits):
    rng = random.Random(1)

    def make_random_text(count):
        return "".join(
            rng.choice(["a", "B", "É"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(count)
        )

    items = [
        (item_id, make_random_text(count))
        for item_id, count in enumerate([5, 7, 9, 10, 11, *[30] * 7])
    ]
    items += [
        (10, make_random_text(20)),
        (None, QUESTION),
        (20, None),
        (21, "?!"),
        (22, "Three"),
        items[3],
    ]
    texts = [
        f"{make_random_text(count)} {rng.choice(items)[1]} {make_random_text(count)}"
        for count in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        make_random_text(8_000),
        f"{generate_text(1, 20_000)} {QUESTION.upper()}",
        QUESTION[:30],
        QUESTION[30:],
    ]

    rows = sorted(
        find_leaks(
            documents(spark, texts), make_df(spark, items, ITEMS_DDL), limits
        ).collect()
    )
    actual = [
        (
            row.n_words,
            [i for span in row.spans for i in range(*span)],
            row.n_hit,
            row["items"],
        )
        for row in rows
    ]
    assert actual == [expected_contamination(text, items, limits) for text in texts]
    assert rows[-3].longest_match == 11


@pytest.mark.parametrize("broadcast", [True, False])
def test_removes_contaminated_spans_and_drops_unrecoverable_documents(
    spark, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcast")
    prefix = f"  «{generate_text(1, 30)}»: "
    suffix = f"{generate_text(2, 30)}.\n"
    halves = QUESTION.split(" of ")
    clean = [
        *enumerate([*EDGE_CASE_TEXTS, prefix + suffix], 10),
        (None, "no id"),
        (30, "twice"),
        (30, "twice"),
    ]
    contaminated = [
        (doc_id, f"{prefix}{QUESTION.title()}?\n{suffix}{QUESTION}")
        for doc_id in (1, 1, None)
    ]
    unrecoverable = [
        (2, f"{QUESTION} and little else"),
        (3, f"{prefix}{halves[0]} {QUESTION} of {halves[1]} {suffix}"),
    ]
    rows = [(*row, -1) for row in clean + contaminated + unrecoverable]
    docs = make_df(spark, rows, "doc_id bigint, text string, n_chars bigint")
    result = remove_leaks(docs, make_df(spark, [(1, QUESTION)], ITEMS_DDL))

    decontaminated = [
        (doc_id, prefix + suffix, len(prefix + suffix)) for doc_id, _ in contaminated
    ]
    assert result.dtypes == docs.dtypes
    assert as_multiset(result.select("doc_id", "text", "n_chars")) == as_multiset(
        rows[: len(clean)] + decontaminated
    )


def test_handles_empty_documents_or_benchmark_items(spark):
    docs = documents(spark, [QUESTION, None])
    empty_items = make_df(spark, [], ITEMS_DDL)
    assert as_multiset(
        find_leaks(docs, empty_items).select("n_words", "n_hit")
    ) == as_multiset([(11, 0), (0, 0)])
    assert as_multiset(remove_leaks(docs, empty_items)) == as_multiset(docs)
    assert (
        remove_leaks(
            documents(spark, []), make_df(spark, [(1, QUESTION)], ITEMS_DDL)
        ).collect()
        == []
    )
