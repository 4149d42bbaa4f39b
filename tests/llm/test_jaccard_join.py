"""Tests for the Jaccard similarity join and its helpers, checked against brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keepstep.bounded import local_frame
from keepstep.llm.components import connected_components
from keepstep.llm.divide_skip import InvertedIndex
from keepstep.llm.jaccard_join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_groups,
)
from keepstep.llm.scratch import Scratch
from keepstep.llm.shingles import Shingling
from keepstep.llm.words import lengths_to_offsets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    ascii_lower,
    generate_text,
    split,
    words,
)
from tests.support import as_multiset


def shingles(text, width):
    tokens = split(ascii_lower(text))
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def expected_similar_pairs(sets, threshold_percent):
    pairs = combinations(enumerate(sets), 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if x and 100 * len(x & y) >= threshold_percent * len(x | y)
    ]


def find_component_roots(n_nodes, edges):
    roots = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    return roots


def apply_random_edits(tokens, seed, n_edits):
    rng, edited = random.Random(seed), list(tokens)
    for i in range(n_edits):
        edited[rng.randrange(len(edited))] = f"edit{seed}x{i}"
    return " ".join(edited)


def make_corpus():
    base_tokens = words(1, 120)
    shared_prefix = generate_text(2, 60)
    long_doc_tokens = words(3, 30_000)
    unique_tokens = [f"w{i}" for i in range(200)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "one two three",
        *(apply_random_edits(base_tokens, seed, seed % 4) for seed in range(150)),
        *(
            f"{shared_prefix} {generate_text(seed, seed % 30)}"
            for seed in range(100, 160)
        ),
        # A chain in which only adjacent documents are similar, then pairs at and just below the threshold.
        *(" ".join(unique_tokens[start : start + 54]) for start in range(0, 100, 4)),
        *(" ".join(unique_tokens[160 : 160 + count]) for count in (19, 20, 24)),
        "again " * 500,
        "again " * 7,
        apply_random_edits(long_doc_tokens, 1, 5),
        apply_random_edits(long_doc_tokens, 2, 5),
        *(generate_text(seed, 40) for seed in range(200, 230)),
    ]
    random.Random(4).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "shingling, shard_weight", [(Shingling(), 500_000), (Shingling(2, 55), 20_000)]
)
def test_similarity_groups_match_brute_force(spark, request, shingling, shard_weight):
    if shard_weight < 500_000:
        request.getfixturevalue("no_broadcast")
    texts = make_corpus()
    sets = [shingles(text, shingling.width) for text in texts]
    edges = expected_similar_pairs(sets, shingling.percent)
    degrees = np.bincount(np.ravel(edges), minlength=len(texts))
    expected = dict(
        enumerate(zip(map(len, sets), find_component_roots(len(texts), edges), degrees))
    )
    assert (
        collect_by_id(
            similarity_groups(documents(spark, texts), shingling, shard_weight)
        )
        == expected
    )


def test_distinct_shingle_set_pairs_cover_all_similar_document_pairs(spark):
    texts = make_corpus()
    sets = [shingles(text, 5) for text in texts]
    pairs, members = similar_pairs(documents(spark, texts), shard_weight=30_000)

    set_ids = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    assert as_multiset(members) == as_multiset(enumerate(set_ids))
    distinct_pairs = [
        (a, b)
        for a, b in expected_similar_pairs(sets, 80)
        if (set_ids[a], set_ids[b]) == (a, b)
    ]
    assert as_multiset(pairs) == as_multiset(
        (b, a, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in distinct_pairs
    )


def test_dedup_keeps_one_row_per_group_and_rows_with_null_ids(spark):
    text = generate_text(1, 80)
    rows = [
        (5, text),
        (5, text),
        (-2, f"{text} more"),
        (7, "b"),
        (7, "a"),
        (None, text),
        (8, None),
        (9, None),
    ]
    docs = make_df(spark, rows)
    deduped_df = drop_near_duplicates(docs)

    assert deduped_df.columns == docs.columns
    assert as_multiset(deduped_df.select("doc_id", "text")) == as_multiset(
        [rows[2], (7, "b"), *rows[5:]]
    )


def test_empty_input_returns_no_groups(spark):
    assert similarity_groups(documents(spark, [])).collect() == []


@settings(deadline=None, max_examples=150, database=None)
@given(st.integers(0, 10**6), st.integers(1, 400), st.integers(1, 12))
def test_divide_skip_matches_brute_force_overlap_search(seed, n_sets, threshold):
    rng = np.random.default_rng(seed)
    *sets, query = (
        np.unique(rng.zipf(1.2, rng.integers(1, 30)) % 500) for _ in range(n_sets + 1)
    )
    id_limit = int(rng.integers(n_sets + 1))
    index = InvertedIndex(
        np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))
    )

    overlaps = [
        (set_id, len(np.intersect1d(query, candidate)))
        for set_id, candidate in enumerate(sets[:id_limit])
    ]
    assert list(zip(*index.search(query, threshold, id_limit))) == [
        pair for pair in overlaps if pair[1] >= threshold
    ]


def test_connected_components_on_path_and_star_graphs(spark):
    nodes = random.Random(1).sample(range(150), 150)
    edges = [
        *zip(nodes[:79], nodes[1:80]),
        *((nodes[80], leaf) for leaf in nodes[81:140]),
    ]
    with Scratch(spark) as scratch:
        edges_df = local_frame(
            spark,
            [sorted(edge, reverse=True) for edge in edges * 2],
            "node bigint, root bigint",
        )
        actual = as_multiset(connected_components(scratch, edges_df))
    assert actual == as_multiset(
        (node, root)
        for node, root in enumerate(find_component_roots(150, edges))
        if node != root
    )
