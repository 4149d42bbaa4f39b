"""Tests for weighted source mixing against a reference implementation."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from keepstep.bounded import local_frame
from keepstep.llm.mixing import cyclic_weights, mix_sources
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text, split
from tests.support import as_multiset, session_settings

DDL = "doc_id bigint, text string, source string"
SOURCES = ["hot"] * 10 + ["Zed", "é", "é", None, None, "small"]
ROWS = [
    (doc_id, generate_text(doc_id, 1 + doc_id % 23), SOURCES[doc_id % 16])
    for doc_id in range(480)
]
ROWS += [
    (1000 + i, text, "blank" if not split(text) else "hot")
    for i, text in enumerate(EDGE_CASE_TEXTS)
]
WEIGHTS = {"Zed": 3, "blank": 1, "hot": 2, "small": 3, "é": 1, None: 2}
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def expected_allocations(sizes, budget):
    capped = {}
    while True:
        scale = (budget - sum(capped.values())) / sum(
            WEIGHTS[name] for name in sizes if name not in capped
        )
        over_cap = {
            name: 2 * size
            for name, size in sizes.items()
            if WEIGHTS[name] * scale > 2 * size
        }
        if over_cap == capped:
            return {name: capped.get(name, WEIGHTS[name] * scale) for name in sizes}
        capped = over_cap


def weights(spark, source_weights):
    return local_frame(spark, source_weights.items(), "source string, weight int")


@pytest.fixture(scope="module")
def mix(spark):
    with session_settings(spark, MANY_PARTITIONS_CONF):
        return mix_sources(
            make_df(spark, ROWS, DDL), weights(spark, WEIGHTS), budget=0.8
        )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    with session_settings(spark, MANY_PARTITIONS_CONF):
        assert (
            dict(cyclic_weights(make_df(spark, ROWS, DDL), (3, 1, 2)).collect())
            == WEIGHTS
        )


def test_sampled_sizes_approximate_capped_targets(mix):
    sizes = Counter()
    sampled = Counter()
    amounts = mix.amounts().collect()
    for _, text, source in ROWS:
        sizes[source] += len(split(text))
    expected = expected_allocations(sizes, 0.8 * sizes.total())

    assert sorted((row.doc_id, row.size) for row in amounts) == [
        (row[0], len(split(row[1]))) for row in ROWS
    ]
    for row in amounts:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(expected[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled[row.source] += row.taken
    assert (
        sampled == pytest.approx(expected, abs=23)
        and sampled["Zed"] == 2 * sizes["Zed"]
    )
    assert 0 <= 0.8 * sizes.total() - sampled.total() < 23


def test_schedule_applies_weighted_fair_queuing_to_shuffled_documents(mix):
    schedule = sorted(
        mix.schedule.filter("finish IS NOT NULL").collect(),
        key=lambda row: (row.finish, row.key),
    )
    running_totals = Counter()
    for entry in schedule:
        running_totals[entry.source] += entry.size
        assert entry.finish == pytest.approx(
            running_totals[entry.source] / entry.target
        )
        assert entry.epoch == (running_totals[entry.source] > entry.source_size)

    selected = [entry for entry in schedule if entry.position is not None]
    assert selected == schedule[: len(selected)]
    assert [entry.position for entry in selected] == [
        0,
        *accumulate(entry.size for entry in selected[:-1]),
    ]
    assert [row.doc_id for row in mix.documents().collect()] == [
        entry.key.doc_id for entry in selected
    ]
    hot_ids = [entry.key.doc_id for entry in selected if entry.source == "hot"]
    assert hot_ids != sorted(hot_ids)


def test_mix_is_independent_of_partitioning_and_duplicate_rows(spark, mix):
    docs = make_df(spark, ROWS[::-1] + ROWS[:50], DDL).repartition(7)
    result = mix_sources(docs, weights(spark, WEIGHTS), budget=0.8)
    assert (
        result.documents().collect() == mix.documents().collect()
        and result.documents().columns == docs.columns
    )


def test_excludes_unweighted_sources_and_keeps_null_ids(spark):
    rows = [
        (None, "a", "x"),
        (None, "b" * 200_000, "x"),
        (1, None, "x"),
        (2, "c", "zero"),
        (3, "d", "unnamed"),
    ]
    result = mix_sources(
        make_df(spark, rows, DDL),
        weights(spark, {"x": 1, "zero": 0}),
        9,
        3,
        F.length("text"),
    )
    assert as_multiset(
        result.documents().select("doc_id", "text", "source")
    ) == as_multiset(rows[:2] * 3)


def test_empty_input_returns_empty_mix(spark):
    docs = make_df(spark, [], DDL)
    result = mix_sources(docs, cyclic_weights(docs, (1,)))
    assert result.amounts().collect() == result.documents().collect() == []
