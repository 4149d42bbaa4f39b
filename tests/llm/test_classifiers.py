"""Tests for the toxicity classifier chain and the factorisation machine on held-out documents."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from keepstep.bounded import local_frame
from keepstep.llm import toxicity
from keepstep.llm.frames import labelled_sample
from keepstep.llm.quality_model import (
    FactorisationMachine,
    fit_quality_model,
    predict_quality,
)
from keepstep.llm.sparse import SparseRows
from keepstep.llm.toxicity import fit_toxicity_model, predict_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    generate_text,
    words,
)

# Synthetic toxic terms by category.
SLURS = {"mockery": ["blorp", "blorpish", "snarg"], "menace": ["zzap", "krunsh"]}
CATEGORY_COMBINATIONS = [(), (), (), ("mockery",), ("menace",), ("mockery", "menace")]


def abusive(seed):
    rng = random.Random(seed)
    tokens = words(seed, rng.randint(5, 300))
    tokens += [
        rng.choice(SLURS[category]).title() + "!"
        for category in CATEGORY_COMBINATIONS[seed % 6]
        for _ in range(3)
    ]
    return " ".join(rng.sample(tokens, len(tokens)))


def make_labels(seed):
    return *(
        int(category in CATEGORY_COMBINATIONS[seed % 6]) for category in SLURS
    ), int(bool(CATEGORY_COMBINATIONS[seed % 6]))


def test_classifier_chain_predicts_each_category_on_held_out_texts(spark):
    long_toxic_text = generate_text(1, 100_000) + " blorp snarg"
    docs = documents(
        spark, [*map(abusive, range(600)), long_toxic_text, *EDGE_CASE_TEXTS]
    )
    labels = [(seed, *make_labels(seed)) for seed in range(400)]
    labels += [
        (0, None, None, None),
        (3, 0, 0, 0),
        (None, 1, 1, 1),
        (601, None, 0, 0),
        (9999, 1, 1, 1),
    ]
    labels_df = local_frame(
        spark, labels, "doc_id bigint, mockery int, menace int, toxic int"
    )
    scores = collect_by_id(
        docs.select(
            "doc_id",
            predict_toxicity(
                spark, fit_toxicity_model(docs, labels_df, [*SLURS, "toxic"])
            ),
        )
    )

    predictions = {
        doc_id: tuple(round(value) for value in doc_scores)
        for doc_id, (doc_scores,) in scores.items()
    }
    assert (
        sum(predictions[seed] == make_labels(seed) for seed in range(400, 600)) >= 198
    )
    assert predictions[600] == (1, 0, 1) and {
        predictions[601 + i] for i in range(len(EDGE_CASE_TEXTS))
    } == {(0, 0, 0)}


def test_keywords_derive_categories_from_coarse_label(spark):
    docs = documents(spark, map(abusive, range(300)))
    labels_df = local_frame(
        spark,
        [(seed, make_labels(seed)[-1]) for seed in range(240)],
        "doc_id bigint, toxic int",
    )
    chain = fit_toxicity_model(docs, labels_df, ["toxic"], SLURS)
    scores = collect_by_id(
        docs.filter("doc_id >= 240").select("doc_id", predict_toxicity(spark, chain))
    )

    assert all(
        tuple(map(round, doc_scores)) == make_labels(seed)
        for seed, (doc_scores,) in scores.items()
    )
    assert chain.categories == (*SLURS, "toxic") and chain.links[-1].earlier.min() > 0


def test_downstream_model_ignores_overfitted_upstream_model():
    # Each fold's positives share a feature that no other fold has, so the first model can't predict out of fold.
    folds = np.arange(300) % 3
    labels = (np.arange(300) % 2).astype(float)
    features = SparseRows(
        np.where(labels, folds + 1, 0).astype(np.int32),
        np.ones(300, np.float32),
        np.arange(301),
    )
    first, second = toxicity.fit_chain_models(
        features, np.column_stack((labels, labels)), folds
    )

    assert np.array_equal(first.predict(features, np.zeros((300, 0))).round(), labels)
    assert abs(second.earlier[0]) < 0.1


def test_empty_labels_give_zero_toxicity_and_neutral_quality(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    labels_df = local_frame(spark, [], "doc_id bigint, quality int, toxic int")
    chain = fit_toxicity_model(docs, labels_df, ["toxic"], SLURS)
    quality_model = fit_quality_model(docs, labels_df)
    score_cols = predict_toxicity(spark, chain), predict_quality(spark, quality_model)

    assert {
        (round(scores.toxic, 6), quality)
        for scores, quality in docs.select(*score_cols).collect()
    } == {(0, 0.5)}
    assert documents(spark, []).select(*score_cols).collect() == []


def test_training_sample_is_bounded_and_deterministic(spark):
    docs = make_df(spark, [(i % 500, "text") for i in range(600)]).select(
        "doc_id", "text"
    )
    labels_df = spark.range(2000).selectExpr("id AS doc_id", "id % 2 AS toxic")
    samples = [
        sorted(labelled_sample(docs.repartition(n), labels_df, ["toxic"], 40).collect())
        for n in (1, 5)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40


def test_factorisation_machine_logits_match_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(4, 9)))
    entries = list(zip([1, 4, 5, 8], rng.normal(size=4)))
    features = SparseRows(*map(np.array, zip(*entries)), np.array([0, 0, 4]))

    pairwise_sum = sum(
        model.factors[:, i] @ model.factors[:, j] * x * y
        for (i, x), (j, y) in combinations(entries, 2)
    )
    assert model.logits(features) == pytest.approx(
        [0.3, 0.3 + sum(model.weights[i] * x for i, x in entries) + pairwise_sum]
    )


def test_predicts_quality_of_held_out_texts(spark):
    def make_text(seed):
        tokens = words(seed, 10 + seed % 90)
        low_quality = {
            0: "### ".join(tokens),
            1: "!! ".join(tokens).upper(),
            2: " ".join(sorted(tokens[:4] * 12)),
        }
        return low_quality.get(seed % 9, " ".join(tokens) + ".")

    docs = documents(
        spark,
        [*map(make_text, range(600)), generate_text(1, 100_000), *EDGE_CASE_TEXTS],
    )
    labels_df = local_frame(
        spark,
        [(seed, int(seed % 9 > 2)) for seed in range(400)],
        "doc_id bigint, quality int",
    )
    scores = collect_by_id(
        docs.select(
            "doc_id", predict_quality(spark, fit_quality_model(docs, labels_df))
        )
    )

    assert (
        sum(round(scores[seed][0]) == (seed % 9 > 2) for seed in range(400, 600)) >= 198
    )
    assert (
        all(0 <= score <= 1 for (score,) in scores.values())
        and scores[601] == scores[602]
    )


def test_quality_model_learns_word_metadata_interaction(spark):
    # The label is the XNOR of word and site, which a linear model can't represent.
    rows = [
        (seed, ["recipe", "manual"][seed % 2], [None, "shop"][seed // 2 % 2])
        for seed in range(200)
    ]
    docs = make_df(spark, rows, "doc_id bigint, text string, site string")
    metadata = [F.col("site")]
    labels_df = local_frame(
        spark,
        [(seed, int(seed % 4 in (0, 3))) for seed in range(160)],
        "doc_id bigint, quality int",
    )
    score_col = predict_quality(
        spark, fit_quality_model(docs, labels_df, metadata=metadata), metadata=metadata
    )
    assert all(
        round(score) == (seed % 4 in (0, 3))
        for seed, score in docs.select("doc_id", score_col).collect()
    )
