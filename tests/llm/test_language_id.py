"""Tests for language identification on held-out texts."""

import pytest

from keepstep.llm.language_id import (
    fit_language_model,
    filter_by_language,
    predict_language,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    make_df,
    generate_text,
)
from tests.support import as_multiset

LABELLED_DDL = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 60, lang), lang)
        for lang in SYLLABLES
        for seed in range(40)
    ]
    invalid_rows = [
        (None, "north"),
        ("123", "digits"),
        (generate_text(1, 50, "south"), None),
    ]
    return fit_language_model(
        make_df(spark, rows + invalid_rows, LABELLED_DDL), documents_per_language=25
    )


def predict_languages(spark, model, texts):
    predictions_df = documents(spark, texts).select(
        "doc_id", predict_language(spark, model)
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


def test_identifies_language_of_held_out_texts_of_any_length(spark, model):
    cases = [
        (lang, generate_text(100 + count, count, lang).upper())
        for lang in SYLLABLES
        for count in (4, 50, 200_000)
    ]
    predictions = predict_languages(spark, model, [text for _, text in cases])

    assert model.languages == ("east", "north", "south")
    assert [(pred.lang_pred, pred.languages) for pred in predictions] == [
        (lang, [lang]) for lang, _ in cases
    ]
    assert min(pred.score for pred in predictions) > 0.99


def test_reports_mixed_language_proportions_and_ignores_single_foreign_word(
    spark, model
):
    north = generate_text(100, 500)
    south = generate_text(101, 300, "south")
    east = generate_text(102, 200, "east")
    trilingual, bilingual, mostly_north = predict_languages(
        spark, model, [f"{south} {east} {north}", f"{east}\n{south}", f"{north} miatre"]
    )

    assert (trilingual.languages, bilingual.languages) == (
        ["north", "south", "east"],
        ["south", "east"],
    )
    assert mostly_north.languages == ["north"]
    assert trilingual.proportions + bilingual.proportions == pytest.approx(
        [0.5, 0.3, 0.2, 0.6, 0.4], abs=0.01
    )
    assert trilingual.score == pytest.approx(0.5, abs=0.01)


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "€ — \U0001f600 ½", "中"]
    for text, prediction in zip(
        texts, predict_languages(spark, model, texts), strict=True
    ):
        assert (
            (prediction.lang_pred != "und")
            == (prediction.score > 0)
            == any(map(str.isalpha, text or ""))
        )
        assert 0 <= prediction.score <= 1


def test_breaks_ties_by_language_name(spark):
    tied_model = fit_language_model(
        make_df(spark, [("same words", "b"), ("same words", "a")], LABELLED_DDL)
    )
    [prediction] = predict_languages(spark, tied_model, ["words"])
    assert (prediction.lang_pred, prediction.score) == ("a", 0.5)


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = fit_language_model(make_df(spark, [], LABELLED_DDL))
    assert [
        pred.lang_pred
        for pred in predict_languages(spark, empty_model, ["words", None])
    ] == ["und", "und"]
    assert predict_languages(spark, empty_model, []) == []


def test_filter_keeps_full_rows_in_requested_languages(spark, model):
    mixed_text = " ".join(generate_text(100, 50, lang) for lang in SYLLABLES)
    rows = [
        (None, generate_text(100, 20)),
        (1, generate_text(101, 20)),
        (1, generate_text(101, 20)),
        (2, generate_text(1, 20, "east")),
        (3, mixed_text),
    ]
    docs = make_df(spark, [*rows, (4, None)])

    assert as_multiset(
        filter_by_language(docs, model).select("doc_id", "text")
    ) == as_multiset(rows[:4])
    assert as_multiset(
        filter_by_language(docs, model, languages=["east"])
    ) == as_multiset(docs.filter("doc_id = 2"))
