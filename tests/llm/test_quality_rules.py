"""Tests for text metrics against a Python reference, and for rule cascade ordering and short-circuiting."""

import random
from collections import Counter

from pyspark.sql import functions as F

from keepstep.llm import text_measures
from keepstep.llm.quality_rules import (
    BASE_RULES,
    STYLE_RULES,
    CascadeStep,
    QualityRule,
    first_failed_rule,
    filter_by_rules,
    order_rules,
    plan_cascade,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    generate_text,
    split,
    words,
)
from tests.support import as_multiset, physical_plan

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LOW_QUALITY_TEXTS = {
    "too_short": "just four little words",
    "too_repetitive": f"{generate_text(1, 20)} " * 3,
    "no_letters": " ".join(map(str, range(30))),
    "many_symbols": " | ".join(words(2, 30)),
    "shouting": "!! ".join(words(3, 30)),
    "many_ellipses": "... ".join(words(4, 30)),
    "repeated_lines": "\n".join([generate_text(5, 200), *["menu"] * 5]),
}


def measured(text):
    tokens = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "A ", "ab ", "b\n", "é#\t", " \n", "\r\n", "<\U0001f600> "]
    texts = ["".join(rng.choices(fragments[: 2 + i % 7], k=i)) for i in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        "a b c d e",
        "ab c d e f a bc d e f",
        generate_text(1, 100_000),
        "same " * 50_000,
    ]
    columns = (getattr(text_measures, name)(F.col("text")) for name in METRIC_COLUMNS)
    assert collect_by_id(documents(spark, texts).select("doc_id", *columns)) == dict(
        enumerate(map(measured, texts))
    )


def test_each_rule_rejects_matching_low_quality_text(spark):
    cascade = [CascadeStep(rule, 1, 0) for rule in BASE_RULES + STYLE_RULES]
    result_df = documents(
        spark, [*LOW_QUALITY_TEXTS.values(), None, generate_text(9, 40)]
    ).select("doc_id", first_failed_rule(cascade))
    assert [name for _, name in sorted(result_df.collect())] == [
        *LOW_QUALITY_TEXTS,
        "too_short",
        None,
    ]


def test_rules_are_ordered_by_marginal_rejections_per_unit_cost():
    rules = [QualityRule(name, None) for name in ("dear", "cheap", "twin", "idle")]
    outcomes = {
        (True, False, False, False): 30,
        (False, True, True, False): 20,
        (False, False, False, False): 50,
    }
    steps = order_rules(rules, [10, 1, 2, 0.5], outcomes)
    assert [(step.rule.name, step.selectivity) for step in steps] == [
        ("cheap", 0.2),
        ("dear", 30 / 80),
        ("idle", 0),
        ("twin", 0),
    ]


def test_plan_cascade_orders_cheaper_equivalent_rule_first(spark):
    def expensive_predicate(text):
        return (F.sha2(F.repeat(text, 20_000), 512) != "") & text.startswith("k")

    rules = [
        QualityRule("dear", expensive_predicate),
        QualityRule("cheap", lambda text: text.startswith("k")),
    ]
    first, second = plan_cascade(
        documents(spark, [generate_text(seed, 20) for seed in range(300)]),
        rules,
        sample_rows=50,
    )
    assert (
        first.rule.name == "cheap"
        and first.cost < second.cost
        and first.selectivity > second.selectivity == 0
    )


def test_cascade_short_circuits_after_first_failed_rule(spark):
    raising_rule = QualityRule(
        "trap",
        lambda text: F.when(text == "", F.raise_error("reached")).otherwise(False),
    )
    cascade = [CascadeStep(rule, 1, 0) for rule in (BASE_RULES[0], raising_rule)]
    assert as_multiset(
        documents(spark, ["", generate_text(1, 20)]).select(first_failed_rule(cascade))
    ) == as_multiset([("too_short",), (None,)])


def test_filter_preserves_valid_rows_without_python_udfs(spark):
    valid_rows = [
        (None, generate_text(1, 30)),
        (1, generate_text(2, 30)),
        (1, generate_text(2, 30)),
    ]
    docs = make_df(
        spark,
        [*valid_rows, *enumerate([*EDGE_CASE_TEXTS, *LOW_QUALITY_TEXTS.values()], 2)],
    )
    filtered_df = filter_by_rules(docs)

    assert filtered_df.columns == docs.columns and as_multiset(
        filtered_df.select("doc_id", "text")
    ) == as_multiset(valid_rows)
    assert "Python" not in physical_plan(filtered_df)
    assert filter_by_rules(documents(spark, [])).collect() == []
