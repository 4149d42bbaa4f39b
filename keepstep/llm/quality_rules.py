"""Rule-based quality filtering as a short-circuit cascade, using only built-in Spark functions.

A document is dropped by the first rule that rejects it, and later rules are skipped. Rules are ordered
by rejections per unit cost, with both measured on a sample. The order affects the cost of the cascade
and which rule is reported, but never whether a document is kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepstep.llm import text_measures as measures
from keepstep.llm.frames import bounded_sample
from keepstep.llm.scratch import Scratch

# Minimum rule cost in seconds. Anything smaller is indistinguishable from timing noise.
_MIN_COST = 1e-3


@dataclass(frozen=True)
class QualityRule:
    """A named filter rule. ``rejects`` maps a text column to a boolean column, where null means not rejected."""

    name: str
    rejects: Callable[[Column], Column]


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its ``cost`` in seconds on the sample and its rejection rate among rows that pass earlier steps."""

    rule: QualityRule
    cost: float
    selectivity: float


def too_short(n_words: Column) -> Column:
    """Check whether the text has fewer than ten words."""
    return n_words < 10


def too_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    """Check whether more than 20% of the words are in repeated passages."""
    return 100 * n_repeat_words > 20 * n_words


def _per_word_ratio_exceeds(
    limit: float, count_fn: Callable[[Column], Column]
) -> Callable[[Column], Column]:
    # The count is zero for most texts, so checking it first avoids computing the word count.
    return lambda text: F.exists(
        F.array(count_fn(text)),
        lambda n: (n > 0) & (n > limit * measures.n_words(text)),
    )


def _mostly_repeated_lines(text: Column) -> Column:
    return F.exists(
        F.array(measures.n_dup_lines(text)),
        lambda n: (n > 2) & (2 * n > measures.n_nonblank_lines(text)),
    )


BASE_RULES = (
    QualityRule("too_short", lambda text: too_short(measures.n_words(text))),
    QualityRule(
        "too_repetitive",
        lambda text: too_repetitive(
            measures.n_repeat_words(text), measures.n_words(text)
        ),
    ),
)

STYLE_RULES = (
    QualityRule("no_letters", lambda text: ~text.rlike(r"\p{L}")),
    QualityRule("many_symbols", _per_word_ratio_exceeds(0.25, measures.n_symbols)),
    QualityRule(
        "shouting",
        _per_word_ratio_exceeds(0.2, lambda text: measures.n_matches(text, "!!+")),
    ),
    QualityRule(
        "many_ellipses",
        _per_word_ratio_exceeds(0.2, lambda text: measures.n_matches(text, r"\.\.\.+")),
    ),
    QualityRule("repeated_lines", _mostly_repeated_lines),
)


def plan_cascade(
    docs: DataFrame, rules: Sequence[QualityRule], sample_rows: int = 1_000
) -> list[CascadeStep]:
    """Order ``rules`` to minimise evaluation cost, estimated on at most ``sample_rows`` rows of ``docs``."""
    if not rules:
        return []
    text = F.coalesce("text", F.lit(""))
    predicates = [F.coalesce(rule.rejects(text), F.lit(False)) for rule in rules]
    with Scratch(docs.sparkSession) as scratch:
        sample = scratch.store(
            bounded_sample(docs.select("doc_id", "text"), sample_rows, "doc_id", "text")
        )
        # This pass also serves as a warm-up for the timings below.
        outcome_counts = (
            sample.groupBy(F.array(*predicates).alias("verdicts")).count().collect()
        )
        scan_time = min(
            _time_condition(sample, F.octet_length(text) > 0) for _ in range(2)
        )
        costs = [
            max(_time_condition(sample, predicate) - scan_time, _MIN_COST)
            for predicate in predicates
        ]
    return order_rules(
        rules, costs, {tuple(outcome): count for outcome, count in outcome_counts}
    )


def order_rules(
    rules: Sequence[QualityRule],
    costs: Sequence[float],
    outcome_counts: Mapping[tuple[bool, ...], int],
) -> list[CascadeStep]:
    """Greedily order the rules by the number of remaining documents they reject per unit cost.

    ``outcome_counts`` maps each tuple of per-rule rejection flags to a document count, so documents rejected by
    an earlier rule don't count towards later ones. Ties are broken by lower cost, then by input order.
    """
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        n_rejected = {
            i: sum(count for outcome, count in outcome_counts.items() if outcome[i])
            for i in remaining
        }
        best = min(remaining, key=lambda i: (-n_rejected[i] / costs[i], costs[i]))
        steps.append(
            CascadeStep(
                rules[best],
                costs[best],
                n_rejected[best] / max(1, sum(outcome_counts.values())),
            )
        )
        outcome_counts = {
            outcome: count
            for outcome, count in outcome_counts.items()
            if not outcome[best]
        }
        remaining.remove(best)
    return steps


def first_failed_rule(
    cascade: Sequence[CascadeStep], text: Column | str = "text"
) -> Column:
    """Return the name of the first rule that rejects the full text, or null. Null text is treated as empty."""
    text = F.coalesce(text, F.lit(""))
    failed_rule = F.lit(None).cast("string")
    for step in reversed(cascade):
        failed_rule = F.when(step.rule.rejects(text), step.rule.name).otherwise(
            failed_rule
        )
    return failed_rule


def filter_by_rules(
    docs: DataFrame, rules: Sequence[QualityRule] = BASE_RULES + STYLE_RULES
) -> DataFrame:
    """Filter ``docs`` to rows that pass every rule. Each row is evaluated on its text alone, without a shuffle."""
    return docs.filter(first_failed_rule(plan_cascade(docs, rules)).isNull())


def _time_condition(sample: DataFrame, condition: Column) -> float:
    count_query = sample.select(F.count_if(condition))
    # Query planning is a one-off cost rather than a per-row cost, so exclude it from the timing.
    count_query._jdf.queryExecution().executedPlan()
    start = time.perf_counter()
    count_query.collect()
    return time.perf_counter() - start
