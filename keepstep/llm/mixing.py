"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents, shuffled and repeated once per allowed epoch. A document's
virtual finish time is the cumulative size of its queue up to and including that document, divided by the
source's target. Documents are sorted by finish time and truncated at the budget, so every prefix of the
mix has the target proportions too. Running totals are range-partitioned rather than partitioned by source,
so even a very large source is distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepstep.llm.frames import document_key, deduplicate_by_id, running_total
from keepstep.llm.scratch import Scratch
from keepstep.llm.text_measures import n_words


@dataclass(frozen=True)
class Mix:
    """A weighted mix of ``docs``.

    ``schedule`` has one row per document and ``epoch``, with the document's ``key``, ``source`` and ``size``,
    the source's ``source_size`` and ``target``, and the virtual ``finish`` time. ``position`` is the cumulative
    size of the preceding rows in the mix, or null if the row is not selected.
    """

    docs: DataFrame
    schedule: DataFrame

    def amounts(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source`` for each document."""
        per_document = self.schedule.groupBy(
            "key", "size", "source_size", "target", "source"
        )
        totals = per_document.agg((F.count("position") * F.col("size")).alias("taken"))
        return totals.select(
            "key.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return the selected rows with all their columns, in mix order, repeated once per selection."""
        keyed_rows = self.docs.select(
            document_key().alias("key"), F.struct("*").alias("row")
        )
        selected = self.schedule.filter("position IS NOT NULL").select(
            "key", "position"
        )
        return keyed_rows.join(selected, "key").orderBy("position").select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> Mix:
    """Mix ``docs`` up to ``budget`` times their total ``size``, which defaults to the word count.

    ``weights`` has a ``weight`` for each ``source``, with null treated as a regular source. The budget is allocated
    by weight. Each source is capped at ``max_epochs`` times its size, and the excess is redistributed to the others.
    A source falls short of its target by less than one document. The mix is deterministic given the rows and
    ``seed``, and ties in finish time are broken by id.

    Sources without a positive weight and documents of size 0 or null are never selected. For duplicate ids, the
    row with the greatest text is used. Rows with a null id are keyed by text. Empty input produces empty output.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "the budget can't be negative, and a mix takes at least one epoch"
        )
    docs = deduplicate_by_id(docs)
    doc_size = F.greatest(
        (n_words(F.col("text")) if size is None else size).cast("bigint"), F.lit(0)
    )
    with Scratch(docs.sparkSession) as scratch:
        doc_sizes = scratch.store(
            docs.select(
                document_key().alias("key"), _source_join_key(), doc_size.alias("size")
            )
        )
        max_size = budget * (doc_sizes.agg(F.sum("size")).first()[0] or 0)
        quotas = _compute_source_quotas(
            scratch, doc_sizes, weights, max_size, max_epochs
        )

        doc_epochs = doc_sizes.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
        )
        shuffled = doc_epochs.withColumn("lot", F.xxhash64(F.lit(seed), "epoch", "key"))
        queue_totals = running_total(
            scratch, shuffled, ["queue", "epoch", "lot", "key"], F.col("size")
        ).join(quotas, "queue")
        finish = F.expr(
            "CASE WHEN size > 0 AND target > 0 THEN (total - start) / target END"
        )
        schedule = scratch.store(
            queue_totals.select(
                "key",
                "queue.source",
                "size",
                "source_size",
                "target",
                "epoch",
                finish.alias("finish"),
            )
        )

        mix_totals = running_total(
            scratch,
            schedule,
            [F.asc_nulls_last("finish"), "key", "epoch"],
            F.col("size"),
        )
        position = F.when(
            F.col("finish").isNotNull() & (F.col("total") <= max_size),
            F.col("total") - F.col("size"),
        )
        return Mix(
            docs,
            scratch.result(
                mix_totals.select(*schedule.columns, position.alias("position"))
            ),
        )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with null last."""
    with Scratch(docs.sparkSession) as scratch:
        sources = scratch.store(docs.select("source").distinct())
        numbered = running_total(
            scratch, sources, [F.asc_nulls_last("source")], F.lit(1)
        )
        weight = F.get(
            F.lit([float(value) for value in cycle]),
            ((F.col("total") - 1) % len(cycle)).cast("int"),
        )
        return scratch.result(numbered.select("source", weight.alias("weight")))


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("queue")


def _compute_source_quotas(
    scratch: Scratch,
    doc_sizes: DataFrame,
    weights: DataFrame,
    max_size: float,
    max_epochs: int,
) -> DataFrame:
    """Return ``source_size``, ``target`` and ``start`` (the total size of all preceding queues) per ``queue``."""
    sizes = doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    max_weights = weights.groupBy(_source_join_key()).agg(
        F.max(F.col("weight").cast("double")).alias("weight")
    )
    queues = scratch.store(
        sizes.join(max_weights, "queue", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )

    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    scale, prev_n_capped = 0.0, None
    # Redistribute the excess from capped sources to the others until no additional source reaches its cap.
    while True:
        is_capped = weight * scale > capacity
        n_capped, capped_size, uncapped_weight = queues.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        scale = max(scale, (max_size - (capped_size or 0)) / uncapped_weight)
        prev_n_capped = n_capped

    capacity_totals = running_total(scratch, queues, ["queue"], capacity)
    target = F.least(weight * scale, capacity)
    start = F.col("total") - capacity
    return scratch.store(
        capacity_totals.select(
            "queue", "source_size", target.alias("target"), start.alias("start")
        )
    )
