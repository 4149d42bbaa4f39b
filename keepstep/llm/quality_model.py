"""Quality scoring with a factorisation machine (Rendle, 2010) over word, structure and metadata features.

Each feature has a weight and a latent vector, and pairwise interactions are the dot products of those
vectors. The sum over all pairs equals half the difference between the squared sum and the sum of squares,
so scoring is linear in the number of features in a document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keepstep.llm.frames import labelled_sample
from keepstep.llm.sparse import SPARSE_TYPE, SparseRows, sigmoid
from keepstep.llm.words import (
    PRESERVE_CASE,
    TokenizedTexts,
    hash_words,
    offsets_to_segment_ids,
    run_start_mask,
    sum_segments,
    make_text_udf,
)

# The fraction of a text's words that match each pattern is used as a feature.
_WORD_PATTERNS = {
    "markup": r"[#*$%&|<>{}\[\]~^=]",
    "digit": r"\d",
    "doubled marks": r"[!?]{2}",
    "sentence end": r"[.!?]$",
    "comma": r",$",
    "capitals": r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    "no letter": r"^\PL*$",
    "overlong": r"^.{25}",
}

# Feature index layout: hashed words, then hashed metadata, then a raw value and bins for each text statistic.
_WORD_BUCKETS = 1 << 15
_METADATA_BUCKETS = 1 << 10
_N_BINS = 10
_N_STATISTICS = len(_WORD_PATTERNS) + 5
N_FEATURES = _WORD_BUCKETS + _METADATA_BUCKETS + _N_STATISTICS * (_N_BINS + 1)

_TRAINING_STEPS = 400
_BATCH_SIZE = 64
_LEARNING_RATE = 0.15
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with a ``bias``, linear ``weights``, and one latent vector per feature in the columns of ``factors``."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Return the log-odds for each row."""
        return self._forward(rows)[0]

    @classmethod
    def fit(
        cls, rows: SparseRows, labels: np.ndarray, n_features: int, rank: int
    ) -> FactorisationMachine:
        """Minimise the logistic loss with mini-batch AdaGrad. With no training rows, all logits are 0."""
        rng = np.random.default_rng(0)
        parameters = np.zeros((1 + rank, n_features), np.float32)
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        model = cls(bias, parameters[0], parameters[1:])
        if len(rows):
            parameters[1:] = rng.normal(0, 0.02, (rank, n_features))
            squared_grad_sum = np.full_like(parameters, 1e-3)
            for _ in range(_TRAINING_STEPS):
                batch_indices = rng.integers(len(rows), size=_BATCH_SIZE)
                feature_ids, gradient = model._gradient(
                    rows.take(batch_indices), labels[batch_indices]
                )
                gradient += _WEIGHT_DECAY * parameters[:, feature_ids]
                squared_grad_sum[:, feature_ids] += gradient**2
                parameters[:, feature_ids] -= (
                    _LEARNING_RATE
                    * gradient
                    / np.sqrt(squared_grad_sum[:, feature_ids])
                )
        return model

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the logits, each entry's latent vector scaled by its value, and the per-row sums of those vectors."""
        scaled = np.take(self.factors, rows.columns, axis=1) * rows.values
        sums = sum_segments(scaled, rows.offsets)
        sum_of_squares = sum_segments(np.square(scaled).sum(axis=0), rows.offsets)
        return (
            self.bias
            + rows.dot(self.weights)
            + (np.square(sums).sum(axis=0) - sum_of_squares) / 2,
            scaled,
            sums,
        )

    def _gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature ids in ``rows`` and the mean loss gradient for their weights (first row) and factors."""
        logits, scaled, sums = self._forward(rows)
        row_ids = offsets_to_segment_ids(rows.offsets)
        weight_grads = ((sigmoid(logits) - labels) / len(labels))[row_ids] * rows.values
        feature_ids, inverse = np.unique(rows.columns, return_inverse=True)
        entry_grads = [weight_grads, *(weight_grads * (sums[:, row_ids] - scaled))]
        return feature_ids, np.stack(
            [np.bincount(inverse, grads) for grads in entry_grads]
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    metadata: Sequence[Column] = (),
    rank: int = 6,
    max_documents: int = 8_000,
) -> FactorisationMachine:
    """Train on a deterministic sample of at most ``max_documents`` of the ``docs`` with a ``label`` of 0 or 1.

    ``metadata`` expressions over ``docs`` are treated as categorical features, with null as its own category. Null
    labels are ignored, and with no labels every score is 0.5. The model size depends only on ``rank``.
    """
    with_metadata = docs.select(
        "doc_id", "text", _hash_metadata(metadata).alias("metadata")
    )
    sample = labelled_sample(with_metadata, labels, [label], max_documents)
    extract_udf = make_text_udf(
        docs.sparkSession,
        lambda *cols: extract_quality_features(*cols).to_arrow(),
        SPARSE_TYPE,
    )
    features = extract_udf(F.make_valid_utf8("text"), "metadata").alias("features")
    table = (
        sample.select("doc_id", features, F.col("labels")[0].alias("label"))
        .toArrow()
        .sort_by("doc_id")
    )
    rows = SparseRows.from_arrow(table["features"])
    return FactorisationMachine.fit(rows, table["label"].to_numpy(), N_FEATURES, rank)


def predict_quality(
    spark: SparkSession,
    model: FactorisationMachine,
    text: Column | str = "text",
    metadata: Sequence[Column] = (),
) -> Column:
    """Predict each row's probability of label 1 from its full text and the same ``metadata`` used in training.

    Null text is scored as empty text, with all statistics equal to 0.
    """
    broadcast_model = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array, categories: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                broadcast_model.value.logits(
                    extract_quality_features(texts, categories)
                ).astype(np.float64)
            )
        )

    return make_text_udf(spark, score, "double")(
        F.make_valid_utf8(text), _hash_metadata(metadata)
    )


def extract_quality_features(texts: pa.Array, categories: pa.ListArray) -> SparseRows:
    """Build sparse features: a unit-norm hashed word vector, hashed ``categories``, and raw and binned statistics."""
    words = TokenizedTexts.of(texts, PRESERVE_CASE)
    row_ids = offsets_to_segment_ids(words.offsets)
    n_words = np.maximum(np.diff(words.offsets), 1)
    buckets = hash_words(pc.ascii_lower(words.vocabulary)) % np.uint64(_WORD_BUCKETS)
    counts = SparseRows.counting(buckets[words.codes], row_ids, len(texts))
    term_frequencies = counts.values / np.repeat(
        n_words, np.diff(counts.offsets)
    ).astype(np.float32)

    statistics = _compute_text_statistics(texts, words)
    stat_ids = (
        _WORD_BUCKETS + _METADATA_BUCKETS + np.arange(_N_STATISTICS) * (_N_BINS + 1)
    )
    bins = np.minimum(np.sqrt(statistics) * _N_BINS, _N_BINS - 1).astype(np.int64)
    one_hot_ids = np.hstack(
        (
            stat_ids + 1 + bins,
            _WORD_BUCKETS + categories.flatten().to_numpy().reshape(len(texts), -1),
        )
    )
    columns = np.hstack((np.broadcast_to(stat_ids, statistics.shape), one_hot_ids))
    values = np.hstack(
        (statistics, np.full(one_hot_ids.shape, one_hot_ids.shape[1] ** -0.5))
    )
    return SparseRows(
        counts.columns, np.sqrt(term_frequencies), counts.offsets
    ).extended(columns, values)


def _compute_text_statistics(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    """Return a (texts x statistics) matrix of structural statistics, each in [0, 1]."""
    lengths = np.diff(words.offsets)
    counts = SparseRows.counting(
        words.codes, offsets_to_segment_ids(words.offsets), len(texts)
    )
    matches = [
        np.asarray(pc.match_substring_regex(words.vocabulary, pattern))
        for pattern in _WORD_PATTERNS.values()
    ]
    repeats_previous = ~run_start_mask(words.codes)
    repeats_previous[words.offsets[:-1][lengths > 0]] = False
    totals = [
        *counts.dot(np.array(matches)),
        counts.dot(pc.utf8_length(words.vocabulary).to_numpy()) / 20,
        sum_segments(repeats_previous.astype(np.float32), words.offsets),
        lengths - np.diff(counts.offsets),
        pc.fill_null(pc.count_substring(texts, "\n"), 0).to_numpy(),
    ]
    return np.minimum(
        np.column_stack([*(totals / np.maximum(lengths, 1)), np.log1p(lengths) / 12]), 1
    )


def _hash_metadata(metadata: Sequence[Column]) -> Column:
    buckets = (
        F.pmod(F.xxhash64(F.lit(i), value), F.lit(_METADATA_BUCKETS))
        for i, value in enumerate(metadata)
    )
    return F.array(*buckets).cast("array<bigint>")
