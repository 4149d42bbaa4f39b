"""Toxicity classification with a classifier chain (Read et al., 2011).

Each category has a logistic regression over hashed word features and the predicted probabilities of the
preceding categories. Training uses out-of-fold probabilities, so later models learn how reliable the
earlier ones are on unseen text, which matches the conditions at inference time.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from keepstep.llm.frames import labelled_sample
from keepstep.llm.sparse import SPARSE_TYPE, SparseRows, sigmoid
from keepstep.llm.words import (
    WITHOUT_PUNCTUATION,
    TokenizedTexts,
    hash_words,
    offsets_to_segment_ids,
    make_text_udf,
)

# Common English keywords used to assign a subcategory to text already labeled as abusive.
CATEGORY_CUES = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}

_N_BUCKETS = 1 << 22
_STEM_LENGTHS = (4, 6)

# Feature selection limits: the maximum features per model and the minimum G-test statistic (p = 0.001).
_MAX_FEATURES = 4_096
_MIN_EVIDENCE = 10.8

_TRAINING_STEPS = 300
_LEARNING_RATE = 1.0
_L2_PENALTY = 0.05
_L1_PENALTY = 0.1


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic regression for one category of a chain.

    ``weights`` holds the coefficients of the sorted ``features``, and ``earlier`` holds the coefficients of
    the preceding categories' probabilities.
    """

    features: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    def predict(
        self, feature_matrix: SparseRows, previous_probs: np.ndarray
    ) -> np.ndarray:
        """Predict each row's probability. ``previous_probs`` has one column per preceding category."""
        return sigmoid(
            _reindex_features(feature_matrix, self.features).dot(self.weights)
            + previous_probs @ self.earlier
            + self.bias
        )


@dataclass(frozen=True)
class ClassifierChain:
    """One classifier for each of ``categories``, in prediction order."""

    categories: tuple[str, ...]
    links: tuple[CategoryClassifier, ...]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict the probability of each category for each text."""
        feature_matrix = extract_word_features(texts)
        probs = np.zeros((len(texts), len(self.links)), order="F")
        for i, model in enumerate(self.links):
            probs[:, i] = model.predict(feature_matrix, probs[:, :i])
        return pa.StructArray.from_arrays(list(probs.T), self.categories)


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    categories: Sequence[str],
    category_cues: Mapping[str, Sequence[str]] | None = None,
    max_documents: int = 8_000,
    n_folds: int = 3,
) -> ClassifierChain:
    """Train a classifier chain on a deterministic sample of at most ``max_documents`` labeled documents.

    ``labels_df`` has ``doc_id`` and a 0/1 column for each of ``categories``, with the broadest category last.
    Null labels are ignored when training their category, and a category with no labels predicts almost 0.

    If only a broad label is available, ``category_cues`` prepends weakly labeled subcategories to the chain.
    A training document is positive for a subcategory if its last label is positive and it contains one of
    the subcategory's keywords.
    """
    sample_df = labelled_sample(
        docs_df.select("doc_id", "text"), labels_df, categories, max_documents
    )
    weak_labels = [
        F.element_at("labels", -1) * _contains_any_word(words).cast("int")
        for words in (category_cues or {}).values()
    ]
    targets = F.concat(F.array(*weak_labels).cast("array<double>"), "labels")
    features_udf = make_text_udf(
        docs_df.sparkSession,
        lambda texts: extract_word_features(texts).to_arrow(),
        SPARSE_TYPE,
    )
    features = features_udf(F.make_valid_utf8("text"))
    # Assign duplicate texts to the same fold to prevent leakage between folds.
    fold_id = F.pmod(F.xxhash64("text"), F.lit(n_folds))
    table = sample_df.select(
        features.alias("features"), targets.alias("targets"), fold_id.alias("fold")
    ).toArrow()

    all_categories = (*(category_cues or {}), *categories)
    label_matrix = (
        pc.list_flatten(table["targets"]).to_numpy().reshape(-1, len(all_categories))
    )
    return ClassifierChain(
        all_categories,
        fit_chain_models(
            SparseRows.from_arrow(table["features"]),
            label_matrix,
            table["fold"].to_numpy(),
        ),
    )


def predict_toxicity(
    spark: SparkSession, chain: ClassifierChain, text: Column | str = "text"
) -> Column:
    """Return a struct of per-category probabilities, computed from the full text independently of other rows.

    A text that is null or has no words is scored like one with none of the selected features. Invalid UTF-8
    bytes are treated as replacement characters.
    """
    output_schema = StructType(
        [StructField(name, DoubleType()) for name in chain.categories]
    )
    return make_text_udf(spark, chain.predict, output_schema)(F.make_valid_utf8(text))


def extract_word_features(texts: pa.Array) -> SparseRows:
    """Extract hashed word and prefix-stem features. The stems generalize to unseen inflections.

    Term frequencies are square-root scaled. Length normalization is mild so that abuse isn't diluted in long texts.
    """
    tokenized = TokenizedTexts.of(texts, WITHOUT_PUNCTUATION)
    lowercase_vocab = pc.utf8_lower(tokenized.vocabulary)
    text_indices = offsets_to_segment_ids(tokenized.offsets)
    hashes = [hash_words(lowercase_vocab)[tokenized.codes]]
    row_indices = [text_indices]
    for stem_length in _STEM_LENGTHS:
        has_stem = (pc.utf8_length(lowercase_vocab).to_numpy() > stem_length)[
            tokenized.codes
        ]
        stems = pc.utf8_slice_codeunits(
            lowercase_vocab, 0, stem_length
        ).dictionary_encode()
        # Use different hash bits for stems so that they don't collide with identically spelled words.
        stem_hashes = (hash_words(stems.dictionary) >> np.uint64(32))[
            stems.indices.to_numpy()
        ]
        hashes.append(stem_hashes[tokenized.codes[has_stem]])
        row_indices.append(text_indices[has_stem])
    counts = SparseRows.counting(
        np.concatenate(hashes) & np.uint64(_N_BUCKETS - 1),
        np.concatenate(row_indices),
        len(texts),
    )
    length_factors = np.maximum(
        (300 / (100 + np.diff(tokenized.offsets))) ** 0.25, 0.85
    ).astype(np.float32)
    return SparseRows(
        counts.columns,
        np.sqrt(counts.values) * np.repeat(length_factors, np.diff(counts.offsets)),
        counts.offsets,
    )


def fit_chain_models(
    feature_matrix: SparseRows, label_matrix: np.ndarray, fold_ids: np.ndarray
) -> tuple[CategoryClassifier, ...]:
    """Fit one model per ``label_matrix`` column (0, 1 or NaN), using the preceding models' out-of-fold predictions."""
    models = []
    out_of_fold_probs = np.zeros_like(label_matrix)
    for i, labels in enumerate(label_matrix.T):
        previous_probs = out_of_fold_probs[:, :i]
        models.append(_fit_logistic_regression(feature_matrix, previous_probs, labels))
        if i + 1 < label_matrix.shape[1]:
            for fold_id in np.unique(fold_ids):
                is_held_out = fold_ids == fold_id
                fold_model = _fit_logistic_regression(
                    feature_matrix,
                    previous_probs,
                    np.where(is_held_out, np.nan, labels),
                )
                out_of_fold_probs[is_held_out, i] = fold_model.predict(
                    feature_matrix, previous_probs
                )[is_held_out]
    return tuple(models)


def _fit_logistic_regression(
    feature_matrix: SparseRows, previous_probs: np.ndarray, labels: np.ndarray
) -> CategoryClassifier:
    """Fit an elastic-net logistic regression with proximal RMSProp, ignoring rows with NaN labels."""
    feature_ids = _select_features(feature_matrix, labels)
    if not np.nansum(labels):
        return CategoryClassifier(
            feature_ids, np.zeros(0), np.zeros(previous_probs.shape[1]), -20.0
        )
    labeled_indices = np.flatnonzero(~np.isnan(labels))
    dense_features = np.column_stack(
        (previous_probs[labeled_indices], np.ones(len(labeled_indices)))
    )
    dense_columns = np.broadcast_to(
        len(feature_ids) + np.arange(dense_features.shape[1]), dense_features.shape
    )
    design_matrix = (
        _reindex_features(feature_matrix, feature_ids)
        .take(labeled_indices)
        .extended(dense_columns, dense_features)
    )
    row_indices = offsets_to_segment_ids(design_matrix.offsets)
    targets = labels[labeled_indices]
    # Upweight the rare positive examples without fully balancing the classes.
    sample_weights = np.where(targets, targets.mean() ** -0.5, 1)

    weights = np.zeros(len(feature_ids) + dense_features.shape[1])
    squared_gradient_sum = np.full(len(weights), 1e-8)
    penalty_mask = np.arange(len(weights)) < len(weights) - 1
    for _ in range(_TRAINING_STEPS):
        errors = sample_weights * (sigmoid(design_matrix.dot(weights)) - targets)
        gradient = np.bincount(
            design_matrix.columns,
            errors[row_indices] * design_matrix.values,
            len(weights),
        )
        gradient += _L2_PENALTY * weights * penalty_mask
        squared_gradient_sum = 0.95 * squared_gradient_sum + gradient**2
        step_sizes = _LEARNING_RATE / np.sqrt(squared_gradient_sum + 1)
        weights -= step_sizes * gradient
        weights = np.sign(weights) * np.maximum(
            np.abs(weights) - step_sizes * _L1_PENALTY * penalty_mask, 0
        )
    return CategoryClassifier(
        feature_ids,
        weights[: len(feature_ids)],
        weights[len(feature_ids) : -1],
        float(weights[-1]),
    )


def _select_features(feature_matrix: SparseRows, labels: np.ndarray) -> np.ndarray:
    """Return the sorted IDs of features overrepresented in positive rows, using a G-test adjusted for text volume."""
    lengths = np.diff(feature_matrix.offsets)
    pos_features, neg_features = (
        feature_matrix.columns[np.repeat(labels == label, lengths)] for label in (1, 0)
    )
    feature_ids, pos_counts = np.unique(pos_features, return_counts=True)
    neg_counts = np.bincount(neg_features, minlength=_N_BUCKETS)[feature_ids]
    expected_pos = (
        (pos_counts + neg_counts)
        * (len(pos_features) + 0.5)
        / (len(pos_features) + len(neg_features) + 1)
    )
    expected_neg = pos_counts + neg_counts - expected_pos
    g_scores = 2 * (
        pos_counts * np.log(pos_counts / expected_pos)
        + neg_counts * np.log(np.maximum(neg_counts, 1) / expected_neg)
    )
    g_scores[pos_counts < expected_pos] = 0
    top_indices = np.argsort(-g_scores, kind="stable")[:_MAX_FEATURES]
    return np.sort(feature_ids[top_indices[g_scores[top_indices] >= _MIN_EVIDENCE]])


def _reindex_features(
    feature_matrix: SparseRows, feature_ids: np.ndarray
) -> SparseRows:
    """Keep only the columns in the sorted ``feature_ids`` and reindex them by their position in that array."""
    column_mask = np.zeros(_N_BUCKETS, bool)
    column_mask[feature_ids] = True
    selected = feature_matrix.only(column_mask)
    return SparseRows(
        np.searchsorted(feature_ids, selected.columns),
        selected.values,
        selected.offsets,
    )


def _contains_any_word(words: Sequence[str]) -> Column:
    return F.coalesce("text", F.lit("")).rlike(
        rf"(?iU)\b(?:{'|'.join(map(re.escape, words))})\b"
    )
