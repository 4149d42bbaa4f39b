"""Language identification with support for multilingual documents.

Each document is modelled as a mixture: every word is drawn from one language, and its likelihood is computed
from its byte n-grams. Expectation-maximisation (EM) estimates the mixture proportions, and an additional
language is included only if it improves the log-likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keepstep.bounded import collect_at_most, local_frame
from keepstep.llm.frames import deterministic_uniform
from keepstep.llm.shipping import ship_library
from keepstep.llm.sparse import SparseRows
from keepstep.llm.words import (
    CHUNK_BYTES,
    TokenizedTexts,
    to_utf8_buffer,
    rechunk_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sum_segments,
    build_translation_table,
    make_text_udf,
)

UNDETERMINED = "und"
PREDICTION_TYPE = "struct<lang_pred: string, score: double, languages: array<string>, proportions: array<double>>"

# The model is a (languages x n-gram buckets) matrix, so these limits cap its broadcast size at 128 MB.
MAX_LANGUAGES = 512
_BUCKET_BITS = 16
_N_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_LENGTH = 4

# Probability mass reserved for unseen n-grams, and a floor on a word's likelihood relative to its most
# likely language, since any text may contain names or loanwords.
_SMOOTHING = 0.01
_FOREIGN_WORD_PROB = 1e-3

_LETTER_RUNS = build_translation_table(rb"[^a-z\x80-\xFF]", lower=True)


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram ``log_likelihoods`` for each of the ``languages``, plus mixture selection settings.

    A mixture has at most ``max_mixed`` languages. Each additional language must improve the log-likelihood by
    ``penalty`` plus the log of the word count. ``iterations`` is the number of EM steps used to fit proportions.
    """

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray
    max_mixed: int = 4
    penalty: float = 5.0
    iterations: int = 8

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the language prediction for each text, as an array of ``PREDICTION_TYPE``."""
        vocabulary, counts = _word_counts(texts)
        proportions = np.zeros((len(texts), len(self.languages) + 1))
        scores = np.zeros(len(texts))
        nonempty_rows = np.flatnonzero(np.diff(counts.offsets))
        if self.languages and len(nonempty_rows):
            mixtures, confidence = self._infer(
                self._word_likelihoods(vocabulary), counts.take(nonempty_rows)
            )
            proportions[nonempty_rows, 1:] = mixtures.T
            scores[nonempty_rows] = np.clip(mixtures.max(axis=0) * confidence, 0, 1)

        names = pa.array([UNDETERMINED, *self.languages])
        order = np.argsort(-proportions, axis=1, kind="stable")
        ranked = np.take_along_axis(proportions, order, axis=1)
        present = ranked > 0
        offsets = lengths_to_offsets(present.sum(axis=1)).astype(np.int32)
        lists = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (names.take(order[present]), ranked[present])
        ]
        fields = ["lang_pred", "score", "languages", "proportions"]
        return pa.StructArray.from_arrays(
            [names.take(order[:, 0]), scores, *lists], fields
        )

    def _word_likelihoods(self, vocabulary: pa.Array) -> np.ndarray:
        """Return a (languages x words) matrix of likelihoods, relative to each word's most likely language."""
        buckets, offsets = _hash_ngrams(vocabulary)
        # Each byte is counted by n-grams of every length, so scale down to avoid overstating the evidence.
        log_probs = (
            np.stack(
                [sum_segments(row[buckets], offsets) for row in self.log_likelihoods]
            )
            / _MAX_NGRAM_LENGTH
        )
        return np.exp(log_probs - log_probs.max(axis=0)) + np.float32(
            _FOREIGN_WORD_PROB
        )

    def _infer(
        self, likelihoods: np.ndarray, counts: SparseRows
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best mixture proportions (languages x documents) and the selected languages' posterior mass."""
        monolingual_ll = counts.dot(np.log(likelihoods)).astype(np.float64)
        best_mix = np.eye(len(monolingual_ll))[:, monolingual_ll.argmax(axis=0)]
        best_score = monolingual_ll.max(axis=0)
        posterior = np.exp(monolingual_ll - best_score)
        penalties = self.penalty + np.log(sum_segments(counts.values, counts.offsets))

        # The mixture over all languages ranks them and gives an upper bound on the likelihood of any subset.
        full_mix, upper_bound = self._maximise(
            likelihoods, counts, np.ones_like(monolingual_ll)
        )
        ranks = np.argsort(np.argsort(-full_mix, axis=0, kind="stable"), axis=0)
        for size in range(2, min(self.max_mixed, len(monolingual_ll)) + 1):
            candidates = np.flatnonzero(
                upper_bound - (size - 1) * penalties > best_score
            )
            mix, score = self._maximise(
                likelihoods,
                counts.take(candidates),
                (full_mix * (ranks < size))[:, candidates],
            )
            score -= (size - 1) * penalties[candidates]
            improved = score > best_score[candidates]
            best_mix[:, candidates[improved]], best_score[candidates[improved]] = (
                mix[:, improved],
                score[improved],
            )
        return best_mix, (posterior * (best_mix > 0)).sum(axis=0) / posterior.sum(
            axis=0
        )

    def _maximise(
        self,
        likelihoods: np.ndarray,
        counts: SparseRows,
        initial_proportions: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run EM from ``initial_proportions`` and return the final proportions and their log-likelihood."""
        word_likelihoods = np.take(likelihoods, counts.columns, axis=1)
        lengths = np.diff(counts.offsets)
        expected_counts = initial_proportions.astype(np.float32)
        for _ in range(self.iterations):
            proportions = expected_counts / expected_counts.sum(axis=0)
            joint = np.repeat(proportions, lengths, axis=1)
            joint *= word_likelihoods
            marginal = joint.sum(axis=0)
            joint *= counts.values / marginal
            expected_counts = sum_segments(joint, counts.offsets)
        return proportions, sum_segments(
            (counts.values * np.log(marginal)).astype(np.float64), counts.offsets
        )


def fit_language_model(
    docs: DataFrame, documents_per_language: int = 10_000
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns of ``docs``, counting n-grams on the executors.

    Languages with more than ``documents_per_language`` documents are downsampled to about that many by text hash.
    Rows with a null in either column are ignored. If no rows remain, the model has no languages.
    """
    spark = docs.sparkSession
    labelled = docs.select("lang", "text").filter(F.col("lang") != UNDETERMINED)
    lang_counts = sorted(
        collect_at_most(labelled.groupBy("lang").count(), MAX_LANGUAGES, "languages")
    )
    rates = [
        (lang, lang_id, documents_per_language / n_docs)
        for lang_id, (lang, n_docs) in enumerate(lang_counts)
    ]
    with_rates = labelled.join(
        F.broadcast(local_frame(spark, rates, "lang string, number int, rate double")),
        "lang",
    )
    sample = with_rates.filter(deterministic_uniform("text") < F.col("rate")).select(
        "number", F.make_valid_utf8("text").alias("text")
    )

    ship_library(spark)
    totals = (
        sample.mapInArrow(_count_ngrams, "cell int, n double")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(lang_counts), _N_BUCKETS), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    observed_ids = np.flatnonzero(counts.any(axis=1))
    frequencies = counts[observed_ids] / counts[observed_ids].sum(axis=1, keepdims=True)
    log_likelihoods = np.log((1 - _SMOOTHING) * frequencies + _SMOOTHING / _N_BUCKETS)
    return LanguageModel(
        tuple(lang_counts[lang_id][0] for lang_id in observed_ids), log_likelihoods
    )


def predict_language(
    spark: SparkSession, model: LanguageModel, text: Column | str = "text"
) -> Column:
    """Return a struct column of language predictions. Each text is scored in full, independently of other rows.

    ``languages`` and ``proportions`` describe the mixture in descending order of proportion, with ties broken
    by name. ``lang_pred`` is the top language and ``score`` is its proportion, discounted when the evidence is
    weak. The result is ``und`` with score 0 if the text is null or has no letters, or the model has no languages.
    """
    broadcast_model = spark.sparkContext.broadcast(model)
    # Memory usage scales with words x languages.
    chunk_bytes = CHUNK_BYTES * 8 // max(8, len(model.languages))
    predict_udf = make_text_udf(
        spark,
        lambda texts: broadcast_model.value.identify(texts),
        PREDICTION_TYPE,
        chunk_bytes,
    )
    return predict_udf(F.make_valid_utf8(text))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Filter ``docs`` to rows predicted as one of ``languages`` (default: all known) with at least ``min_score``."""
    allowed_languages = list(model.languages if languages is None else languages)
    prediction = predict_language(docs.sparkSession, model)
    return docs.filter(
        prediction.lang_pred.isin(allowed_languages) & (prediction.score >= min_score)
    )


def _word_counts(texts: pa.Array) -> tuple[pa.Array, SparseRows]:
    """Return the lower-cased vocabulary of ``texts`` and per-text counts of the words that contain a letter."""
    words = TokenizedTexts.of(texts, _LETTER_RUNS)
    counts = SparseRows.counting(
        words.codes, offsets_to_segment_ids(words.offsets), len(texts)
    )
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    return pc.utf8_lower(words.vocabulary), counts.only(has_letter)


def _hash_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the byte n-grams of each space-padded word, returning the bucket ids and per-word offsets."""
    data, offsets = to_utf8_buffer(vocabulary)
    lengths = np.diff(offsets)
    starts = lengths_to_offsets(lengths + 2)
    padded = np.full(starts[-1] + _MAX_NGRAM_LENGTH, ord(" "), np.uint32)
    padded[concat_ranges(starts[:-1] + 1, lengths)] = np.frombuffer(data, np.uint8)
    remaining_bytes = np.repeat(starts[1:], lengths + 2) - np.arange(starts[-1])

    hashes = np.zeros(starts[-1], np.uint32)
    buckets = np.empty((starts[-1], _MAX_NGRAM_LENGTH), np.uint16)
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes + padded[shift : shift + len(hashes)]) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> np.uint32(15)
        buckets[:, shift] = hashes >> np.uint32(32 - _BUCKET_BITS)
    in_bounds = np.arange(_MAX_NGRAM_LENGTH) < remaining_bytes[:, None]
    return (
        buckets[in_bounds],
        lengths_to_offsets(np.minimum(remaining_bytes, _MAX_NGRAM_LENGTH))[starts],
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's n-gram counts by ``cell``, the flat index into the (languages x buckets) matrix."""
    totals: dict[int, np.ndarray] = {}
    for batch in rechunk_batches(batches):
        lang_ids = batch["number"].to_numpy()
        for lang_id in np.unique(lang_ids).tolist():
            vocabulary, counts = _word_counts(batch["text"].filter(lang_ids == lang_id))
            buckets, offsets = _hash_ngrams(vocabulary)
            occurrences = np.repeat(
                np.bincount(counts.columns, counts.values, len(vocabulary)),
                np.diff(offsets),
            )
            totals[lang_id] = totals.get(lang_id, 0.0) + np.bincount(
                buckets, occurrences, _N_BUCKETS
            )
    for lang_id, counts in totals.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": (lang_id * _N_BUCKETS + nonzero).astype(np.int32),
                "n": counts[nonzero],
            }
        )
