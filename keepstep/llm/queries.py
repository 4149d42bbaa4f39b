"""Corpus jobs that run each operator with its production settings on a full table in the data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keepstep.llm import text_measures
from keepstep.llm.decontamination import find_leaks
from keepstep.llm.encoding import Encoder
from keepstep.llm.jaccard_join import similarity_groups
from keepstep.llm.language_id import fit_language_model, predict_language
from keepstep.llm.line_dedup import (
    build_keep_bitmaps,
    apply_keep_bitmap,
    split_lines,
    with_bitmaps,
)
from keepstep.llm.mixing import Mix, cyclic_weights, mix_sources
from keepstep.llm.quality_model import fit_quality_model, predict_quality
from keepstep.llm.quality_rules import (
    STYLE_RULES,
    first_failed_rule,
    plan_cascade,
    too_repetitive,
    too_short,
)
from keepstep.llm.scratch import new_scratch_path
from keepstep.llm.token_files import read_token_files, write_token_files
from keepstep.llm.toxicity import CATEGORY_CUES, fit_toxicity_model, predict_toxicity
from keepstep.llm.warc import read_archives, write_archives

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with Jaccard similarity of at least 0.8 on five-word shingles, and count each one's matches."""
    return similarity_groups(read_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language. A quarter is held out of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    prediction = predict_language(spark, fit_language_model(docs.filter(~held_out)))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    )
    n_languages = F.size("verdict.languages").alias("n_languages")
    return scored.select(
        "doc_id", "held_out", "verdict.lang_pred", "verdict.score", n_languages
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by three or more documents, keeping them in the one with the largest id.

    Return each document's line counts and a SHA-256 hash of its remaining text.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_bitmaps(docs, build_keep_bitmaps(docs)).select(
        "doc_id",
        F.size(split_lines("text")).cast("bigint").alias("n_lines"),
        "n_dropped",
        F.sha2(apply_keep_bitmap(), 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text metrics per document, and apply the style rules to those that aren't too short or repetitive."""
    docs = read_table(spark, data_dir, "documents")
    failed_rule = first_failed_rule(plan_cascade(docs, STYLE_RULES))
    metrics = (
        text_measures.n_words,
        text_measures.word_chars,
        text_measures.n_symbols,
        text_measures.n_dup_lines,
        text_measures.n_repeat_words,
    )
    with_metrics = docs.select(
        "doc_id",
        "text",
        *(metric(F.col("text")).alias(metric.__name__) for metric in metrics),
    )
    base_failed = too_short(F.col("n_words")) | too_repetitive(
        F.col("n_repeat_words"), F.col("n_words")
    )
    passes_rules = F.when(F.col("base_failed"), False).otherwise(failed_rule.isNull())
    return (
        with_metrics.withColumn("base_failed", base_failed)
        .withColumn("kept", passes_rules)
        .drop("text")
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for insults, contempt and overall toxicity, flagging overall scores of 0.5 or more."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels"), ["toxic"], CATEGORY_CUES
    )
    scored = docs.select("doc_id", predict_toxicity(spark, model).alias("scores"))
    category_scores = (
        F.col("scores")[name].alias(f"{name}_score") for name in CATEGORY_CUES
    )
    score = F.col("scores.toxic")
    return scored.select(
        "doc_id", (score >= 0.5).alias("toxic"), score.alias("score"), *category_scores
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words ``build_training_mix`` selects from each document, with its source's size and target."""
    return build_training_mix(read_table(spark, data_dir, "documents")).amounts()


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A third is held out of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    # Use only the recorded length as metadata: language or source features would bias scores by a text's origin.
    metadata = [F.floor(F.log2("n_chars"))]
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out), metadata=metadata
    )
    score = predict_quality(spark, model, metadata=metadata).alias("score")
    scored = docs.select("doc_id", held_out.alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and summarise each document."""
    return tokenise_documents(read_table(spark, data_dir, "documents"))


def warc_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back and summarise each record."""
    output_dir = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), output_dir)
    return read_archives(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark item's 10-grams, or by the whole item if shorter."""
    leaks = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return leaks.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def build_training_mix(docs: DataFrame) -> Mix:
    """Build a mix of 1.5x the word count of ``docs``, with source weights cycling 3, 1, 2 and at most two epochs."""
    return mix_sources(docs, cyclic_weights(docs, (3, 1, 2)), budget=1.5, max_epochs=2)


def tokenise_documents(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` to token files and return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` per document.

    ``output_dir`` defaults to a new path in the shared scratch directory, and ``tokenizer_dir`` to ``$TOKENIZER_DIR``.
    """
    output_dir = output_dir or new_scratch_path(docs.sparkSession, "tokens")
    encoder = Encoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        by_word=True,
    )
    write_token_files(docs, output_dir, encoder, END_OF_DOCUMENT)
    tokenised = read_token_files(docs.sparkSession, output_dir)
    return tokenised.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether a row's ``doc_id`` hashes to the given fold. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
