"""Corpus pipeline: language filtering, near-deduplication, decontamination, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is
the data directory. All stages but the last preserve the schema of ``docs``, including any extra columns. Every
stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keepstep.llm.decontamination import remove_leaks
from keepstep.llm.jaccard_join import drop_near_duplicates
from keepstep.llm.language_id import fit_language_model, filter_by_language
from keepstep.llm.queries import read_table, tokenise_documents, build_training_mix
from keepstep.llm.scratch import Scratch


def identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and keep documents written mostly in one of its languages.

    Drops texts that are null or contain no letters. The result is empty if no document has a label.
    """
    return filter_by_language(docs, fit_language_model(docs))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each cluster and one row per id."""
    return drop_near_duplicates(docs)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from each text and drop documents that are mostly contaminated."""
    return remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the target source weights. Documents with no words are dropped."""
    return build_training_mix(docs).documents()


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token ids for every row, including duplicates, and return per-row metadata read from the files."""
    return tokenise_documents(docs)


STAGES = [
    ("language_id", identified_languages),
    ("jaccard_join", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("source_mix", mixed_sources),
    ("token_files", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return scratch.result(final_stage(spark, docs, sf_dir))
