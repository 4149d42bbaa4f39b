"""Tests for the corpus jobs and pipeline, run on the sample tables."""

import os
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from keepstep.llm import queries, queries_sql
from keepstep.llm.decontamination import find_leaks
from keepstep.llm.scratch import Scratch
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text
from tests.support import as_multiset

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"
EXPECTED_SQL = {
    queries.jaccard_join: queries_sql.SIMILARITY_GROUPS,
    queries.line_dedup: queries_sql.DEDUPLICATED_LINES,
    queries.quality_rules: queries_sql.QUALITY_RULE_RESULTS,
    queries.warc_archives: queries_sql.ARCHIVED_RECORDS,
    queries.decontamination: queries_sql.LEAKED_WORDS,
}


@pytest.fixture(scope="module")
def corpus_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def connect_with_results(data_dir, **results):
    connection = duckdb.connect()
    for name in ("documents", "labels", "pages", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    for name, df in results.items():
        connection.register(name, df.toArrow())
    return connection


def expected_token_metadata(rows):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    offset = 0
    for doc_id, text in sorted(rows):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        yield doc_id, offset, len(token_ids), zlib.crc32(token_ids)
        offset += len(token_ids)


@pytest.mark.parametrize("job", EXPECTED_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, sample_dir, job):
    connection = connect_with_results(sample_dir, result=job(spark, sample_dir))
    actual = connection.sql("FROM result")
    expected = connection.sql(EXPECTED_SQL[job])
    assert (actual.columns, actual.types) == (expected.columns, expected.types)
    assert as_multiset(actual.fetchall()) == as_multiset(expected.fetchall())


@pytest.mark.parametrize(
    "job, folds, right",
    [
        (queries.language_id, (2, 4), "lang_pred = lang"),
        (queries.quality_classifier, (1, 3), "predicted = quality"),
    ],
    ids=["language", "quality"],
)
def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, corpus_dir, tmp_path, job, folds, right
):
    result = job(spark, corpus_dir)
    connection = connect_with_results(corpus_dir, result=result)
    join_sql = "result JOIN documents USING (doc_id) LEFT JOIN labels USING (doc_id)"
    assert (
        connection.execute(
            f"SELECT avg(({right})::INT) FROM {join_sql} WHERE held_out"
        ).fetchone()[0]
        > 0.97
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds[1] == folds[0])
        for row in result.collect()
    )

    label_overrides = {
        "documents": "if(held_out, 'xx', lang) AS lang",
        "labels": "if(held_out, 0, quality) AS quality",
    }
    for name, label_expr in label_overrides.items():
        query = f"SELECT {name}.* REPLACE ({label_expr}) FROM {name} JOIN result USING (doc_id)"
        connection.execute(f"COPY ({query}) TO '{tmp_path}/{name}.parquet'")
    scores = [
        dict(df.select("doc_id", "score").collect())
        for df in (result, job(spark, str(tmp_path)))
    ]
    assert scores[0] == pytest.approx(scores[1])


def test_toxicity_has_high_recall_and_low_false_positive_rate(spark, tmp_path):
    connection = connect_with_results(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    )
    connection.execute(
        f"COPY (FROM documents SEMI JOIN labels USING (doc_id)) TO '{tmp_path}/documents.parquet'"
    )
    connection.execute(
        f"COPY (FROM labels WHERE doc_id % 4 > 0) TO '{tmp_path}/labels.parquet'"
    )
    connection.register("result", queries.toxicity(spark, str(tmp_path)).toArrow())
    # Exclude garbled toxic documents: they keep their label even when no abusive words remain.
    holdout_sql = "result r JOIN labels l USING (doc_id) WHERE doc_id % 4 = 0 AND (quality = 1 OR l.toxic = 0)"
    positive_rates = dict(
        connection.sql(
            f"SELECT l.toxic, avg(r.toxic::INT) FROM {holdout_sql} GROUP BY 1"
        ).fetchall()
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_token_files_match_tokenizer_output(spark, sample_dir):
    rows = (
        connect_with_results(sample_dir)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    assert as_multiset(queries.token_files(spark, sample_dir)) == as_multiset(
        expected_token_metadata(rows)
    )


def test_source_mix_upsamples_corpus_to_150_percent(spark, sample_dir):
    connection = connect_with_results(
        sample_dir, result=queries.source_mix(spark, sample_dir)
    )
    source_stats = connection.sql(
        "SELECT target, sum(size), sum(taken), max(size) FROM result GROUP BY source, target"
    )
    target, size, sampled, max_doc_size = np.array(source_stats.fetchall(), float).T
    assert (
        target.sum() == pytest.approx(1.5 * size.sum()) and (target <= 2 * size).all()
    )
    assert (
        target - sampled < max_doc_size
    ).all() and sampled.sum() <= target.sum() + 1e-6


def test_pipeline_applies_every_stage(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    outputs = [docs]
    with Scratch(spark) as scratch:
        for _, stage in corpus_pipeline.STAGES[:-1]:
            outputs.append(scratch.store(stage(spark, outputs[-1], sample_dir)))
        _, identified, deduplicated, decontaminated, mixed = (
            output.select("doc_id", "text").collect() for output in outputs
        )
        leaks = find_leaks(
            outputs[3], queries.read_table(spark, sample_dir, "benchmark")
        )
        assert leaks.filter("n_hit > 0").isEmpty() and all(
            output.dtypes == docs.dtypes for output in outputs
        )

    query = connect_with_results(sample_dir).sql
    root_ids = {
        root_id for _, _, root_id, _ in query(queries_sql.SIMILARITY_GROUPS).fetchall()
    }
    contaminated_ids = {
        row[0] for row in query(queries_sql.LEAKED_WORDS).fetchall() if row[-1]
    }
    assert (
        len(identified) == docs.count()
        and {row.doc_id for row in deduplicated} == root_ids
    )
    assert (
        {row.doc_id for row in set(deduplicated) - set(decontaminated)}
        == contaminated_ids & root_ids
        != set()
    )
    assert set(mixed) <= set(decontaminated) and max(as_multiset(mixed).values()) == 2
    assert as_multiset(corpus_pipeline.run(spark, sample_dir)) == as_multiset(
        expected_token_metadata(mixed)
    )


@pytest.mark.parametrize(
    "name, stage",
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_cases_and_empty_input(spark, sample_dir, name, stage):
    rows = [
        (doc_id, generate_text(doc_id, 30), "north", "a", 1) for doc_id in range(20)
    ]
    rows += [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50_000)], 20)
    ]
    docs = make_df(
        spark,
        [*rows, rows[0], (None,) * 5, (None, generate_text(99, 30), None, "b", 0)],
        DOCUMENTS_DDL,
    )
    result = stage(spark, docs, sample_dir)

    assert set(range(20)) | {None} <= {row.doc_id for row in result.collect()}
    assert result.columns == docs.columns or name == "token_files"
    assert stage(spark, make_df(spark, [], DOCUMENTS_DDL), sample_dir).collect() == []


def test_scratch_cleanup_deletes_temp_tables_and_keeps_results(spark):
    with Scratch(spark) as scratch:
        temp_df = scratch.store(spark.range(3))
        files = temp_df.inputFiles()
        result = scratch.result(temp_df)
    assert files and not any(
        Path(file.removeprefix("file:")).exists() for file in files
    )
    assert result.count() == 3
