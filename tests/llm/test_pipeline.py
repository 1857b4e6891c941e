"""Test the pipeline stages on synthetic documents. The password is a dummy value."""

import hashlib

import corpus_pipeline
from shopsignal.llm.documents import BENCHMARK_SCHEMA
from shopsignal.llm.queries import secret_spans
from shopsignal.workspace import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    make_edge_case_corpus,
    make_corpus,
    replace_random_words,
    generate_text,
)

BENCHMARK_ITEM = generate_text("item", 30)


def write_source(folder, documents):
    documents.write.parquet(f"{folder}/documents.parquet")
    documents.sparkSession.createDataFrame(
        [(1, BENCHMARK_ITEM)], BENCHMARK_SCHEMA
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    article = generate_text("article", 200)
    injected_rows = [
        (10, article),
        (11, replace_random_words(article, 0, 2)),
        (12, f"{generate_text(12, 50)} {BENCHMARK_ITEM}"),
        (13, f"{generate_text(13, 50)} password=Zx9qT4mL"),
    ]
    documents = make_edge_case_corpus(spark).unionByName(
        make_corpus(spark, injected_rows), allowMissingColumns=True
    )
    documents = documents.selectExpr(
        "*",
        "'own' AS score",
        "'own' AS spans",
        "'own' AS contaminated",
        "'own' AS leads",
    )
    source = write_source(tmp_path, documents)
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df, documents = documents, materialize(stage(spark, documents, source))
        doc_ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(documents, "doc_id")
        ]
        assert name == "mixing" or documents.dtypes == input_df.dtypes
    assert doc_ids_by_stage["language_id"] == [4, 4, 5, 5, 6, 10, 11, 12, 13, None]
    assert doc_ids_by_stage["near_duplicates"] == [4, 5, 5, 6, 10, 12, 13, None]
    assert (
        doc_ids_by_stage["decontamination"]
        == doc_ids_by_stage["secrets"]
        == [4, 5, 5, 6, 10, 13, None]
    )
    redacted = f"{generate_text(13, 50)} [ASSIGN]"
    assert collect_sorted_rows(
        input_df.filter("doc_id = 13"), "text", "n_chars", "spans"
    ) == [(redacted, len(redacted), "own")]
    assert sum(chunk.n_words for chunk in documents.collect()) == sum(
        len(row.text.split()) for row in input_df.collect()
    )


def test_language_tag_variants_do_not_cause_ambiguity(spark):
    tags = ["dd", "DD", " dd-GB", "cc", "CC_x"]
    documents = make_corpus(
        spark,
        [
            (n, generate_text(n, 60, tags[n % 5].strip()[:2].lower()), tags[n % 5])
            for n in range(50)
        ],
    )
    assert collect_sorted_rows(
        corpus_pipeline.keep_identified_languages(spark, documents, "")
    ) == collect_sorted_rows(documents)


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_source(tmp_path, make_corpus(spark, []))
        ).collect()
        == []
    )


def test_secret_spans_hashes_pattern_matches_and_lists_all_spans(spark, tmp_path):
    source = write_source(tmp_path, make_corpus(spark, ["é token=" + "ab12" * 6, None]))
    digests = [
        hashlib.sha256(spans).hexdigest() for spans in (b"assign:2:32,hex:8:32", b"")
    ]
    expected = [
        (0, 1, 0, 1, digests[0], "assign:2:32,hex:8:32,literal:8:32"),
        (1, 0, 0, 0, digests[1], ""),
    ]
    assert collect_sorted_rows(secret_spans(spark, source)) == expected
