"""Operator contract tests covering nulls, duplicates, very long texts, column name collisions and empty input."""

import pytest
from pyspark.sql import functions as F

from shopsignal.llm.contamination import find_contamination
from shopsignal.llm.documents import BENCHMARK_SCHEMA, DOCUMENTS_SCHEMA
from shopsignal.llm.fingerprints import add_fingerprints
from shopsignal.llm.language import fit_language_model, identify_languages
from shopsignal.llm.licenses import scan_licenses
from shopsignal.llm.near_duplicates import find_near_duplicates
from shopsignal.llm.personal_data import sanitize
from shopsignal.llm.quality import apply_quality_rules
from shopsignal.llm.repeats import remove_repeats
from shopsignal.llm.secret_scan import scan_secrets
from shopsignal.llm.toxicity import fit_toxicity_model, score_toxicity
from shopsignal.workspace import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    INTERNAL_COLUMN_NAMES,
    make_edge_case_corpus,
    generate_text,
)


def toxicity(documents):
    labels = documents.selectExpr("doc_id", "nullif(doc_id, 6) % 2 AS toxic")
    return score_toxicity(documents, fit_toxicity_model(documents, labels))


def languages(documents):
    return identify_languages(documents, fit_language_model(documents))


def contamination(documents):
    return find_contamination(
        documents,
        documents.sparkSession.createDataFrame(
            [(1, generate_text("twin", 60))], BENCHMARK_SCHEMA
        ),
    )


# (operator, output column, expected value for null text)
OPERATORS = [
    (toxicity, "score", pytest.approx(0.5, abs=0.5)),
    (sanitize, "spans", []),
    (languages, "lang_pred", "und"),
    (contamination, "matches", []),
    (scan_secrets, "spans", []),
    (remove_repeats, "removed", []),
    (apply_quality_rules, "kept", False),
    (scan_licenses, "licenses", []),
    (find_near_duplicates, "component_id", 1),
    (add_fingerprints, "fingerprint", "0" * 134),
]


@pytest.fixture(scope="module")
def documents(spark):
    return materialize(make_edge_case_corpus(spark))


@pytest.mark.parametrize(
    ("operator", "column", "for_null"),
    OPERATORS,
    ids=[case[0].__name__ for case in OPERATORS],
)
def test_operator_handles_edge_cases(documents, operator, column, for_null):
    collision_df = documents.withColumn(column.upper(), F.lit("stale"))
    result = materialize(operator(collision_df))
    input_columns = [
        *DOCUMENTS_SCHEMA.names,
        *(f"`{name}`" for name in INTERNAL_COLUMN_NAMES),
    ]
    assert collect_sorted_rows(result, *input_columns) == collect_sorted_rows(
        documents, *input_columns
    )
    assert [row[0] for row in result.filter("doc_id = 1").select(column).collect()] == [
        for_null
    ]
    assert result.filter(F.isnull(column) & F.isnotnull("doc_id")).isEmpty()
    assert result.filter("doc_id = 4").distinct().count() == 1

    empty_result = operator(collision_df.limit(0))
    assert empty_result.dtypes == result.dtypes and empty_result.collect() == []
