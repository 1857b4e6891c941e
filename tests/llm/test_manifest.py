"""Test manifests against a reference Merkle tree and check that audits detect changes. Tampered rows are synthetic."""

import pytest
from pyspark.sql import functions as F

from shopsignal.llm.manifest import (
    build_manifest,
    inclusion_proofs,
    leaf_digest,
    load_manifest,
    verify_documents,
)
from shopsignal.llm.queries import audit_documents, publish_manifest
from shopsignal.sources.schemas import SchemaError
from shopsignal.workspace import materialize
from tests.compare import collect_sorted_rows
from tests.llm import merkle
from tests.llm.corpora import make_edge_case_corpus, make_corpus


def index_by_source_and_rank(rows):
    return {tuple(row[:2]): tuple(row) for row in rows}


def test_proofs_match_reference_tree_at_level_boundaries(spark):
    source_sizes = {None: 2, "": 1, "Z": 3, "a": 4, "￮": 9, "😀": 10, "é": 28}
    rows = [
        (100 - 7 * rank, f"é{rank}", "dd", source)
        for source, size in source_sizes.items()
        for rank in range(size)
    ]
    documents = make_corpus(spark, rows)
    manifest = build_manifest(documents.repartition(5), fan_out=3)
    expected = merkle.manifest(documents.collect(), 3)
    assert index_by_source_and_rank(
        inclusion_proofs(manifest).collect()
    ) == index_by_source_and_rank(expected)
    assert {merkle.compute_root_from_proof(row[3], row[6]) for row in expected} == {
        manifest.root()
    }


def test_all_edge_case_rows_are_included_and_verified(spark):
    conflicting_columns = {
        name: F.lit("own")
        for name in ("tree", "digest", "leaf", "lo", "position", "parent", "proof")
    }
    documents = materialize(
        make_edge_case_corpus(spark).withColumns(conflicting_columns)
    )
    manifest = build_manifest(documents)
    assert index_by_source_and_rank(
        inclusion_proofs(manifest).collect()
    ) == index_by_source_and_rank(merkle.manifest(documents.collect()))
    verification_df = verify_documents(documents, manifest)
    assert collect_sorted_rows(
        verification_df, "doc_id", "verified"
    ) == collect_sorted_rows(documents.select("doc_id", F.lit(True)))


def test_single_document_leaf_equals_root(spark):
    documents = make_corpus(spark, ["alone"])
    [row] = verify_documents(documents, build_manifest(documents)).collect()
    assert (
        row.leaf
        == row.subroot
        == row.root
        == row.folded_root
        == merkle.leaf(documents.first())
    )
    assert row.proof == [] and row.verified


def test_leaf_digest_encodes_fields_unambiguously(spark):
    rows = [
        (None, "a"),
        ("", "a"),
        ("-", "a"),
        ("a", None),
        ("a", ""),
        ("1:a", ""),
        ("", "1:a"),
    ]
    digests_df = spark.createDataFrame(rows, "lang string, text string").select(
        leaf_digest(["lang", "text"])
    )
    assert digests_df.distinct().count() == len(rows)


def test_audit_reports_all_changes_against_stored_manifest(spark, tmp_path):
    rows = [
        (doc_id, f"text {doc_id}", "dd", f"host{doc_id % 2}") for doc_id in range(40)
    ]
    tampered_rows = [
        *rows[3:],
        (1, "forged", "dd", "host1"),
        (2, "text 2", "dd", "moved"),
        (99, "added"),
    ]
    for name, snapshot in (("first", rows), ("later", tampered_rows)):
        make_corpus(spark, snapshot).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
    summary_df = publish_manifest(spark, f"{tmp_path}/first", f"{tmp_path}/manifest")
    root = merkle.manifest(make_corpus(spark, rows).collect())[0][5]
    assert collect_sorted_rows(summary_df, "source", "documents", "root") == [
        ("host0", 20, root),
        ("host1", 20, root),
    ]
    expected = [
        *enumerate(["missing", "changed", "changed", *["intact"] * 37]),
        (99, "unlisted"),
    ]
    assert (
        collect_sorted_rows(
            audit_documents(spark, f"{tmp_path}/later", f"{tmp_path}/manifest")
        )
        == expected
    )


def test_empty_manifest_has_no_root_and_verifies_no_documents(spark, tmp_path):
    with pytest.raises(SchemaError, match="no manifest"):
        load_manifest(spark, f"{tmp_path}/manifest")
    make_corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        publish_manifest(spark, str(tmp_path), f"{tmp_path}/manifest").collect() == []
    )
    manifest = load_manifest(spark, f"{tmp_path}/manifest")
    assert manifest.root() is None and inclusion_proofs(manifest).collect() == []
    assert collect_sorted_rows(
        verify_documents(make_corpus(spark, ["new"]), manifest), "root", "verified"
    ) == [(None, False)]
