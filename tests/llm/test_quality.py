"""Test text metrics against brute force, and boilerplate removal against hand-written cases and SQL."""

import random

import duckdb
import pyarrow as pa

from shopsignal.llm.quality import apply_quality_rules, add_text_metrics
from shopsignal.llm.queries import quality_verdicts
from shopsignal.llm.queries_sql import QUALITY_VERDICTS
from tests.compare import assert_tables_equal
from tests.llm.brute_force import compute_text_metrics
from tests.llm.corpora import collect_by_doc_id, make_corpus, generate_text


def test_sample_corpus_matches_sql(spark, small_source):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_source}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(QUALITY_VERDICTS))
    assert_tables_equal(quality_verdicts(spark, small_source).toArrow(), expected)


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(0)
    parts = ["a", "b", "é😀", "#|", " ", " ", " ", "\n", "\r", "\x0b", "\xa0"]
    texts = ["".join(rng.choices(parts, k=length)) for length in range(200)]
    texts += [
        None,
        "a a a a",
        generate_text(1, 49),
        generate_text(1, 50),
        generate_text(2, 50) + " x" * 50,
        generate_text(2, 50) + " x" * 51,
    ]
    rows = collect_by_doc_id(add_text_metrics(make_corpus(spark, texts)))
    for row in rows.values():
        metrics = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert metrics == compute_text_metrics(row.text)
    assert [rows[doc_id].base_failed for doc_id in range(200, 206)] == [
        True,
        True,
        True,
        False,
        False,
        True,
    ]


def test_removes_boilerplate_lines_repeated_within_host(spark):
    def make_page(doc_id, host, *lines):
        return doc_id, "\n".join([generate_text(doc_id, 60), *lines]), "dd", host

    notice = generate_text("notice", 70)
    duplicate_text = generate_text("popular", 80)
    rows = collect_by_doc_id(
        apply_quality_rules(
            make_corpus(
                spark,
                [
                    *(
                        make_page(
                            n,
                            "large",
                            f"Page {n} of 99!",
                            "***",
                            "Home" if n < 20 else "",
                        )
                        for n in range(21)
                    ),
                    *(make_page(n, "large") for n in range(21, 100)),
                    *((n, duplicate_text, "dd", "large") for n in range(100, 130)),
                    *(
                        make_page(n, None, notice.upper() if n % 2 else notice)
                        for n in (200, 201, 202, 202)
                    ),
                    *(
                        make_page(n, "small", notice, "Page 1 of 99!")
                        for n in (300, 301)
                    ),
                ],
            )
        )
    )
    assert (rows[0].removed_lines, rows[0].n_removed_words, rows[0].kept) == (
        [1],
        4,
        True,
    )
    assert rows[0].clean_text == generate_text(0, 60) + "\n***\nHome"
    assert (rows[202].n_removed_words, rows[202].depleted, rows[202].kept) == (
        70,
        True,
        False,
    )
    assert all(
        rows[doc_id].kept and rows[doc_id].clean_text == rows[doc_id].text
        for doc_id in (50, 100, 300)
    )


def test_distinct_numeric_tables_are_not_boilerplate(spark):
    tables = [
        "\n".join(f"{page} | {row} | {page * row}.5" for row in range(10))
        for page in range(21)
    ]
    result_df = apply_quality_rules(
        make_corpus(spark, [f"{generate_text(table, 60)}\n{table}" for table in tables])
    )
    assert all(row.kept and not row.removed_lines for row in result_df.collect())
