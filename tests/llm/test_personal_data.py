"""Test PII spans against reference regexes and disclosure scores against hand-computed values. All PII is synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from shopsignal.llm.personal_data import (
    find_quasi_identifiers,
    sanitize,
    compute_disclosure_scores,
)
from tests.compare import collect_sorted_rows
from tests.llm.brute_force import identifier_spans
from tests.llm.corpora import collect_by_doc_id, make_corpus, generate_text


@pytest.fixture(scope="module")
def documents(spark):
    entity_texts = [
        f"Ask Quillfeather of Zedborough, the keeper, at keeper@Example.org on day {day}."
        for day in range(3)
    ]
    duplicate_texts = ["Write to Moonwhistle at solo@example.org."] * 5
    background_texts = [
        f"Ask the quick keeper of example {i} at the org on that day."
        for i in range(91)
    ]
    return make_corpus(
        spark,
        [*entity_texts, *duplicate_texts, *background_texts, "Zedborough is far."],
    )


def test_identifier_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        "a",
        "é😀",
        "@",
        ".",
        "-",
        "+",
        " ",
        "(",
        "1",
        "25",
        "256",
        "x@y.z",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "555-0100",
    ]
    texts = ["".join(rng.choices(parts, k=length % 40)) for length in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "0" * 30 + "1.2.3.4",
        "9" * 30 + ".2.3.4",
        "4111111111111111@bank.example",
        None,
    ]
    rows = sanitize(make_corpus(spark, texts), max_disclosure=2).collect()
    assert {span.kind for row in rows for span in row.spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    for row in rows:
        assert [span[:3] for span in row.spans] == identifier_spans(row.text), row.text


def test_disclosure_is_pmi_normalized_by_entity_self_information(documents):
    scores = dict(
        collect_sorted_rows(compute_disclosure_scores(documents, min_texts=3))
    )
    self_information = math.log(100 / 3)
    assert scores["quillfeather"] == pytest.approx(1)
    assert scores["zedborough"] == pytest.approx(
        (math.log(3 / 4) + self_information) / self_information
    )
    assert (
        scores["keeper"]
        == scores["qui*"]
        == pytest.approx((math.log(3 / 94) + self_information) / self_information)
    )
    assert "moonwhistle" not in scores


def test_quasi_identifiers_are_generalized_or_removed_in_every_document(documents):
    rows = collect_by_doc_id(sanitize(documents))
    assert (
        rows[0].sanitized_text
        == "Ask qui* of [REMOVED], the keeper, at [EMAIL] on day 0."
    )
    assert [span.kind for span in rows[0].spans] == ["generalized", "removed", "email"]
    assert rows[3].sanitized_text == "Write to Moonwhistle at [EMAIL]."
    rows_without_email = [rows[doc_id] for doc_id in range(8, 100)]
    assert [row.sanitized_text for row in rows_without_email] == [
        row.text.replace("Zedborough", "[REMOVED]") for row in rows_without_email
    ]
    assert [span.kind for row in rows_without_email for span in row.spans] == [
        "removed"
    ]


def test_detects_quasi_identifier_thousands_of_characters_from_entity(spark):
    body = "The goods are on their way. " * 200
    entity_texts = [f"Quillfeather {i}. {body}+1 202 555 0100" for i in range(3)]
    background_texts = [f"Quick {i}. {body}" for i in range(20)]
    rows = collect_by_doc_id(
        sanitize(make_corpus(spark, entity_texts + background_texts))
    )
    assert [rows[doc_id].sanitized_text for doc_id in range(3)] == [
        f"qui* {n}. {body}[PHONE]" for n in range(3)
    ]


def test_disclosure_scores_match_brute_force_over_full_texts(spark):
    doc_ids_by_ip = {
        "192.0.2.1": range(4),
        "192.0.2.2": range(2, 8),
        "192.0.2.3": range(2),
    }
    footers = [
        ", ".join(ip for ip, doc_ids in doc_ids_by_ip.items() if doc_id in doc_ids)
        for doc_id in range(12)
    ]
    texts = [
        f"{footer} {generate_text(doc_id, 3000)} {footer}"
        for doc_id, footer in enumerate(footers)
    ]
    texts += texts[:1] * 2
    terms_by_text = {
        text: {
            form
            for term in re.findall("[a-z]+", text)
            for form in (term, f"{term[:3]}*")
        }
        for text in texts
    }
    doc_freqs = Counter(term for text in texts for term in terms_by_text[text])
    expected = {}
    for ip in doc_ids_by_ip:
        entity_texts = [text for text in texts if ip in text]
        for term, doc_freq in doc_freqs.items():
            cooccurrences = [
                text for text in entity_texts if term in terms_by_text[text]
            ]
            if len(set(cooccurrences)) >= 3:
                score = 1 + math.log(len(cooccurrences) / doc_freq) / math.log(
                    len(texts) / len(entity_texts)
                )
                expected[term] = max(score, expected.get(term, score))
    assert dict(
        compute_disclosure_scores(make_corpus(spark, texts), min_texts=3).collect()
    ) == pytest.approx(expected)


def test_sanitize_handles_overlapping_spans_and_long_runs(spark):
    texts = [
        "😀 +4111 1111 1111 14 end",
        "1" * 200_000 + " " + "a" * 200_000 + "@",
        "x@y.z " * 5000,
    ]
    rows = collect_by_doc_id(sanitize(make_corpus(spark, texts)))
    assert [span.kind for span in rows[0].spans] == ["phone", "card"]
    assert [rows[doc_id].sanitized_text for doc_id in range(3)] == [
        "😀 [PHONE] end",
        texts[1],
        "[EMAIL] " * 5000,
    ]


def test_term_spans_match_regex_search_with_many_quasi_identifiers(spark):
    names = generate_text("names", 40, "cc")
    entity_texts = [
        f"{i} 😀 {names.title()}, {generate_text(i, 30)} 192.0.2.1" for i in range(12)
    ]
    texts = [
        *entity_texts,
        f"{generate_text('other', 30)} {names[::-1]} {names[:90]}",
        *(generate_text(n, 30) for n in range(100, 200)),
    ]
    documents = make_corpus(spark, texts)
    kind_by_term = dict(
        collect_sorted_rows(find_quasi_identifiers(documents, 0.9, 3), "term", "kind")
    )
    rows = collect_by_doc_id(sanitize(documents))
    assert len(kind_by_term) > 30 and rows[12].term_spans
    for row in rows.values():
        word_spans = [
            (kind_by_term.get(match[0].lower()), *match.span())
            for match in re.finditer(r"[^\W\d]+", row.text)
        ]
        assert [span[:3] for span in row.term_spans] == [
            word_span for word_span in word_spans if word_span[0]
        ]
