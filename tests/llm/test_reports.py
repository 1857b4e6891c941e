"""Compare full-corpus reports, including digests, with plain Python reference implementations."""

import hashlib
import re
import zlib
from collections import Counter
from itertools import cycle

import pyarrow as pa
import pytest
import xxhash

from shopsignal.llm import queries
from shopsignal.llm.documents import read_benchmark, read_documents, read_labels
from shopsignal.llm.language import train_language_model
from shopsignal.llm.text_cnn import train_text_cnn
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    make_corpus,
    replace_random_words,
    generate_text,
)

# All addresses, numbers and credentials are synthetic test data.
EDGE_CASE_TEXTS = [
    None,
    "",
    "é" * 300,
    "😀 ann@example.org 10.0.0.256 192.0.2.7, 4111 1111 1111 1111, +1 (555) 010-0199",
    f"😀 Token: 'q8Zr2mXw' AKIA{'Q7' * 8} {'c0ffee' * 4}",
    generate_text("copy", 120),
    replace_random_words(generate_text("copy", 120), 0, 1),
    *(
        f"{generate_text(page, 15 * page)}\nPage {page}: {generate_text('footer', 50)}"
        for page in range(1, 6)
    ),
]
# License notices that appear in the sample corpus.
LICENSE_NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


@pytest.fixture(scope="module")
def source(spark, tiny_source, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    edge_cases_df = make_corpus(
        spark,
        [(-1 - index, text, None, None) for index, text in enumerate(EDGE_CASE_TEXTS)],
    )
    read_documents(spark, tiny_source).union(edge_cases_df).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    read_benchmark(spark, tiny_source).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def texts(spark, source):
    return {row.doc_id: row.text for row in read_documents(spark, source).collect()}


def values(report_df, *columns):
    return {
        doc_id: tuple(row[name] for name in columns)
        for doc_id, row in collect_by_doc_id(report_df).items()
    }


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def make_examples(pairs):
    """Return an Arrow table of distinct (label, text) pairs, sorted by text hash."""

    def sort_key(pair):
        return (
            int.from_bytes(xxhash.xxh64_digest(pair[1].encode(), 42), signed=True),
            pair[0],
        )

    return pa.table(list(zip(*sorted(set(pairs), key=sort_key))), ["label", "text"])


def test_toxicity_scores_ignore_held_out_labels(
    spark, tiny_source, source, texts, tmp_path
):
    labels_df = read_labels(spark, tiny_source)
    flipped_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_documents(spark, source).write.parquet(f"{tmp_path}/documents.parquet")
    model = train_text_cnn(
        make_examples(
            (toxic, texts[doc_id])
            for doc_id, toxic in labels_df.collect()
            if assign_fold(doc_id, 5) != 0
        )
    )

    def build_expected_row(doc_id, text):
        (score,) = model.scores(pa.array([text or ""]))
        return (
            assign_fold(doc_id, 5) == 0,
            pytest.approx(score, abs=1e-5),
            int(score >= 0.5),
        )

    actual = values(
        queries.toxicity_scores(spark, str(tmp_path)), "held_out", "score", "predicted"
    )
    assert actual == {
        doc_id: build_expected_row(doc_id, text) for doc_id, text in texts.items()
    }


def test_language_predictions_ignore_held_out_languages(spark, source, texts, tmp_path):
    documents_df = read_documents(spark, source)
    mislabeled_df = documents_df.selectExpr(
        "* EXCEPT (lang)", "if(crc32(string(doc_id)) % 4 = 2, 'xx', lang) AS lang"
    )
    mislabeled_df.write.parquet(f"{tmp_path}/documents.parquet")
    classifiable_docs = {
        row.doc_id: row.lang
        for row in documents_df.collect()
        if any(map(str.isalpha, row.text or ""))
    }
    training_pairs = (
        (lang, texts[doc_id])
        for doc_id, lang in classifiable_docs.items()
        if lang is not None and assign_fold(doc_id, 4) != 2
    )
    model = train_language_model(make_examples(training_pairs))

    def predict_language(text):
        (probabilities,) = model.probabilities(pa.array([text]))
        return model.languages[probabilities.argmax()], pytest.approx(
            probabilities.max(), abs=1e-4
        )

    expected = {
        doc_id: (
            assign_fold(doc_id, 4) == 2,
            *(predict_language(text) if doc_id in classifiable_docs else ("und", 0)),
        )
        for doc_id, text in texts.items()
    }
    assert (
        values(
            queries.language_predictions(spark, str(tmp_path)),
            "held_out",
            "lang_pred",
            "score",
        )
        == expected
    )


def test_benchmark_contamination(spark, source, texts):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))

    doc_ids, (item_ids, items) = list(texts), zip(
        *read_benchmark(spark, source).collect()
    )
    expected_matches = brute_force.find_contained_items(
        list(map(normalize, texts.values())), list(map(normalize, items))
    )
    rows = collect_by_doc_id(queries.benchmark_contamination(spark, source))
    matches_by_doc = {
        doc_id: re.findall(r"(\d+):\d+:\d+", row.matches)
        for doc_id, row in rows.items()
    }
    actual = {
        (doc_id, int(item_id))
        for doc_id, matches in matches_by_doc.items()
        for item_id in matches
    }
    assert (
        actual
        == {
            (doc_ids[doc_index], item_ids[item_index])
            for doc_index, item_index in expected_matches
        }
        != set()
    )
    assert all(
        (rows[doc_id].contaminated, rows[doc_id].n_matches)
        == (bool(matches_by_doc[doc_id]), len(matches_by_doc[doc_id]))
        for doc_id in texts
    )


def test_quality_verdicts(spark, source):
    def build_expected_row(text, removed_lines):
        metrics = brute_force.compute_text_metrics(text)
        num_removed_words = len(
            re.findall(brute_force.WORD_PATTERN, " ".join(removed_lines))
        )
        failed = metrics[0] < 50 or 100 * metrics[-1] > 50 * metrics[0]
        return (
            *metrics,
            failed,
            not failed and 2 * num_removed_words <= metrics[0],
            len(removed_lines),
            num_removed_words,
        )

    documents = read_documents(spark, source).collect()
    boilerplate_lines = brute_force.find_boilerplate_lines(
        [(doc.text, doc.source) for doc in documents]
    )
    rows = collect_by_doc_id(queries.quality_verdicts(spark, source))
    expected = {
        doc.doc_id: build_expected_row(doc.text, removed_lines)
        for doc, removed_lines in zip(documents, boilerplate_lines)
    }
    assert {doc_id: row[1:] for doc_id, row in rows.items()} == expected
    assert {
        row.kept for row in rows.values() if row.n_removed_lines and not row.base_failed
    } == {True, False}


def test_license_findings(spark, source, texts):
    def build_expected_row(text):
        notices = re.findall("|".join(map(re.escape, LICENSE_NOTICES)), text or "")
        license_ids = dict.fromkeys(map(LICENSE_NOTICES.get, notices))
        return len(license_ids), ",".join(license_ids)

    actual = values(queries.license_findings(spark, source), "n_licenses", "licenses")
    assert actual == {
        doc_id: build_expected_row(text) for doc_id, text in texts.items()
    }
    assert len(set(actual.values())) > 2


@pytest.mark.parametrize(
    ("query", "find", "kinds"),
    [
        (
            queries.personal_data_spans,
            brute_force.identifier_spans,
            ("email", "ip", "card", "phone"),
        ),
        (
            queries.secret_spans,
            brute_force.secret_shape_spans,
            ("assign", "access", "hex"),
        ),
    ],
)
def test_span_counts_and_digests(spark, source, texts, query, find, kinds):
    def build_expected_row(text):
        spans = find(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = Counter(span[0] for span in spans)
        return (
            *(counts[kind] for kind in kinds),
            hashlib.sha256(serialized.encode()).hexdigest(),
        )

    actual = values(
        query(spark, source), *(f"n_{kind}" for kind in kinds), "base_sha256"
    )
    assert actual == {
        doc_id: build_expected_row(text) for doc_id, text in texts.items()
    }
    assert all(map(any, zip(*actual.values())))


def test_repeated_strings(spark, source, texts):
    def build_expected_row(text, spans):
        data = (text or "").encode()
        offsets = [0, *(offset for span in spans for offset in span), None]
        deduplicated = b"".join(
            data[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )
        return (
            len(data),
            len(data) - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )

    expected = dict(
        zip(
            texts,
            map(
                build_expected_row,
                texts.values(),
                brute_force.find_repeated_byte_positions(texts.values(), 200),
            ),
        )
    )
    assert (
        values(
            queries.repeated_strings(spark, source),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )


def test_near_duplicate_groups(spark, source, texts):
    components = brute_force.find_duplicate_components(texts)
    expected = {
        doc_id: (
            len(brute_force.get_shingles(text)),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id, text in texts.items()
    }
    assert (
        values(
            queries.near_duplicate_groups(spark, source),
            "n_shingles",
            "component_id",
            "kept",
        )
        == expected
    )


def test_source_mix(spark, source, texts):
    rows = collect_by_doc_id(queries.source_mix(spark, source))
    word_counts = {
        doc_id: len(re.findall(brute_force.WORD_PATTERN, text or ""))
        for doc_id, text in texts.items()
    }
    assert {doc_id: row.size for doc_id, row in rows.items()} == word_counts
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows.values():
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken

    weights, targets = (
        dict(
            zip(
                sorted(source_sizes, key=lambda name: (name is None, name)),
                cycle([5, 2, 1]),
            )
        ),
        {},
    )
    while weights:
        words_per_weight = (source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            name: 3 * source_sizes[name]
            for name in weights
            if weights[name] * words_per_weight > 3 * source_sizes[name]
        }
        targets |= capped_targets or {
            name: weight * words_per_weight for name, weight in weights.items()
        }
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    assert dict(sampled_sizes) == pytest.approx(targets, abs=1)
    for row in rows.values():
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
