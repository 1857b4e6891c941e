"""Tests for the language and toxicity classifiers on held-out texts. The toxic phrases are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopsignal.llm.documents import (
    LABELS_SCHEMA,
    select_with_keys,
    read_documents,
    read_labels,
)
from shopsignal.llm.examples import sample_examples
from shopsignal.llm.language import (
    generate_codewords,
    fit_language_model,
    identify_languages,
    train_language_model,
)
from shopsignal.llm.queries import language_predictions, toxicity_scores
from shopsignal.llm.text_cnn import train_text_cnn
from shopsignal.llm.toxicity import calibrate_thresholds, cross_fit_scores, flag_toxic
from tests.compare import collect_sorted_rows
from tests.llm.corpora import SYLLABLES, collect_by_doc_id, make_corpus, generate_text


def make_examples(pairs):
    return pa.table(list(zip(*pairs)), ["label", "text"])


def assign_folds(doc_ids, num_folds):
    return np.array(
        [zlib.crc32(str(doc_id).encode()) % num_folds for doc_id in doc_ids]
    )


@pytest.fixture(scope="module")
def language_model():
    examples = make_examples(
        (lang, generate_text(seed, 200, lang))
        for lang in SYLLABLES
        for seed in range(5)
    )
    return train_language_model(examples, steps=60)


def test_language_accuracy_on_held_out_documents(spark, small_source):
    rows = (
        language_predictions(spark, small_source)
        .join(read_documents(spark, small_source), "doc_id")
        .toPandas()
    )
    assert (
        rows.held_out == (assign_folds(rows.doc_id, 4) == 2)
    ).all() and rows.score.between(0, 1).all()
    assert (rows.lang_pred == rows.lang)[rows.held_out].mean() >= 0.98


def test_identify_languages_handles_short_mixed_and_non_alphabetic_texts(
    spark, language_model
):
    short_texts = [generate_text("new", 4, lang).upper() for lang in SYLLABLES]
    mixed_text = generate_text(0, 30_000, "aa") + generate_text(0, 60_000, "bb")
    rows = collect_by_doc_id(
        identify_languages(
            make_corpus(spark, [*short_texts, mixed_text, None, "", "12 + 3 😀"]),
            language_model,
        )
    )
    assert [rows[doc_id].lang_pred for doc_id in sorted(rows)] == [
        *SYLLABLES,
        "bb",
        "und",
        "und",
        "und",
    ]
    assert [rows[doc_id].rejected for doc_id in sorted(rows)] == [False] * 9 + [
        True
    ] * 3


def test_text_equidistant_from_two_codewords_is_ambiguous(spark, language_model):
    common_bits = language_model.codewords[0] == language_model.codewords[1]
    masked_model = language_model._replace(weights=language_model.weights * common_bits)
    row = identify_languages(
        make_corpus(spark, [generate_text(9, 50, "aa")]), masked_model
    ).first()
    assert row.ambiguous and row.rejected and row.score == pytest.approx(0.5, abs=0.1)


def test_decoding_corrects_bit_errors(language_model):
    for num_classes in (2, 4, 8, 40):
        codewords = generate_codewords(num_classes)
        assert (
            min(
                (left != right).mean()
                for i, left in enumerate(codewords)
                for right in codewords[:i]
            )
            >= 0.28
        )
    margins = 3.0 * language_model.codewords
    margins[:, :3] *= -1
    assert language_model.decode(margins).argmax(axis=1).tolist() == list(
        range(len(SYLLABLES))
    )


@pytest.mark.parametrize(("stated", "expected"), [(None, "und"), ("dd", "dd")])
def test_language_model_handles_zero_or_one_class(spark, stated, expected):
    documents = make_corpus(
        spark,
        [(1, generate_text(1, 20), stated), (2, generate_text(2, 20, "aa"), None)],
    )
    predictions = identify_languages(documents, fit_language_model(documents))
    assert (
        collect_sorted_rows(predictions, "lang_pred", "rejected")
        == [(expected, False)] * 2
    )


def test_sampling_respects_limits_and_deduplicates_texts(spark):
    duplicates = [(n, generate_text(n % 50, 30, "aa"), "aa") for n in range(200)]
    documents = make_corpus(spark, duplicates + [(n, f"b{n}", "bb") for n in range(99)])
    labeled_df = select_with_keys(
        documents, F.col("lang").alias("label"), F.octet_length("text").alias("bytes")
    )
    sample = sample_examples(
        documents, labeled_df, max_texts=40, max_bytes=4000
    ).to_pandas()
    assert sample.text.is_unique and (sample.label == "bb").sum() == 20
    assert 1700 < sample[sample.label == "aa"].text.str.len().sum() <= 2000


def test_toxicity_f1_on_held_out_documents(spark, large_source):
    rows = (
        toxicity_scores(spark, large_source)
        .join(read_labels(spark, large_source), "doc_id")
        .toPandas()
    )
    assert (rows.held_out == (assign_folds(rows.doc_id, 5) == 0)).all() and (
        rows.predicted == (rows.score >= 0.5)
    ).all()
    held_out = rows[rows.held_out]
    for predictions in (held_out.predicted, held_out.flagged.astype(int)):
        assert (
            2
            * (predictions * held_out.toxic).sum()
            / (predictions + held_out.toxic).sum()
            >= 0.9
        )


def test_wide_cnn_filters_detect_phrase_at_any_position():
    def make_text(seed, toxic):
        return f"{generate_text(seed, 8)} {'soggy turnip' if toxic else 'turnip soggy'} {generate_text(-seed, 8)}"

    model = train_text_cnn(
        make_examples((seed % 2, make_text(seed, seed % 2)) for seed in range(2000))
    )
    held_out = [make_text(seed, seed % 2) for seed in range(2000, 2100)]
    scores = model.scores(
        pa.array([*held_out, generate_text(0, 8) * 20_000 + " soggy turnip"])
    )
    assert ((scores >= 0.5) == [0, 1] * 50 + [1]).mean() >= 0.95 and scores[-1] >= 0.5
    assert model.scores(
        pa.array(["soggy", "turnip", "", held_out[0]])
    ) == pytest.approx(
        [
            model.scores(pa.array([text]))[0]
            for text in ("soggy", "turnip", "", held_out[0])
        ],
        abs=1e-6,
    )


def test_calibrated_thresholds_separate_labels_per_language(spark):
    scores_by_lang = {"aa": (0.1, 0.3), "bb": (0.7, 0.9), None: (0.1, 0.3)}
    rows = [
        (100 * i + n, lang, scores_by_lang[lang][n % 2])
        for i, lang in enumerate(scores_by_lang)
        for n in range(20)
    ]
    rows += [(900, "cc", 0.1), (901, "cc", 0.3)]
    scored_df = spark.createDataFrame(rows, "doc_id long, lang string, score double")
    edge_case_labels = spark.createDataFrame(
        [(1, 0), (2, None), (None, 1)], LABELS_SCHEMA
    )
    labels = scored_df.selectExpr("doc_id", "doc_id % 2 AS toxic").union(
        edge_case_labels
    )
    thresholds = calibrate_thresholds(scored_df, labels)
    assert thresholds == pytest.approx({"aa": 0.2, "bb": 0.8}, abs=0.002)
    flagged_df = flag_toxic(scored_df, thresholds).where("flagged")
    assert collect_sorted_rows(flagged_df.select("lang", "score").distinct()) == [
        ("aa", 0.3),
        ("bb", 0.9),
    ]


def test_cross_fitting_prevents_label_leakage(spark):
    """Each text repeats a unique token, so its label can be memorized but not predicted out of fold."""
    labels = np.arange(60) // 2 % 2
    sample = make_examples((label, f"{i:03d}x " * 5) for i, label in enumerate(labels))
    sample = sample.append_column("text_hash", pa.array(range(-30, 30)))
    in_sample_scores = train_text_cnn(sample).scores(sample["text"].combine_chunks())
    rows = [
        *zip(range(-30, 30), in_sample_scores.tolist(), range(60)),
        (99, 0.25, 60),
        (None, None, 61),
    ]
    scored_df = spark.createDataFrame(rows, "text_hash long, score double, unseen long")

    def collect_scores(examples):
        return [
            score
            for _, score in collect_sorted_rows(
                cross_fit_scores(scored_df, examples, folds=2), "unseen", "score"
            )
        ]

    out_of_fold_scores = collect_scores(pa.concat_tables([sample, sample[:3]]))
    assert ((in_sample_scores >= 0.5) == labels).mean() >= 0.95
    assert (
        (np.array(out_of_fold_scores[:60]) >= 0.5) == labels
    ).mean() <= 0.65 and out_of_fold_scores[60:] == [0.25, None]
    assert collect_scores(sample[:0]) == [score for _, score, _ in rows]
