"""Test substring deduplication against a brute-force count of every sliding window."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as some

from shopsignal.llm.documents import read_documents
from shopsignal.llm.phrases import split_at_minimizers, window_hashes
from shopsignal.llm.repeats import remove_repeats
from tests.llm.brute_force import find_repeated_byte_positions
from tests.llm.corpora import (
    collect_by_doc_id,
    make_corpus,
    replace_random_words,
    generate_text,
)


def assert_matches_brute_force(documents, min_bytes=200, **options):
    rows = remove_repeats(documents, min_bytes, **options).collect()
    assert len(rows) == documents.count()
    for row, spans in zip(
        rows,
        find_repeated_byte_positions([row.text for row in rows], min_bytes),
        strict=True,
    ):
        assert list(map(tuple, row.removed)) == spans, row.doc_id
        data = (row.text or "").encode()
        boundaries = [0, *(offset for span in spans for offset in span), len(data)]
        assert row.kept_bytes == b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
    return rows


def test_sample_corpus_matches_brute_force(spark, tiny_source):
    assert any(
        row.removed
        for row in assert_matches_brute_force(read_documents(spark, tiny_source))
    )


def test_thresholds_overlaps_and_frequent_passages_match_brute_force(spark):
    passage = generate_text("passage", 120)
    article = generate_text("article", 400, "cc")
    texts = [
        *(
            f"{generate_text(n, 20)}<{generate_text(length, 80)[:length]}>{generate_text(-n, 20)}"
            for length in (197, 198)
            for n in (length, 2 * length)
        ),
        *(
            f"{generate_text(n, n)} {passage[n : 500 - n]} {generate_text(-n, 30)}"
            for n in range(1, 40)
        ),
        *(replace_random_words(article, n, n) for n in range(8)),
        "a" * 200,
        "b" * 201,
        "ab " * 300 + generate_text("tail", 60),
        generate_text("twice", 60) + "|" + generate_text("twice", 60),
        # Each slice is below min_bytes; they would count as a repeat of the passage only if concatenated.
        passage[:150],
        passage[150:300],
    ]
    duplicate_text = generate_text("twin", 70)
    edge_case_rows = [
        (None, None),
        (None, ""),
        (None, generate_text("one", 90)),
        (None, generate_text("other", 90)),
        (900, duplicate_text),
        (900, duplicate_text),
        (900, "x"),
    ]
    assert_matches_brute_force(
        make_corpus(spark, [*texts, *edge_case_rows]), group_size=5
    )


def test_two_letter_alphabet_matches_brute_force(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab", (4, 1), k=rng.randrange(400))) for _ in range(60)
    ]
    assert_matches_brute_force(make_corpus(spark, texts), 24, group_size=50)


def test_truncated_duplicates_match_brute_force(spark):
    texts = [generate_text(seed, 80) for seed in range(40)]
    assert_matches_brute_force(
        make_corpus(
            spark, texts + [text[: 200 + 5 * seed] for seed, text in enumerate(texts)]
        )
    )


def test_splitting_multibyte_character_produces_valid_text(spark):
    shared_prefix = generate_text("shared", 60)
    rows = collect_by_doc_id(
        remove_repeats(
            make_corpus(spark, [shared_prefix + "é!", shared_prefix + "è?", None])
        )
    )
    assert (rows[0].kept_bytes, rows[0].kept_text) == (b"\xa9!", "�!")
    assert (rows[2].kept_bytes, rows[2].kept_text, rows[2].removed) == (b"", None, [])


def test_rejects_too_small_min_bytes(spark):
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeats(make_corpus(spark, []), 8)


@given(
    some.binary(max_size=60),
    some.binary(min_size=40, max_size=40),
    some.binary(max_size=60),
)
def test_window_phrases_and_hash_are_position_independent(prefix, window, suffix):
    def get_hashes_at(data, offset):
        data = np.frombuffer(data, np.uint8)
        phrases = split_at_minimizers(data, len(window))
        return (
            phrases.hashes[phrases.first[offset] : phrases.last[offset]].tolist(),
            window_hashes(data, len(window))[offset],
        )

    assert get_hashes_at(window, 0)[0]
    assert get_hashes_at(prefix + window + suffix, len(prefix)) == get_hashes_at(
        window, 0
    )
