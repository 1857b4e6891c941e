"""Test fingerprints against a byte-by-byte reference and check how edits affect similarity."""

import math
import random
from itertools import combinations

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopsignal.llm.fingerprints import (
    MAX_DIFFERENCE,
    add_fingerprints,
    difference,
    quartile_digests,
)
from shopsignal.llm.queries import document_fingerprints
from tests.compare import collect_sorted_rows
from tests.llm.corpora import make_corpus, replace_random_words, generate_text


def plain_digest(text):
    """Compute the reference fingerprint of ``text``, excluding the checksum."""
    data, counts = bytes(4) + text.encode(), [0] * 256
    for end in range(4, len(data)):
        for salt, (near_offset, far_offset) in enumerate(combinations((1, 2, 3, 4), 2)):
            triplet_hash = (
                data[end] * 0x9E3779B1
                + data[end - near_offset] * 0x85EBCA77
                + data[end - far_offset] * 0xC2B2AE3D
            )
            counts[(triplet_hash + salt * 0x27D4EB2F) % 2**32 >> 24] += 1
    quartiles = [sorted(counts)[index] for index in (63, 127, 191)]
    ratios = "".join(
        f"{15 * quartile // max(quartiles[2], 1):x}" for quartile in quartiles[:2]
    )
    body = int(
        "".join(
            str(sum(count > quartile for quartile in quartiles)) for count in counts
        ),
        4,
    )
    return f"{round(math.log(len(data) - 3, 1.25)):02x}{ratios}{body:0128x}"


def compute_reference_difference(left, right):
    distance = int(left[:2] != right[:2])
    for header_field in (slice(2, 4), slice(4, 5), slice(5, 6)):
        delta = abs(int(left[header_field], 16) - int(right[header_field], 16))
        distance += delta and 1 + 8 * (delta - 1)
    for bucket in range(256):
        left_code, right_code = (
            int(digest[6:], 16) >> 2 * bucket & 3 for digest in (left, right)
        )
        distance += (0, 1, 2, 6)[abs(left_code - right_code)]
    return min(distance, MAX_DIFFERENCE)


@given(st.lists(st.text(max_size=300), min_size=1, max_size=5))
def test_digest_matches_reference_regardless_of_other_rows(texts):
    digests = quartile_digests(pa.array(["before", *texts])[1:]).to_pylist()
    assert [digest[2:] for digest in digests] == list(map(plain_digest, texts))
    assert digests[-1:] == quartile_digests(pa.array(texts[-1:])).to_pylist()


def test_difference_matches_reference_and_is_bounded(spark):
    rng = random.Random(2)
    digests = ["0" * 134, "f" * 134, *(rng.randbytes(67).hex() for _ in range(4))]
    digests += quartile_digests(
        pa.array([generate_text(1, size) for size in (0, 3, 100, 110, 130, 900)])
    ).to_pylist()
    pairs = [(left, right) for left in digests for right in digests]
    pairs_df = spark.createDataFrame(
        [*pairs, (None, digests[0])], "first string, second string"
    )
    actual = collect_sorted_rows(
        pairs_df.withColumn("points", difference(F.col("first"), F.col("second")))
    )
    assert actual == [
        *sorted((*pair, compute_reference_difference(*pair)) for pair in pairs),
        (None, digests[0], None),
    ]
    assert {distance for left, right, distance in actual if left == right} == {0}


def test_similarity_decreases_with_more_edits(spark):
    original = generate_text("original", 600)
    versions = [
        original,
        *(replace_random_words(original, 0, n_edits) for n_edits in (3, 40, 250)),
        generate_text("other", 600, "cc"),
    ]
    documents = make_corpus(spark, versions).withColumn("draft", F.lit(original))
    similarities = [
        score
        for _, score in collect_sorted_rows(
            add_fingerprints(documents, "draft"), "doc_id", "near_draft"
        )
    ]
    assert similarities == sorted(set(similarities), reverse=True)
    assert (
        similarities[0] == 1 and similarities[1] > 0.9 and 0 <= similarities[-1] < 0.3
    )


def test_suffix_of_long_text_affects_digest():
    prefix = generate_text("long", 100_000)
    left, right = quartile_digests(
        pa.array([prefix + "ab " * 20_000, prefix + "cd " * 20_000])
    ).to_pylist()
    assert compute_reference_difference(left, right) > 10


def test_compares_crawl_with_stored_fingerprints_from_previous_crawl(spark, tmp_path):
    stable_text = generate_text(1, 300)
    text_to_edit = generate_text(2, 300)
    crawls = {
        "first": [
            (1, stable_text),
            (1, stable_text),
            (2, text_to_edit),
            (3, None),
            (None, stable_text),
        ],
        "later": [
            (1, stable_text),
            (2, replace_random_words(text_to_edit, 0, 5)),
            (3, ""),
            (4, stable_text),
            (None, stable_text),
        ],
    }
    for name, rows in crawls.items():
        make_corpus(spark, rows).write.parquet(f"{tmp_path}/{name}/documents.parquet")
    document_fingerprints(spark, f"{tmp_path}/first").write.parquet(
        f"{tmp_path}/report"
    )
    comparison_df = document_fingerprints(
        spark, f"{tmp_path}/later", earlier=f"{tmp_path}/report"
    )
    unchanged, changed, *others = collect_sorted_rows(
        comparison_df, "doc_id", "likeness"
    )
    assert [unchanged, *others] == [
        (1, 1.0),
        (3, 1.0),
        (4, None),
        (None, None),
    ] and 0.85 < changed[1] < 1
