"""Test near-duplicate clusters against a brute-force all-pairs comparison."""

import logging
import random

import numpy as np
import pyarrow as pa
import pytest

from shopsignal.llm.components import connected_components
from shopsignal.llm.documents import read_documents
from shopsignal.llm.minhash import (
    circulant_signature,
    intersection_sizes,
    spanning_forest_edges,
)
from shopsignal.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.compare import collect_sorted_rows
from tests.llm.brute_force import (
    find_connected_components,
    find_duplicate_components,
    get_shingles,
)
from tests.llm.corpora import (
    make_corpus,
    replace_random_words,
    generate_text,
    generate_words,
)


def assert_matches_brute_force(documents, **options):
    rows = find_near_duplicates(documents, **options).collect()
    expected = find_duplicate_components({row.doc_id: row.text for row in rows})
    assert {row.doc_id: row.component_id for row in rows} == expected
    assert all(row.n_shingles == len(get_shingles(row.text)) for row in rows)
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    return expected


def test_sample_corpus_matches_brute_force(spark, small_source):
    assert (
        len(
            set(
                assert_matches_brute_force(read_documents(spark, small_source)).values()
            )
        )
        < 920
    )


def test_skewed_buckets_chains_and_threshold_cases_match_brute_force(spark):
    base_text = generate_text("base", 120)
    footer = generate_text("footer", 70)
    chain_words = generate_words("drift", 400)
    unique_words = [f"w{i}" for i in range(44)]
    texts = [
        " ".join(unique_words),
        " ".join(unique_words[:34]),
        " ".join(unique_words[11:]),
        *(replace_random_words(base_text, n, n % 5) for n in range(80)),
        # Near-duplicate pairs that share LSH buckets with the large cluster but do not belong to it.
        *(
            replace_random_words(
                replace_random_words(base_text, f"far{n // 2}", 5), n, 1
            )
            for n in range(30)
        ),
        *(f"{generate_text(n, 10 + n)} {footer}" for n in range(30)),
        *(
            " ".join(chain_words[start : start + 100])
            for start in random.Random(0).sample(range(0, 300, 10), 30)
        ),
        *(
            "Two Words",
            "two\twords",
            "TWO words more",
            "É",
            "é",
            "",
            "",
            " \n",
            None,
            None,
        ),
    ]
    component_ids = assert_matches_brute_force(
        make_corpus(spark, texts), tile_shingles=4000
    )
    assert (component_ids[1], component_ids[2]) == (0, 2)


@pytest.mark.parametrize("body_words", [150, 300])
def test_templated_pages_avoid_most_pairwise_comparisons(spark, caplog, body_words):
    rng = random.Random(0)
    paragraphs = [generate_text(f"paragraph{n}", 30) for n in range(60)]
    pages = [
        " ".join([generate_text("body", body_words), *rng.sample(paragraphs, 4)])
        for _ in range(400)
    ]
    with caplog.at_level(logging.INFO, "shopsignal.llm.near_duplicates"):
        component_ids = assert_matches_brute_force(make_corpus(spark, pages))
    assert len(set(component_ids.values())) < 400
    assert sum(record.args[0] for record in caplog.records) < 400 * 399 / 2 / 4


def test_intersection_sizes_respects_pair_mask():
    rng = np.random.default_rng(0)
    left, right = (
        [rng.choice(200_000, size, replace=False) for size in (0, 1, 70, 150_000)]
        for _ in range(2)
    )
    pair_mask = ~np.eye(4, k=1, dtype=bool)
    expected = np.array(
        [
            [len(np.intersect1d(left_set, right_set)) for right_set in right]
            for left_set in left
        ]
    )
    assert (
        intersection_sizes(pa.array(left), pa.array(right), pair_mask)
        == expected * pair_mask
    ).all()


def test_deduplication_keeps_exactly_one_row_per_cluster(spark):
    text_a, text_b, text_c, text_d = (generate_text(seed, 100) for seed in range(4))
    rows = [
        (5, text_a),
        (5, text_a),
        (7, replace_random_words(text_a, 0, 1)),
        (None, text_a),
        (None, text_b),
        (None, text_b),
        (8, text_c),
        (8, text_d),
        (9, None),
    ]
    deduplicated = collect_sorted_rows(
        drop_near_duplicates(make_corpus(spark, rows)), "doc_id", "text"
    )
    assert deduplicated == [
        (5, text_a),
        *sorted([(8, text_c), (8, text_d)]),
        (9, None),
        (None, text_b),
    ]


def test_signatures_estimate_jaccard_similarity():
    rng = np.random.default_rng(0)
    signature_matches = []
    for _ in range(300):
        hashes = rng.integers(0, 2**64, 80, np.uint64)
        signature_matches.append(
            circulant_signature(hashes[:70], 160)
            == circulant_signature(hashes[10:], 160)
        )
    estimates = np.mean(signature_matches, axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert estimates.std() == pytest.approx((0.75 * 0.25 / 160) ** 0.5, rel=0.2)


def test_spanning_forest_preserves_components_with_fewer_edges():
    adjacency = np.random.default_rng(0).random((40, 50)) < 0.04

    def get_components(rows, columns):
        return find_connected_components(zip(rows, columns + 40), range(90))

    assert get_components(*spanning_forest_edges(adjacency)) == get_components(
        *np.nonzero(adjacency)
    )
    assert len(spanning_forest_edges(np.ones((40, 50), bool))[0]) == 89


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 130)),
        (50, 51),
        (51, 52),
        (52, 50),
        (60, 60),
    ]
    expected = find_connected_components(
        edges, {node for edge in edges for node in edge}
    )
    actual = collect_sorted_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    )
    assert actual == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )
