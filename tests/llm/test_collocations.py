"""Test phrase counts and collocations against Python and SQL references, and unit test the trie and sorted runs."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shopsignal.llm.collocations import mine_collocations, score_collocations
from shopsignal.llm.hat_trie import HatTrie
from shopsignal.llm.phrase_counts import count_phrases, partition_paths
from shopsignal.llm.phrase_runs import merge_runs, build_sorted_runs
from shopsignal.llm.queries import top_collocations
from shopsignal.llm.queries_sql import TOP_COLLOCATIONS
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import make_edge_case_corpus, make_corpus

PHRASE_COUNTS_SCHEMA = "lang string, phrase string, n_words int, count long"


def brute_force_phrase_counts(rows, max_words, min_count):
    """Compute the expected ``count_phrases`` rows by enumerating every phrase in every text."""
    counts = Counter()
    for text, lang in rows:
        for segment in re.split(
            "[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^\x20\x09]+", segment)
            for start in range(len(words)):
                for n_words in range(min(max_words, len(words) - start) + 1):
                    counts[
                        "und" if lang is None else lang,
                        " ".join(words[start : start + n_words]),
                        n_words,
                    ] += 1
    return sorted(
        (*key, count)
        for key, count in counts.items()
        if count >= min_count or not key[2]
    )


@given(
    st.lists(st.lists(st.tuples(*[st.integers(0, 5)] * 3), min_size=1), max_size=6),
    st.integers(2, 9),
)
def test_trie_matches_counter_and_respects_container_capacity(batches, capacity):
    trie = HatTrie(3, capacity)
    for batch in batches:
        trie.add(np.array(batch).T, np.ones(len(batch), int))
    actual = [
        (tuple(path), count)
        for paths, counts in trie.subtrees()
        for path, count in zip(paths.T.tolist(), counts)
    ]
    assert sorted(actual) == sorted(
        Counter(path for batch in batches for path in batch).items()
    )
    assert len(trie) == len(actual) and all(
        len(counts) <= capacity for _, counts in trie.subtrees()
    )


def test_trie_bursts_only_frequent_words_into_nodes():
    trie = HatTrie(2, capacity=10)
    trie.add(
        np.array(
            [(7, word) for word in range(40)] + [(word, 1) for word in range(40)]
        ).T,
        np.ones(80, int),
    )
    assert [
        word for word, child in trie.children.items() if isinstance(child, HatTrie)
    ] == [7]


def test_runs_are_sorted_prefix_compressed_and_mergeable_across_vocabularies():
    def make_run(words, paths, counts):
        vocabulary = pa.array(
            [word.encode() for word in ("", *words)], pa.large_binary()
        )
        ones = np.ones(len(paths), np.int64)
        return build_sorted_runs(
            vocabulary, np.array(paths, np.int32).T, np.array(counts), ones, ones
        )

    first_run = make_run(
        ["en", "york", "new", "era"], [(1, 2, 0), (1, 3, 2), (1, 3, 4)], [5, 3, 1]
    )
    second_run = make_run(["new", "en", "york"], [(2, 1, 3)], [2**40])
    assert first_run["words"].to_pylist() == [b"en new era york york"]
    merged = merge_runs(
        pa.Table.from_batches([first_run, second_run]), min_count=2
    ).to_pydict()
    expected = {"": 2**40 + 9, "new": 2**40 + 4, "york": 5, "new york": 2**40 + 3}
    assert dict(zip(merged["phrase"], merged["count"])) == expected


def test_skewed_bigram_subtree_is_distributed_across_partitions():
    hashes = np.array([(11, 12, third_hash) for third_hash in range(2000)], np.uint64).T
    is_skewed = np.zeros((3, 10), np.bool_)
    for depth in (1, 2):
        partitions, depths = partition_paths(hashes, is_skewed)
        assert len(set(partitions)) == 1 and set(depths) == {depth}
        is_skewed[depth - 1, partitions[0]] = True
    assert np.bincount(partition_paths(hashes, is_skewed)[0]).max() < 300


@pytest.mark.parametrize(
    ("max_words", "min_count", "paths_at_once"),
    [(4, 1, 400_000), (4, 3, 150), (2, 5, 400)],
)
def test_counts_are_exact_with_hot_prefixes_and_special_characters(
    spark, max_words, min_count, paths_at_once
):
    rng = random.Random(1)
    parts = ["of the "] * 12 + [
        "The ",
        "É ",
        "é ",
        "a b ",
        "\x00 ",
        "\x1c",
        "😀",
        "\t",
        "\x85",
        *".,;:!?\n\v\f\r",
    ]
    parts += [f"w{i} " for i in range(30)]
    languages = ["en", "en", "en", None, "und", "", "a b", "."]
    rows = [
        ("".join(rng.choices(parts, k=rng.randrange(90))), rng.choice(languages))
        for _ in range(150)
    ]
    documents = make_corpus(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    counts_df = count_phrases(documents, max_words, min_count, paths_at_once)
    assert collect_sorted_rows(counts_df) == brute_force_phrase_counts(
        rows, max_words, min_count
    )


def test_edge_case_counts_are_exact_across_multiple_spills(spark):
    documents = make_edge_case_corpus(spark).selectExpr(
        "*", "'own' AS label", "'own' AS phrase"
    )
    documents = documents.union(documents).coalesce(1)
    expected = brute_force_phrase_counts(
        collect_sorted_rows(documents, "text", "lang"), 4, 4
    )
    assert (
        collect_sorted_rows(count_phrases(documents, min_count=4, paths_at_once=20_000))
        == expected
    )


def test_drops_fragments_and_breaks_ties_by_count_then_byte_order(spark):
    texts = (
        ["New York City."] * 4
        + ["new york"]
        + ["é é2, z z2"] * 3
        + ["a b"] * 4
        + ["la la la la"]
    )
    assert collect_sorted_rows(
        mine_collocations(make_corpus(spark, texts), length=4, min_count=3)
    ) == [
        ("dd", 1, "a b", 4, 4, 4, 38, 1_000_000),
        ("dd", 2, "z z2", 3, 3, 3, 38, 1_000_000),
        ("dd", 3, "é é2", 3, 3, 3, 38, 1_000_000),
        ("dd", 4, "new york city", 4, 5, 4, 38, 888_888),
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    large_count = 2**62
    counts = [
        ("en", "", 0, 2 * large_count - 1),
        ("en", "a", 1, large_count + 1),
        ("en", "b", 1, large_count),
        ("en", "a b", 2, large_count),
    ]
    assert collect_sorted_rows(
        score_collocations(spark.createDataFrame(counts, PHRASE_COUNTS_SCHEMA)),
        "phrase",
        "score",
    ) == [("a b", 999_999)]


@pytest.mark.parametrize("texts", [[], [None, "", " .\n"]])
def test_corpus_without_words_returns_no_collocations(spark, texts):
    assert mine_collocations(make_corpus(spark, texts), min_count=1).collect() == []


def test_top_collocations_matches_sql(spark, small_source):
    assert_matches_sql(
        top_collocations(spark, small_source), small_source, TOP_COLLOCATIONS
    )
