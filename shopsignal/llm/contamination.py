"""Benchmark decontamination: detect exact and near-duplicate copies of evaluation items in documents.

Sliding windows of roughly an item's length are fingerprinted with SimHash. Joining them to the item multi-index
returns every item window within a Hamming radius, which gives the item's candidate offset in the document. Each
candidate span is then verified against the item using the exact weighted Jaccard similarity of their shingles.

Before the shuffle, a size-bounded filter prunes windows whose context overlaps too little with any item to pass
verification. The filter has no false negatives: saturating it with a large benchmark only reduces pruning.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shopsignal.llm.batches import (
    TokenizedTexts,
    hash_windows,
    map_texts,
    mix64,
    tokenize_alphanumeric,
    slice_by_bytes,
    split_ideographs,
)
from shopsignal.llm.documents import (
    DOCUMENT_KEYS,
    join_on_document_keys,
    select_with_keys,
    text_or_empty,
    with_struct_fields,
)
from shopsignal.llm.simhash import (
    MAX_WEIGHT,
    MAX_WINDOW,
    index_keys,
    cumulative_votes,
    window_fingerprints,
)
from shopsignal.operators.joins import lookup_join
from shopsignal.workspace import delete_materialized, materialize, measured

# The shingle filter uses up to 128 bytes per benchmark word, capped at 32 MB.
MAX_FILTER_BYTES = 1 << 25

_FILTER_PAGE_SIZE = 1 << 16
_FULL_ITEM_SHARE = 255
_WORD_BITS = 20
# Windows fingerprinted per chunk, sized to keep their SimHash votes in the CPU cache.
_STRIDE = 8192
_HASH_LIST_TYPE = pa.list_(pa.int64())
_ITEM_TYPE = pa.struct(
    {
        "words": _HASH_LIST_TYPE,
        "size": pa.int64(),
        "fingerprints": _HASH_LIST_TYPE,
        "keys": _HASH_LIST_TYPE,
        "shares": _HASH_LIST_TYPE,
    }
)
_WINDOW_TYPE = pa.struct({"size": pa.int64(), "start": pa.int64(), "asked": pa.int64()})
_CANDIDATE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "text": pa.string(),
        "windows": pa.list_(_WINDOW_TYPE),
    }
)
_MATCH_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "item_id": pa.int64(),
        "similarity": pa.float64(),
    }
)
_MATCH_SCHEMA = pa.schema({"text_hash": pa.int64(), "match": _MATCH_TYPE})


class _MatchSettings(NamedTuple):
    word_weights: np.ndarray
    shingle_words: int
    min_similarity: float


class _ShingleFilter(NamedTuple):
    """Prefilter holding a hash table of weight ``shares`` and the ``longest`` item's word count per window size.

    Each shingle is inserted twice: by its own hash, and by its hash combined with the item's window size. A slot stores
    the maximum share of item weight among its shingles, rounded up to units of 1/255, so it is always an upper bound.
    """

    shares: np.ndarray
    longest: dict[int, int]

    def shares_of(self, keys: np.ndarray) -> np.ndarray:
        return self.shares[keys.view(np.int64) & len(self.shares) - 1]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.75,
    shingle_words: int = 5,
    radius: int = 7,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Find the ``benchmark`` items (``item_id``, ``text``) that each document contains.

    Words are lowercased alphanumeric runs, or single Chinese or Japanese characters. They are IDF-weighted, so
    boilerplate shared across items contributes little, and a shingle's weight is the sum of its word weights.
    An item shorter than ``shingle_words`` is a single shingle and matches wherever all its words appear
    consecutively. Exact copies are always found; edited copies require at least one window whose 64-bit
    fingerprint is within the Hamming ``radius``.

    The corpus is searched in one pass regardless of benchmark size, and the items stay on the executors. Only the word
    weights and the filter (at most ``max_filter_bytes``) are sent to every task. That limit does not affect results.

    Adds ``matches`` (``start`` and ``end`` in code points, ``item_id`` and ``similarity`` of each item's best
    match, the earliest if tied) and ``contaminated``. Null texts, and texts or items with no words, never match.
    Items are deduplicated. Null ids, duplicate rows, column name collisions and empty tables follow the
    package-wide conventions.
    """
    items = (
        benchmark.where("text IS NOT NULL")
        .select(F.col("item_id").cast("long"), "text")
        .distinct()
    )
    settings = _MatchSettings(
        _compute_idf_weights(items), shingle_words, min_similarity
    )
    items = with_struct_fields(
        items,
        map_texts(
            lambda texts: _fingerprint_items(texts, settings), _ITEM_TYPE, F.col("text")
        ),
    )
    items = items.withColumn("item", F.xxhash64("item_id", "text")).drop("text")
    items, (num_item_windows,) = measured(
        materialize, items, F.expr("nvl(sum(size(fingerprints)), 0)")
    )

    prefilter = partial(
        _find_candidates, _build_shingle_filter(items, max_filter_bytes), settings
    )
    texts = select_with_keys(
        documents, F.make_valid_utf8(text_or_empty()).alias("text")
    )
    candidate_docs = texts.mapInArrow(prefilter, from_arrow_schema(_CANDIDATE_SCHEMA))
    candidate_docs, (num_doc_windows,) = measured(
        materialize, candidate_docs, F.expr("nvl(sum(size(windows)), 0)")
    )
    texts = candidate_docs.drop("doc_id").dropDuplicates(["text_hash"])

    candidates = _find_alignments(
        texts, items, radius, vary_items=num_item_windows <= num_doc_windows
    )
    candidates = lookup_join(
        candidates, items.select("item", "item_id", "words"), ["item"]
    )
    candidates = lookup_join(candidates, texts.drop("windows"), ["text_hash"])
    matches = candidates.mapInArrow(
        partial(_verify_candidates, settings), from_arrow_schema(_MATCH_SCHEMA)
    )
    matches = matches.groupBy("text_hash").agg(
        F.sort_array(F.collect_set("match")).alias("matches")
    )
    annotated = join_on_document_keys(
        documents,
        materialize(
            lookup_join(
                candidate_docs.select(*DOCUMENT_KEYS).distinct(), matches, ["text_hash"]
            )
        ),
    )
    delete_materialized(items, candidate_docs)
    return annotated.withColumns(
        {
            "matches": F.coalesce("matches", F.array()),
            "contaminated": F.isnotnull("matches"),
        }
    )


def window_size(item_length: int, min_size: int) -> int:
    """Return an item's window size: the largest size, in 25% increments, that is at most 7/8 of its word count.

    Sharing sizes across items limits the fingerprints per word, and the margin lets a slightly truncated copy match
    exactly. An item with fewer than ``min_size`` words is a single window.
    """
    size = max(1, min(min_size, item_length))
    while (next_size := size + max(1, size // 4)) <= min(
        item_length * 7 // 8, MAX_WINDOW
    ):
        size = next_size
    return size


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_ideographs(tokenize_alphanumeric(texts))


def _compute_idf_weights(items: DataFrame) -> np.ndarray:
    """Compute integer log2 IDF weights as a fixed-size lookup table indexed by the leading bits of the word hash."""

    def to_buckets(texts: pa.Array) -> pa.Array:
        tokenized = _tokenize(texts)
        return pa.ListArray.from_arrays(
            tokenized.first.astype(np.int32), _word_buckets(tokenized.hashes())
        )

    bucket = F.explode(
        F.array_distinct(map_texts(to_buckets, pa.list_(pa.int64()), F.col("text")))
    )
    bucket_counts = items.select(bucket.alias("slot")).groupBy("slot").count().toArrow()
    item_frequencies = np.ones(1 << _WORD_BITS)
    item_frequencies[bucket_counts["slot"].to_numpy()] = bucket_counts[
        "count"
    ].to_numpy()
    return np.clip(
        np.round(1 + np.log2(max(1, items.count()) / item_frequencies)), 1, MAX_WEIGHT
    ).astype(np.uint8)


def _word_buckets(words: np.ndarray) -> np.ndarray:
    return (words >> (64 - _WORD_BITS)).astype(np.int64)


def _weighted_shingles(
    words: np.ndarray, width: int, settings: _MatchSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and weight of every shingle of ``width`` words."""
    prefix_sums = np.append(
        0, np.cumsum(settings.word_weights[_word_buckets(words)], dtype=np.int64)
    )
    return hash_windows(words, width), prefix_sums[width:] - prefix_sums[:-width]


def _shingle_weight_map(
    words: np.ndarray, width: int, settings: _MatchSettings
) -> dict[int, int]:
    hashes, weights = _weighted_shingles(words, width, settings)
    return dict(zip(hashes.view(np.int64).tolist(), weights.tolist(), strict=True))


def _simhash_windows(
    words: np.ndarray, size: int, settings: _MatchSettings
) -> np.ndarray:
    """Return the SimHash of every sliding window of ``size`` words."""
    weights = settings.word_weights[_word_buckets(words)]
    parts = [np.empty(0, np.uint64)]
    for chunk in (
        slice(start, start + _STRIDE + size - 1)
        for start in range(0, len(words), _STRIDE)
    ):
        parts.append(
            window_fingerprints(cumulative_votes(words[chunk], weights[chunk]), size)
        )
    return np.concatenate(parts).view(np.int64)


def _fingerprint_items(texts: pa.Array, settings: _MatchSettings) -> pa.Array:
    tokenized, items = _tokenize(texts), []
    for words in np.split(tokenized.hashes(), tokenized.first[1:-1]):
        size = window_size(len(words), settings.shingle_words)
        shingles = _shingle_weight_map(
            words, min(size, settings.shingle_words), settings
        )
        hashes, weights = np.array(list(shingles.items()), np.int64).reshape(-1, 2).T
        keys = np.append(
            hashes,
            _hash_with_window_size(hashes.astype(np.uint64), size).view(np.int64),
        )
        shares = np.tile(-(-_FULL_ITEM_SHARE * weights // max(1, weights.sum())), 2)
        items.append(
            (
                words.view(np.int64),
                size,
                _simhash_windows(words, size, settings),
                keys,
                shares,
            )
        )
    return pa.array(items, _ITEM_TYPE)


def _hash_with_window_size(shingles: np.ndarray, size: int) -> np.ndarray:
    return mix64(shingles + np.uint64(size))


def _build_shingle_filter(items: DataFrame, max_bytes: int) -> _ShingleFilter:
    """Build the filter page by page on the executors. At most a few dozen window sizes are collected to the driver."""
    size_stats = (
        items.where("size(words) > 0")
        .groupBy("size")
        .agg(F.max(F.size("words")), F.sum(F.size("words")))
        .collect()
    )
    num_slots = (
        1
        << (
            min(max_bytes, 128 * sum(num_words for *_, num_words in size_stats)) // 2
        ).bit_length()
    )
    page_size = min(num_slots, _FILTER_PAGE_SIZE)

    def build_page(entries: pa.Table) -> pa.Table:
        shares = np.zeros(page_size, np.uint8)
        shares[entries["slot"].to_numpy() % page_size] = entries["share"].to_numpy()
        return pa.table({"page": entries["page"][:1], "shares": [shares.tobytes()]})

    entries = items.selectExpr("inline(arrays_zip(keys, shares))").groupBy(
        F.expr(f"keys & {num_slots - 1} AS slot")
    )
    entries = entries.agg(F.max("shares").alias("share")).selectExpr(
        "*", f"slot DIV {page_size} AS page"
    )
    table = np.zeros((num_slots // page_size, page_size), np.uint8)
    for page, shares in (
        entries.groupBy("page")
        .applyInArrow(build_page, "page long, shares binary")
        .collect()
    ):
        table[page] = np.frombuffer(shares, np.uint8)
    return _ShingleFilter(
        table.ravel(),
        {size: max_item_length for size, max_item_length, _ in size_stats},
    )


def _find_candidates(
    gate: _ShingleFilter, settings: _MatchSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the texts with windows that pass the shingle filter, along with those windows and their fingerprints."""
    for batch in _split_batches(batches):
        tokenized = _tokenize(batch["text"])
        words = tokenized.hashes()
        windows = [np.empty((3, 0), np.int64)]
        for size, starts in _find_candidate_windows(
            words, tokenized.first, gate, settings
        ):
            for run_start, run_end in pairwise(
                [*np.flatnonzero(np.diff(starts, prepend=-2) > 1), len(starts)]
            ):
                fingerprints = _simhash_windows(
                    words[starts[run_start] : starts[run_end - 1] + size],
                    size,
                    settings,
                )
                windows.append(
                    np.stack(
                        [
                            np.full(run_end - run_start, size),
                            starts[run_start:run_end],
                            fingerprints,
                        ]
                    )
                )
        windows = np.hstack(windows)
        sizes, starts, fingerprints = windows.take(np.argsort(windows[1]), axis=1)
        text_indices = np.searchsorted(tokenized.first, starts, "right") - 1
        window_array = pa.StructArray.from_arrays(
            [sizes, starts - tokenized.first[text_indices], fingerprints],
            fields=list(_WINDOW_TYPE),
        )
        window_array = pa.ListArray.from_arrays(
            np.searchsorted(starts, tokenized.first), window_array
        )
        yield batch.append_column("windows", window_array).take(np.unique(text_indices))


def _find_candidate_windows(
    words: np.ndarray,
    text_offsets: np.ndarray,
    gate: _ShingleFilter,
    settings: _MatchSettings,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield, per window size, the start offsets of candidate windows that do not cross a text boundary.

    A match must cover at least ``min_similarity`` of its item's weight and lie within one item length of the window.
    """
    hits = {}
    for width in {min(size, settings.shingle_words) for size in gate.longest}:
        shingles = hash_windows(words, width)
        positions = np.flatnonzero(gate.shares_of(shingles) > 0)
        hits[width] = positions, shingles[positions]
    min_share = max(1, int(settings.min_similarity * _FULL_ITEM_SHARE))
    for size, max_item_length in gate.longest.items():
        positions, shingles = hits[min(size, settings.shingle_words)]
        shares = gate.shares_of(_hash_with_window_size(shingles, size))
        if shares.sum() < min_share:
            continue
        num_windows = max(0, len(words) - size + 1)
        context_size = 2 * max_item_length - size
        prefix_sums = np.cumsum(
            np.bincount(
                positions + max_item_length - size + 1,
                shares,
                num_windows + context_size,
            )
        )
        starts = np.flatnonzero(
            prefix_sums[context_size : context_size + num_windows]
            - prefix_sums[:num_windows]
            >= min_share
        )
        yield size, starts[
            starts + size
            <= text_offsets[np.searchsorted(text_offsets, starts, "right")]
        ]


def _find_alignments(
    texts: DataFrame, items: DataFrame, radius: int, vary_items: bool
) -> DataFrame:
    """Return candidate start offsets (``origins``) per text and item, from window pairs within the Hamming radius.

    One side of the join is exploded to all neighboring keys. Either side yields the same pairs, so it is cheaper to
    explode the one with fewer windows.
    """
    doc_windows = texts.select("text_hash", F.inline("windows"))
    doc_windows = doc_windows.withColumn(
        "key", F.explode(index_keys(F.col("asked"), 0 if vary_items else radius))
    )
    item_windows = items.select(
        "item", "size", F.posexplode("fingerprints").alias("in_item", "filed")
    )
    item_windows = item_windows.withColumn(
        "key", F.explode(index_keys(F.col("filed"), radius if vary_items else 0))
    )
    # Avoid a broadcast join: both sides are far larger than the planner's estimates, which use the unexploded tables.
    pairs = lookup_join(doc_windows, item_windows.hint("merge"), ["size", "key"])
    pairs = pairs.where(
        F.bit_count(F.col("asked").bitwiseXOR(F.col("filed"))) <= radius
    )
    return pairs.groupBy("text_hash", "item").agg(
        F.collect_set(F.col("start") - F.col("in_item")).alias("origins")
    )


def _verify_candidates(
    settings: _MatchSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        encoded_texts = batch["text"].dictionary_encode()
        tokenized = _tokenize(encoded_texts.dictionary)
        words, matches = tokenized.hashes(), []
        for text_index, row in zip(
            encoded_texts.indices.to_pylist(),
            batch.drop_columns("text").to_pylist(),
            strict=True,
        ):
            item_words = np.array(row["words"]).view(np.uint64)
            start_offsets = tokenized.first[text_index] + np.sort(row["origins"])
            if match := _find_best_match(
                tokenized, words, text_index, item_words, start_offsets, settings
            ):
                matches.append(
                    {
                        "text_hash": row["text_hash"],
                        "match": {**match, "item_id": row["item_id"]},
                    }
                )
        yield pa.RecordBatch.from_pylist(matches, _MATCH_SCHEMA)


def _find_best_match(
    tokenized: TokenizedTexts,
    words: np.ndarray,
    text_index: int,
    item_words: np.ndarray,
    start_offsets: Iterable[int],
    settings: _MatchSettings,
) -> dict[str, float] | None:
    """Return the most similar span at ``start_offsets`` (the first if tied), or None if all are below the threshold."""
    width = min(settings.shingle_words, len(item_words))
    item_shingles = _shingle_weight_map(item_words, width, settings)
    best_similarity = 0
    best_span = None
    for offset in start_offsets:
        start = max(offset, tokenized.first[text_index])
        end = min(offset + len(item_words), tokenized.first[text_index + 1])
        span_shingles = _shingle_weight_map(words[start:end], width, settings)
        similarity = sum(
            span_shingles[shingle]
            for shingle in span_shingles.keys() & item_shingles.keys()
        ) / sum((span_shingles | item_shingles).values())
        if similarity >= settings.min_similarity and similarity > best_similarity:
            best_similarity = similarity
            best_span = (tokenized.starts[start], tokenized.ends[end - 1])
        if best_similarity == 1:
            break
    if best_span is None:
        return None
    return {
        "start": tokenized.code_points(text_index, best_span[0]),
        "end": tokenized.code_points(text_index, best_span[1]),
        "similarity": best_similarity,
    }


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
    )
