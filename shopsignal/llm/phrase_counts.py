"""Exact counts of all frequent phrases in a corpus, computed by merging sorted runs from HAT-tries by prefix.

Each word starts one *path*, made up of the text's language, the word and the next few words. A phrase's count is the
number of paths it is a prefix of, so one record per word covers all phrase lengths (Berberich and Bedathur, 2013).

1. A first pass measures the size of each hash partition for prefixes of one, two or more words.
2. Each task counts its paths in a trie. A full trie is spilled as one sorted run per partition. A subtree is
   partitioned by its first word or, if that partition is skewed, split by the next word, and so on.
3. Each partition's runs are merged. The merge emits only frequent phrases and the few prefixes that were split.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shopsignal.llm.batches import (
    TokenizedTexts,
    hash_ranges,
    concat_text_bytes,
    mix64,
    slice_by_bytes,
)
from shopsignal.llm.documents import text_or_empty
from shopsignal.llm.hat_trie import HatTrie
from shopsignal.llm.phrase_runs import (
    RUN_SCHEMA,
    PHRASE_COUNT_SCHEMA,
    merge_runs,
    build_sorted_runs,
)
from shopsignal.session import get_shuffle_partitions
from shopsignal.workspace import checkpoint

UNKNOWN_LANGUAGE = "und"
# Both kinds of delimiter separate words. A phrase never spans a phrase delimiter.
WORD_DELIMITERS = b" \t"
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

# Every task receives a table with one skew flag per partition and prefix length. This caps it at 4 MB per length.
MAX_PARTITIONS = 1 << 22

_NORMALIZATION_TABLE = bytes.maketrans(
    WORD_DELIMITERS + PHRASE_DELIMITERS,
    b" " * len(WORD_DELIMITERS) + b"." * len(PHRASE_DELIMITERS),
).lower()
_BYTES_PER_WORD = 6
_MAX_VOCABULARY_BYTES = 1 << 25


def count_phrases(
    documents: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    paths_at_once: int = 400_000,
) -> DataFrame:
    """Count the phrases that occur at least ``min_count`` times in a language.

    Returns ``lang``, ``phrase``, ``n_words`` and ``count``. Texts are split into segments on ``PHRASE_DELIMITERS``,
    then into words on spaces and tabs, with A-Z lowercased. A phrase is 1 to ``max_words`` consecutive words of one
    segment, joined by spaces; overlapping occurrences are all counted. Each language with at least one word also gets
    a row for the empty phrase, which holds its total word count.

    ``paths_at_once`` is the approximate number of paths per trie, and the average per merge, regardless of word or
    phrase skew. It does not affect the result. A null text is treated as empty and a null ``lang`` as ``und``. Long
    texts are not truncated, duplicate rows are all counted, other columns are ignored, and empty input returns no rows.
    """
    if not 2 <= max_words < 255 or min(min_count, paths_at_once) < 1:
        raise ValueError(
            "max_words must lie between 2 and 254, and min_count and paths_at_once must be positive"
        )
    # Hex-encode the language and prefix it with a colon so that any value is a single token.
    label = F.concat(F.lit(":"), F.hex(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE))))
    texts = documents.select(
        label.alias("label"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    total_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    required_partitions = math.ceil(total_bytes / _BYTES_PER_WORD / paths_at_once)
    skew_mask = _find_skewed_partitions(
        texts,
        max_words,
        min(
            MAX_PARTITIONS,
            max(required_partitions, get_shuffle_partitions(documents.sparkSession)),
        ),
    )

    runs = texts.mapInArrow(
        partial(_spill_tries, skew_mask, paths_at_once), from_arrow_schema(RUN_SCHEMA)
    )
    # Assign partitions to tasks round-robin. Hashing would give some tasks several times as many as others.
    runs = runs.repartitionById(
        get_shuffle_partitions(documents.sparkSession), "partition"
    )
    partial_counts = runs.groupBy("partition").applyInArrow(
        lambda partition_runs: merge_runs(partition_runs, min_count),
        from_arrow_schema(PHRASE_COUNT_SCHEMA),
    )
    totals = partial_counts.groupBy("label", "phrase", "n_words").agg(
        F.sum("count").alias("count")
    )
    frequent_phrases = totals.where(
        (F.col("count") >= min_count) | (F.col("n_words") == 0)
    )
    return frequent_phrases.selectExpr(
        "string(unhex(substring(label, 2))) AS lang", "phrase", "n_words", "count"
    )


def partition_paths(
    hashes: np.ndarray, crowded: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the partition and length of each path's shortest prefix that maps to a non-skewed partition.

    Paths are given as word hashes, and ``crowded`` flags the skewed partitions for each prefix length.
    """
    pending_paths = np.arange(hashes.shape[1])
    prefix_hashes = np.uint64(0)
    partitions, depths = np.zeros((2, len(pending_paths)), np.int64)
    for depth, (word_hashes, is_skewed) in enumerate(
        zip(hashes, crowded, strict=True), start=1
    ):
        prefix_hashes, partition_ids = _extend_prefixes(
            prefix_hashes, word_hashes[pending_paths], len(is_skewed)
        )
        partitions[pending_paths], depths[pending_paths] = partition_ids, depth
        pending_paths = pending_paths[is_skewed[partition_ids]]
        prefix_hashes = prefix_hashes[is_skewed[partition_ids]]
    return partitions, depths


def _find_skewed_partitions(
    texts: DataFrame, max_words: int, num_partitions: int
) -> np.ndarray:
    """For each prefix length, flag the partitions that would receive more than twice the mean number of paths.

    Full-length paths cannot be split further and do not need to be, since the trie pre-aggregates identical paths.
    """

    def count_paths_per_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        loads = np.zeros((max_words - 1, num_partitions), np.int64)
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        ):
            tokens = _tokenize(chunk["text"])
            prefix_hashes = np.uint64(0)
            for load, word_hashes in zip(
                loads, _build_paths(tokens, tokens.hashes(), len(loads)), strict=True
            ):
                prefix_hashes, partition_ids = _extend_prefixes(
                    prefix_hashes, word_hashes, num_partitions
                )
                np.add.at(load, partition_ids, 1)
        yield pa.record_batch({"slot": np.flatnonzero(loads), "load": loads[loads > 0]})

    loads = checkpoint(
        texts.mapInArrow(count_paths_per_partition, "slot long, load long")
        .groupBy("slot")
        .agg(F.sum("load").alias("load"))
    )
    mean_load = (
        loads.where(F.col("slot") < num_partitions).agg(F.sum("load")).first()[0] or 0
    ) / num_partitions
    skew_mask = np.zeros((max_words, num_partitions), np.bool_)
    skew_mask.flat[
        loads.where(F.col("load") > 2 * mean_load)
        .select("slot")
        .toArrow()["slot"]
        .to_numpy()
    ] = True
    return skew_mask


def _spill_tries(
    crowded: np.ndarray, paths_at_once: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load a task's texts into tries, in chunks of a third of a trie's capacity, and spill each trie as sorted runs."""
    chunk_bytes = paths_at_once * _BYTES_PER_WORD // 3
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], chunk_bytes)
    )
    for first_chunk in chunks:
        trie, vocabulary = HatTrie(1 + len(crowded)), pa.array([b""], pa.large_binary())
        for chunk in chain([first_chunk], chunks):
            vocabulary = _insert_texts(chunk, trie, vocabulary)
            if len(trie) >= paths_at_once or vocabulary.nbytes >= _MAX_VOCABULARY_BYTES:
                break
        if len(trie):
            paths, counts = (
                np.concatenate(parts, axis=-1)
                for parts in zip(*trie.subtrees(), strict=True)
            )
            data, offsets = concat_text_bytes(vocabulary)
            hashes = hash_ranges(data, offsets[:-1] + 1, offsets[1:] - 1)
            yield build_sorted_runs(
                vocabulary, paths, counts, *partition_paths(hashes[paths[1:]], crowded)
            )


def _insert_texts(
    batch: pa.RecordBatch, trie: HatTrie, vocabulary: pa.Array
) -> pa.Array:
    """Add the paths of a batch of labeled texts to the trie, and return the vocabulary with new words appended."""
    tokens = _tokenize(batch["text"])
    labels = batch["label"].cast(vocabulary.type)
    word_bytes = tokens.data[(tokens.data != ord(" ")) & (tokens.data != ord("."))]
    offsets = np.append(0, np.cumsum(tokens.ends - tokens.starts))
    words = pa.Array.from_buffers(
        vocabulary.type,
        len(tokens.starts),
        [None, *map(pa.py_buffer, (offsets, word_bytes))],
    )
    encoded = pa.concat_arrays([vocabulary, labels, words]).dictionary_encode()
    label_ids, word_ids = np.split(
        encoded.indices.to_numpy()[len(vocabulary) :], [len(labels)]
    )
    paths = np.vstack(
        [
            np.repeat(label_ids, np.diff(tokens.first)),
            _build_paths(tokens, word_ids, trie.width - 1),
        ]
    )
    trie.add(paths, np.ones(len(word_ids), np.int64))
    return encoded.dictionary


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words, normalizing word delimiters to spaces and phrase delimiters to periods."""
    data, offsets = concat_text_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    boundaries = np.flatnonzero(np.diff((data != ord(" ")) & (data != ord(".")))) + 1
    return TokenizedTexts(
        data,
        offsets,
        boundaries[0::2],
        boundaries[1::2],
        np.searchsorted(boundaries[0::2], offsets),
    )


def _build_paths(tokens: TokenizedTexts, codes: np.ndarray, width: int) -> np.ndarray:
    """Return the codes of the ``width`` words starting at each word, zero-padded past the end of its segment."""
    continues_segment = np.ones(len(codes) + 1, np.bool_)
    continues_segment[tokens.first] = continues_segment[
        np.searchsorted(tokens.starts, np.flatnonzero(tokens.data == ord(".")))
    ] = False
    paths = np.zeros((width, len(codes)), codes.dtype)
    paths[0] = codes
    for position in range(1, width):
        paths[position, :-1] = paths[position - 1, 1:] * continues_segment[1:-1]
    return paths


def _extend_prefixes(
    prefix_hashes: np.ndarray, word_hashes: np.ndarray, num_partitions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each prefix by one word, and return the new hashes and their partition ids."""
    extended_hashes = mix64(prefix_hashes + word_hashes)
    return extended_hashes, ((extended_hashes >> 32) * num_partitions >> 32).view(
        np.int64
    )
