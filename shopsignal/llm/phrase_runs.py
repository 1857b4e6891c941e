"""Build and merge sorted runs of word paths and their counts, the format used to shuffle tries.

A path is a label followed by words, padded with ``END_WORD_ID``. Word ids are local to a trie, so a run stores the
words themselves, which rules out collisions. Runs are front-coded: a path omits the prefix it shares with the
previous path.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_WORD_ID = 0

RUN_SCHEMA = pa.schema(
    {"partition": pa.int32(), "words": pa.binary(), "entries": pa.binary()}
)
PHRASE_COUNT_SCHEMA = pa.schema(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "n_words": pa.int32(),
        "count": pa.int64(),
    }
)

# A path has ``length`` elements, of which the first ``shared`` match the previous path. Its first ``depth`` words
# are the partition key, so its partition contains every occurrence of its prefixes of at least that many words.
_ENTRY_DTYPE = np.dtype(
    [("shared", np.uint8), ("length", np.uint8), ("depth", np.uint8), ("count", "<i8")]
)
_SPACE = pa.scalar(b" ", pa.large_binary())


def build_sorted_runs(
    vocabulary: pa.Array,
    paths: np.ndarray,
    counts: np.ndarray,
    partitions: np.ndarray,
    depths: np.ndarray,
) -> pa.RecordBatch:
    """Serialize distinct paths into one sorted run per partition.

    Word ids are indices into ``vocabulary``, where ``END_WORD_ID`` maps to the empty string.
    """
    sort_keys = pa.record_batch(
        [partitions, *_sort_vocabulary(vocabulary)[1][paths]],
        list(map(str, range(1 + len(paths)))),
    )
    order = (
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
        .to_numpy()
        .view(np.int64)
    )
    paths = paths.take(order, axis=1)
    partitions = partitions[order]
    run_starts = np.flatnonzero(np.diff(partitions, prepend=-1))

    entries = np.zeros(len(counts), _ENTRY_DTYPE)
    entries["count"], entries["depth"], entries["length"] = (
        counts[order],
        depths[order],
        (paths != END_WORD_ID).sum(axis=0),
    )
    entries["shared"][1:] = (paths[:, 1:] != paths[:, :-1]).argmax(axis=0)
    entries["shared"][run_starts] = 0

    entry_offsets = np.append(run_starts, len(entries))
    word_offsets = np.append(
        0, np.cumsum(entries["length"] - entries["shared"], dtype=np.int64)
    )[entry_offsets]
    suffix_words = pa.LargeListArray.from_arrays(
        word_offsets,
        vocabulary.take(paths.T[_stored_suffix_mask(entries, len(paths)).T]),
    )
    buffers = [
        None,
        pa.py_buffer(entry_offsets * _ENTRY_DTYPE.itemsize),
        pa.py_buffer(entries.tobytes()),
    ]
    packed_entries = pa.Array.from_buffers(pa.large_binary(), len(run_starts), buffers)
    return pa.record_batch(
        [partitions[run_starts], pc.binary_join(suffix_words, _SPACE), packed_entries],
        RUN_SCHEMA.names,
    ).cast(RUN_SCHEMA)


def merge_runs(runs: pa.Table, min_count: int) -> pa.Table:
    """Merge one partition's runs into ``PHRASE_COUNT_SCHEMA`` rows, omitting prefixes that cannot reach ``min_count``."""
    entries = np.frombuffer(b"".join(runs["entries"].to_numpy()), _ENTRY_DTYPE)
    suffix_words = pc.split_pattern(
        runs["words"].cast(pa.large_binary()).combine_chunks(), b" "
    ).flatten()
    suffix_words = suffix_words.dictionary_encode()
    vocabulary, ranks = _sort_vocabulary(suffix_words.dictionary)

    suffix_mask = _stored_suffix_mask(entries, entries["length"].max())
    paths = np.zeros(suffix_mask.shape, np.int32)
    paths.T[suffix_mask.T] = ranks[suffix_words.indices.to_numpy()]
    for word_ids, is_stored in zip(paths, suffix_mask, strict=True):
        word_ids[:] = word_ids[
            np.maximum.accumulate(np.arange(len(is_stored)) * is_stored)
        ]

    count_tables = []
    for n_words, path_indices, totals in _sum_prefix_counts(paths, entries, min_count):
        label, *words = map(vocabulary.take, paths[: 1 + n_words, path_indices])
        phrase = (
            pc.binary_join_element_wise(*words, _SPACE)
            if words
            else pa.repeat("", len(totals))
        )
        count_tables.append(
            pa.table(
                [label, phrase, np.full(len(totals), n_words), totals],
                PHRASE_COUNT_SCHEMA.names,
            ).cast(PHRASE_COUNT_SCHEMA)
        )
    return pa.concat_tables(count_tables)


def _sum_prefix_counts(
    paths: np.ndarray, entries: np.ndarray, min_count: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each prefix length, yield a representative path index and the total count of every retained prefix.

    Runs are merged one trie level at a time; NumPy's stable sort detects presorted runs and merges them. An extension
    is never more frequent than its prefix, so the subtree of an infrequent prefix is pruned without being merged.
    """
    lengths, depths, counts = (
        np.ascontiguousarray(entries[name]) for name in ("length", "depth", "count")
    )
    active_paths = np.arange(len(entries))
    parent_ids = np.zeros(len(entries), np.int64)
    for n_words, word_ids in enumerate(paths):
        keys = parent_ids << 32 | word_ids[active_paths]
        order = np.argsort(keys, kind="stable")
        active_paths = active_paths[order]
        is_group_start = np.diff(keys[order], prepend=-1) > 0
        group_starts = np.flatnonzero(is_group_start)
        node_ids = np.cumsum(is_group_start) - 1
        totals = np.add.reduceat(counts[active_paths], group_starts)
        should_emit = (totals >= min_count) | (
            depths[active_paths[group_starts]] > n_words
        )
        yield n_words, active_paths[group_starts[should_emit]], totals[should_emit]
        should_extend = should_emit[node_ids] & (lengths[active_paths] > 1 + n_words)
        active_paths = active_paths[should_extend]
        parent_ids = node_ids[should_extend]


def _stored_suffix_mask(entries: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the positions in each path that its run stores explicitly."""
    positions = np.arange(width, dtype=np.uint8)[:, None]
    return (entries["shared"] <= positions) & (positions < entries["length"])


def _sort_vocabulary(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted vocabulary and the rank of each input word."""
    order = pc.sort_indices(vocabulary).to_numpy()
    ranks = np.empty(len(vocabulary), np.int32)
    ranks[order] = np.arange(len(vocabulary))
    return vocabulary.take(order), ranks
