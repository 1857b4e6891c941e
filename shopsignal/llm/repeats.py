"""Exact substring deduplication using a sparse suffix array built by prefix doubling.

Ranking the suffix at every byte offset would shuffle on the order of a hundred times the corpus size. Instead:

1. Texts are split into content-defined chunks (phrases), about four per threshold length, so identical substrings
   get the same boundaries.
2. Prefix doubling ranks the suffixes that start at phrase boundaries. A run of phrases that is still duplicated
   past the threshold is removed, and a unique run rules out every window that contains it.
3. The remaining windows lie at the unaligned edges of duplicates. They are compared with each other and with one
   occurrence of each removed run, which makes the result byte-exact.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from shopsignal.functions.numbers import hash_bucket
from shopsignal.llm.batches import expand_ranges, slice_by_bytes
from shopsignal.llm.documents import (
    DOCUMENT_KEYS,
    join_on_document_keys,
    deduplicate_documents,
    select_with_keys,
    find_duplicate_keys,
    text_or_empty,
    with_struct_fields,
)
from shopsignal.llm.phrases import (
    GRAM_BYTES,
    coverage_mask,
    split_at_minimizers,
    merge_ranges,
    window_hashes,
)
from shopsignal.llm.prefix_doubling import SuffixOutcome, rank_suffixes
from shopsignal.operators.joins import lookup_join, union_all
from shopsignal.session import create_isolated_session, bind_to_session
from shopsignal.workspace import delete_materialized, materialize

# Approximate number of text segments compared per group.
SEGMENTS_PER_GROUP = 2000

_MARKER_FIELDS = ("index", "end", "outcome", "holders")
_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_LOCATION_FIELDS = {"doc_id": pa.int64(), "text_hash": pa.int64(), **_SPAN_FIELDS}
_PHRASE_SCHEMA = pa.schema(
    {**_LOCATION_FIELDS, "index": pa.int32(), "goal": pa.int32(), "rank": pa.int64()}
)
_SEGMENT_SCHEMA = pa.schema(
    {
        **_LOCATION_FIELDS,
        "phrase": pa.int64(),
        "holders": pa.int64(),
        "data": pa.binary(),
    }
)
_COMPARISON_SCHEMA = pa.schema(
    {**_LOCATION_FIELDS, "phrase": pa.int64(), "window": pa.int64()}
)
_REMOVAL_RESULT_TYPE = pa.struct(
    {"removed": pa.list_(pa.struct(_SPAN_FIELDS)), "kept_bytes": pa.binary()}
)

# Each step's output is materialized, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}


def remove_repeats(
    documents: DataFrame, min_bytes: int = 200, group_size: int = SEGMENTS_PER_GROUP
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs elsewhere in the corpus.

    Texts are processed as UTF-8 bytes, and substrings never cross document boundaries. Matches within the same text
    count, even overlapping ones, and all occurrences are removed. Substrings are compared by 64-bit hashes, several
    per removal.

    Adds ``removed`` (the maximal removed spans, as ``start`` and ``end`` byte offsets), ``kept_bytes`` and
    ``kept_text`` (where a partially removed character becomes U+FFFD). Null text yields empty ``kept_bytes`` and
    null ``kept_text``, and text shorter than ``min_bytes`` is unchanged. Duplicate rows count as repeats of each
    other. Null ids, column name collisions and empty tables follow the package-wide conventions.
    """
    if min_bytes <= GRAM_BYTES:
        raise ValueError(f"min_bytes must be more than {GRAM_BYTES}")
    spark = documents.sparkSession
    text_bytes = text_or_empty().cast("binary")
    corpus_df = bind_to_session(
        documents.select("doc_id", "text"),
        create_isolated_session(spark, _SHUFFLE_CLEANUP_CONF),
    )
    corpus_df = corpus_df.where(F.octet_length("text") >= min_bytes)
    duplicate_keys_df = find_duplicate_keys(corpus_df)
    texts_df = select_with_keys(
        deduplicate_documents(corpus_df, duplicate_keys_df), text_bytes.alias("data")
    )

    phrases_df = materialize(
        texts_df.mapInArrow(
            partial(_extract_phrases, min_bytes), from_arrow_schema(_PHRASE_SCHEMA)
        )
    )
    outcomes_df = rank_suffixes(phrases_df)
    delete_materialized(phrases_df)
    markers_df = outcomes_df.groupBy(*DOCUMENT_KEYS).agg(
        F.flatten(F.collect_list(F.array(*_MARKER_FIELDS))).alias("marks")
    )
    segments_df = lookup_join(texts_df, markers_df, DOCUMENT_KEYS).mapInArrow(
        partial(_extract_segments, min_bytes), from_arrow_schema(_SEGMENT_SCHEMA)
    )
    spans_df = _resolve_duplicate_spans(
        segments_df, outcomes_df.count() // group_size + 1, group_size, min_bytes
    )

    full_spans_df = duplicate_keys_df.select(
        *DOCUMENT_KEYS,
        F.lit(0).alias("start"),
        F.lit(np.iinfo(np.int32).max).alias("end"),
    )
    removals_df = (
        union_all(spans_df, full_spans_df)
        .groupBy(*DOCUMENT_KEYS)
        .agg(F.flatten(F.collect_list(F.array(*_SPAN_FIELDS))).alias("removed"))
    )
    remove_spans_udf = F.arrow_udf(_remove_spans, from_arrow_type(_REMOVAL_RESULT_TYPE))
    result_df = with_struct_fields(
        join_on_document_keys(
            documents, bind_to_session(materialize(removals_df), spark)
        ),
        remove_spans_udf(text_bytes, "removed"),
    )
    kept_text = F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    return result_df.withColumn("kept_text", F.when(F.isnotnull("text"), kept_text))


def _resolve_duplicate_spans(
    segments_df: DataFrame, num_groups: int, group_size: int, window: int
) -> DataFrame:
    """Return the spans to remove: known duplicates plus segment windows that occur more than once.

    Identical windows share their first phrase, so it is used as the grouping key. Skewed phrases, whose ``holders``
    count exceeds ``group_size``, are salted. Each bucket then emits its distinct windows for a global count.
    """
    salt = hash_bucket(
        F.greatest(F.ceil(F.col("holders") / group_size), F.lit(1)),
        *DOCUMENT_KEYS,
        "start",
    )
    grouped = segments_df.withColumn(
        "group", hash_bucket(num_groups, "phrase", salt)
    ).groupBy("group")
    results_df = grouped.applyInArrow(
        lambda table: _compare_windows(table, window, group_size),
        from_arrow_schema(_COMPARISON_SCHEMA),
    )
    results_df = materialize(results_df)
    candidates_df = results_df.where("window IS NOT NULL")
    duplicates_df = (
        candidates_df.groupBy("phrase", "window")
        .count()
        .where("count > 1")
        .drop("count")
    )
    return results_df.where("window IS NULL").union(
        lookup_join(candidates_df, duplicates_df, ["phrase", "window"], "left_semi")
    )


def _extract_phrases(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's phrases. A run reaches its ``goal`` once it covers every window starting in its first phrase.

    Prefix doubling over a periodic region would take many iterations, so periodic phrases are only counted. Two
    consecutive occurrences are enough for that.
    """

    def build_phrase_columns(data: bytes) -> list[np.ndarray]:
        boundaries, hashes, is_periodic, _, _ = split_at_minimizers(
            np.frombuffer(data, np.uint8), window
        )
        target_ends = np.where(is_periodic, 0, boundaries[1:] - 1 + window)
        emit_mask = np.ones(len(hashes), bool)
        emit_mask[2:] = (
            ~is_periodic[2:]
            | (hashes[2:] != hashes[1:-1])
            | (hashes[2:] != hashes[:-2])
        )
        return [
            column[emit_mask]
            for column in (
                boundaries[:-1],
                boundaries[1:] + GRAM_BYTES,
                np.arange(len(hashes)),
                target_ends,
                hashes,
            )
        ]

    for texts in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["data"])
    ):
        yield _build_keyed_batch(
            texts,
            [build_phrase_columns(data) for data in texts["data"].to_pylist()],
            _PHRASE_SCHEMA,
        )


def _extract_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["data"])
    ):
        markers = (
            row.values.to_numpy().reshape(-1, len(_MARKER_FIELDS)).T
            for row in texts["marks"]
        )
        segments = [
            _classify_windows(data, *row, window)
            for data, row in zip(texts["data"].to_pylist(), markers, strict=True)
        ]
        yield _build_keyed_batch(texts, segments, _SEGMENT_SCHEMA)


def _classify_windows(
    data: bytes,
    index: np.ndarray,
    end: np.ndarray,
    outcome: np.ndarray,
    counts: np.ndarray,
    window: int,
) -> list[np.ndarray]:
    """Return a text's known duplicate spans (with null data), then the segments whose windows need comparing.

    A window is skipped if it contains a unique phrase or run, or lies in a later occurrence of a removed run. A
    substring's first occurrence never lies in such a later run, so unresolved duplicates still find a match.
    """
    boundaries, hashes, is_periodic, first_boundary, last_boundary = (
        split_at_minimizers(np.frombuffer(data, np.uint8), window)
    )
    # For each phrase, find the earliest end boundary of any unique phrase or run starting at or after it.
    unique_ends = np.where(is_periodic, len(boundaries), np.arange(1, len(boundaries)))
    unique_ends[index] = np.where(
        outcome == SuffixOutcome.UNIQUE,
        np.searchsorted(boundaries, end - GRAM_BYTES),
        len(boundaries),
    )
    unique_ends = np.minimum.accumulate(unique_ends[::-1])[::-1]
    phrase_counts = np.zeros(len(hashes), np.int64)
    phrase_counts[index] = counts

    # Consecutive identical phrases form a run (all but the last) and a later occurrence of it (all but the first).
    start = boundaries[index]
    repeat_indices = np.flatnonzero(hashes[1:] == hashes[:-1])
    if len(repeat_indices):
        repeat_starts, repeat_ends = merge_ranges(repeat_indices, repeat_indices + 1)
        phrase_counts[repeat_indices + 1] = np.repeat(
            phrase_counts[repeat_starts], repeat_ends - repeat_starts
        )
        start = np.concatenate(
            [start, boundaries[repeat_starts], boundaries[repeat_starts + 1]]
        )
        end = np.concatenate(
            [
                end,
                boundaries[repeat_ends] + GRAM_BYTES,
                boundaries[repeat_ends + 1] + GRAM_BYTES,
            ]
        )
        outcome = np.append(
            outcome,
            np.repeat([SuffixOutcome.FIRST, SuffixOutcome.LATER], len(repeat_starts)),
        )
    is_removed = (outcome >= SuffixOutcome.FIRST) & (end - start >= window)
    is_later = outcome == SuffixOutcome.LATER
    known_starts, known_ends = merge_ranges(start[is_removed], end[is_removed])
    is_unresolved = unique_ends[first_boundary] > last_boundary
    if is_later.any():
        is_unresolved &= ~coverage_mask(
            start[is_later], end[is_later] - window + 1, len(first_boundary)
        )

    window_phrase = np.concatenate(
        [[-1], np.where(is_unresolved, first_boundary, -1), [-1]]
    )
    edges = np.flatnonzero(window_phrase[1:] != window_phrase[:-1])
    starts = edges[window_phrase[edges + 1] >= 0]
    ends = edges[window_phrase[edges] >= 0] + window - 1
    return [
        np.append(known_starts, starts),
        np.append(known_ends, ends),
        np.append(
            hashes[np.searchsorted(boundaries, known_starts)],
            hashes[first_boundary[starts]],
        ),
        np.append(
            phrase_counts[np.searchsorted(boundaries, known_starts)],
            phrase_counts[first_boundary[starts]],
        ),
        np.array(
            [None] * len(known_starts)
            + [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())],
            object,
        ),
    ]


def _compare_windows(table: pa.Table, window: int, group_size: int) -> pa.Table:
    """Return a group's spans to remove (with a null ``window``) and the distinct windows of its salted phrases."""
    known_spans = table.filter(table["data"].is_null())
    segments = table.filter(table["data"].is_valid())
    starts = segments["start"].to_numpy()
    lengths = segments["end"].to_numpy() - starts
    window_counts = lengths - window + 1
    data = np.frombuffer(b"".join(segments["data"].to_pylist()).ljust(window), np.uint8)
    buffer_offsets = expand_ranges(np.cumsum(lengths) - lengths, window_counts)
    hashes = window_hashes(data, window)[buffer_offsets]
    segment_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    text_offsets = expand_ranges(starts, window_counts)

    order = np.argsort(hashes)
    match_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_duplicate = np.zeros(len(buffer_offsets), bool)
    needs_global_count = (segments["holders"].to_numpy() > group_size)[segment_indices]
    is_duplicate[order[match_indices]] = is_duplicate[order[match_indices + 1]] = True
    needs_global_count[order[match_indices]] = False
    run_starts, run_ends = merge_ranges(
        buffer_offsets[is_duplicate], buffer_offsets[is_duplicate] + 1
    )
    run_start_indices = np.searchsorted(buffer_offsets, run_starts)

    def build_span_table(
        indices: np.ndarray, span_length: np.ndarray | int, **extra_columns: np.ndarray
    ) -> pa.Table:
        key_table = segments.select([*DOCUMENT_KEYS, "phrase"]).take(
            segment_indices[indices]
        )
        keys = dict(zip(key_table.column_names, key_table.columns, strict=True))
        return pa.table(
            {
                **keys,
                "start": text_offsets[indices],
                "end": text_offsets[indices] + span_length,
                **extra_columns,
            }
        )

    tables = [
        known_spans.select([*_LOCATION_FIELDS, "phrase"]),
        build_span_table(run_start_indices, run_ends - run_starts + window - 1),
        build_span_table(
            np.flatnonzero(needs_global_count),
            window,
            window=hashes[needs_global_count],
        ),
    ]
    return (
        pa.concat_tables(tables, promote_options="permissive")
        .select(_COMPARISON_SCHEMA.names)
        .cast(_COMPARISON_SCHEMA)
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(data: bytes, offsets: pa.ListScalar) -> tuple[list, bytes]:
        if not offsets.is_valid:
            return [], data
        starts, ends = merge_ranges(
            *np.minimum(offsets.values.to_numpy(), len(data)).reshape(-1, 2).T
        )
        starts, ends = starts.tolist(), ends.tolist()
        return list(zip(starts, ends)), b"".join(
            data[a:b] for a, b in zip([0, *ends], [*starts, len(data)])
        )

    chunks = (
        map(remove_from_text, texts[row_slice].to_pylist(), spans[row_slice])
        for row_slice in slice_by_bytes(texts)
    )
    return pa.chunked_array(
        [pa.array(rows, _REMOVAL_RESULT_TYPE) for rows in chunks], _REMOVAL_RESULT_TYPE
    ).combine_chunks()


def _build_keyed_batch(
    texts: pa.RecordBatch, columns_by_text: list[list[np.ndarray]], schema: pa.Schema
) -> pa.RecordBatch:
    """Concatenate the per-text columns into one record batch, prefixing each row with its document keys."""
    keys = texts.select(DOCUMENT_KEYS).take(
        np.repeat(
            np.arange(len(texts)), [len(columns[0]) for columns in columns_by_text]
        )
    )
    values = zip(
        map(np.concatenate, zip(*columns_by_text)),
        schema.types[len(DOCUMENT_KEYS) :],
        strict=True,
    )
    return pa.record_batch(
        [*keys.columns, *(pa.array(column, dtype) for column, dtype in values)],
        schema=schema,
    )
