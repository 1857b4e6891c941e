"""Byte-level helpers for finding repeated substrings: content-defined chunking, window hashes and range masks."""

from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_digest

from shopsignal.llm.batches import sliding_uint64

# Size of the byte n-grams hashed to select anchors. Consecutive phrases overlap by the same number of bytes.
GRAM_BYTES = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


class Phrases(NamedTuple):
    """The content-defined phrases of a text. Phrase i spans ``cuts[i]`` to ``cuts[i + 1] + GRAM_BYTES``.

    The window starting at byte p contains phrases ``first[p]`` to ``last[p]`` (exclusive), always at least one.
    These depend only on the window's own bytes, so identical windows contain identical phrases at any offset.

    ``stutters`` flags short phrases that start and end with the same n-gram. Periodic text such as "ha ha ha"
    produces a large number of them.
    """

    cuts: np.ndarray
    hashes: np.ndarray
    stutters: np.ndarray
    first: np.ndarray
    last: np.ndarray


def split_at_minimizers(data: np.ndarray, window_size: int) -> Phrases:
    """Split a text of at least ``window_size`` bytes at its minimizers, the lowest-hash n-gram of each half window."""
    n_grams = len(data) - GRAM_BYTES + 1
    half_window = (window_size - GRAM_BYTES + 1) // 2
    gram_values = sliding_uint64(data)[:n_grams]
    minimizers = gram_values * _HASH_MULTIPLIER & ~_LOW_32_MASK | np.arange(
        n_grams, dtype=np.uint64
    )
    for step in _doubling_steps(1, half_window):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    anchors = np.concatenate(
        [[0], minimizers.astype(np.int32), [n_grams - 1]], dtype=np.int32
    )
    is_new_anchor = anchors[1:] != anchors[:-1]
    boundaries = np.append(0, anchors[1:][is_new_anchor])
    phrase_indices = np.cumsum(is_new_anchor[:-1], dtype=np.int32)
    n_windows = len(data) - window_size + 1
    phrases = map(
        data.tobytes().__getitem__,
        map(slice, boundaries[:-1].tolist(), (boundaries[1:] + GRAM_BYTES).tolist()),
    )
    hashes = np.frombuffer(b"".join(map(xxh3_64_digest, phrases)), np.int64)
    is_periodic = (np.diff(gram_values[boundaries]) == 0) & (
        np.diff(boundaries) <= window_size // 8
    )
    return Phrases(
        boundaries,
        hashes,
        is_periodic,
        phrase_indices[:n_windows],
        phrase_indices[-n_windows:],
    )


def window_hashes(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``window_size`` bytes."""
    hashes = sliding_uint64(data)[: len(data) - GRAM_BYTES + 1] * _HASH_MULTIPLIER
    for step in _doubling_steps(GRAM_BYTES, window_size):
        hashes ^= hashes >> 32
        hashes = (
            hashes[:-step] * (_HASH_MULTIPLIER + np.uint64(2 * step)) + hashes[step:]
        )
    return hashes.view(np.int64)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions inside any range. Empty and reversed ranges are ignored."""
    is_valid = ends > starts
    start_counts, end_counts = (
        np.bincount(np.clip(bounds[is_valid], 0, size), minlength=size + 1)
        for bounds in (starts, ends)
    )
    return np.cumsum(start_counts[:size] - end_counts[:size]) > 0


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent ranges, and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def _doubling_steps(length: int, target_length: int) -> list[int]:
    steps = []
    while length < target_length:
        steps.append(min(length, target_length - length))
        length += steps[-1]
    return steps
