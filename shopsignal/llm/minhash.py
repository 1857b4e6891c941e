"""Shingle sets, their circulant MinHash signatures, and exact comparison of blocks of sets."""

import numpy as np
import pyarrow as pa

from shopsignal.llm.batches import hash_windows, mix64, tokenize_whitespace

# Chunk sizes for permuting and comparing shingles. They limit memory use and do not affect results.
_SIGNATURE_STRIDE = 256
_BITMAP_STRIDE = 1 << 16


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes. A shorter text is one shingle."""
    words = tokenize_whitespace(texts)
    word_hashes = words.hashes()
    shingle_hashes = hash_windows(word_hashes, width)

    def get_distinct_shingles(start: int, end: int) -> np.ndarray:
        if end - start < width:
            return hash_windows(word_hashes[start:end], end - start)
        sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    return list(
        map(get_distinct_shingles, words.first[:-1].tolist(), words.first[1:].tolist())
    )


def circulant_signature(shingles: np.ndarray, length: int) -> np.ndarray:
    """Compute the C-MinHash signature (Li and Li): coordinate k is the minimum of ``pi(sigma(shingle) - k)``.

    ``sigma`` permutes the shingles once, to break any structure, and maps them onto a ring of 2^32 positions.
    ``pi`` permutes the ring and is reused for every coordinate, circularly shifted by one more position each time.
    """
    positions = (mix64(shingles) >> 32).astype(np.uint32)
    shifts = np.arange(1, length + 1, dtype=np.uint32)
    signature = np.full(length, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(positions), _SIGNATURE_STRIDE):
        values = _mix32_inplace(
            positions[start : start + _SIGNATURE_STRIDE, None] - shifts
        )
        np.minimum(signature, values.min(axis=0), out=signature)
    return signature


def band_buckets(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each signature to one 64-bit bucket per LSH band."""
    buckets = np.arange(1, n_bands + 1, dtype=np.uint64)
    for coordinates in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        buckets = mix64(buckets) + coordinates
    return buckets.view(np.int64)


def intersection_sizes(
    left: pa.ListArray, right: pa.ListArray, candidate_mask: np.ndarray
) -> np.ndarray:
    """Return the left-by-right matrix of set intersection sizes. Only pairs in ``candidate_mask`` are counted."""
    sizes = np.zeros(candidate_mask.shape, np.int64)
    candidate_rows = np.flatnonzero(candidate_mask.any(axis=1))
    vocabulary = np.unique(left.take(candidate_rows).flatten().to_numpy())
    for start in range(0, len(vocabulary), _BITMAP_STRIDE):
        left_bitmaps, right_bitmaps = (
            _build_bitmaps(sets, vocabulary[start : start + _BITMAP_STRIDE])
            for sets in (left, right)
        )
        for row in candidate_rows:
            columns = np.flatnonzero(candidate_mask[row])
            sizes[row, columns] += np.bitwise_count(
                right_bitmaps[columns] & left_bitmaps[row]
            ).sum(axis=1, dtype=np.int64)
    return sizes


def spanning_forest_edges(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of a boolean biadjacency matrix as (rows, columns), with fewer edges than vertices."""
    rows, columns = [], []
    components = np.arange(adjacency.shape[1])
    for row in np.flatnonzero(adjacency.any(axis=1)):
        neighbors = np.flatnonzero(adjacency[row])
        neighbor_components, first_indices = np.unique(
            components[neighbors], return_index=True
        )
        components[np.isin(components, neighbor_components)] = neighbor_components[0]
        rows += [row] * len(first_indices)
        columns += neighbors[first_indices].tolist()
    return np.array(rows, int), np.array(columns, int)


def _build_bitmaps(sets: pa.ListArray, vocabulary: np.ndarray) -> np.ndarray:
    """Encode each set as a membership bitmap over the sorted ``vocabulary``, packed into a row of 64-bit words."""
    elements = sets.flatten().to_numpy()
    n_words = -(-len(vocabulary) // 64)
    positions = np.searchsorted(vocabulary, elements)
    in_vocabulary = vocabulary.take(positions, mode="clip") == elements
    rows = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())[
        in_vocabulary
    ]
    positions = positions[in_vocabulary]
    bitmaps = np.zeros(len(sets) * n_words, np.uint64)
    np.add.at(
        bitmaps,
        rows * n_words + positions // 64,
        np.uint64(1) << (positions % 64).astype(np.uint64),
    )
    return bitmaps.reshape(len(sets), n_words)


def _mix32_inplace(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to 32-bit integers in place, using the constants of MurmurHash3's finalizer."""
    values *= np.uint32(0x85EBCA6B)
    values ^= values >> 15
    values *= np.uint32(0xC2B2AE35)
    return values
