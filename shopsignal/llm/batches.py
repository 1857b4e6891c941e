"""Vectorized text processing with NumPy inside Spark tasks, in batches of bounded size."""

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# Target batch size, which bounds memory usage and keeps the arrays in the CPU cache.
BATCH_BYTES = 1 << 18

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """The tokens of a batch of texts, stored as byte ranges of ``data``.

    Text i starts at byte ``offsets[i]``, and its first token has index ``first[i]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each token, optionally truncated to its first ``max_bytes`` bytes."""
        ends = (
            self.ends
            if max_bytes is None
            else np.minimum(self.ends, self.starts + max_bytes)
        )
        return hash_ranges(self.data, self.starts, ends)

    def code_points(self, text_index: int, byte_offset: int) -> int:
        """Convert a byte offset in ``data`` to a code point offset within the given text."""
        return int(
            np.count_nonzero(
                self.data[self.offsets[text_index] + 1 : byte_offset] & 0xC0 != 0x80
            )
        )


def map_texts(
    function: Callable[[pa.Array], pa.Array], return_type: pa.DataType, text: Column
) -> Column:
    """Apply a vectorized function to a text column as an Arrow UDF. Null texts are passed as empty strings."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.chunked_array(
            [function(batch) for batch in iter_text_batches(texts)], return_type
        ).combine_chunks()

    return F.arrow_udf(apply, from_arrow_type(return_type))(
        F.make_valid_utf8(F.coalesce(text, F.lit("")))
    )


def slice_by_bytes(texts: pa.Array, target_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``target_bytes`` bytes each. Individual texts are never split."""
    batch_ids = np.cumsum(pc.binary_length(texts).to_numpy() + 16) // target_bytes
    boundaries = [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Iterate over the texts in the batches defined by ``slice_by_bytes``."""
    return (texts[batch_slice] for batch_slice in slice_by_bytes(texts))


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides, and return the concatenated UTF-8 bytes and boundary offsets."""
    space = pa.scalar(b" ", pa.large_binary())
    separator = pa.scalar(b"", pa.large_binary())
    padded = pc.binary_join_element_wise(
        space, texts.cast(pa.large_binary()), space, separator
    )
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(padded).to_numpy())])
    return np.frombuffer(padded.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace, lowercasing only A to Z."""
    data, offsets = concat_text_bytes(texts)
    data = data + _in_char_range(data, "A", "Z") * np.uint8(32)
    return _tokenize_by_mask(
        data, offsets, (data != ord(" ")) & ~_in_char_range(data, "\t", "\r")
    )


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase runs of letters and digits, ignoring punctuation and case."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " "
    )
    data, offsets = concat_text_bytes(texts)
    return _tokenize_by_mask(
        data,
        offsets,
        _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9") | (data > 127),
    )


def split_ideographs(tokens: TokenizedTexts) -> TokenizedTexts:
    """Split ``tokenize_alphanumeric`` output so each Chinese or Japanese character is its own token.

    These scripts do not separate words with spaces.
    """
    data = tokens.data
    char_starts = np.flatnonzero(data >= 0xE3)
    # In UTF-8, U+3000 to U+9FFF start with E3 to E9, and the two planes of rare ideographs with F0 A0 to F0 BF.
    char_starts = char_starts[
        (data[char_starts] <= 0xE9)
        | (data[char_starts] == 0xF0) & (data[char_starts + 1] >= 0xA0)
    ]
    if not len(char_starts):
        return tokens
    boundaries = np.concatenate(
        [char_starts, char_starts + 3 + (data[char_starts] == 0xF0)]
    )
    split_points = np.setdiff1d(
        boundaries, np.concatenate([tokens.starts, tokens.ends])
    )
    starts = np.union1d(tokens.starts, split_points)
    ends = np.union1d(tokens.ends, split_points)
    return TokenizedTexts(
        data, tokens.offsets, starts, ends, np.searchsorted(starts, tokens.offsets)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range, or 0 for an empty range.

    Short ranges are hashed in vectorized eight-byte steps. Long ranges are hashed individually with xxHash.
    """
    chunks = sliding_uint64(data)
    lengths = ends - starts
    max_vectorized_bytes = 128
    hashes = mix64(
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    pending = np.flatnonzero((lengths > 8) & (lengths <= max_vectorized_bytes))
    offset = 8
    while len(pending):
        remaining_bytes = lengths[pending] - offset
        chunk = (
            chunks[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining_bytes > 8]
        offset = offset + 8
    for index in np.flatnonzero(lengths > max_vectorized_bytes):
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]])
    return hashes


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes. The result is indexed by window start."""
    num_windows = max(0, len(hashes) - window_size + 1)
    window_hashes = hashes[:num_windows]
    for offset in range(1, window_size):
        window_hashes = mix64(window_hashes) + hashes[offset : offset + num_windows]
    return window_hashes


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` into one array."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def _in_char_range(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def _tokenize_by_mask(
    data: np.ndarray, offsets: np.ndarray, token_mask: np.ndarray
) -> TokenizedTexts:
    boundaries = np.flatnonzero(token_mask[1:] != token_mask[:-1]) + 1
    return TokenizedTexts(
        data,
        offsets,
        boundaries[0::2],
        boundaries[1::2],
        np.searchsorted(boundaries[0::2], offsets),
    )
