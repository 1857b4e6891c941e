"""Locality-sensitive text fingerprints modeled on TLSH (Oliver, Cheng and Chen, 2013).

Each byte forms six triplets with pairs of the four preceding bytes. Triplets are hashed into buckets and counted,
and each count is quantized to its quartile. A small edit moves few counts across a quartile boundary, and text
length has little effect on their ranking. A fingerprint is 134 hexadecimal digits:

    2  checksum of the counts
    2  logarithm of the length in bytes
    2  ratios of the first and second quartiles to the third, each in units of 1/15
  128  two bits for each of the 256 buckets

Comparisons use native column expressions, so stored fingerprints can be joined and filtered without Python UDFs.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.batches import map_texts, mix64
from shopsignal.llm.documents import unique_column_name

NUM_BUCKETS = 256
# Unrelated fingerprints average a distance of 1.6 per bucket. The total is capped at an average of 2.
MAX_DIFFERENCE = 2 * NUM_BUCKETS

_LOOK_BACK = 4
_LENGTH_STEP = 1.25
# (1-based position, digit count) of the header fields for the length and the two quartile ratios.
_SCALES = ((3, 2), (5, 1), (6, 1))
_HEADER_DIGITS = 6
# Penalty per step of header field difference after the first, which may be due to rounding and adds only 1.
_POINTS_PER_STEP = 8
# Odd multipliers for a triplet's three bytes and its offset pattern; the top byte of the sum is the bucket.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32
)


def add_fingerprints(documents: DataFrame, *other_texts: str) -> DataFrame:
    """Add the ``fingerprint`` of ``text``, and compare it with each of the columns named in ``other_texts``.

    For a column ``draft``, this adds ``draft_fingerprint`` and the similarity score ``near_draft``. No shuffle is
    needed. Texts are never truncated, and nulls are treated as empty strings. A fingerprint depends only on the text,
    so ids, ties and duplicate rows have no effect. Below about 50 bytes most buckets are empty, which inflates the
    similarity of unrelated texts. Column name collisions and empty tables follow the package-wide conventions.
    """
    other_fingerprints = {
        f"{name}_fingerprint": text_fingerprint(F.col(name)) for name in other_texts
    }
    fingerprinted = documents.withColumns(
        {"fingerprint": text_fingerprint(F.col("text")), **other_fingerprints}
    )
    base_fingerprint = F.col("fingerprint")
    return fingerprinted.withColumns(
        {
            f"near_{name}": fingerprint_similarity(
                base_fingerprint, F.col(f"{name}_fingerprint")
            )
            for name in other_texts
        }
    )


def compare_versions(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Add ``likeness``, each ``current`` row's similarity to its ``previous`` version by ``doc_id``, or null if unmatched.

    Both inputs need only ``doc_id`` and ``fingerprint``, so a previous crawl's texts need not be retained. Null ids
    never match. If ``previous`` has duplicate ids, the minimum fingerprint for each is used.
    """
    previous_col = unique_column_name("earlier", current)
    previous_fingerprints = previous.groupBy("doc_id").agg(
        F.min("fingerprint").alias(previous_col)
    )
    joined = current.join(previous_fingerprints, "doc_id", "left")
    return joined.withColumn(
        "likeness", fingerprint_similarity(F.col(previous_col), F.col("fingerprint"))
    ).drop(previous_col)


def text_fingerprint(text: Column) -> Column:
    """Compute the fingerprint of a text column."""
    return map_texts(quartile_digests, pa.string(), text)


def difference(left: Column, right: Column) -> Column:
    """Return the distance between two fingerprints, from 0 (identical) to ``MAX_DIFFERENCE``, or null if either is null.

    Each bucket adds the absolute difference of its quartile codes, or 6 between the lowest and highest. The length
    and ratio fields add a penalty per step, and a checksum mismatch adds 1.
    """

    def parse_hex_fields(position: int, num_digits: int) -> list[Column]:
        return [
            F.conv(F.substring(side, position, num_digits), 16, 10).cast("long")
            for side in (left, right)
        ]

    header_distance = (F.substring(left, 1, 2) != F.substring(right, 1, 2)).cast("long")
    for one, other in (parse_hex_fields(*field) for field in _SCALES):
        steps = F.abs(one - other)
        header_distance += F.greatest(steps, 1 + (steps - 1) * _POINTS_PER_STEP)
    packed_codes = zip(
        *(
            parse_hex_fields(1 + _HEADER_DIGITS + offset, 8)
            for offset in range(0, NUM_BUCKETS // 2, 8)
        ),
        strict=True,
    )
    body_distances = F.zip_with(
        *(F.array(*side) for side in packed_codes), _bucket_distance
    )
    total = F.aggregate(body_distances, header_distance, lambda acc, x: acc + x)
    return F.when(
        left.isNotNull() & right.isNotNull(), F.least(total, F.lit(MAX_DIFFERENCE))
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Normalize ``difference`` to a similarity score between 0 and 1, where 1 means identical fingerprints."""
    return 1 - difference(left, right) / MAX_DIFFERENCE


def count_triplets(texts: pa.Array) -> np.ndarray:
    """Return one row of triplet bucket counts per text. Each text is left-padded with zero bytes."""
    padding, separator = (
        pa.scalar(bytes(size), pa.large_binary()) for size in (_LOOK_BACK, 0)
    )
    padded = pc.binary_join_element_wise(
        padding, texts.cast(pa.large_binary()), separator
    )
    lengths = pc.binary_length(padded).to_numpy()
    data = np.frombuffer(padded.buffers()[2], np.uint8, lengths.sum())

    # Triplets that end in the padding are counted in an extra row, which is discarded.
    num_cells = len(texts) * NUM_BUCKETS
    row_offsets = np.repeat(np.arange(0, num_cells, NUM_BUCKETS), lengths)
    row_offsets[(np.cumsum(lengths) - lengths)[:, None] + np.arange(_LOOK_BACK)] = (
        num_cells
    )
    last, middle, first = (data * multiplier for multiplier in _HASH_MULTIPLIERS[:3])
    counts = np.zeros(num_cells + NUM_BUCKETS, np.int64)
    for pattern, (middle_lag, first_lag) in enumerate(
        combinations(range(1, _LOOK_BACK + 1), 2)
    ):
        hashes = (
            last[_LOOK_BACK:]
            + middle[_LOOK_BACK - middle_lag : -middle_lag]
            + first[_LOOK_BACK - first_lag : -first_lag]
        )
        counts += np.bincount(
            row_offsets[_LOOK_BACK:] + (hashes + pattern * _HASH_MULTIPLIERS[3] >> 24),
            minlength=len(counts),
        )
    return counts[:num_cells].reshape(-1, NUM_BUCKETS)


def quartile_digests(texts: pa.Array) -> pa.Array:
    """Compute the fingerprints of a non-empty array of texts."""
    counts = count_triplets(texts)
    quartiles = np.sort(counts, axis=1)[:, NUM_BUCKETS // 4 - 1 : -1 : NUM_BUCKETS // 4]
    codes = sum(counts > quartile[:, None] for quartile in quartiles.T)
    checksum = (
        mix64(
            counts.astype(np.uint64)
            @ mix64(np.arange(1, NUM_BUCKETS + 1, dtype=np.uint64))
        )
        % 256
    )
    log_length = np.rint(
        np.log1p(pc.binary_length(texts).to_numpy()) / np.log(_LENGTH_STEP)
    )
    ratios = (15 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)) @ [16, 1]
    body = codes.reshape(len(texts), -1, 4) @ [64, 16, 4, 1]
    return pa.array(
        [
            row.tobytes().hex()
            for row in np.column_stack([checksum, log_length, ratios, body]).astype(
                np.uint8
            )
        ]
    )


def _bucket_distance(one: Column, other: Column) -> Column:
    """Sum the distances of 16 bit-packed buckets using the XOR of their low and high bits."""
    diff_bits = one.bitwiseXOR(other)
    low, high = (F.shiftright(diff_bits, bit).bitwiseAND(0x55555555) for bit in (0, 1))
    outer_quartile_mask = F.bitwise_not(one.bitwiseXOR(F.shiftright(one, 1)))
    two_apart = high.bitwiseAND(F.bitwise_not(low))
    three_apart = high.bitwiseAND(low).bitwiseAND(outer_quartile_mask)
    return F.bit_count(low) + 2 * F.bit_count(two_apart) + 5 * F.bit_count(three_apart)
