"""SimHash fingerprints of sliding word windows, with multi-index hashing for Hamming radius search."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_WEIGHT = 15
# A longer window would overflow the 16-bit vote counters.
MAX_WINDOW = 0xFFFF // (2 * MAX_WEIGHT)

_NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16


def index_keys(fingerprint: Column, radius: int = 0) -> Column:
    """Return a fingerprint's join keys for a multi-index of four 16-bit blocks (Norouzi, Punjani and Fleet).

    Two fingerprints within ``radius`` differ by at most ``radius // 4`` bits in at least one block. One side of the
    join is indexed under every block value within that distance, so the other only needs its four radius-0 keys.
    """
    values = [
        F.shiftrightunsigned(fingerprint, 16 * block).bitwiseAND(_BLOCK_VALUES - 1)
        for block in range(_NUM_BLOCKS)
    ]
    keys = F.array(
        *(
            (value + block * _BLOCK_VALUES).cast("int")
            for block, value in enumerate(values)
        )
    )
    masks = F.lit(_bit_flip_masks(radius).tolist())
    return F.flatten(
        F.transform(
            keys, lambda key: F.transform(masks, lambda mask: key.bitwiseXOR(mask))
        )
    )


def cumulative_votes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return vote prefix sums for each of the 64 bits. Row i covers the first i words.

    Each word contributes ``MAX_WEIGHT`` plus or minus its weight. The 16-bit counters are packed four per uint64
    and overflow into each other, but the difference between two rows is exact for any window up to ``MAX_WINDOW``.
    """
    lookup_indices = hashes.view(np.uint8) + np.repeat(weights.astype(np.intp) << 8, 8)
    prefix_sums = np.zeros((len(hashes) + 1, 16), np.uint64)
    np.cumsum(
        _VOTE_TABLE.take(lookup_indices, axis=0).reshape(-1, 16),
        axis=0,
        out=prefix_sums[1:],
    )
    return prefix_sums


def window_fingerprints(votes: np.ndarray, size: int) -> np.ndarray:
    """Compute the SimHash of every window of ``size`` words from ``cumulative_votes``, indexed by start position."""
    counters = (votes[size:] - votes[:-size]).view(np.uint16)
    return np.packbits(counters.ravel() > size * MAX_WEIGHT, bitorder="little").view(
        np.uint64
    )


def _bit_flip_masks(radius: int) -> np.ndarray:
    return np.flatnonzero(
        np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _NUM_BLOCKS
    )


def _build_vote_table() -> np.ndarray:
    """Build a lookup table of the eight per-bit votes for each weight and byte value."""
    signs = 2 * (np.arange(256)[:, None] >> np.arange(8) & 1) - 1
    votes = MAX_WEIGHT + np.arange(MAX_WEIGHT + 1)[:, None, None] * signs
    return votes.reshape(-1, 8).astype(np.uint16).view(np.uint64)


_VOTE_TABLE = _build_vote_table()
