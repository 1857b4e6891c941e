"""A HAT-trie that counts paths of word ids (Askitis and Sinha, 2007).

Paths are stored in hash tables small enough to fit in the CPU cache. Each *container* covers a range of next-word
ids under a trie node. A full container *bursts*: any word that accounts for over half its capacity gets its own node,
and the rest are split into narrower ranges. The trie therefore grows only under frequent words and stays shallow.

Paths are passed as a 2D array with one column per path, so row 0 holds the first word of every path.
"""

from collections.abc import Iterator

import numpy as np

from shopsignal.llm.batches import mix64

# A (paths, counts) pair.
Subtree = tuple[np.ndarray, np.ndarray]


class _Container:
    """An open-addressing hash table mapping path suffixes to counts, sized to hold twice the ``capacity``."""

    def __init__(self, width: int, capacity: int) -> None:
        num_slots = 2 << capacity.bit_length()
        self.width = width
        self.keys = np.zeros((width, num_slots), np.int32)
        self.counts = np.zeros(num_slots, np.int64)

    def __len__(self) -> int:
        return np.count_nonzero(self.counts)

    def add(self, paths: np.ndarray, counts: np.ndarray) -> None:
        """Add counts using vectorized double hashing. If paths collide on an empty slot, one claims it and the rest reprobe."""
        hashes = np.uint64(0)
        slot_mask = len(self.counts) - 1
        for words in paths:
            hashes = mix64(hashes + words.astype(np.uint64))
        slots = hashes.view(np.int64) & slot_mask
        strides = (hashes.view(np.int64) >> 32) | 1
        slot_owners = np.empty(len(self.counts), np.intp)
        while len(slots):
            to_insert = np.flatnonzero(self.counts[slots] == 0)
            slot_owners[slots[to_insert]] = to_insert
            self.keys[:, slots[to_insert]] = paths.take(
                slot_owners[slots[to_insert]], axis=1
            )
            is_match = (self.keys.take(slots, axis=1) == paths).all(axis=0)
            np.add.at(self.counts, slots, counts * is_match)
            pending = np.flatnonzero(~is_match)
            paths = paths.take(pending, axis=1)
            counts = counts[pending]
            strides = strides[pending]
            slots = (slots[pending] + strides) & slot_mask

    def subtrees(self) -> Iterator[Subtree]:
        occupied_slots = np.flatnonzero(self.counts > 0)
        yield self.keys.take(occupied_slots, axis=1), self.counts[occupied_slots]


class HatTrie:
    """A counter for paths of ``width`` non-negative word ids, with at most ``capacity`` paths per container."""

    def __init__(self, width: int, capacity: int = 30_000) -> None:
        if width < 1 or capacity < 2:
            raise ValueError(
                f"need a width of at least 1 and a capacity of at least 2, not {width} and {capacity}"
            )
        self.width, self.capacity = width, capacity
        # Each child covers the word ids in [key, next key). A nested trie covers a single word id.
        self.children: dict[int, _Container | HatTrie] = {
            0: _Container(width, capacity)
        }

    def __len__(self) -> int:
        return sum(map(len, self.children.values()))

    def add(self, paths: np.ndarray, counts: np.ndarray) -> None:
        """Add a positive count to each path. Duplicate paths are allowed."""
        starts = sorted(self.children)
        order = np.argsort(paths[0])
        for start, indices in zip(
            starts,
            np.split(order, np.searchsorted(paths[0, order], starts[1:])),
            strict=True,
        ):
            child = self.children[start]
            if isinstance(child, HatTrie):
                child.add(paths[1:].take(indices, axis=1), counts[indices])
                continue
            while len(indices) and len(child) <= self.capacity:
                chunk = indices[: self.capacity]
                indices = indices[self.capacity :]
                child.add(paths.take(chunk, axis=1), counts[chunk])
            if len(child) > self.capacity:
                self._burst(start)
                self.add(paths.take(indices, axis=1), counts[indices])

    def subtrees(self) -> Iterator[Subtree]:
        """Yield the paths and counts of each container, visiting containers in key order."""
        for start in sorted(self.children):
            child = self.children[start]
            for paths, counts in child.subtrees():
                yield (
                    paths
                    if child.width == self.width
                    else np.insert(paths, 0, start, axis=0)
                ), counts

    def _burst(self, start: int) -> None:
        [(paths, counts)], half_capacity = (
            self.children.pop(start).subtrees(),
            self.capacity // 2,
        )
        words, sizes = np.unique(paths[0], return_counts=True)
        frequent_words = words[sizes > half_capacity]
        split_points = words[1:][
            np.diff((np.cumsum(sizes) - sizes) // half_capacity) > 0
        ]
        self.children |= {
            word: HatTrie(self.width - 1, self.capacity)
            for word in frequent_words.tolist()
        }
        for word in {
            start,
            *split_points.tolist(),
            *(frequent_words + 1).tolist(),
        } - self.children.keys():
            self.children[word] = _Container(self.width, self.capacity)
        self.add(paths, counts)
