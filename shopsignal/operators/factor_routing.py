"""Routing of factor vectors from the blocks that solved them to the blocks that need them.

All-to-all communication would need a number of messages quadratic in the number of blocks. Instead, the blocks are
arranged in a grid, and each *hop* changes one coordinate of a message's address. An intermediate node merges its
incoming messages and splits them by next hop, so it sends one message per position in its row, and a vector needed by
several blocks of a row is sent there once. Gram matrices are included in the messages and summed at every node, which
amounts to a tree aggregation.
"""

import math
import sys
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MESSAGE_SCHEMA = pa.schema(
    {
        "day": pa.date32(),
        "to_block": pa.int32(),
        "ids": pa.list_(pa.int64()),
        "numbers": pa.list_(pa.float64()),
        "slots": pa.list_(pa.int32()),
        "targets": pa.list_(pa.int32()),
        "gram": pa.list_(pa.float64()),
    }
)


class Parcel(NamedTuple):
    """A message payload: ``ids``, one row of ``numbers`` per id, and a flattened ``gram`` matrix (empty if unused).

    ``slots`` and ``targets`` are parallel arrays of routes: ``ids[slots[i]]`` is sent to block ``targets[i]``.
    """

    ids: np.ndarray
    numbers: np.ndarray
    slots: np.ndarray
    targets: np.ndarray
    gram: np.ndarray

    def only(self, mask: np.ndarray) -> "Parcel":
        """Filter the payload to the ids selected by a boolean mask, along with their routes."""
        route_mask = mask[self.slots]
        slots = (np.cumsum(mask) - 1)[self.slots[route_mask]]
        return Parcel(
            self.ids[mask],
            self.numbers[mask],
            slots,
            self.targets[route_mask],
            self.gram,
        )


@dataclass(frozen=True)
class RoutingGrid:
    """The smallest grid that fits the given number of ``blocks`` with at most ``fan_out`` positions per dimension."""

    blocks: int
    fan_out: int

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError(
                f"a node must be able to write to at least 2 others, not {self.fan_out}"
            )

    @property
    def hops(self) -> int:
        """The number of hops per route, which equals the number of grid dimensions."""
        return next(hops for hops in range(1, 64) if self.fan_out**hops >= self.blocks)

    @property
    def side(self) -> int:
        """The number of positions along each dimension."""
        side = math.floor(self.blocks ** (1 / self.hops))
        return side + (side**self.hops < self.blocks)

    def send(self, day: pa.Scalar, node: int, hop: int, payload: Parcel) -> pa.Table:
        """Build the messages that forward a payload one hop from ``node``. The last hop reaches the target blocks."""
        stride = self.side**hop
        coords = (payload.targets // stride % self.side).astype(np.int64)
        order = np.argsort(coords, kind="stable")
        route_keys, slots = np.unique(
            coords[order] << 32 | payload.slots[order], return_inverse=True
        )
        dest_coords = np.arange(self.side) if len(payload.gram) else np.unique(coords)
        id_offsets = np.append(
            np.searchsorted(route_keys, dest_coords << 32), len(route_keys)
        )
        pending_routes = order[: len(order) * (hop < self.hops - 1)]
        route_offsets = np.append(
            np.searchsorted(coords[pending_routes], dest_coords), len(pending_routes)
        )
        slots = slots[: len(pending_routes)] - np.repeat(
            id_offsets[:-1], np.diff(route_offsets)
        )
        row_indices = route_keys & 0xFFFFFFFF
        grams = np.tile(payload.gram, (len(dest_coords), 1))
        outgoing = Parcel(
            payload.ids[row_indices],
            payload.numbers[row_indices],
            slots,
            payload.targets[pending_routes],
            grams,
        )
        offsets = (
            id_offsets,
            id_offsets,
            route_offsets,
            route_offsets,
            np.arange(len(dest_coords) + 1),
        )
        return _build_messages(
            day,
            node + (dest_coords - node // stride % self.side) * stride,
            outgoing,
            offsets,
        )

    def relay(self, hop: int, rank: int, messages: pa.Table) -> pa.Table:
        """Merge the messages received by an intermediate node and forward their factors over the next hop."""
        return self.send(
            messages["day"][0],
            messages["to_block"][0].as_py(),
            hop,
            unpack(messages, rank),
        )


def pack(day: pa.Scalar, to_block: int, payload: Parcel) -> pa.Table:
    """Serialize a whole payload as a single message."""
    return _build_messages(
        day,
        np.array([to_block]),
        payload,
        [np.array([0, len(values)]) for values in payload],
    )


def unpack(messages: pa.Table, width: int) -> Parcel:
    """Deserialize messages with ``width`` values per id into one payload, summing their Gram matrices."""
    list_arrays = [messages[name].combine_chunks() for name in Parcel._fields]
    ids, values, slots, targets, grams = (
        column.flatten().to_numpy() for column in list_arrays
    )
    id_counts, _, route_counts, _, gram_sizes = (
        column.value_lengths().fill_null(0).to_numpy() for column in list_arrays
    )
    slots = slots + np.repeat(np.cumsum(id_counts) - id_counts, route_counts)
    gram = grams.reshape(max(1, np.count_nonzero(gram_sizes)), -1).sum(axis=0)
    return Parcel(ids, values.reshape(-1, width), slots, targets, gram)


def _build_messages(
    day: pa.Scalar, to_blocks: np.ndarray, payload: Parcel, offsets: list[np.ndarray]
) -> pa.Table:
    """Build one message per destination block by slicing each payload field at its row offsets."""
    list_arrays = (
        pa.ListArray.from_arrays(
            row_offsets * math.prod(values.shape[1:]),
            pa.array(values.ravel(), list_type.value_type),
        )
        for values, row_offsets, list_type in zip(
            payload, offsets, MESSAGE_SCHEMA.types[2:], strict=True
        )
    )
    return pa.table(
        [pa.repeat(day, len(to_blocks)), to_blocks, *list_arrays], schema=MESSAGE_SCHEMA
    )
