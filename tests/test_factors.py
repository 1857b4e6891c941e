"""Test factor routing and check implicit ALS factors against the dense normal equations."""

import numpy as np
import pyarrow as pa
import pytest

from shopsignal.operators.factor_routing import RoutingGrid, Parcel, unpack
from shopsignal.operators.factorization import ALSConfig, fit_factors
from shopsignal.operators.splits import after, before
from tests.compare import collect_sorted_rows


def test_routing_grid_delivers_vectors_once_and_sums_gram_matrices_with_bounded_messages():
    grid = RoutingGrid(blocks=60, fan_out=4)
    as_of = pa.scalar(0, pa.date32())
    all_blocks = np.arange(60)

    def group_by_destination(messages):
        destinations = messages["to_block"].to_numpy()
        return {
            destination: messages.filter(destinations == destination)
            for destination in np.unique(destinations)
        }

    def make_payload(block):
        """Build a payload with one ID routed to every block and one routed only to the next block."""
        ids = np.array([block, 100 + block])
        targets = np.append(all_blocks, (block + 1) % 60)
        return Parcel(
            ids, ids[:, None] / 2, np.append(0 * all_blocks, 1), targets, ids * 1.0
        )

    messages_by_hop = [
        pa.concat_tables(
            grid.send(as_of, block, 0, make_payload(block)) for block in all_blocks
        )
    ]
    for hop in range(1, grid.hops):
        messages_by_hop.append(
            pa.concat_tables(
                grid.relay(hop, 1, incoming)
                for incoming in group_by_destination(messages_by_hop[-1]).values()
            )
        )
    assert sum(map(len, messages_by_hop)) <= 3 * 4 * 64
    for block, incoming in list(group_by_destination(messages_by_hop[-1]).items())[:60]:
        received = unpack(incoming, 1)
        assert sorted(received.ids) == [*all_blocks, 100 + (block - 1) % 60]
        assert (
            received.numbers[:, 0] == received.ids / 2
        ).all() and received.gram.tolist() == [1770, 7770]


@pytest.mark.parametrize(
    ("block_ratings", "fan_out"), [(40, 256), (24, 2), (10_000, 256)]
)
def test_implicit_factors_solve_normal_equations_for_any_block_layout(
    spark, block_ratings, fan_out
):
    pairs_df = spark.range(30 * 12).selectExpr(
        "date '2014-12-01' AS as_of",
        "id DIV 12 AS user_id",
        "id % 12 AS item_id",
        "4D AS affinity",
    )
    pairs_df = pairs_df.filter(
        "user_id = 0 OR item_id = 0 OR (user_id * 7 + item_id * item_id) % 5 = 0"
    )
    factors = fit_factors(
        pairs_df,
        ALSConfig(3, 2, 0.1),
        block_ratings=block_ratings,
        implicit=True,
        fan_out=fan_out,
    )
    user_factors, item_factors = (
        np.array([row[2] for row in collect_sorted_rows(factors[side])])
        for side in ("user", "item")
    )
    preferences = np.zeros((30, 12))
    preferences[tuple(zip(*collect_sorted_rows(pairs_df, "user_id", "item_id")))] = 1
    gradients = (
        (1 + 4 * preferences) * (user_factors @ item_factors.T - preferences)
    ) @ item_factors + 0.1 * preferences.sum(axis=1, keepdims=True) * user_factors
    assert np.abs(user_factors).max() > 0.1
    np.testing.assert_allclose(gradients, 0, atol=1e-9)
