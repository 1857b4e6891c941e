"""Collaborative filtering scores from alternating least squares (ALS), with one factor vector per user and item.

Spark ML's solver gathers all ratings of an id in one task, which does not scale to hot keys such as best-selling
items. Here a hot id is salted across several blocks. Its normal equations are additive, so each block computes a
partial sum and the partials are merged before solving. Factors are routed to the blocks of the opposite side through
a ``RoutingGrid``. The model does not depend on the blocks, the grid, the core count or the partitioning of the input.
"""

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shopsignal.functions.behavior import USER_ITEM_KEYS
from shopsignal.functions.numbers import DEFAULT_SEED, hash_bucket, uniform
from shopsignal.operators.factor_routing import (
    MESSAGE_SCHEMA,
    RoutingGrid,
    Parcel,
    pack,
    unpack,
)
from shopsignal.operators.joins import lookup_join
from shopsignal.session import (
    create_iterative_session,
    bind_to_session,
    choose_partition_count,
    with_shuffle_cleanup,
    run_concurrently,
)
from shopsignal.workspace import checkpoint, delete_materialized, materialize, measured

# Pickle this module by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OPPOSITE_SIDE = {"user": "item", "item": "user"}
# Arrays are serialized as bytes. A block's ratings are sorted by ``own`` id, and ``counts`` holds the number per id.
_BLOCK_DTYPES = {
    "own": np.int64,
    "counts": np.int32,
    "spread": np.bool_,
    "other_slots": np.int32,
    "ratings": np.float64,
    "route_slots": np.int32,
    "route_blocks": np.int32,
}
_BLOCK_SCHEMA = (
    f"as_of date, block int, {', '.join(f'{name} binary' for name in _BLOCK_DTYPES)}"
)
_SPARK_MESSAGE_SCHEMA = from_arrow_schema(MESSAGE_SCHEMA)
# All of a job's messages stay on disk until it ends. A job runs fewer iterations (at least one) if it would
# otherwise process more than this many ratings.
_ITERATIONS_PER_JOB = 3
_RATINGS_PER_JOB = 1_000_000
_RATINGS_PER_BATCH = 1 << 15
_RATINGS_PER_BLOCK = 1_000_000
_FAN_OUT = 256


@dataclass(frozen=True)
class ALSConfig:
    """ALS hyperparameters. ``regularization`` is scaled by each id's number of ratings."""

    rank: int = 10
    iterations: int = 20
    regularization: float = 0.01

    def __post_init__(self) -> None:
        if min(self.rank, self.iterations, self.regularization) <= 0:
            raise ValueError(
                f"rank, iterations and regularization must be above 0: {self}"
            )


def compute_als_scores(
    ratings: DataFrame,
    config: ALSConfig = ALSConfig(),
    seed: int = DEFAULT_SEED,
    block_ratings: int = _RATINGS_PER_BLOCK,
) -> DataFrame:
    """Fit each pair's ``affinity`` as an explicit rating, and add the dot product of its factors as ``score``.

    ``ratings`` has one row per ``as_of`` and user-item pair, and is read several times. Snapshots share no factors,
    so one fit covers them all without leaking future data. A task holds about ``block_ratings`` ratings at a time.
    """
    keys = ("as_of", *USER_ITEM_KEYS)
    factors_by_side = fit_factors(
        ratings.select(*keys, "affinity"), config, seed, block_ratings
    )
    # Join the factors to the keys only, so that the other columns, which may be many, are shuffled at most once.
    pairs_df = with_shuffle_cleanup(ratings.select(*keys)).distinct()
    for side, factors in factors_by_side.items():
        pairs_df = lookup_join(
            pairs_df,
            factors.withColumnRenamed("factors", side),
            ("as_of", f"{side}_id"),
        )
    score = sum(F.col("user")[dim] * F.col("item")[dim] for dim in range(config.rank))
    scores_df = materialize(pairs_df.select(*keys, score.alias("score")))
    return lookup_join(ratings, bind_to_session(scores_df, ratings.sparkSession), keys)


def fit_factors(
    ratings: DataFrame,
    config: ALSConfig,
    seed: int = DEFAULT_SEED,
    block_ratings: int = _RATINGS_PER_BLOCK,
    implicit: bool = False,
    fan_out: int = _FAN_OUT,
) -> dict[str, DataFrame]:
    """Fit ALS and return a DataFrame of ``as_of``, id and ``factors`` for each of ``user`` and ``item``.

    With ``implicit`` feedback (Hu, Koren and Volinsky), observed pairs are fitted to 1 with weight 1 + ``affinity``
    and unobserved pairs to 0 with weight 1. Unobserved pairs are never materialized: one Gram matrix accounts for them.

    A block sends to at most ``fan_out`` others. Each additional power of ``fan_out`` in the block count adds a shuffle.
    """
    spark = ratings.sparkSession
    num_ratings, num_snapshots = ratings.agg(
        F.count("*"), F.size(F.collect_set("as_of"))
    ).first()
    num_tasks = choose_partition_count(
        spark, num_ratings, smallest=min(25_000, block_ratings), largest=block_ratings
    )
    grid = RoutingGrid(math.ceil(num_tasks / max(1, num_snapshots)), fan_out)
    placed = _assign_blocks(ratings, grid.blocks, max(1, block_ratings // 4))
    placed, (num_salted_ratings,) = measured(
        checkpoint, placed, F.expr("count_if(user_spread OR item_spread)")
    )

    placed = bind_to_session(
        placed, create_iterative_session(spark, num_tasks, free_shuffles=True)
    )
    blocks = dict(
        zip(
            _OPPOSITE_SIDE,
            run_concurrently(
                spark,
                *(partial(_build_blocks, placed, side) for side in _OPPOSITE_SIDE),
            ),
            strict=True,
        )
    )
    messages = _init_factor_messages(placed, config.rank, seed)
    factors = {}
    materialized_dfs = []
    iterations_per_job = min(
        _ITERATIONS_PER_JOB, max(1, _RATINGS_PER_JOB // max(1, num_ratings))
    )
    for iteration in range(1, config.iterations + 1):
        for side in ("item", "user"):
            is_last_iteration = iteration == config.iterations
            ends_job = is_last_iteration or (
                side == "user" and iteration % iterations_per_job == 0
            )
            step = _HalfStep(
                config,
                grid,
                implicit,
                gathering=num_salted_ratings > 0,
                ends_job=ends_job,
            )
            grouped_messages = messages.groupBy("day", "to_block")
            solve = partial(_HalfStep.solve, step)
            messages = (
                blocks[side]
                .groupBy("as_of", "block")
                .cogroup(grouped_messages)
                .applyInArrow(solve, _SPARK_MESSAGE_SCHEMA)
            )
            if step.gathering:
                messages = _apply_per_block(messages, step.gather)
            if ends_job:
                solved_df = materialize(messages)
                delete_materialized(*materialized_dfs)
                materialized_dfs = [] if is_last_iteration else [solved_df]
                if is_last_iteration:
                    factors[side] = bind_to_session(
                        _extract_factors(solved_df, side, config.rank), spark
                    )
                messages = solved_df.mapInArrow(step.resume, _SPARK_MESSAGE_SCHEMA)
            for hop in range(1, grid.hops):
                messages = _apply_per_block(
                    messages, partial(grid.relay, hop, config.rank)
                )
    return factors


def _apply_per_block(
    messages: DataFrame, func: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    return messages.groupBy("day", "to_block").applyInArrow(
        lambda group: func(group), _SPARK_MESSAGE_SCHEMA
    )


def _assign_blocks(ratings: DataFrame, blocks: int, skew_threshold: int) -> DataFrame:
    """Assign each rating to a user block and an item block.

    An id with more than ``skew_threshold`` ratings is salted across several blocks and flagged in ``<side>_spread``.
    """
    placed = ratings
    for side, other_side in _OPPOSITE_SIDE.items():
        keys = ("as_of", f"{side}_id")
        hot_keys_df = (
            ratings.groupBy(*keys)
            .agg(F.ceil(F.count("*") / skew_threshold).alias("parts"))
            .where("parts > 1")
        )
        salt = F.coalesce(hash_bucket(F.col("parts"), f"{other_side}_id"), F.lit(0))
        block = (hash_bucket(blocks, f"{side}_id") + salt) % blocks
        block_columns = {f"{side}_block": block, f"{side}_spread": F.isnotnull("parts")}
        placed = (
            lookup_join(placed, hot_keys_df, keys, "left")
            .withColumns(block_columns)
            .drop("parts")
        )
    return placed


def _build_blocks(placed: DataFrame, side: str) -> DataFrame:
    """Pack one side's ratings into one row per block, with routes to the opposite blocks that need each id's factors."""

    def pack_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("own", "ascending"), ("other", "ascending")])
        ids, offsets, counts = np.unique(
            rows["own"], return_index=True, return_counts=True
        )
        routes = np.unique(
            rows["to_block"].to_numpy().astype(np.int64) << 32
            | np.repeat(np.arange(len(ids)), counts)
        )
        other_slots = np.unique(rows["other"], return_inverse=True)[1]
        route_blocks, route_slots = np.divmod(routes, 1 << 32)
        arrays = (
            ids,
            counts,
            rows["spread"].take(offsets),
            other_slots,
            rows["affinity"],
            route_slots,
            route_blocks,
        )
        packed = {
            name: [np.asarray(array).astype(_BLOCK_DTYPES[name]).tobytes()]
            for name, array in zip(_BLOCK_DTYPES, arrays)
        }
        return pa.table(
            {"as_of": rows["as_of"][:1], "block": rows["block"][:1], **packed}
        )

    own_exprs = (
        f"{side}_block AS block",
        f"{side}_id AS own",
        f"{side}_spread AS spread",
    )
    other_exprs = (
        f"{_OPPOSITE_SIDE[side]}_id AS other",
        f"{_OPPOSITE_SIDE[side]}_block AS to_block",
    )
    side_df = placed.selectExpr("as_of", *own_exprs, *other_exprs, "affinity")
    return checkpoint(
        side_df.groupBy("as_of", "block")
        .applyInArrow(pack_block, _BLOCK_SCHEMA)
        .repartition("as_of", "block")
    )


def _init_factor_messages(placed: DataFrame, rank: int, seed: int) -> DataFrame:
    """Build the initial messages, with pseudorandom user factors derived from the user ids."""
    initial_factors = F.array(
        *(uniform("user_id", F.lit(dim), seed=seed) for dim in range(rank))
    )
    routes_df = placed.selectExpr(
        "as_of AS day", "item_block AS to_block", "user_id"
    ).distinct()
    return routes_df.select(
        "day",
        "to_block",
        F.array("user_id").alias("ids"),
        initial_factors.alias("numbers"),
    ).to(_SPARK_MESSAGE_SCHEMA)


def _extract_factors(messages: DataFrame, side: str, rank: int) -> DataFrame:
    struct_expr = (
        f"struct(id AS {side}_id, slice(numbers, n * {rank} + 1, {rank}) AS factors)"
    )
    return messages.selectExpr(
        "day AS as_of", f"inline(transform(ids, (id, n) -> {struct_expr}))"
    )


@dataclass(frozen=True)
class _HalfStep:
    """Executor-side logic for solving one side. If any id is salted, ``gathering`` adds a shuffle to merge its partials.

    With ``ends_job``, each vector stays at its node so that it is materialized once rather than once per target block.
    """

    settings: ALSConfig
    grid: RoutingGrid
    implicit: bool
    gathering: bool
    ends_job: bool

    def solve(self, block: pa.Table, messages: pa.Table) -> pa.Table:
        """Solve a block's factors given those of the opposite side. Salted ids yield only partial normal equations."""
        if not block.num_rows:
            return MESSAGE_SCHEMA.empty_table()
        ids, counts, is_salted, other_slots, ratings, route_slots, route_blocks = (
            np.frombuffer(block[name][0].as_buffer(), dtype)
            for name, dtype in _BLOCK_DTYPES.items()
        )
        rank = self.settings.rank
        day = block["as_of"][0]
        node = block["block"][0].as_py()
        received = unpack(messages, rank)
        fixed_factors = received.numbers[np.argsort(received.ids)]
        offsets = np.cumsum(counts) - counts
        solved = Parcel(
            ids, np.empty((len(ids), rank)), route_slots, route_blocks, np.empty(0)
        )
        partials = []

        # Pad ids with similar rating counts to the same length, so that one batched matmul builds their equations.
        padded_lengths = 2 ** np.ceil(np.log2(counts)).astype(int)
        for length in np.unique(padded_lengths):
            bucket = np.flatnonzero(padded_lengths == length)
            for slots in np.array_split(
                bucket, min(len(bucket), len(bucket) * length // _RATINGS_PER_BATCH + 1)
            ):
                rating_indices = np.minimum(
                    offsets[slots, None] + np.arange(length), len(ratings) - 1
                )
                vectors = (
                    fixed_factors[other_slots[rating_indices]]
                    * (np.arange(length) < counts[slots, None])[:, :, None]
                )
                values = ratings[rating_indices, None]
                terms = (
                    (values * vectors, 1 + values)
                    if self.implicit
                    else (vectors, values)
                )
                equations = vectors.transpose(0, 2, 1) @ np.concatenate(terms, axis=2)
                equations[:, range(rank), range(rank)] += (
                    self.settings.regularization * counts[slots, None]
                )
                solved.numbers[slots] = _solve_normal_equations(
                    equations, received.gram
                )
                for slot, partial_equations in zip(
                    slots[is_salted[slots]], equations[is_salted[slots]], strict=True
                ):
                    targets = route_blocks[route_slots == slot]
                    payload = Parcel(
                        ids[[slot]],
                        partial_equations[None],
                        np.zeros_like(targets),
                        targets,
                        received.gram,
                    )
                    partials.append(pack(day, ids[slot] % self.grid.blocks, payload))
        if self.gathering:
            return pa.concat_tables(
                [pack(day, node, solved.only(~is_salted)), *partials]
            )
        return self._dispatch(day, node, solved)

    def gather(self, messages: pa.Table) -> pa.Table:
        """Merge and solve each salted id's partial equations at its owner node, then dispatch all the node's factors."""
        rank = self.settings.rank
        day = messages["day"][0]
        node = messages["to_block"][0].as_py()
        is_partial = (
            pc.list_value_length(pc.field("numbers"))
            > pc.list_value_length(pc.field("ids")) * rank
        )
        partials = messages.filter(is_partial)
        solved = [messages.filter(~is_partial).cast(MESSAGE_SCHEMA)]
        salted_ids = pc.list_flatten(partials["ids"]).to_numpy()
        for salted_id in np.unique(salted_ids):
            payload = unpack(
                partials.filter(salted_ids == salted_id), rank * (rank + 1)
            )
            factors = _solve_normal_equations(
                payload.numbers.sum(axis=0).reshape(1, rank, -1),
                payload.gram / len(payload.ids),
            )
            targets = np.unique(payload.targets)
            solved.append(
                pack(
                    day,
                    node,
                    Parcel(
                        payload.ids[:1],
                        factors,
                        np.zeros_like(targets),
                        targets,
                        np.empty(0),
                    ),
                )
            )
        return self._dispatch(day, node, unpack(pa.concat_tables(solved), rank))

    def resume(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send the factors that were materialized at their nodes at the end of the previous job."""
        for row in (
            pa.table(batch.slice(idx, 1))
            for batch in batches
            for idx in range(len(batch))
        ):
            solved = unpack(row, self.settings.rank)
            yield from self._send(
                row["day"][0], row["to_block"][0].as_py(), solved
            ).to_batches()

    def _dispatch(self, day: pa.Scalar, node: int, solved: Parcel) -> pa.Table:
        return (
            pack(day, node, solved) if self.ends_job else self._send(day, node, solved)
        )

    def _send(self, day: pa.Scalar, node: int, solved: Parcel) -> pa.Table:
        gram = (
            (solved.numbers.T @ solved.numbers).ravel()
            if self.implicit
            else np.empty(0)
        )
        return self.grid.send(day, node, 0, solved._replace(gram=gram))


def _solve_normal_equations(equations: np.ndarray, gram: np.ndarray) -> np.ndarray:
    matrices = equations[..., :-1]
    matrices = matrices + gram.reshape(matrices.shape[1:]) if len(gram) else matrices
    return np.linalg.solve(matrices, equations[..., -1:])[..., 0]
