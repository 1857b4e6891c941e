"""Iterative score propagation along graph edges, shared by PageRank and personalized PageRank."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.numbers import hash_bucket
from shopsignal.operators.joins import lookup_join, union_all
from shopsignal.session import (
    SHUFFLE_PARTITIONS,
    create_iterative_session,
    bind_to_session,
    overridden,
    choose_partition_count,
)
from shopsignal.workspace import checkpoint, measured

logger = logging.getLogger(__name__)

_STEPS_PER_JOB = 10
# Prune the adjacency lists to the active vertices once at most this fraction of the vertices being read is active.
_ACTIVE_FRACTION = 1 / 8
_EDGES_PER_TASK = {"smallest": 20_000, "largest": 5_000_000}


@dataclass(frozen=True)
class AdjacencyLists:
    """Adjacency lists, hash-partitioned and sorted by ``keys``, with their partition, vertex and edge counts.

    Each vertex has one row, or one per shard. A null in the ``targets`` of its first row represents the vertex itself.
    """

    rows: DataFrame
    keys: list[str]
    partitions: int
    vertices: int
    edges: int


@dataclass(frozen=True)
class Graph:
    """A graph prepared for ``spread``: each ``vertex`` with its number of ``shards``, plus the adjacency lists.

    ``routes`` is bound to a separate session, so the settings tuned for iteration do not affect other queries.
    """

    vertices: DataFrame
    routes: AdjacencyLists


@dataclass(frozen=True)
class PropagationResult:
    """The ``total`` score (initial plus received) and the ``last`` score delta of each reached ``vertex``.

    ``edges_read`` lists the number of edges read by each superstep, including retries.
    """

    scores: DataFrame
    settled: bool
    edges_read: list[int]


def compute_transition_weights(edges: DataFrame) -> DataFrame:
    """Return ``edge_cnt``, ``out_degree`` and the per-edge ``weight`` for each distinct (``src``, ``dst``)."""
    distinct_edges = _count_parallel_edges(edges)
    out_degrees = distinct_edges.groupBy("src").agg(
        F.sum("edge_cnt").alias("out_degree")
    )
    return lookup_join(distinct_edges, out_degrees, ["src"]).withColumn(
        "weight", 1 / F.col("out_degree")
    )


def get_vertex_ids(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``vertex_id``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("vertex_id")).distinct()


def build_graph(edges: DataFrame, edges_per_shard: int = 50_000) -> Graph:
    """Group, partition and sort the edges by source once, so each superstep shuffles only its messages.

    The out-edges of high-degree vertices (hubs) are sharded. Each target carries its own shard count.
    """
    spark = edges.sparkSession
    distinct_edges, (edge_count,) = measured(
        checkpoint, _count_parallel_edges(edges), F.count("*")
    )
    endpoints = distinct_edges.selectExpr(
        "stack(2, src, dst, edge_cnt, dst, NULL, 0L) AS (vertex, dst, edge_cnt)"
    )
    shard_count = (
        F.greatest(F.ceil(F.count("dst") / edges_per_shard), F.lit(1))
        .cast("int")
        .alias("shards")
    )
    vertices = endpoints.groupBy("vertex").agg(
        shard_count, F.sum("edge_cnt").alias("out_degree")
    )
    vertices, (hub_count,) = measured(
        checkpoint, vertices, F.count_if(F.col("shards") > 1)
    )

    out_edges = distinct_edges.selectExpr(
        "src AS vertex", "0 AS shard", "dst", "edge_cnt", "1 AS dst_shards"
    )
    if hub_count:
        hubs = vertices.filter("shards > 1")
        out_edges = lookup_join(
            out_edges.drop("dst_shards"),
            hubs.select("vertex", "shards"),
            ["vertex"],
            "left",
        )
        out_edges = lookup_join(
            out_edges,
            hubs.selectExpr("vertex AS dst", "shards AS dst_shards"),
            ["dst"],
            "left",
        )
        out_edges = out_edges.fillna(1, ["shards", "dst_shards"]).withColumn(
            "shard", hash_bucket(F.col("shards"), "dst")
        )
        # Checkpoint here: these joins need AQE to handle skew from hubs, and the iterative session disables it.
        out_edges = checkpoint(out_edges)
    entries = union_all(
        out_edges.selectExpr(
            "vertex", "shard", "struct(dst, edge_cnt, dst_shards) AS target"
        ),
        vertices.selectExpr(
            "vertex", "out_degree", "explode(sequence(0, shards - 1)) AS shard"
        ),
    )
    keys = ["vertex", "shard"] if hub_count else ["vertex"]
    partition_count = choose_partition_count(spark, edge_count, **_EDGES_PER_TASK)
    targets_sql = "concat(collect_list(target), array_repeat(NULL, int(max(shard) = 0))) AS targets"
    rows = (
        bind_to_session(entries, create_iterative_session(spark, partition_count))
        .repartition(*keys)
        .groupBy(*keys)
    )
    rows = rows.agg(F.max("out_degree").alias("out_degree"), F.expr(targets_sql))
    return Graph(
        vertices.drop("out_degree"), _materialize_adjacency(rows, keys, partition_count)
    )


def spread(
    graph: Graph,
    start: DataFrame,
    damping: float,
    max_steps: int,
    tolerance: float = 0.0,
) -> PropagationResult:
    """Propagate scores along the edges, multiplying by ``damping`` at each hop.

    ``start`` holds some or all of the graph's vertices, each with an initial ``amount``. Any extra columns
    identify independent propagations, which run together.

    A vertex forwards the score delta it received in the previous superstep if that exceeds ``tolerance``.
    Propagation stops after ``max_steps``, or converges (``settled``) earlier when no senders remain. Supersteps
    are batched into jobs, each of which checkpoints its score updates and counts the remaining senders in one pass.

    Once few vertices remain active, the adjacency lists are pruned to those vertices, and later supersteps read
    only that subset. If a vertex outside the subset becomes a sender (flagged ``stray``), its adjacency list is
    added and the job is retried, so pruning never changes a score.
    """
    group_cols = start.drop("amount", *graph.vertices.columns).columns
    initial_scores = start.selectExpr(
        *group_cols, "vertex", "shards", "amount AS total", "amount AS last"
    )
    updates = [bind_to_session(initial_scores, graph.routes.rows.sparkSession)]
    routes = graph.routes
    edges_read = []
    is_sender = F.col("last") > tolerance
    is_active = is_sender | F.col("sent")
    prev_active_count = 0
    converged = False
    for completed_steps in range(0, max_steps, _STEPS_PER_JOB):
        steps = min(_STEPS_PER_JOB, max_steps - completed_steps)
        while True:
            with overridden(
                routes.rows.sparkSession, {SHUFFLE_PARTITIONS: routes.partitions}
            ):
                state = _run_supersteps(
                    routes,
                    updates[-1].filter(is_sender),
                    group_cols,
                    steps,
                    damping,
                    tolerance,
                )
                count_exprs = map(F.count_if, (is_sender, is_active, F.col("stray")))
                state, (sender_count, active_count, missing_count) = measured(
                    checkpoint, state, *count_exprs
                )
            edges_read += [routes.edges] * steps
            if not missing_count:
                break
            routes = _subset_adjacency(
                union_all(routes.rows, state.filter("stray")),
                graph.routes,
                routes.vertices + missing_count,
            )
        updates.append(state)
        if converged := not sender_count:
            break
        if completed_steps + steps < max_steps and active_count <= min(
            prev_active_count, _ACTIVE_FRACTION * routes.vertices
        ):
            routes = _subset_adjacency(
                state.filter(is_active), graph.routes, active_count
            )
        prev_active_count = active_count
    logger.info(
        "%d steps read %d edges, of %d in the graph",
        len(edges_read),
        sum(edges_read),
        graph.routes.edges,
    )

    prev_updates = (update.withColumn("last", F.lit(0.0)) for update in updates[:-1])
    scores = bind_to_session(
        union_all(*prev_updates, updates[-1]), start.sparkSession
    ).groupBy(*group_cols, "vertex")
    return PropagationResult(
        scores.agg(F.sum("total").alias("total"), F.sum("last").alias("last")),
        converged,
        edges_read,
    )


def _count_parallel_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.count("*").alias("edge_cnt"))


def _materialize_adjacency(
    rows: DataFrame, keys: list[str], partition_count: int
) -> AdjacencyLists:
    count_exprs = (
        "count_if(shard = 0)" if "shard" in keys else "count(*)"
    ), "nvl(sum(size(targets)), 0)"
    rows, (vertex_count, target_count) = measured(
        checkpoint, rows.sortWithinPartitions(*keys), *map(F.expr, count_exprs)
    )
    return AdjacencyLists(
        rows, keys, partition_count, vertex_count, target_count - vertex_count
    )


def _subset_adjacency(
    vertices: DataFrame, routes: AdjacencyLists, estimated_count: int
) -> AdjacencyLists:
    """Return the adjacency lists of ``vertices``, with the partition count sized to their estimated share of edges."""
    partition_count = choose_partition_count(
        vertices.sparkSession,
        routes.edges * estimated_count // routes.vertices,
        **_EDGES_PER_TASK,
    )
    selected_keys = vertices.select("vertex").distinct().hint("merge")
    if "shard" in routes.keys:
        selected_keys = (
            routes.rows.select(*routes.keys)
            .join(selected_keys, "vertex", "left_semi")
            .hint("merge")
        )
    rows = routes.rows.join(selected_keys, routes.keys, "left_semi").repartition(
        partition_count, *routes.keys
    )
    return _materialize_adjacency(rows, routes.keys, partition_count)


def _run_supersteps(
    routes: AdjacencyLists,
    senders: DataFrame,
    group_cols: list[str],
    steps: int,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Run ``steps`` supersteps and return each vertex's ``total`` received score and ``last`` delta.

    ``sent`` flags vertices that sent in the final superstep, and ``stray`` flags senders missing from ``routes``.
    The supersteps form a single SQL query, so the plan is analyzed once instead of after every transformation.
    """
    group_cols_sql = "".join(f"`{name}`, " for name in group_cols)
    is_sender = f"last > {tolerance}D"
    shard_sql = (
        f"explode(sequence(0, if({is_sender}, shards - 1, 0)))"
        if "shard" in routes.keys
        else "0"
    )
    join_condition = " AND ".join(f"own.{key} = route.{key}" for key in routes.keys)
    message_sql = f"{damping}D * last * (target.edge_cnt / out_degree)"
    query = f"SELECT {group_cols_sql}vertex, shards, 0D AS total, last, false AS stray FROM {{senders}}"
    for _ in range(steps):
        query = f"""
            SELECT {group_cols_sql}coalesce(target.dst, own.vertex) AS vertex,
                max(coalesce(target.dst_shards, shards)) AS shards,
                sum(coalesce({message_sql}, total)) AS total,
                sum(coalesce({message_sql}, 0D)) AS last,
                max(target IS NULL AND {is_sender}) AS sent,
                max(target IS NULL AND (stray OR {is_sender} AND out_degree IS NULL)) AS stray
            FROM (SELECT *, {shard_sql} AS shard FROM ({query})) AS own
            LEFT JOIN {{routes}} AS route ON {join_condition} AND {is_sender}
            LATERAL VIEW OUTER explode(targets) each AS target
            WHERE target IS NOT NULL OR own.shard = 0
            GROUP BY ALL"""
    return senders.sparkSession.sql(
        query, senders=senders, routes=routes.rows.hint("merge")
    )
