"""Test PageRank and score propagation against hand-computed results and reference implementations."""

import logging

import pytest
from pyspark.sql import functions as F

from shopsignal.operators import propagation
from shopsignal.operators.pagerank import pagerank, pagerank_until_convergence
from shopsignal.operators.propagation import build_graph, spread
from shopsignal.plans import followers, followers_sql, walks_sql
from tests.compare import assert_matches_sql, collect_sorted_rows, run_sql
from tests.inputs import parse_utc


@pytest.fixture(scope="module")
def edges(spark):
    """Return an edge list where vertex 4 has no incoming edges and vertex 5 has no outgoing edges."""
    return spark.sql(
        "SELECT * FROM VALUES (1, 2), (1, 3), (2, 3), (3, 1), (4, 3), (3, 5) AS edges(src, dst)"
    )


def scores(ranks_df):
    return [row[-1] for row in collect_sorted_rows(ranks_df)]


@pytest.mark.parametrize(
    ("iterations", "expected"),
    [
        (0, [0.15] * 5),
        (1, [0.21375, 0.21375, 0.46875, 0.15, 0.21375]),
        (2, [0.34921875, 0.24084375, 0.55003125, 0.15, 0.34921875]),
    ],
)
def test_pagerank_with_fixed_iterations(edges, iterations, expected):
    assert scores(pagerank(edges, iterations)) == pytest.approx(expected)


def test_pagerank_converges(edges):
    expected = [0.483644, 0.355516, 0.785094, 0.15, 0.483644]
    assert scores(pagerank_until_convergence(edges)) == pytest.approx(
        expected, abs=1e-6
    )


def test_non_convergence_raises_and_preserves_session_config(spark, edges):
    original_config = spark.conf.getAll
    with pytest.raises(RuntimeError, match="has not settled"):
        pagerank_until_convergence(edges, max_iterations=3)
    assert spark.conf.getAll == original_config


def test_other_queries_keep_adaptive_execution_during_iteration(
    spark, edges, monkeypatch
):
    original_checkpoint = propagation.checkpoint
    aqe_settings = set()

    def checkpoint_spy(df):
        aqe_settings.add(
            tuple(
                session.conf.get("spark.sql.adaptive.enabled")
                for session in (spark, df.sparkSession)
            )
        )
        return original_checkpoint(df)

    monkeypatch.setattr(propagation, "checkpoint", checkpoint_spy)
    assert pagerank(edges, 2).sparkSession is spark
    assert aqe_settings == {("true", "true"), ("true", "false")}


def test_sharding_high_degree_vertices_preserves_scores(spark, awkward_source):
    graph = build_graph(
        followers.read_edge_list(spark, awkward_source), edges_per_shard=2
    )
    assert "shard" in graph.routes.keys
    initial_df = graph.vertices.withColumn("amount", F.lit(0.15))
    ranks_df = spread(graph, initial_df, 0.85, 10).scores.selectExpr(
        "vertex AS vertex_id", "total AS score"
    )
    assert_matches_sql(ranks_df, awkward_source, followers_sql.PAGERANK_FIXED)


def propagate_reference_scores(edges, deltas, damping, tolerance):
    totals = dict(deltas)
    while active_deltas := {
        vertex: delta for vertex, delta in deltas.items() if delta > tolerance
    }:
        deltas = {}
        for vertex, delta in active_deltas.items():
            targets = [dst for src, dst in edges if src == vertex]
            for target in targets:
                deltas[target] = deltas.get(target, 0) + damping * delta / len(targets)
        totals |= {vertex: totals[vertex] + delta for vertex, delta in deltas.items()}
    return totals


@pytest.mark.parametrize("edges_per_shard", [1000, 1])
def test_late_iterations_prune_edges_and_handle_reactivated_vertices(
    spark, edges_per_shard
):
    """Most vertices become inactive immediately. A cycle stays active while a delta moves along a long-inactive chain."""
    chain_edges = [(n, n + 1) for n in range(22)]
    cycle_edges = [(50, 51), (51, 50), (51, 52), (52, 50)]
    edges = [*chain_edges, *cycle_edges, *((n, 99) for n in range(100, 400))]
    initial_scores = {
        vertex: float(vertex == 0 or vertex >= 50) for edge in edges for vertex in edge
    }
    graph = build_graph(
        spark.createDataFrame(edges, "src long, dst long"), edges_per_shard
    )
    initial_df = graph.vertices.selectExpr(
        "*", "double(vertex = 0 OR vertex >= 50) AS amount"
    )
    result = spread(graph, initial_df, 0.9, 100, tolerance=0.07)
    assert dict(collect_sorted_rows(result.scores, "vertex", "total")) == pytest.approx(
        propagate_reference_scores(edges, initial_scores, 0.9, 0.07)
    )
    assert result.settled and result.edges_read[::10] == [326, 326, 6, 7, 7]


def assert_top_scores_within_tolerance(tolerance, top_k_df, source):
    """Assert that the top-10 scores match the exact scores and no better item is omitted, within ``tolerance``."""
    exact = (
        run_sql(source, walks_sql.THREE_STEP_SCORES)
        .to_pandas()
        .rename(columns={"score": "exact"})
    )
    merged = exact.merge(top_k_df.toPandas(), how="outer", validate="1:1")
    assert len(merged) == len(exact)
    included = merged[merged.score.notna()]
    omitted = merged[merged.score.isna()]
    assert (included.exact - included.score).between(-1e-13, tolerance).all()
    ranked = included.sort_values(
        ["user_id", "score", "movie_id"], ascending=[True, False, True]
    )
    assert (
        ranked["rank"] == ranked.groupby("user_id").cumcount() + 1
    ).all() and included["rank"].max() == 10
    cutoff_scores = included[included["rank"] == 10].set_index("user_id").score
    assert (
        omitted.exact <= omitted.user_id.map(cutoff_scores).fillna(0) + tolerance
    ).all()
