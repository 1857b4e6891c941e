"""PageRank over a table of directed edges (``src``, ``dst``), including parallel edges and self-loops.

Scores are not normalized: every vertex scores at least ``reset_prob``, and the scores of dangling vertices
(those with no out-edges) are not redistributed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.operators.propagation import PropagationResult, build_graph, spread

RESET_PROBABILITY = 0.15
TOLERANCE = 0.0001


def pagerank(
    edges: DataFrame, iterations: int, reset_prob: float = RESET_PROBABILITY
) -> DataFrame:
    """Return ``vertex_id`` and ``score`` after a fixed number of iterations. Scores start at ``reset_prob``."""
    return _select_scores(
        _propagate_from_all_vertices(edges, reset_prob, iterations, tolerance=0.0)
    )


def pagerank_until_convergence(
    edges: DataFrame,
    tolerance: float = TOLERANCE,
    reset_prob: float = RESET_PROBABILITY,
    max_iterations: int = 1000,
) -> DataFrame:
    """Return ``vertex_id`` and ``score`` once no score increases by more than ``tolerance`` in an iteration."""
    result = _propagate_from_all_vertices(edges, reset_prob, max_iterations, tolerance)
    if not result.settled:
        raise RuntimeError(
            f"PageRank has not settled to {tolerance} after {max_iterations} iterations"
        )
    return _select_scores(result)


def _propagate_from_all_vertices(
    edges: DataFrame, reset_prob: float, max_steps: int, tolerance: float
) -> PropagationResult:
    if not 0 < reset_prob <= 1:
        raise ValueError(
            f"the reset probability must be above 0 and at most 1, not {reset_prob}"
        )
    graph = build_graph(edges)
    return spread(
        graph,
        graph.vertices.withColumn("amount", F.lit(float(reset_prob))),
        1 - reset_prob,
        max_steps,
        tolerance,
    )


def _select_scores(result: PropagationResult) -> DataFrame:
    return result.scores.selectExpr("vertex AS vertex_id", "total AS score")
