"""Connected components by alternating large-star and small-star steps (Kiveris et al.)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.operators.joins import lookup_join
from shopsignal.workspace import delete_materialized, materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, the smallest id reachable from it.

    Each component's smallest node is omitted. The iteration count is logarithmic in the component size. Iterations use
    only min aggregations and joins, so a high-degree node's edges are never collected. Each iteration is materialized.
    """
    oriented_edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("component"),
    )
    edges = materialize(oriented_edges.filter("node != component").distinct())
    while not _is_star_forest(edges):
        parents = _min_neighbors(edges).withColumnRenamed("node", "component")
        large_star = lookup_join(edges, parents, ["component"], "left")
        large_star = large_star.selectExpr(
            "node", "coalesce(smallest, component) AS component"
        )
        small_star = lookup_join(large_star, _min_neighbors(large_star), ["node"])
        small_star = small_star.selectExpr(
            "if(component = smallest, node, component) AS node", "smallest AS component"
        )
        previous_edges = edges
        edges = materialize(small_star.distinct())
        delete_materialized(previous_edges)
    return edges


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, component, false) AS (id, points)"
    )
    return (
        endpoints.groupBy("id")
        .agg(F.expr("any(points) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .count()
        == 0
    )
