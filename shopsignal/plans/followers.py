"""Jobs that parse the follower graph from text and rank its accounts with PageRank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.operators.joins import lookup_join
from shopsignal.operators.pagerank import (
    RESET_PROBABILITY,
    TOLERANCE,
    pagerank,
    pagerank_until_convergence,
)
from shopsignal.operators.propagation import get_vertex_ids, compute_transition_weights
from shopsignal.plans.reporting import report
from shopsignal.session import run_concurrently
from shopsignal.sources.tables import read_table
from shopsignal.sources.text import (
    LINE_FEED,
    select_valid_edges,
    parse_edge_lines,
    parse_vertex_names,
    read_lines,
    write_lines,
)
from shopsignal.workspace import materialize, new_scratch_path


def read_edge_list(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Parse the ``follower_lines`` table into edges and write the vertex IDs to ``output``."""
    return load_edge_files(
        spark,
        _export_text_files(spark, source, "follower_lines"),
        output=output,
        line_end=LINE_FEED,
    )


def load_edge_files(
    spark: SparkSession,
    edge_files: str,
    *,
    output: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Return the edges of a text edge list, write its vertices to ``output`` and report malformed lines."""
    parsed = materialize(parse_edge_lines(read_lines(spark, edge_files, line_end)))
    edges = select_valid_edges(parsed)
    run_concurrently(
        spark,
        lambda: get_vertex_ids(edges).write.parquet(
            output or new_scratch_path(spark, "vertices")
        ),
        lambda: report(
            "edge list",
            parsed.agg(
                F.count_if(F.col("status") == "malformed").alias("malformed_lines")
            ),
        ),
    )
    return edges


def read_vertex_names(spark: SparkSession, source: str) -> DataFrame:
    """Parse vertex IDs and names from the ``account_lines`` table."""
    return parse_vertex_names(
        read_lines(spark, _export_text_files(spark, source, "account_lines"), LINE_FEED)
    )


def edge_transition_weights(spark: SparkSession, source: str) -> DataFrame:
    """Return each distinct edge with its count and transition weight (1 / out-degree of the source vertex)."""
    return compute_transition_weights(_read_edges(spark, source))


def pagerank_fixed(
    spark: SparkSession,
    source: str,
    *,
    iterations: int = 10,
    reset: float = RESET_PROBABILITY,
) -> DataFrame:
    """Score every account with a fixed number of PageRank iterations."""
    return pagerank(_read_edges(spark, source), iterations, reset)


def pagerank_converged(
    spark: SparkSession,
    source: str,
    *,
    tolerance: float = TOLERANCE,
    reset: float = RESET_PROBABILITY,
) -> DataFrame:
    """Score every account, including unnamed ones, by running PageRank until convergence."""
    return pagerank_until_convergence(_read_edges(spark, source), tolerance, reset)


def follower_pagerank_report(
    spark: SparkSession,
    source: str,
    *,
    tolerance: float = TOLERANCE,
    reset: float = RESET_PROBABILITY,
) -> DataFrame:
    """Report the converged PageRank of each account in ``follower_lines`` that has a name in ``account_lines``."""
    edge_files, name_files = run_concurrently(
        spark,
        lambda: _export_text_files(spark, source, "follower_lines"),
        lambda: _export_text_files(spark, source, "account_lines"),
    )
    return rank_account_files(
        spark,
        edge_files,
        name_files,
        tolerance=tolerance,
        reset=reset,
        line_end=LINE_FEED,
    )


def rank_account_files(
    spark: SparkSession,
    edge_files: str,
    name_files: str,
    *,
    tolerance: float = TOLERANCE,
    reset: float = RESET_PROBABILITY,
    line_end: str | None = None,
) -> DataFrame:
    """Run PageRank on a text edge list until convergence and join the scores to the names in ``name_files``."""
    edges = select_valid_edges(
        parse_edge_lines(read_lines(spark, edge_files, line_end))
    )
    names = parse_vertex_names(read_lines(spark, name_files, line_end))
    return lookup_join(
        names, pagerank_until_convergence(edges, tolerance, reset), ["vertex_id"]
    )


def _read_edges(spark: SparkSession, source: str) -> DataFrame:
    return select_valid_edges(
        parse_edge_lines(read_table(spark, source, "follower_lines"))
    )


def _export_text_files(spark: SparkSession, source: str, table: str) -> str:
    """Export a table of raw lines as text files and return the output folder."""
    folder = new_scratch_path(spark, table)
    write_lines(read_table(spark, source, table), folder)
    return folder


JOBS = (
    read_edge_list,
    load_edge_files,
    read_vertex_names,
    edge_transition_weights,
    pagerank_fixed,
    pagerank_converged,
    follower_pagerank_report,
    rank_account_files,
)
