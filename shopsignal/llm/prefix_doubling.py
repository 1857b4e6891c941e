"""Distributed prefix doubling (Manber and Myers) over the suffixes that start at phrase boundaries in all texts.

A *run* is the prefix of a suffix that has been ranked so far. Two runs have the same rank if and only if they are
equal. Each iteration pairs a run's rank with that of the run 1, 2, 4... phrases ahead and reranks the pairs, doubling
the run length. A suffix is pruned once its run is unique or passes the threshold, so later iterations are cheap.
"""

from enum import IntEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.llm.documents import DOCUMENT_KEYS
from shopsignal.operators.joins import lookup_join, union_all
from shopsignal.workspace import delete_materialized, materialize


class SuffixOutcome(IntEnum):
    """Final state of a suffix: its run is unique, cannot be extended, or is a first or later occurrence."""

    UNIQUE = 0
    BLOCKED = 1
    FIRST = 2
    LATER = 3


def rank_suffixes(phrases: DataFrame) -> DataFrame:
    """Extend each suffix until its run is unique or reaches its ``goal``.

    ``phrases`` has one row per phrase with the document keys, ``index``, the ``start`` and ``end`` byte offsets,
    ``goal`` (the target end offset of its run) and a ``rank`` shared by identical phrases. The result has a row for
    each phrase that occurs more than once, with the document keys, ``index``, the ``end`` of its final run,
    ``outcome`` and ``holders`` (the phrase's occurrence count). A phrase with a ``goal`` of 0 is only counted, and
    blocks any run that reaches it.
    """
    runs = _rerank(phrases, ["rank"], "inner")
    runs = materialize(runs.withColumnRenamed("occurrences", "holders"))
    is_active = F.col("end") < F.col("goal")
    outcomes, intermediates, offset = (
        [materialize(_select_outcome(runs.filter(~is_active)))],
        [runs],
        1,
    )
    runs = runs.filter("goal > 0")
    while not runs.filter(is_active).isEmpty():
        document_window = Window.partitionBy(*DOCUMENT_KEYS).orderBy("index")
        is_contiguous = (
            F.lead("index", offset).over(document_window) == F.col("index") + offset
        )
        lead_columns = {
            f"next_{name}": F.when(
                is_contiguous, F.lead(name, offset).over(document_window)
            )
            for name in ("rank", "end")
        }
        # Keep a finished run only while an active run may still need it as its second half.
        max_active_goal = F.max(F.when(is_active, F.col("goal"))).over(
            document_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        paired_runs = materialize(
            runs.withColumns({**lead_columns, "needed": max_active_goal})
            .filter("start < needed")
            .drop("needed")
        )
        delete_materialized(*intermediates)

        active_pairs = paired_runs.filter(is_active & F.isnotnull("next_rank"))
        active_pairs = active_pairs.withColumns(
            {"end": F.col("next_end"), "length": F.col("next_end") - F.col("start")}
        )
        doubled_runs = materialize(
            _rerank(active_pairs, ["rank", "next_rank", "length"], "left").select(
                *runs.columns
            )
        )
        blocked_outcomes = _select_outcome(
            paired_runs.filter(is_active & F.isnull("next_rank")),
            F.lit(SuffixOutcome.BLOCKED.value),
        )
        outcomes.append(
            materialize(
                blocked_outcomes.union(
                    _select_outcome(doubled_runs.filter(F.isnull("rank") | ~is_active))
                )
            )
        )
        runs = doubled_runs.filter("rank IS NOT NULL").union(
            paired_runs.filter(~is_active).select(*runs.columns)
        )
        intermediates, offset = [paired_runs, doubled_runs], 2 * offset
    delete_materialized(*intermediates)
    return union_all(*outcomes)


def _rerank(runs: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Rank runs with equal ``keys`` by the position of their first occurrence.

    Unique runs get a null rank with a left join and are dropped with an inner join.

    Finding repeats only requires equality, so ranks need not be in lexicographic order. This allows map-side
    aggregation before the shuffle, and lets Spark split skewed keys in the sort-merge join that follows.
    """
    key_stats = runs.groupBy(*keys).agg(
        F.min(_global_position()).alias("first"), F.count("*").alias("occurrences")
    )
    ranked = lookup_join(
        runs, key_stats.filter("occurrences > 1").hint("merge"), keys, how
    )
    return ranked.withColumn("rank", F.col("first")).drop("first")


def _global_position() -> Column:
    """Return a run's global start offset, with each text placed in a 2^62-byte address space by its key hash."""
    return F.shiftrightunsigned(F.xxhash64(*DOCUMENT_KEYS), 2) + F.col("start")


def _select_outcome(runs: DataFrame, outcome: Column | None = None) -> DataFrame:
    if outcome is None:
        outcome = F.when(F.isnull("rank"), SuffixOutcome.UNIQUE.value)
        outcome = outcome.when(
            F.col("rank") == _global_position(), SuffixOutcome.FIRST.value
        ).otherwise(SuffixOutcome.LATER.value)
    return runs.select(
        *DOCUMENT_KEYS, "index", "end", outcome.alias("outcome"), "holders"
    )
