"""Precision, recall and F1 of predictions against ground truth. Undefined ratios default to 0."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.behavior import USER_ITEM_KEYS
from shopsignal.functions.numbers import ratio_or_zero
from shopsignal.operators.joins import union_all

METRICS = ("predicted", "actual", "hits", "precision", "recall", "f1")


def count_matches(
    predictions: DataFrame, ground_truth: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``predicted_times``, ``bought_times`` and their minimum, ``matched_times``, per key in either input."""
    combined = union_all(
        predictions.select(*keys, F.lit(True).alias("is_prediction")),
        ground_truth.select(*keys, F.lit(False).alias("is_prediction")),
    )
    counts = combined.groupBy(*keys).agg(
        F.count_if("is_prediction").alias("predicted_times"),
        F.count_if(~F.col("is_prediction")).alias("bought_times"),
    )
    return counts.withColumn(
        "matched_times", F.least("predicted_times", "bought_times")
    )


def evaluate(
    predictions: DataFrame,
    ground_truth: DataFrame,
    keys: Sequence[str],
    distinct: bool = True,
) -> DataFrame:
    """Return a single row of metrics. If ``distinct`` is false, duplicate keys in each input are counted too."""
    return with_ratios(
        count_matches(predictions, ground_truth, keys).agg(
            *_metric_count_exprs(distinct)
        )
    )


def evaluate_snapshots(
    predictions: DataFrame,
    ground_truth: DataFrame,
    keys: Sequence[str],
    dates: Sequence[date],
) -> DataFrame:
    """Return one row of metrics per ``as_of`` in ``dates``, including dates with no predictions or ground truth."""
    date_spine = ground_truth.sparkSession.range(1).select(
        F.explode(F.lit(list(dates))).alias("as_of")
    )
    matches = union_all(
        count_matches(predictions, ground_truth, ("as_of", *keys)), date_spine
    )
    return with_ratios(
        matches.groupBy("as_of").agg(*_metric_count_exprs(distinct=True))
    )


def evaluate_selections(
    candidates: DataFrame,
    ground_truth: DataFrame,
    keys: Sequence[str],
    name_col: str,
    selections: Mapping[str | int, str],
) -> DataFrame:
    """Evaluate several SQL predicates over distinct candidates in a single pass, returning one row per predicate.

    Besides the metrics, each row has the selection's name in ``name_col``, the candidate count (``scored``),
    the number of candidates in the ground truth (``reachable``), and ``is_best``, which flags the first
    selection with the highest F1.
    """
    positives = (
        ground_truth.select(*keys).distinct().withColumn("in_truth", F.lit(True))
    )
    joined = candidates.withColumn("scored", F.lit(True)).join(
        positives, list(keys), "full"
    )
    counts_sql = ", ".join(
        f"struct(count_if(scored AND ({predicate})) AS predicted, count_if(scored AND in_truth AND ({predicate})) AS hits)"
        for predicate in selections.values()
    )
    totals = joined.selectExpr(
        "count(scored) AS scored",
        "count_if(scored AND in_truth) AS reachable",
        "count(in_truth) AS actual",
        f"array({counts_sql}) AS counts",
    )
    f1_scores = F.transform(
        "counts", lambda count: _f1(count["hits"], count["predicted"], F.col("actual"))
    )
    exploded = totals.select(
        "*",
        f1_scores.alias("scores"),
        F.posexplode(F.lit(list(selections))).alias("n", name_col),
    )
    return with_ratios(
        exploded.selectExpr(
            "*", "counts[n].predicted AS predicted", "counts[n].hits AS hits"
        )
    ).selectExpr(
        name_col,
        "scored",
        "reachable",
        *METRICS,
        "n + 1 = array_position(scores, array_max(scores)) AS is_best",
    )


def evaluate_ranking(
    ranked: DataFrame, ground_truth: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Return metrics for the top ``k`` pairs at each cutoff, flagging the best cutoff with ``is_best``."""
    selections = {k: f"rank <= {k}" for k in sorted(cutoffs)}
    return evaluate_selections(
        ranked, ground_truth, USER_ITEM_KEYS, "k", selections
    ).select("k", *METRICS, "is_best")


def evaluate_recommendations(
    recommendations: DataFrame, holdout: DataFrame, all_users: bool = False
) -> DataFrame:
    """Return micro-averaged precision and recall over users with both recommendations and holdout items.

    If ``all_users`` is true, also include users who appear in only one of the inputs.
    """
    users = (
        count_matches(recommendations, holdout, USER_ITEM_KEYS)
        .groupBy("user_id")
        .agg(*_metric_count_exprs(distinct=True))
    )
    if not all_users:
        users = users.filter((F.col("predicted") > 0) & (F.col("actual") > 0))
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("predicted", "actual", "hits")
    ]
    totals = with_ratios(users.agg(F.count("*").alias("users"), *sum_exprs))
    return totals.withColumnRenamed("predicted", "recommended").drop("f1")


def with_ratios(counts: DataFrame) -> DataFrame:
    """Add ``precision``, ``recall`` and ``f1``, computed from ``predicted``, ``actual`` and ``hits``."""
    return counts.withColumns(
        {
            "precision": ratio_or_zero("hits", "predicted"),
            "recall": ratio_or_zero("hits", "actual"),
            "f1": _f1(F.col("hits"), F.col("predicted"), F.col("actual")),
        }
    )


def _f1(hits: Column, predicted: Column, actual: Column) -> Column:
    return ratio_or_zero(2 * hits, predicted + actual)


def _metric_count_exprs(distinct: bool) -> list[Column]:
    """Return expressions that aggregate ``count_matches`` output into ``predicted``, ``actual`` and ``hits``."""
    source_cols = {
        "predicted": "predicted_times",
        "actual": "bought_times",
        "hits": "matched_times",
    }
    if distinct:
        return [
            F.count_if(F.col(count_col) > 0).alias(name)
            for name, count_col in source_cols.items()
        ]
    return [
        F.coalesce(F.sum(count_col), F.lit(0)).alias(name)
        for name, count_col in source_cols.items()
    ]
