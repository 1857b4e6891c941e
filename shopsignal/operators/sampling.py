"""Negative downsampling for class imbalance: few of the items a user interacts with are purchased the next day."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.numbers import DEFAULT_SEED, uniform

NEGATIVE_RATE = 0.04


class ClassCounts(NamedTuple):
    """Counts of positive (label 1) and negative (label 0) examples."""

    positives: int
    negatives: int


def in_balanced_sample(
    keys: Sequence[str], rate: float = NEGATIVE_RATE, seed: int = DEFAULT_SEED
) -> Column:
    """Return a predicate that keeps all positives and samples negatives at ``rate``, deterministically by key."""
    return (F.col("label") == 1) | (uniform(*keys, seed=seed) < rate)


def class_count_exprs() -> list[Column]:
    """Return aggregate expressions for the ``positives`` and ``negatives`` counts."""
    return [
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
    ]


def count_classes(examples: DataFrame) -> ClassCounts:
    """Count the positive and negative examples."""
    return ClassCounts(*examples.agg(*class_count_exprs()).first())
