"""Model inputs: 54 features per user and 165 per user-item pair, as named columns and as a feature vector."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.affinity import affinity_score
from shopsignal.functions.behavior import USER_ITEM_KEYS, USER_KEYS
from shopsignal.operators import activity
from shopsignal.operators.activity import Measures, WindowMeasures
from shopsignal.operators.factorization import ALSConfig, compute_als_scores
from shopsignal.operators.joins import lookup_join
from shopsignal.operators.snapshots import (
    SNAPSHOT_ITEM,
    SNAPSHOT_PAIR,
    SNAPSHOT_USER,
    with_recency,
)
from shopsignal.options import require_choice
from shopsignal.sources.schemas import VECTOR_COLUMN

# The trailing windows of each feature group, in days.
USER_WINDOWS = (1, 7, 30)
ITEM_WINDOWS = (1, 7, 30)
PAIR_WINDOWS = (1, 3, 7, 30)

# Source of the ``rating`` feature: the ALS score, the raw affinity, or a constant 0.
Rating = Literal["als", "affinity", "none"]


@dataclass(frozen=True)
class _FeatureGroup:
    """The full-history and windowed features of one entity type (user, item or pair)."""

    prefix: str
    overall: Measures
    windows: Sequence[int]
    windowed: WindowMeasures

    def totals(self, summary: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Select the aggregates that the features are derived from. They have fewer columns, so are cheaper to join."""
        totals = dict(self.overall)
        for days in self.windows:
            totals |= {
                f"{name}_{days}d": expr
                for name, expr in self.windowed.totals(days).items()
            }
        return activity.select_measures(
            summary, passthrough_cols, self._defined(totals)
        )

    def features(self) -> Measures:
        """Return the feature expressions over the columns of ``totals``, in feature vector order."""
        features = {name: f"{self.prefix}_{name}" for name in self.overall}
        for days in self.windows:
            totals = {
                name: f"{self.prefix}_{name}_{days}d"
                for name in self.windowed.totals(days)
            }
            features |= {
                f"{name}_{days}d": expr
                for name, expr in self.windowed.measures(totals).items()
            }
        return self._defined(features)

    def _defined(self, measures: Measures) -> Measures:
        return {
            f"{self.prefix}_{name}": f"coalesce({expr}, 0)"
            for name, expr in measures.items()
        }


_USER_GROUP = _FeatureGroup(
    "u", activity.lifetime_measures(), USER_WINDOWS, activity.ACTIVITY_MEASURES
)
_ITEM_GROUP = _FeatureGroup("i", {}, ITEM_WINDOWS, activity.ITEM_TRAFFIC_MEASURES)
_PAIR_GROUP = _FeatureGroup(
    "ui", activity.recency_measures(), PAIR_WINDOWS, activity.ACTIVITY_MEASURES
)
_RATING_EXPRS = {"rating": "if(abs(rating) < double('inf'), rating, 0D)"}
_PAIR_FEATURE_EXPRS = (
    _USER_GROUP.features()
    | _ITEM_GROUP.features()
    | _RATING_EXPRS
    | _PAIR_GROUP.features()
)

# Feature names in vector order. Undefined feature values default to 0.
USER_FEATURES = tuple(_USER_GROUP.features())
PAIR_FEATURES = tuple(_PAIR_FEATURE_EXPRS)


def compute_pair_affinity(
    history: DataFrame, skip_one_time_purchases: bool = False
) -> DataFrame:
    """Compute ``event_cnt`` and ``affinity`` per ``as_of`` and pair from a batch or streaming DataFrame."""
    pairs = with_recency(history).groupBy("as_of", *USER_ITEM_KEYS)
    return pairs.agg(
        F.count("*").alias("event_cnt"), affinity_score(skip_one_time_purchases)
    )


def summarize_pairs(
    history: DataFrame, skip_one_time_purchases: bool = False
) -> DataFrame:
    """Aggregate events or timed runs per pair for ``build_pair_features``, including ``event_cnt`` and ``affinity``."""
    windows = sorted({*USER_WINDOWS, *ITEM_WINDOWS, *PAIR_WINDOWS})
    event_count = activity.events_per_row(history)
    overall_aggs = F.expr(f"sum({event_count}) AS event_cnt"), affinity_score(
        skip_one_time_purchases, event_count
    )
    return activity.summarize(
        with_recency(history), USER_ITEM_KEYS, windows, *overall_aggs
    )


def with_rating(
    pairs: DataFrame, rating: Rating, als_config: ALSConfig = ALSConfig()
) -> DataFrame:
    """Add a ``rating`` column derived from ``affinity``. ``pairs`` should be materialized or checkpointed."""
    require_choice("rating", rating, Rating)
    if rating == "als":
        return compute_als_scores(pairs, als_config).withColumnRenamed(
            "score", "rating"
        )
    return pairs.withColumn(
        "rating", F.col("affinity") if rating == "affinity" else F.lit(0.0)
    )


def build_user_features(history: DataFrame) -> DataFrame:
    """Compute the user features per ``as_of`` and ``user_id``."""
    totals = _USER_GROUP.totals(
        activity.summarize(history, USER_KEYS, USER_WINDOWS), SNAPSHOT_USER
    )
    # Sorting the narrow rows helps a later join, and splits generated code that is too long for the JVM to compile.
    return activity.select_measures(
        totals.sortWithinPartitions(*USER_KEYS), SNAPSHOT_USER, _USER_GROUP.features()
    )


def build_pair_features(
    summary: DataFrame, examples: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``as_of``, the pair keys, ``passthrough_cols`` and the pair features for each example.

    ``examples`` holds some or all rows of ``summarize_pairs`` with a ``rating`` added. User and item
    features are always rolled up from the full ``summary``.
    """
    user_totals = _USER_GROUP.totals(
        activity.roll_up(summary, USER_KEYS, USER_WINDOWS), SNAPSHOT_USER
    )
    item_totals = _ITEM_GROUP.totals(
        activity.summarize_items(summary, ITEM_WINDOWS), SNAPSHOT_ITEM
    )
    pair_totals = _PAIR_GROUP.totals(
        examples, (*SNAPSHOT_PAIR, *passthrough_cols, "rating")
    )
    joined_df = lookup_join(
        lookup_join(pair_totals, item_totals, SNAPSHOT_ITEM), user_totals, SNAPSHOT_USER
    )
    return activity.select_measures(
        joined_df, (*SNAPSHOT_PAIR, *passthrough_cols), _PAIR_FEATURE_EXPRS
    )


def build_feature_array(examples: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Return the values of ``with_feature_vector`` as an array column, which is far cheaper to build.

    Evaluating the column raises an error if a feature is null or NaN.
    """
    if VECTOR_COLUMN in examples.columns:
        return vector_to_array(VECTOR_COLUMN)
    coalesce_args = (
        f"nanvl(double(`{name}`), NULL), raise_error('a feature is null or NaN')"
        for name in feature_cols
    )
    return F.expr(f"array({', '.join(f'coalesce({args})' for args in coalesce_args)})")


def with_feature_vector(examples: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Assemble ``feature_cols`` into a vector of doubles, unless the vector column already exists.

    The vector's metadata records the feature names. Spark cannot push filters down past this step, so filter first.
    """
    if VECTOR_COLUMN in examples.columns:
        return examples
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol=VECTOR_COLUMN
    ).transform(examples)
