"""Jobs that build and save the input datasets for models and rules.

Each dataset is saved under ``KIND/MODE``, so different kinds and modes can share a folder without collisions.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Literal

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.behavior import USER_ITEM_KEYS, USER_KEYS
from shopsignal.operators.activity import aggregate_daily_runs, events_per_row
from shopsignal.operators.catalog import get_catalog_ids, restrict_to_catalog
from shopsignal.operators.factorization import ALSConfig
from shopsignal.operators.features import (
    PAIR_FEATURES,
    USER_FEATURES,
    Rating,
    build_pair_features,
    summarize_pairs,
    build_user_features,
    with_rating,
    with_feature_vector,
)
from shopsignal.operators.joins import union_all
from shopsignal.operators.sampling import count_classes
from shopsignal.operators.snapshots import (
    SNAPSHOT_PAIR,
    SNAPSHOT_USER,
    Snapshots,
    with_labels,
    with_user_labels,
)
from shopsignal.options import require_choice
from shopsignal.plans.schedule import (
    LAST_DAY,
    USER_SNAPSHOTS,
    TrainingCalendar,
    Mode,
    Schedule,
    build_schedule,
)
from shopsignal.session import run_concurrently, get_shuffle_partitions
from shopsignal.sources.datasets import Dataset, load_dataset, save_dataset
from shopsignal.sources.schemas import VECTOR_COLUMN
from shopsignal.sources.tables import scan_item_catalog, read_valid_events
from shopsignal.workspace import checkpoint, new_scratch_path

logger = logging.getLogger(__name__)

# Events used to compute the scoring set's user features. Training features always use all events.
ScoringEvents = Literal["catalog", "all"]

_AGGREGATES_PER_TASK = 2_000_000


@dataclass(frozen=True)
class FeatureOptions:
    """Pair feature options. ``skip_one_time_purchases`` sets the affinity to 0 for pairs purchased exactly once."""

    scoring_events: ScoringEvents = "catalog"
    skip_one_time_purchases: bool = False
    factorization: ALSConfig = ALSConfig()

    def __post_init__(self) -> None:
        require_choice("scoring events", self.scoring_events, ScoringEvents)


def build_pair_dataset(
    spark: SparkSession,
    source: str,
    *,
    mode: Mode = "backtest",
    folder: str | None = None,
    rating: Rating = "als",
    last_day: date = LAST_DAY,
    snapshots: int = 1,
    calendar: TrainingCalendar = TrainingCalendar(),
    features: FeatureOptions = FeatureOptions(),
) -> DataFrame:
    """Build and save the user-item purchase prediction dataset, and return its examples.

    Rows are tagged ``train`` or ``score``. Scoring rows have no label.
    """
    dataset = prepare_pair_dataset(
        spark,
        source,
        build_schedule(mode, last_day, snapshots, calendar),
        rating,
        features,
    )
    return publish_pair_dataset(dataset, folder, mode, rating)


def build_user_dataset(
    spark: SparkSession,
    source: str,
    *,
    mode: Mode = "backtest",
    folder: str | None = None,
    last_day: date = LAST_DAY,
    snapshots: int = USER_SNAPSHOTS,
    calendar: TrainingCalendar = TrainingCalendar(),
) -> DataFrame:
    """Build and save the user-level purchase prediction dataset, and return its examples.

    Rows are tagged ``train`` or ``score``.
    """
    folder = save_user_dataset(
        spark, source, build_schedule(mode, last_day, snapshots, calendar), folder, mode
    )
    reloaded = load_user_dataset(spark, folder, mode)
    return _union_examples(reloaded, (*SNAPSHOT_USER, "label", *USER_FEATURES))


def feature_set_round_trip(
    spark: SparkSession,
    source: str,
    *,
    folder: str | None = None,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Save the pair dataset without a rating, reload it, and return summary statistics for its five subsets."""
    dataset = prepare_pair_dataset(
        spark, source, build_schedule("backtest", last_day), "none"
    )
    folder = save_pair_dataset(dataset, folder, "backtest", "none")
    reloaded = load_pair_dataset(spark, folder, "backtest", "none")

    def summarize_subset(name: str, df: DataFrame) -> DataFrame:
        vector_size, view_count = F.lit(0), F.lit(0)
        if VECTOR_COLUMN in df.columns:
            vector_size = F.coalesce(
                F.max(F.size(vector_to_array(VECTOR_COLUMN))), F.lit(len(PAIR_FEATURES))
            )
            view_count = F.coalesce(F.sum("ui_view_cnt_30d"), view_count)
        return df.agg(
            F.lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
            vector_size.alias("width"),
            view_count.cast("long").alias("history_views"),
        )

    return union_all(
        summarize_subset(
            "positive",
            with_feature_vector(reloaded.training.filter("label = 1"), PAIR_FEATURES),
        ),
        summarize_subset(
            "negative",
            with_feature_vector(reloaded.training.filter("label = 0"), PAIR_FEATURES),
        ),
        summarize_subset("score", reloaded.score),
        summarize_subset("catalog", reloaded.catalog),
        summarize_subset("truth", reloaded.truth),
    )


def prepare_pair_dataset(
    spark: SparkSession,
    source: str,
    schedule: Schedule,
    rating: Rating,
    features: FeatureOptions = FeatureOptions(),
) -> Dataset:
    """Run ``build_pairs_from_events`` on the behavior log and catalog in ``source``."""
    return build_pairs_from_events(
        read_valid_events(spark, source),
        scan_item_catalog(spark, source),
        schedule,
        rating,
        features,
    )


def build_pairs_from_events(
    events: DataFrame,
    catalog: DataFrame,
    schedule: Schedule,
    rating: Rating,
    features: FeatureOptions,
) -> Dataset:
    """Build labeled training pairs (all items) and scoring pairs (catalog items) from events or timestamped aggregates.

    Each history is scanned once to produce a per-pair summary, from which all three feature groups are derived.
    Every example includes its raw ``affinity`` in addition to the features.
    """
    training, scoring = run_concurrently(
        events.sparkSession,
        lambda: build_training_pairs(events, schedule.training, rating, features),
        lambda: build_scoring_pairs(
            events, catalog, schedule.scoring, rating, features
        ),
    )
    return Dataset(
        training,
        scoring,
        get_catalog_ids(catalog),
        get_catalog_purchases(events, catalog, schedule.scoring),
    )


def build_training_pairs(
    events: DataFrame,
    snapshots: Snapshots,
    rating: Rating,
    features: FeatureOptions = FeatureOptions(),
) -> DataFrame:
    """Compute the features, ``label`` and ``affinity`` for every pair in each snapshot's history."""
    summary = summarize_pairs(
        snapshots.history(events), features.skip_one_time_purchases
    )
    summary = checkpoint(
        with_labels(summary, snapshots.purchases(events), SNAPSHOT_PAIR)
    )
    return build_pair_features(
        summary,
        with_rating(summary, rating, features.factorization),
        ("label", "affinity"),
    )


def build_scoring_pairs(
    events: DataFrame,
    catalog: DataFrame,
    snapshots: Snapshots,
    rating: Rating,
    features: FeatureOptions = FeatureOptions(),
    keep: Sequence[str] = ("affinity",),
) -> DataFrame:
    """Compute features for the catalog pairs in each snapshot's history, retaining the summary columns in ``keep``."""
    summary = summarize_pairs(
        snapshots.history(events), features.skip_one_time_purchases
    )
    use_all_events = features.scoring_events == "all"
    summary = checkpoint(
        summary if use_all_events else restrict_to_catalog(summary, catalog)
    )
    examples = with_rating(summary, rating, features.factorization)
    return build_pair_features(
        summary,
        restrict_to_catalog(examples, catalog) if use_all_events else examples,
        keep,
    )


def prepare_user_dataset(
    spark: SparkSession,
    source: str,
    schedule: Schedule,
    task_runs: int = _AGGREGATES_PER_TASK,
) -> Dataset:
    """Build labeled user examples for training and scoring, with features from events on all items.

    The log is scanned once into daily aggregates. Even the most active user has only a few per date, so they can be
    partitioned by user, which avoids shuffling the wide per-snapshot rows. Each task processes at most about
    ``task_runs`` aggregates, counted once per snapshot, so a longer log increases task count rather than task size.
    """
    events = schedule.period.of(read_valid_events(spark, source))
    aggregates = checkpoint(aggregate_daily_runs(events, USER_KEYS))
    num_tasks = math.ceil(aggregates.count() * schedule.training.count / task_runs)
    aggregates = aggregates.repartition(
        max(get_shuffle_partitions(spark), num_tasks), *USER_KEYS
    )

    def build_examples(snapshots: Snapshots) -> DataFrame:
        return with_user_labels(
            build_user_features(snapshots.history(aggregates)),
            snapshots.purchases(aggregates),
        )

    buyers = schedule.scoring.purchases(aggregates).select(*USER_KEYS).distinct()
    return Dataset(
        build_examples(schedule.training),
        build_examples(schedule.scoring),
        catalog=None,
        truth=buyers,
    )


def get_catalog_purchases(
    events: DataFrame, catalog: DataFrame, snapshots: Snapshots
) -> DataFrame:
    """Return the pair-level ground truth: each snapshot's purchased catalog pairs, with a ``purchases`` count."""
    purchase_count = F.expr(f"sum({events_per_row(events)}) AS purchases")
    return restrict_to_catalog(
        snapshots.purchases(events).groupBy(*SNAPSHOT_PAIR).agg(purchase_count), catalog
    )


def publish_pair_dataset(
    dataset: Dataset, folder: str | None, mode: Mode, rating: Rating
) -> DataFrame:
    """Save a pair dataset, reload it, and return its examples."""
    folder = save_pair_dataset(dataset, folder, mode, rating)
    reloaded = load_pair_dataset(dataset.score.sparkSession, folder, mode, rating)
    return _union_examples(reloaded, (*SNAPSHOT_PAIR, "label", *PAIR_FEATURES))


def save_pair_dataset(
    dataset: Dataset, folder: str | None, mode: Mode, rating: Rating
) -> str:
    """Save a pair dataset to ``folder`` or a scratch folder, and return the path.

    Training rows are saved without feature vectors because only the small sampled subset will need them.
    """
    return _save_to_folder(
        replace(dataset, score=with_feature_vector(dataset.score, PAIR_FEATURES)),
        folder,
        f"pairs-{rating}/{mode}",
    )


def load_pair_dataset(
    spark: SparkSession, folder: str, mode: Mode, rating: Rating
) -> Dataset:
    """Load a pair dataset and validate that it contains the 165 pair features."""
    return load_dataset(
        spark, f"{folder}/pairs-{rating}/{mode}", USER_ITEM_KEYS, PAIR_FEATURES
    )


def save_user_dataset(
    spark: SparkSession, source: str, schedule: Schedule, folder: str | None, mode: Mode
) -> str:
    """Save the user dataset, feature vectors and catalog to ``folder`` or a scratch folder, and return the path."""
    dataset = prepare_user_dataset(spark, source, schedule)
    catalog = get_catalog_ids(scan_item_catalog(spark, source))
    training, scoring = (
        with_feature_vector(examples, USER_FEATURES)
        for examples in (dataset.training, dataset.score)
    )
    return _save_to_folder(
        Dataset(training, scoring, catalog, dataset.truth), folder, f"users/{mode}"
    )


def load_user_dataset(spark: SparkSession, folder: str, mode: Mode) -> Dataset:
    """Load a user dataset and validate that it contains the 54 user features."""
    return load_dataset(spark, f"{folder}/users/{mode}", USER_KEYS, USER_FEATURES)


def _save_to_folder(dataset: Dataset, folder: str | None, subpath: str) -> str:
    folder = folder or new_scratch_path(dataset.score.sparkSession, "datasets")
    save_dataset(dataset, f"{folder}/{subpath}")
    return folder


def _union_examples(dataset: Dataset, columns: Sequence[str]) -> DataFrame:
    counts = (*count_classes(dataset.training), dataset.score.count())
    logger.info("stored dataset: %d positives, %d negatives, %d rows to score", *counts)
    splits = {"train": dataset.training, "score": dataset.score}
    tagged_splits = (
        df.withColumn("dataset", F.lit(split_name)) for split_name, df in splits.items()
    )
    return union_all(*tagged_splits).selectExpr("dataset", *columns)


JOBS = (build_pair_dataset, build_user_dataset, feature_set_round_trip)
