"""Jobs that derive training labels and holdout ground truth from purchase events."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.behavior import (
    USER_ITEM_KEYS,
    PURCHASE,
    USER_KEYS,
    has_behavior,
)
from shopsignal.functions.dates import DateLike
from shopsignal.functions.numbers import DEFAULT_SEED
from shopsignal.operators.catalog import flag_catalog_items
from shopsignal.operators.features import compute_pair_affinity
from shopsignal.operators.sampling import (
    NEGATIVE_RATE,
    class_count_exprs,
    in_balanced_sample,
)
from shopsignal.operators.snapshots import SNAPSHOT_PAIR, SNAPSHOT_USER, with_labels
from shopsignal.operators.splits import after
from shopsignal.plans.reporting import report
from shopsignal.plans.schedule import LAST_DAY, USER_SNAPSHOTS, build_schedule
from shopsignal.sources.exports import write_predictions
from shopsignal.sources.tables import scan_item_catalog, read_valid_events
from shopsignal.workspace import checkpoint, new_scratch_path


def filter_behavior(
    spark: SparkSession, source: str, *, behavior_type: int = PURCHASE
) -> DataFrame:
    """Return the user, item and timestamp of each event of ``behavior_type`` (purchases by default)."""
    return (
        read_valid_events(spark, source)
        .filter(has_behavior(behavior_type))
        .select(*USER_ITEM_KEYS, "ts")
    )


def purchased_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct user-item pairs with at least one purchase."""
    return filter_behavior(spark, source).select(*USER_ITEM_KEYS).distinct()


def purchasing_users(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct users with at least one purchase."""
    return filter_behavior(spark, source).select(*USER_KEYS).distinct()


def holdout_truth(
    spark: SparkSession, source: str, *, last_day: date = LAST_DAY
) -> DataFrame:
    """Return the pairs purchased on the holdout day, with purchase counts and a catalog membership flag."""
    purchases = build_schedule("backtest", last_day).scoring.purchases(
        read_valid_events(spark, source)
    )
    pairs = purchases.groupBy(*USER_ITEM_KEYS).agg(F.count("*").alias("purchases"))
    return flag_catalog_items(pairs, scan_item_catalog(spark, source))


def holdout_purchase_export(
    spark: SparkSession,
    source: str,
    *,
    cut: DateLike = LAST_DAY,
    output: str | None = None,
    length: int = 2000,
) -> DataFrame:
    """Export the first ``length`` pairs, in key order, purchased after the cutoff as known-correct predictions."""
    purchased = (
        after(filter_behavior(spark, source), cut).select(*USER_ITEM_KEYS).distinct()
    )
    return write_predictions(
        purchased.orderBy(*USER_ITEM_KEYS).limit(length),
        output or new_scratch_path(spark, "predictions"),
    )


def label_pairs(
    spark: SparkSession, source: str, *, last_day: date = LAST_DAY, snapshots: int = 1
) -> DataFrame:
    """Label each pair in a training history window by whether it was purchased the next day."""
    return _build_labels(spark, source, last_day, snapshots, SNAPSHOT_PAIR)


def label_users(
    spark: SparkSession,
    source: str,
    *,
    last_day: date = LAST_DAY,
    snapshots: int = USER_SNAPSHOTS,
) -> DataFrame:
    """Label each user in a training history window by whether they made a purchase the next day."""
    return _build_labels(spark, source, last_day, snapshots, SNAPSHOT_USER)


def split_by_label(
    spark: SparkSession,
    source: str,
    *,
    last_day: date = LAST_DAY,
    snapshots: int = USER_SNAPSHOTS,
) -> DataFrame:
    """Count positive and negative pairs per training snapshot to show class balance and outlier days."""
    examples = label_pairs(spark, source, last_day=last_day, snapshots=snapshots)
    return examples.groupBy("as_of").agg(*class_count_exprs())


def sliding_pair_snapshots(
    spark: SparkSession,
    source: str,
    *,
    last_day: date = LAST_DAY,
    snapshots: int = USER_SNAPSHOTS,
) -> DataFrame:
    """Label pairs across consecutive daily snapshots to get more training examples from one log."""
    training = build_schedule("backtest", last_day, snapshots).training
    events = read_valid_events(spark, source)
    labeled = with_labels(
        compute_pair_affinity(training.history(events)),
        training.purchases(events),
        SNAPSHOT_PAIR,
    )
    return labeled.select(*SNAPSHOT_PAIR, "label", "event_cnt", "affinity")


def downsample_negatives(
    spark: SparkSession,
    source: str,
    *,
    last_day: date = LAST_DAY,
    rate: float = NEGATIVE_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the purchase model's training pairs: all positives, and negatives sampled at ``rate``."""
    examples = checkpoint(label_pairs(spark, source, last_day=last_day))
    is_sampled = in_balanced_sample(SNAPSHOT_PAIR, rate, seed)
    report(
        "examples",
        examples.groupBy("label").agg(
            F.count("*").alias("before"), F.count_if(is_sampled).alias("after")
        ),
    )
    return examples.filter(is_sampled).drop("as_of")


def _build_labels(
    spark: SparkSession,
    source: str,
    last_day: date,
    snapshots: int,
    keys: Sequence[str],
) -> DataFrame:
    training = build_schedule("backtest", last_day, snapshots).training
    events = read_valid_events(spark, source)
    return with_labels(
        training.history(events).select(*keys).distinct(),
        training.purchases(events),
        keys,
    )


JOBS = (
    filter_behavior,
    purchased_pairs,
    purchasing_users,
    holdout_truth,
    holdout_purchase_export,
    label_pairs,
    label_users,
    split_by_label,
    sliding_pair_snapshots,
    downsample_negatives,
)
