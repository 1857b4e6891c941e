"""Jobs that split the behavior log or the ratings by time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shopsignal.functions.dates import DateLike
from shopsignal.operators.splits import (
    Period,
    profile_split,
    compute_ratio_cutoff,
    tag_periods,
    tag_split_sides,
)
from shopsignal.plans.schedule import LAST_DAY, TRAINING_RATIO, build_schedule
from shopsignal.sources.schemas import PARTITION_DATE
from shopsignal.sources.tables import (
    restore_movie_id,
    read_log_with_partition_date,
    scan_behavior_log,
    read_valid_ratings,
)


def split_at_time(
    spark: SparkSession,
    source: str,
    *,
    cut: DateLike = LAST_DAY,
    include_cut: bool = False,
) -> DataFrame:
    """Tag each log row as ``before`` or ``after`` the cutoff.

    Rows exactly at the cutoff are dropped, or tagged ``after`` if ``include_cut`` is set.
    """
    return tag_split_sides(
        scan_behavior_log(spark, source), cut, include_cut=include_cut
    )


def split_by_ranges(
    spark: SparkSession,
    source: str,
    *,
    last_day: date = LAST_DAY,
    starts: Sequence[DateLike] = (),
    ends: Sequence[DateLike] = (),
) -> DataFrame:
    """Split the log into the backtest's two history periods and two label periods, which overlap.

    Pass ``starts`` and ``ends`` of equal length to use custom ranges instead, named ``range_1`` and so on.
    """
    custom_periods = {
        f"range_{i}": Period(*bounds)
        for i, bounds in enumerate(zip(starts, ends, strict=True), 1)
    }
    schedule = build_schedule("backtest", last_day)
    default_periods = {
        "train_history": schedule.training.history_period,
        "train_labels": schedule.training.label_period,
        "score_history": schedule.scoring.history_period,
        "holdout": schedule.scoring.label_period,
    }
    return tag_periods(
        read_log_with_partition_date(spark, source), custom_periods or default_periods
    ).drop(PARTITION_DATE)


def split_by_time_ratio(
    spark: SparkSession, source: str, *, ratio: float = TRAINING_RATIO
) -> DataFrame:
    """Tag each rating as ``train`` or ``holdout``. ``ratio`` is a fraction of the time span, not the row count."""
    ratings = read_valid_ratings(spark, source)
    return restore_movie_id(
        tag_split_sides(
            ratings, compute_ratio_cutoff(ratings, ratio), "train", "holdout"
        )
    )


def split_profile(
    spark: SparkSession, source: str, *, ratio: float = TRAINING_RATIO
) -> DataFrame:
    """Summarize the ratings and their train/holdout split in one row, as a sanity check before training."""
    ratings = read_valid_ratings(spark, source)
    profile = profile_split(ratings, compute_ratio_cutoff(ratings, ratio))
    return profile.withColumnsRenamed({"all_rows": "rating_rows", "items": "movies"})


JOBS = (split_at_time, split_by_ranges, split_by_time_ratio, split_profile)
