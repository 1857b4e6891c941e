"""Event counts per date, user and item that support incremental updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.behavior import BEHAVIORS, USER_ITEM_KEYS, behavior_counts
from shopsignal.functions.dates import utc_date

DAILY_PAIR = ("event_date", *USER_ITEM_KEYS)


def count_daily_pairs(events: DataFrame) -> DataFrame:
    """Return event counts (total and per known behavior) and the latest timestamp per UTC date and user-item pair."""
    daily_groups = events.withColumn("event_date", utc_date("ts")).groupBy(*DAILY_PAIR)
    return daily_groups.agg(
        F.count("*").alias("event_cnt"),
        *behavior_counts(),
        F.max("ts").alias("last_ts"),
    )


def add_daily_pairs(existing_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return updated totals for the keys in ``new_counts``, including keys missing from ``existing_counts``."""
    sum_exprs = [
        F.sum(f"{prefix}_cnt").alias(f"{prefix}_cnt")
        for prefix in ("event", *BEHAVIORS)
    ]
    matched_counts = existing_counts.join(new_counts, list(DAILY_PAIR), "left_semi")
    return (
        matched_counts.unionByName(new_counts)
        .groupBy(*DAILY_PAIR)
        .agg(*sum_exprs, F.max("last_ts").alias("last_ts"))
    )
