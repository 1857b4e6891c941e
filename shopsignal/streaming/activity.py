"""Streaming versions of the item, user and user-item features."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.behavior import (
    USER_ITEM_KEYS,
    PURCHASE,
    USER_KEYS,
    behavior_counts,
    conversion_rate,
    has_behavior,
)
from shopsignal.functions.dates import epoch_day, utc_date
from shopsignal.operators.catalog import restrict_stream_to_catalog
from shopsignal.operators.features import compute_pair_affinity
from shopsignal.operators.snapshots import Snapshots
from shopsignal.plans.schedule import HISTORY_DAYS, LAST_DAY
from shopsignal.sources.keyed_table import KeyedTable
from shopsignal.sources.tables import scan_item_catalog, stream_valid_events
from shopsignal.streaming.runner import FILES_PER_BATCH, publish_changes
from shopsignal.workspace import new_scratch_path


def stream_item_daily_activity(
    spark: SparkSession,
    source: str,
    *,
    folder: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain event counts and conversion rate per item and UTC date."""
    folder = folder or new_scratch_path(spark, "item-days")
    keys = ("item_id", "event_date")
    daily_activity = (
        stream_valid_events(spark, source, files_per_batch)
        .withColumn("event_date", utc_date("ts"))
        .groupBy(*keys)
        .agg(F.count("*").alias("event_cnt"), *behavior_counts())
        .withColumn("conversion", conversion_rate())
    )
    table = KeyedTable(
        spark, f"{folder}/table", daily_activity.schema, keys, "event_date"
    )
    publish_changes(daily_activity, folder, table.upsert, every_seconds)
    return table.read()


def stream_user_profiles(
    spark: SparkSession,
    source: str,
    *,
    folder: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain user profiles: first and last event time, behavior counts, and active and purchase day counts.

    State grows with each user's distinct calendar dates, not with their event volume.
    """
    folder = folder or new_scratch_path(spark, "user-profiles")
    event_day = epoch_day("ts")
    profiles = (
        stream_valid_events(spark, source, files_per_batch)
        .groupBy(*USER_KEYS)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            *behavior_counts(),
            F.size(F.collect_set(event_day)).cast("long").alias("active_days"),
            F.size(F.collect_set(F.when(has_behavior(PURCHASE), event_day)))
            .cast("long")
            .alias("purchase_days"),
        )
    )
    table = KeyedTable(spark, f"{folder}/table", profiles.schema, USER_KEYS)
    publish_changes(profiles, folder, table.upsert, every_seconds)
    return table.read()


def stream_decayed_affinity(
    spark: SparkSession,
    source: str,
    *,
    folder: str | None = None,
    as_of: date = LAST_DAY + timedelta(days=1),
    history_days: int = HISTORY_DAYS,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain time-decayed implicit ratings per user and catalog item for the upcoming midnight, ``as_of``.

    Event ages are relative to that midnight, so each ``as_of`` and ``history_days`` combination uses its own
    subfolder of ``folder`` and reprocesses the log. Restart the job with the next date to advance the cutoff.
    """
    folder = f"{folder or new_scratch_path(spark, 'affinity')}/{history_days}-days-to-{as_of}"
    catalog = scan_item_catalog(spark, source)
    events = restrict_stream_to_catalog(
        stream_valid_events(spark, source, files_per_batch), catalog
    )
    ratings = compute_pair_affinity(
        Snapshots(as_of, history_days).history(events)
    ).drop("as_of")
    table = KeyedTable(spark, f"{folder}/table", ratings.schema, USER_ITEM_KEYS)
    publish_changes(ratings, folder, table.upsert, every_seconds)
    return table.read()


JOBS = (stream_item_daily_activity, stream_user_profiles, stream_decayed_affinity)
