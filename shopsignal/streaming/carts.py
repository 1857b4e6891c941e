"""Streaming jobs that track cart abandonment and cart-to-purchase conversion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.behavior import (
    CART,
    USER_ITEM_KEYS,
    PURCHASE,
    USER_KEYS,
    has_behavior,
)
from shopsignal.functions.dates import (
    is_in_epoch_days,
    collect_distinct_days,
    is_midnight,
    utc_date,
)
from shopsignal.operators.catalog import restrict_stream_to_catalog
from shopsignal.operators.joins import lookup_join
from shopsignal.plans.schedule import HISTORY_DAYS
from shopsignal.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from shopsignal.sources.tables import scan_item_catalog, stream_valid_events
from shopsignal.streaming.runner import FILES_PER_BATCH, publish_changes
from shopsignal.workspace import new_scratch_path

_CART_KEYS = ("cart_date", *USER_ITEM_KEYS)


def stream_cart_labels(
    spark: SparkSession,
    source: str,
    *,
    folder: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int | None = None,
) -> DataFrame:
    """Label each day's carted user-item pairs by whether the item was purchased the next day.

    Purchase dates are shifted back one day so cart and purchase events share a grouping key. A single
    aggregation then matches them regardless of arrival order.
    """
    folder = folder or new_scratch_path(spark, "cart-labels")
    is_cart = has_behavior(CART)
    is_purchase = has_behavior(PURCHASE) & ~is_midnight("ts")
    labels = (
        stream_valid_events(spark, source, files_per_batch)
        .filter(is_cart | is_purchase)
        .withColumn("cart_date", F.date_sub(utc_date("ts"), is_purchase.cast("int")))
        .groupBy(*_CART_KEYS)
        .agg(
            F.bool_or(is_cart).alias("carted"),
            F.min(F.when(is_purchase, F.col("ts"))).alias("first_purchase_ts"),
        )
        .filter("carted")
        .select(
            *_CART_KEYS,
            F.isnotnull("first_purchase_ts").cast("int").alias("label"),
            "first_purchase_ts",
        )
    )
    table = KeyedTable(spark, f"{folder}/table", labels.schema, _CART_KEYS, "cart_date")
    publish_changes(labels, folder, table.upsert, every_seconds)
    return table.read()


def stream_abandoned_carts(
    spark: SparkSession,
    source: str,
    *,
    folder: str | None = None,
    history_days: int = HISTORY_DAYS,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain a table of catalog items that recent buyers added to their cart but did not purchase the same day.

    The user must have purchased a catalog item in the ``history_days`` window ending on that date. A late-arriving
    purchase can therefore delete its own user-item pair and insert the user's other carts. Each micro-batch
    upserts daily cart and purchase activity, then re-evaluates the carts for the affected users and dates.
    """
    folder = folder or new_scratch_path(spark, "abandoned-carts")
    is_cart = has_behavior(CART)
    is_purchase = has_behavior(PURCHASE)
    events = stream_valid_events(spark, source, files_per_batch).filter(
        is_cart | is_purchase
    )
    activity = (
        restrict_stream_to_catalog(events, scan_item_catalog(spark, source))
        .withColumn("cart_date", utc_date("ts"))
        .groupBy(*_CART_KEYS)
        .agg(
            F.count_if(is_cart).alias("cart_cnt"),
            F.max(F.when(is_cart, F.col("ts"))).alias("last_cart_ts"),
            F.max(F.when(is_purchase, F.col("ts"))).alias("last_purchase_ts"),
        )
    )
    activity_table = KeyedTable(
        spark, f"{folder}/days", activity.schema, _CART_KEYS, "cart_date"
    )
    abandoned_table = KeyedTable(
        spark,
        f"{folder}/table",
        activity.drop("last_purchase_ts").schema,
        _CART_KEYS,
        "cart_date",
    )

    def upsert_batch(changes: DataFrame) -> None:
        activity_table.upsert(changes)
        affected_days = {
            day + offset
            for day in collect_distinct_days(changes, "cart_date")
            for offset in range(history_days)
        }
        lookback_days = {
            day - offset for day in affected_days for offset in range(history_days)
        }
        lookback_df = activity_table.read().filter(
            is_in_epoch_days("cart_date", lookback_days)
        )
        cart_updates = mark_withdrawn(
            lookup_join(
                lookback_df,
                changes.select(*USER_KEYS).distinct(),
                USER_KEYS,
                "left_semi",
            ),
            history_days,
        )
        abandoned_table.upsert(
            cart_updates.filter(is_in_epoch_days("cart_date", affected_days))
        )

    publish_changes(activity, folder, upsert_batch, every_seconds)
    return abandoned_table.read()


def mark_withdrawn(days: DataFrame, history_days: int) -> DataFrame:
    """Return the cart rows from daily activity, setting ``withdrawn`` on those that do not qualify as abandoned."""
    purchases = (
        days.filter(F.isnotnull("last_purchase_ts"))
        .groupBy("user_id", "cart_date")
        .agg(F.max("last_purchase_ts").alias("ts"))
    )
    # The lookback window excludes its start, so a purchase at exactly midnight qualifies the user for one day fewer.
    num_eligible_days = history_days - is_midnight("ts").cast("int")
    buyer_dates = (
        purchases.filter(num_eligible_days > 0)
        .select(
            "user_id",
            "cart_date",
            F.explode(F.sequence(F.lit(0), num_eligible_days - 1)).alias("later"),
        )
        .select(
            "user_id",
            F.date_add("cart_date", "later").alias("cart_date"),
            F.lit(True).alias("buyer"),
        )
        .distinct()
    )
    carts = lookup_join(
        days.filter("cart_cnt > 0"), buyer_dates, ("user_id", "cart_date"), "left"
    )
    return carts.withColumn(
        TOMBSTONE_COLUMN, F.isnotnull("last_purchase_ts") | F.isnull("buyer")
    )


JOBS = (stream_cart_labels, stream_abandoned_carts)
