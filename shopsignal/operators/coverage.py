"""Upper bound on the number of future purchases that can be predicted from a given lookback window."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.behavior import USER_ITEM_KEYS, PURCHASE, has_behavior
from shopsignal.functions.dates import DateLike, epoch_micros, timestamp_literal


def get_last_event_before_purchase(events: DataFrame, cutoff: DateLike) -> DataFrame:
    """Return each user-item pair purchased after the cutoff, with its last pre-cutoff event time as ``last_seen``."""
    is_before_cutoff = F.col("ts") < timestamp_literal(cutoff)
    is_future_purchase = (F.col("ts") > timestamp_literal(cutoff)) & has_behavior(
        PURCHASE
    )
    pairs = (
        events.filter(is_before_cutoff | is_future_purchase)
        .groupBy(*USER_ITEM_KEYS)
        .agg(
            F.max(F.when(is_before_cutoff, F.col("ts"))).alias("last_seen"),
            F.bool_or(is_future_purchase).alias("bought"),
        )
    )
    return pairs.filter("bought").drop("bought")


def coverage_by_start(
    purchased_pairs: DataFrame, start_dates: Sequence[date]
) -> DataFrame:
    """For each ``start_date``, count purchased pairs last seen after it (``covered``) and in total (``actual``)."""
    sorted_dates = sorted(set(start_dates))
    counts_sql = ", ".join(
        f"count_if(unix_micros(last_seen) > {epoch_micros(day)})"
        for day in sorted_dates
    )
    totals = purchased_pairs.selectExpr(
        f"array({counts_sql}) AS counts", "count(*) AS actual"
    )
    exploded = totals.select(
        "*", F.posexplode(F.lit(sorted_dates)).alias("n", "start_date")
    )
    return exploded.selectExpr("start_date", "counts[n] AS covered", "actual")
