"""Approximate distinct counts using HyperLogLog sketches, shuffling a few kilobytes per group instead of all ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.behavior import BEHAVIORS, USER_ITEM_KEYS
from shopsignal.functions.dates import utc_date
from shopsignal.operators.snapshots import with_recency

# 2^14 registers give a standard error of about 0.8%. Small sets are stored exactly and use little memory.
SKETCH_BITS = 14


def estimate_daily_cardinalities(
    events: DataFrame, precision: int = SKETCH_BITS
) -> DataFrame:
    """Count events and estimate distinct users, items and pairs per UTC date and overall (``period`` = ``all``)."""
    id_columns = {
        "user_cnt": F.col("user_id"),
        "item_cnt": F.col("item_id"),
        "pair_cnt": F.xxhash64(*USER_ITEM_KEYS),
    }
    daily_sketches = events.groupBy(utc_date("ts").alias("day")).agg(
        F.count("*").alias("event_cnt"),
        *(
            F.hll_sketch_agg(key, precision).alias(name)
            for name, key in id_columns.items()
        ),
    )
    period_sketches = daily_sketches.withColumn(
        "period", F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
    )
    total_placeholder = events.sparkSession.range(1).select(
        F.lit("all").alias("period")
    )
    return (
        period_sketches.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.coalesce(F.sum("event_cnt"), F.lit(0)).alias("event_cnt"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_columns
            ),
        )
    )


def estimate_item_distinct_users(
    history: DataFrame, windows: Sequence[int], precision: int = SKETCH_BITS
) -> DataFrame:
    """Estimate distinct users per item and ``window_days``, overall and for each behavior type."""
    user_filters = {"users": "true"} | {
        f"{behavior}_users": f"behavior_type = {code}"
        for behavior, code in BEHAVIORS.items()
    }
    window_structs = []
    for days in windows:
        estimates = ", ".join(
            f"hll_sketch_estimate(hll_sketch_agg(if(age_days <= {days} AND {predicate}, user_id, NULL), {precision}))"
            f" AS {name}"
            for name, predicate in user_filters.items()
        )
        window_structs.append(F.expr(f"struct({days} AS window_days, {estimates})"))
    item_estimates = (
        with_recency(history)
        .groupBy("as_of", "item_id")
        .agg(F.array(*window_structs).alias("rows"))
    )
    return item_estimates.select("as_of", "item_id", F.inline("rows"))
