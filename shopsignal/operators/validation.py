"""Row-level validation of the behavior log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.behavior import BEHAVIORS, has_behavior
from shopsignal.sources.text import STATUS_OK


def with_validation_status(events: DataFrame) -> DataFrame:
    """Add a ``status`` column with the first failed check (``no_user``, ``no_item``, ``no_time``), or ``ok``."""
    status = (
        F.when(F.isnull("user_id"), "no_user")
        .when(F.isnull("item_id"), "no_item")
        .when(F.isnull("ts"), "no_time")
        .otherwise(STATUS_OK)
    )
    return events.withColumn("status", status)


def summarize_by_status(validated: DataFrame) -> DataFrame:
    """Return the total, distinct and unknown-behavior row counts and the time range for each status."""
    deduplicated = validated.groupBy(*validated.columns).agg(
        F.count("*").alias("copies")
    )
    unknown_type_count = F.when(has_behavior(*BEHAVIORS.values()), 0).otherwise(
        F.col("copies")
    )
    return deduplicated.groupBy("status").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.sum(unknown_type_count).alias("unknown_type_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
