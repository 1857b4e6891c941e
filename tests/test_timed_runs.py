"""Tests for partitioning when aggregating events into timed runs."""

from pyspark.sql import functions as F

from shopsignal.operators.activity import aggregate_timed_runs


def test_skewed_pair_is_shuffled_once_into_bounded_partitions(spark, capsys):
    events = spark.range(6000).selectExpr(
        "id DIV 5000 AS user_id",
        "user_id AS item_id",
        "1L AS behavior_type",
        "timestamp_seconds(id * 600 + 1) AS ts",
    )
    runs = aggregate_timed_runs(events, task_events=300)
    runs.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    events_per_partition = [
        row[1] for row in runs.groupBy(F.spark_partition_id()).sum("events").collect()
    ]
    assert sum(events_per_partition) == 6000 and max(events_per_partition) < 600
