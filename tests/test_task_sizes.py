"""Tests that the task count scales with log size so that task size stays bounded."""

from pyspark.sql import functions as F

from shopsignal.plans.datasets import prepare_user_dataset
from shopsignal.plans.schedule import build_schedule
from tests.compare import collect_sorted_rows


def test_user_snapshot_partitions_scale_beyond_session_default(spark, tiny_source):
    schedule = build_schedule("backtest", snapshots=11)
    baseline, repartitioned = (
        prepare_user_dataset(spark, tiny_source, schedule, **options).training
        for options in ({}, {"task_runs": 1000})
    )
    assert repartitioned.select(F.spark_partition_id()).distinct().count() > 4
    columns = "as_of", "user_id", "label", "u_view_cnt_7d"
    assert collect_sorted_rows(repartitioned, *columns) == collect_sorted_rows(
        baseline, *columns
    )
