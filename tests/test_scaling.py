"""Test properties that affect cluster scalability: join strategies, shuffles, skew handling and ranking."""

import re

import pytest
from pyspark.sql import functions as F
from shopsignal.operators.joins import lookup_join, tiled_join
from shopsignal.operators.ranking import get_top_k_per_group, get_top_k, with_position
from shopsignal.plans import cart_rule, datasets, labels
from shopsignal.plans.schedule import build_schedule
from shopsignal.session import overridden
from shopsignal.sources.tables import scan_behavior_log
from tests.compare import collect_sorted_rows

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": -1}


def get_query_plan(df, capsys):
    with overridden(df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}):
        df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        cart_rule.cart_rule_rolling_backtest,
        labels.sliding_pair_snapshots,
    ],
)
def test_plan_requires_no_broadcast_or_cross_join(spark, tiny_source, capsys, job):
    with overridden(spark, NO_BROADCAST_CONFIG):
        assert not re.search(
            "Broadcast|Cartesian", get_query_plan(job(spark, tiny_source), capsys)
        )


@pytest.mark.parametrize("snapshots", [1, 11])
def test_label_join_adds_no_extra_shuffle(spark, tiny_source, capsys, snapshots):
    with overridden(spark, NO_BROADCAST_CONFIG):
        assert (
            get_query_plan(
                labels.label_pairs(spark, tiny_source, snapshots=snapshots), capsys
            ).count("Exchange")
            == 2
        )


def test_user_snapshots_shuffle_only_for_explicit_repartitions(
    spark, tiny_source, capsys
):
    with overridden(spark, NO_BROADCAST_CONFIG):
        training_df = datasets.prepare_user_dataset(
            spark, tiny_source, build_schedule("backtest", snapshots=11)
        ).training
        plan = get_query_plan(training_df, capsys)
    assert plan.count("Exchange") == plan.count("REPARTITION_BY_NUM") == 2


def test_lookup_join_between_aggregations_uses_skew_join(spark, capsys):
    skew_config = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": 40,
    }
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "nullif(if(id % 3 = 0, 0, id), -1) AS key", "id"
    )
    with overridden(spark, NO_BROADCAST_CONFIG | skew_config):
        totals_df = (
            lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
            .groupBy("key")
            .agg(F.max("id"), F.max("count"))
        )
        assert len(totals_df.collect()) == 60_001
        assert "skew=true" in get_query_plan(totals_df, capsys)


def test_tiled_join_matches_inner_join_and_distributes_hot_key(spark):
    left_df = spark.range(300).selectExpr(
        "if(id < 200, 0, id % 50) AS key", "id % 150 AS a"
    )
    right_df = spark.range(130).selectExpr("if(id < 90, 0, id % 70) AS key", "id AS b")
    with overridden(spark, NO_BROADCAST_CONFIG):
        joined_df = tiled_join(left_df, right_df, ["key"], tile=10)
        assert collect_sorted_rows(joined_df, "key", "a", "b") == collect_sorted_rows(
            left_df.join(right_df, "key")
        )
        rows_per_partition = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(rows_per_partition) < 0.4 * sum(rows_per_partition)


@pytest.fixture(scope="module")
def scored(spark):
    return spark.range(0, 5000, 1, 16).selectExpr(
        "id", "id % 2 AS side", "id * 7919 % 101 AS score"
    )


KEYS_BY_SCORE_DESC = sorted(range(5000), key=lambda key: (-(key * 7919 % 101), key))


def test_top_k_with_multilevel_merge(spark, scored):
    with overridden(spark, {"spark.sql.shuffle.partitions": 16}):
        top_k_df = get_top_k(scored, [F.desc("score"), "id"], 120, rows_per_merge=240)
    assert collect_sorted_rows(top_k_df, "rank", "id") == list(
        enumerate(KEYS_BY_SCORE_DESC[:120], 1)
    )


def test_top_k_over_many_partitions_avoids_single_step_merge(spark, capsys):
    df = spark.range(0, 10**9, 1, 20_000).selectExpr("id", "id * 7919 % 101 AS score")
    with overridden(spark, {"spark.sql.shuffle.partitions": 200}):
        plan = get_query_plan(get_top_k(df, ["score", "id"], 99_999), capsys)
    assert re.search(r"Exchange hashpartitioning\(.*, 200\)", plan)


def test_top_k_per_group_above_window_group_limit_threshold(scored):
    top_k_df = get_top_k_per_group(
        scored, ["side"], [F.desc("score"), "id"], 1200
    ).filter("side = 1")
    assert collect_sorted_rows(top_k_df, "rank", "id") == list(
        enumerate([key for key in KEYS_BY_SCORE_DESC if key % 2][:1200], 1)
    )


def test_positions_are_consecutive_across_partitions(spark, scored):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        indexed_df, row_count = with_position(scored, [F.desc("score"), "id"])
    assert indexed_df.select(F.spark_partition_id()).distinct().count() > 1
    assert (collect_sorted_rows(indexed_df, "position", "id"), row_count) == (
        list(enumerate(KEYS_BY_SCORE_DESC)),
        5000,
    )
