"""Test sampling and model invariants, and model accuracy on the held-out day."""

import logging
import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from shopsignal.operators.factorization import ALSConfig, compute_als_scores
from shopsignal.plans import buyer_model, cart_rule_sql, labels
from shopsignal.plans.common_sql import CATALOG_TRUTH, dates, history, purchases
from shopsignal.plans.datasets import FeatureOptions, load_pair_dataset
from shopsignal.plans.datasets_sql import BUILD_USER_DATASET
from shopsignal.plans.labels_sql import SLIDING_PAIR_SNAPSHOTS
from shopsignal.plans.rankings_sql import CANDIDATE_SCREENS
from shopsignal.streaming.activity_sql import NEXT_MIDNIGHT_AFFINITY
from tests.compare import assert_matches_sql, collect_sorted_rows, run_sql

SCORING_PAIRS = f"""
SELECT user_id, item_id, open_cart, coalesce(bought, 0) AS bought
FROM ({CANDIDATE_SCREENS}) LEFT JOIN (SELECT *, 1 AS bought FROM ({CATALOG_TRUTH})) USING (user_id, item_id)
"""


def assert_lift_and_recall(predictions, min_lift, min_recall):
    """Assert that positive predictions reach ``min_lift`` over the base purchase rate and a recall of ``min_recall``."""
    predicted_positives = predictions[predictions.prediction == 1]
    assert set(predictions.prediction) == {0, 1}
    assert predicted_positives.bought.mean() >= min_lift * predictions.bought.mean()
    assert predicted_positives.bought.sum() >= min_recall * predictions.bought.sum()


def test_downsampling_keeps_all_positives_and_samples_negatives_uniformly(
    spark, small_source
):
    examples = run_sql(
        small_source,
        f"SELECT * FROM ({SLIDING_PAIR_SNAPSHOTS}) WHERE as_of = '2014-12-03'",
    )
    sample_df = labels.downsample_negatives(spark, small_source)
    merged = examples.to_pandas().merge(
        sample_df.toPandas().assign(kept=1), how="outer", validate="1:1"
    )
    assert len(merged) == examples.num_rows
    assert merged[merged.label == 1].kept.notna().all()
    negatives = merged[merged.label == 0]
    below_median_masks = [
        negatives[column] < negatives[column].median()
        for column in ("user_id", "item_id", "affinity")
    ]
    for subset in (
        negatives,
        *(negatives[mask] for mask in below_median_masks),
        *(negatives[~mask] for mask in below_median_masks),
    ):
        assert (
            abs(subset.kept.sum() - 0.04 * len(subset))
            <= 5 * math.sqrt(0.0384 * len(subset)) + 1
        )
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        labels.downsample_negatives(spark, small_source)
    )


def make_labeled_points(spark, label_expr):
    return (
        spark.range(400)
        .selectExpr("id", "sin(id) AS x", "cos(7 * id) AS y")
        .withColumn("label", F.expr(label_expr))
    )


def test_als_fits_64_bit_ids_and_separate_snapshots(spark):
    snapshot_dates = [date(2014, 12, 1), date(2014, 12, 2)]
    rows = [
        (
            as_of,
            user << 32,
            item << 32,
            (1 + (user + offset) % 3) * (1.0 + (item + offset) % 4),
        )
        for offset, as_of in enumerate(snapshot_dates)
        for user in range(40)
        for item in range(12)
    ]
    ratings_df = spark.createDataFrame(
        rows, "as_of date, user_id long, item_id long, affinity double"
    )
    scores_df = compute_als_scores(ratings_df, ALSConfig(rank=2, iterations=8))
    assert collect_sorted_rows(scores_df.drop("score")) == sorted(rows)
    assert scores_df.where("abs(score - affinity) > 0.3").isEmpty()


def test_splitting_hot_ids_across_blocks_preserves_scores(spark):
    ratings_df = spark.range(60 * 8).selectExpr(
        "date '2014-12-01' AS as_of",
        "id DIV 8 AS user_id",
        "id % 8 AS item_id",
        "2 + sin(id * id) AS affinity",
    )

    def compute_score_matrix(**block_options):
        scores_df = compute_als_scores(
            ratings_df, ALSConfig(rank=2, iterations=3), **block_options
        )
        return np.reshape(
            collect_sorted_rows(scores_df, "user_id", "item_id", "score"), (60, 8, 3)
        )[:, :, 2]

    sharded_scores = compute_score_matrix(block_ratings=28)
    assert np.linalg.matrix_rank(sharded_scores, tol=1e-9) == 2
    np.testing.assert_allclose(sharded_scores, compute_score_matrix(), atol=1e-9)


@pytest.fixture(scope="module")
def buyers(spark, small_source):
    return buyer_model.predict_buying_users(spark, small_source).cache()


def test_buyer_model_outperforms_base_rate(buyers, small_source):
    expected_sql = f"SELECT user_id, label AS bought FROM ({BUILD_USER_DATASET}) WHERE dataset = 'score'"
    assert_matches_sql(buyers.drop("prediction"), small_source, expected_sql)
    assert_lift_and_recall(buyers.toPandas(), 1.25, 0.25)


def test_stored_dataset_backtest_matches_buyer_predictions(spark, small_source, buyers):
    metrics = buyer_model.buyer_model_backtest(spark, small_source).first()
    totals = buyers.selectExpr(
        "count(*)", "sum(prediction)", "sum(bought)", "sum(prediction * bought)"
    ).first()
    assert (
        metrics.scored,
        metrics.predicted,
        metrics.reachable,
        metrics.hits,
    ) == tuple(totals)
    assert (metrics.precision, metrics.recall) == (
        metrics.hits / metrics.predicted,
        metrics.hits / metrics.actual,
    )


def test_open_carts_include_past_and_predicted_buyer_flags(spark, small_source, buyers):
    carts_df = buyer_model.buyer_gated_cart_rule(spark, small_source)
    expected_sql = f"""
    SELECT user_id, item_id, u_purchase_days_30d IS NOT NULL AS past_buyer, bought = 1 AS bought
    FROM ({SCORING_PAIRS}) LEFT JOIN ({cart_rule_sql.ABANDONED_CART_RULE}) USING (user_id, item_id)
    WHERE open_cart
    """
    assert_matches_sql(carts_df.drop("predicted_buyer"), small_source, expected_sql)
    assert (
        carts_df.join(buyers, "user_id")
        .where("predicted_buyer != (prediction = 1)")
        .isEmpty()
    )
