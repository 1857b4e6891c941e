"""Tests for tuning the purchase model and persisting it for nightly scoring."""

from datetime import date

import pytest

from shopsignal.operators.anova import compute_feature_anova
from shopsignal.operators.features import PAIR_FEATURES
from shopsignal.operators.stored_models import load_classifier
from shopsignal.plans import tuning
from shopsignal.plans.ingest_sql import LOAD_BEHAVIOR_LINES
from shopsignal.plans.rankings_sql import SCREENED_RANKING_BACKTEST
from shopsignal.streaming.activity_sql import NEXT_MIDNIGHT_AFFINITY
from tests.compare import collect_sorted_rows, run_sql


def test_f_value_is_null_for_zero_within_class_variance(spark):
    samples = spark.range(0, 392, 1, 4).selectExpr(
        "int(id % 2) AS label", "1D AS one", "0.1D + label AS step", "id"
    )
    f_values = dict(
        collect_sorted_rows(
            compute_feature_anova(samples, samples, ["one", "step", "id"]),
            "feature",
            "f_value",
        )
    )
    assert f_values["one"] is None and f_values["step"] is None and f_values["id"] > 0


def test_tuning_selects_and_saves_best_model_by_validation_f1(
    spark, small_source, tmp_path
):
    screens = ["none", "open_cart", "trimmed_users"]
    grid = {
        "negative_pcts": [0, 20],
        "max_depths": [3],
        "trees": 2,
        "screens": screens,
        "length": 100,
    }
    trials = tuning.tune_purchase_model(
        spark, small_source, folder=str(tmp_path), **grid
    )
    # A model trained without negatives predicts every pair as positive, so it reduces to the affinity ranking.
    no_negative_trials = trials.filter("stage = 'holdout' AND negative_pct = 0")
    baseline = run_sql(
        small_source,
        f"FROM ({SCREENED_RANKING_BACKTEST}) WHERE k = 100 AND screen IN {screens}",
    )
    columns = ("screen", "predicted", "actual", "hits")
    assert collect_sorted_rows(no_negative_trials, *columns) == sorted(
        zip(*baseline.select(columns).to_pydict().values())
    )

    rows = trials.collect()
    assert len(rows) == 12 and all(
        row.scored >= row.screened >= row.candidates >= row.predicted for row in rows
    )
    _, *best_params = min(
        (-row.f1, row.negative_pct, row.screen)
        for row in rows
        if row.stage == "validation"
    )
    assert [[row.negative_pct, row.screen] for row in rows if row.chosen] == [
        best_params,
        best_params,
    ]
    _, metadata = load_classifier(spark, f"{tmp_path}/model", PAIR_FEATURES)
    assert [100 * metadata["negative_rate"], metadata["screen"]] == best_params


def test_tuning_on_empty_log_reports_all_trials(spark, empty_source):
    trials = tuning.tune_purchase_model(spark, empty_source).groupBy(
        "scored", "hits", "f1", "chosen"
    )
    assert collect_sorted_rows(trials.count()) == [
        (0, 0, 0, False, 22),
        (0, 0, 0, True, 2),
    ]


def test_tuning_rejects_overlapping_dates(spark, empty_source):
    with pytest.raises(ValueError, match="overlap"):
        tuning.tune_purchase_model(spark, empty_source, train_on=date(2014, 12, 17))
