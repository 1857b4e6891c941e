"""Test building, saving and reloading the model datasets."""

from dataclasses import replace

import numpy as np
import pytest

from shopsignal.functions.behavior import USER_KEYS
from shopsignal.operators.features import (
    PAIR_FEATURES,
    USER_FEATURES,
    with_feature_vector,
)
from shopsignal.plans import cart_rule, cart_rule_sql, datasets, datasets_sql, labels
from shopsignal.plans.schedule import build_schedule
from shopsignal.sources.datasets import load_dataset, save_dataset
from shopsignal.sources.schemas import SchemaError
from tests.compare import assert_matches_sql, assert_tables_equal


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("datasets"))


@pytest.fixture(scope="module")
def pair_examples(spark, awkward_source, folder):
    return datasets.build_pair_dataset(
        spark, awkward_source, folder=folder, rating="affinity"
    )


@pytest.fixture(scope="module")
def stored_pairs(spark, folder, pair_examples):
    return datasets.load_pair_dataset(spark, folder, "backtest", "affinity")


@pytest.fixture(scope="module")
def stored_users(spark, awkward_source, folder):
    datasets.build_user_dataset(spark, awkward_source, folder=folder)
    return datasets.load_user_dataset(spark, folder, "backtest")


def test_feature_vector_layout():
    assert (len(USER_FEATURES), len(PAIR_FEATURES)) == (54, 165)
    assert PAIR_FEATURES[:54] == USER_FEATURES
    expected_by_index = {
        0: "u_first_ms",
        3: "u_view_cnt_1d",
        54: "i_users_1d",
        93: "rating",
        164: "ui_active_rate_30d",
    }
    assert {
        index: PAIR_FEATURES[index] for index in expected_by_index
    } == expected_by_index


def test_all_pair_features_match_reference_sql(pair_examples, awkward_source):
    assert_matches_sql(
        pair_examples, awkward_source, datasets_sql.AFFINITY_PAIR_DATASET
    )


def test_vectors_are_finite_and_match_feature_columns(stored_pairs, stored_users):
    for dataset, feature_names in (
        (stored_pairs, PAIR_FEATURES),
        (stored_users, USER_FEATURES),
    ):
        for examples_df in (dataset.training, dataset.score):
            rows = with_feature_vector(examples_df, feature_names).collect()
            vectors = np.array([row.features.toArray() for row in rows])
            assert np.isfinite(vectors).all()
            assert np.array_equal(
                vectors, [[row[name] for name in feature_names] for row in rows]
            )


def test_only_training_pairs_are_stored_without_vectors(stored_pairs, stored_users):
    splits = (
        stored_pairs.training,
        stored_pairs.score,
        stored_users.training,
        stored_users.score,
    )
    assert ["features" in split_df.columns for split_df in splits] == [
        False,
        True,
        True,
        True,
    ]


def test_cart_rule_reads_full_pair_dataset(spark, awkward_source, folder, stored_pairs):
    metrics_df = cart_rule.backtest_stored_rule(spark, folder, kind="pairs-affinity")
    assert_matches_sql(metrics_df, awkward_source, cart_rule_sql.CART_RULE_BACKTEST)


def test_scoring_features_can_use_all_events(
    spark, awkward_source, stored_pairs, stored_users
):
    options = datasets.FeatureOptions(scoring_events="all")
    scoring_df = datasets.prepare_pair_dataset(
        spark, awkward_source, build_schedule("backtest"), "affinity", options
    ).score
    pair_columns = ("user_id", "item_id", *PAIR_FEATURES[54:])
    expected_df = stored_pairs.score.select(*pair_columns).join(
        stored_users.score.select(*USER_KEYS, *USER_FEATURES), "user_id"
    )
    assert_tables_equal(
        scoring_df.select(*expected_df.columns).toArrow(), expected_df.toArrow()
    )


def test_pair_snapshots_are_labeled_and_rated_independently(spark, awkward_source):
    training_df = datasets.prepare_pair_dataset(
        spark, awkward_source, build_schedule("backtest", snapshots=3), "affinity"
    ).training
    columns = ("as_of", "user_id", "item_id", "label")
    expected_df = labels.sliding_pair_snapshots(
        spark, awkward_source, snapshots=3
    ).select(*columns, "affinity")
    assert_tables_equal(
        training_df.selectExpr(*columns, "rating AS affinity").toArrow(),
        expected_df.toArrow(),
    )


def test_rerun_overwrites_dataset_and_modes_are_isolated(
    spark, awkward_source, folder, stored_users
):
    datasets.build_user_dataset(spark, awkward_source, folder=folder)
    assert (
        datasets.load_user_dataset(spark, folder, "backtest").training.count()
        == stored_users.training.count()
    )
    with pytest.raises(SchemaError, match="holds no dataset"):
        datasets.load_user_dataset(spark, folder, "submission")


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda dataset: {"training": None}, "positive: missing"),
        (
            lambda dataset: {"score": dataset.score.drop("u_span_days")},
            "score: column u_span_days is missing",
        ),
        (
            lambda dataset: {"truth": dataset.truth.selectExpr("string(user_id)")},
            "truth: column user_id is string",
        ),
        (
            lambda dataset: {
                "score": with_feature_vector(
                    dataset.score.drop("features"), USER_FEATURES[1:]
                )
            },
            "width 53, not 54",
        ),
    ],
)
def test_invalid_dataset_raises_schema_error(
    spark, stored_users, tmp_path, damage, message
):
    save_dataset(replace(stored_users, **damage(stored_users)), str(tmp_path))
    with pytest.raises(SchemaError, match=message):
        load_dataset(spark, str(tmp_path), USER_KEYS, USER_FEATURES)
