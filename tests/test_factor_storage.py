"""Test that alternating least squares (ALS) disk usage does not grow with the number of iterations."""

from shopsignal.operators import factorization
from shopsignal.operators.factorization import (
    ALSConfig,
    compute_als_scores,
    fit_factors,
)
from shopsignal.session import create_isolated_session
from shopsignal.sources.files import exists
from shopsignal.workspace import materialize
from tests.disk import measure_remaining_shuffle_bytes


def test_fit_retains_only_final_factors(spark, monkeypatch):
    ratings_df = spark.range(4000).selectExpr(
        "date '2014-12-01' AS as_of",
        "id DIV 4 AS user_id",
        "id % 1001 AS item_id",
        "2 + sin(id) AS affinity",
    )
    files, factors = [], {}

    def materialize_spy(df):
        materialized_df = materialize(df)
        files.append(materialized_df.inputFiles()[0])
        return materialized_df

    monkeypatch.setattr(factorization, "materialize", materialize_spy, raising=False)
    remaining_bytes = measure_remaining_shuffle_bytes(
        spark, lambda: factors.update(fit_factors(ratings_df, ALSConfig(iterations=7)))
    )
    factor_matrix_bytes = 1000 * 10 * 8
    assert remaining_bytes < factor_matrix_bytes
    assert [exists(spark, file) for file in files] == [False, False, True, True]
    assert (factors["user"].count(), factors["item"].count()) == (1000, 1001)


def make_crossed_ratings(spark):
    columns = (
        "date '2014-12-01' AS as_of",
        "id DIV 20 AS user_id",
        "id % 201 AS item_id",
        "2 + sin(id) AS affinity",
    )
    return spark.range(4000).selectExpr(*columns)


def test_large_fit_materializes_every_iteration_without_duplicate_vectors(
    spark, monkeypatch
):
    vector_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        vector_counts.append(materialized_df.selectExpr("sum(size(ids))").first()[0])
        return materialized_df

    monkeypatch.setattr(factorization, "materialize", materialize_spy)
    monkeypatch.setattr(factorization, "_RATINGS_PER_JOB", 4000, raising=False)
    fit_factors(
        make_crossed_ratings(spark), ALSConfig(iterations=3), block_ratings=1000
    )
    assert vector_counts == [200, 200, 201, 200]


def test_scoring_shuffles_passthrough_columns_only_once(spark):
    padding_expr = "unhex(concat(sha2(string(affinity), 512), sha2(string(-affinity), 512))) AS padding"
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    )
    scored_df = compute_als_scores(
        materialize(make_crossed_ratings(session).selectExpr("*", padding_expr)),
        ALSConfig(iterations=1),
    )
    assert measure_remaining_shuffle_bytes(spark, scored_df.collect) < 2 * 4000 * 128
