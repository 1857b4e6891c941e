"""Test invariants that hold for any event log: no future data leakage and no dependence on file layout."""

import random

import pytest

from shopsignal.plans import buyer_model, labels
from shopsignal.session import overridden, run_concurrently
from tests.compare import assert_tables_equal
from tests.inputs import (
    append_parquet_file,
    parse_utc,
    make_edge_case_tables,
    write_source,
)


@pytest.fixture(scope="module")
def source_without_the_future(tmp_path_factory):
    tables = make_edge_case_tables()
    tables["behavior_log"] = [
        row
        for row in tables["behavior_log"]
        if row[-1] and row[-1] < parse_utc("2014-12-18")
    ]
    return write_source(tmp_path_factory.mktemp("past"), **tables)


@pytest.fixture(scope="module")
def scattered_source(tmp_path_factory):
    source = write_source(tmp_path_factory.mktemp("scattered"))
    for table, rows in make_edge_case_tables().items():
        random.Random(4).shuffle(rows)
        for file_index in range(5):
            append_parquet_file(source, table, rows[file_index::5])
    return source


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (buyer_model.predict_buying_users, {"classifier": "decision_tree"}),
    ],
)
def test_held_out_day_does_not_leak_into_features_or_predictions(
    spark, awkward_source, source_without_the_future, job, options
):
    def run_job(source):
        return job(spark, source, **options).drop("bought").toArrow()

    assert_tables_equal(
        *run_concurrently(
            spark,
            lambda: run_job(awkward_source),
            lambda: run_job(source_without_the_future),
        )
    )


@pytest.mark.parametrize("job", [labels.downsample_negatives])
def test_sampling_is_independent_of_file_layout_and_partitioning(
    spark, awkward_source, scattered_source, job
):
    expected = job(spark, awkward_source).toArrow()
    with overridden(
        spark, {"spark.sql.shuffle.partitions": 7, "spark.sql.adaptive.enabled": False}
    ):
        assert_tables_equal(job(spark, scattered_source).toArrow(), expected)
