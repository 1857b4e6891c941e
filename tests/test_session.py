"""Test temporary Spark config overrides and scratch storage in the shared checkpoint directory."""

import uuid
from types import SimpleNamespace

import pytest

from shopsignal import workspace
from shopsignal.session import overridden
from shopsignal.sources.files import exists
from shopsignal.workspace import (
    clear_scratch,
    delete_materialized,
    materialize,
    new_scratch_path,
    get_checkpoint_dir,
)


def test_overlapping_overrides_restore_original_config(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    first = overridden(spark, {key: 1})
    second = overridden(spark, {key: 2})
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key) == "2"
    assert spark.conf.get(key, None) is None


def test_scratch_path_is_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or get_checkpoint_dir(
        spark
    )
    assert new_scratch_path(spark, "anything").startswith(checkpoint_dir)


def test_clear_scratch_preserves_other_runs(spark, monkeypatch):
    other_run_df = materialize(spark.range(3))
    monkeypatch.setattr(workspace, "_RUN_NAME", f"shopsignal-{uuid.uuid4().hex}")
    monkeypatch.setattr(workspace, "_run_folders", set())
    current_run_files = materialize(spark.range(3)).inputFiles()
    clear_scratch(spark)
    assert not any(exists(spark, file) for file in current_run_files)
    assert other_run_df.count() == 3


def test_deletes_only_tables_created_by_materialize(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    external_df = spark.read.parquet(f"{tmp_path}/given")
    materialized_df = materialize(spark.range(3))
    files = materialized_df.inputFiles()
    delete_materialized(external_df, materialized_df.limit(1))
    assert external_df.count() == materialized_df.count() == 3
    delete_materialized(materialized_df)
    assert not any(exists(spark, file) for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
