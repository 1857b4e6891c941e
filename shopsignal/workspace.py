"""Helpers for writing intermediate results to shared storage so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shopsignal.sources.files import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_RUN_NAME = f"shopsignal-{uuid.uuid4().hex}"
_run_folders: set[str] = set()
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="shopsignal-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this run's subdirectory of the checkpoint directory."""
    run_folder = f"{get_checkpoint_dir(spark)}/{_RUN_NAME}"
    _run_folders.add(run_folder)
    return f"{run_folder}/{purpose}-{uuid.uuid4().hex[:12]}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch directories, invalidating any DataFrames that read from them."""
    while _run_folders:
        fs, path = resolve_hadoop_path(spark, _run_folders.pop())
        fs.delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet to enable column pruning and give the planner accurate size statistics."""
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "table")
    rows.write.parquet(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _materialized_paths[materialized_df] = folder
    return materialized_df


def measured(
    store: Callable[[DataFrame], DataFrame], rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, list[Any]]:
    """Return ``store(rows)`` and the values of the aggregate ``metrics``, observed in the same Spark job."""
    observation = Observation()
    names = [f"total_{i}" for i in range(len(metrics))]
    stored_df = store(
        rows.observe(
            observation,
            *(metric.alias(name) for metric, name in zip(metrics, names, strict=True)),
        )
    )
    values = observation.get
    return stored_df, [values[name] for name in names]


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing the given ``materialize`` results. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _materialized_paths.pop(df, None):
            fs, path = resolve_hadoop_path(df.sparkSession, folder)
            fs.delete(path, True)
