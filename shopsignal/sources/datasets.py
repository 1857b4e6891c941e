"""Persisted model datasets, written by feature jobs and read by prediction jobs.

A dataset has five parts: the ``positive`` and ``negative`` training examples, the rows to ``score``, the
``catalog`` of item IDs and the ground ``truth`` for the held-out day. They are published atomically as one
version, so a rerun replaces them all, and a failed run leaves the previous version in place.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, NumericType, StructType

from shopsignal.session import overridden, with_shuffle_cleanup, run_concurrently
from shopsignal.sources.files import exists
from shopsignal.sources.schemas import (
    VECTOR_COLUMN,
    SchemaError,
    columns,
    id_schema,
    require_columns,
)
from shopsignal.sources.versions import new_version, iter_published_versions

_LABELS = {"positive": 1, "negative": 0}

# Keeping one writer open per label avoids sorting wide rows before the partitioned write.
_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": len(_LABELS) + 1}


@dataclass(frozen=True)
class Dataset:
    """The parts of a model dataset. Rule-based datasets have no ``training``; ``catalog`` is only needed to save."""

    training: DataFrame | None
    score: DataFrame
    catalog: DataFrame | None
    truth: DataFrame


def save_dataset(dataset: Dataset, folder: str) -> None:
    """Publish a dataset as the latest version in ``folder`` and clean up the shuffle files for its examples."""
    spark = dataset.score.sparkSession
    with new_version(spark, folder) as version_path, overridden(spark, _WRITE_SETTINGS):
        run_concurrently(
            spark,
            lambda: _write_training(dataset.training, version_path),
            lambda: with_shuffle_cleanup(dataset.score).write.parquet(
                _part_path(version_path, "score")
            ),
            lambda: dataset.catalog.write.parquet(_part_path(version_path, "catalog")),
            lambda: dataset.truth.write.parquet(_part_path(version_path, "truth")),
        )


def load_dataset(
    spark: SparkSession,
    folder: str,
    keys: Sequence[str],
    features: Sequence[str],
    for_training: bool = True,
) -> Dataset:
    """Load the latest dataset in ``folder``. Raise ``SchemaError`` if a part is missing or has the wrong schema.

    Examples must have a column for each feature. With ``for_training``, the scoring set also needs feature vectors,
    and any stored training vectors must have the same size. Otherwise, training data and vector checks are skipped.
    """
    version_path = next(iter_published_versions(spark, folder), None)
    if version_path is None:
        raise SchemaError(f"{folder} holds no dataset")

    def read_part(part: str, expected_schema: StructType) -> DataFrame:
        path = _part_path(version_path, part)
        if not exists(spark, path):
            raise SchemaError(f"{part}: missing from {version_path}")
        df = spark.read.parquet(path)
        require_columns(part, df.schema, expected_schema)
        return df

    def read_examples(part: str) -> DataFrame:
        df = read_part(part, id_schema(keys).add("as_of", DateType()))
        _require_features(
            part,
            df.schema,
            features,
            for_training and (part == "score" or VECTOR_COLUMN in df.columns),
        )
        return df.withColumn("label", F.lit(_LABELS[part])) if part in _LABELS else df

    return Dataset(
        training=(
            read_examples("positive").unionByName(read_examples("negative"))
            if for_training
            else None
        ),
        score=read_examples("score"),
        catalog=read_part("catalog", id_schema(["item_id"])),
        truth=read_part("truth", id_schema(keys)),
    )


def _part_path(version_path: str, part: str) -> str:
    return (
        f"{version_path}/training/label={_LABELS[part]}"
        if part in _LABELS
        else f"{version_path}/{part}"
    )


def _write_training(examples: DataFrame | None, version_path: str) -> None:
    """Write both label partitions in one pass. A class with no examples gets an empty partition with the schema."""
    if examples is None:
        return
    with_shuffle_cleanup(examples).write.partitionBy("label").parquet(
        f"{version_path}/training"
    )
    for part in _LABELS:
        if not exists(examples.sparkSession, _part_path(version_path, part)):
            examples.drop("label").limit(0).write.parquet(
                _part_path(version_path, part)
            )


def _require_features(
    part: str, schema: StructType, features: Sequence[str], require_vector: bool
) -> None:
    numeric_columns = {
        field.name for field in schema if isinstance(field.dataType, NumericType)
    }
    require_columns(
        part,
        schema,
        columns(
            **{name: DoubleType() for name in features if name not in numeric_columns}
        ),
    )
    if require_vector:
        require_columns(part, schema, columns(**{VECTOR_COLUMN: VectorUDT()}))
        vector_size = schema[VECTOR_COLUMN].metadata.get("ml_attr", {}).get("num_attrs")
        if vector_size != len(features):
            raise SchemaError(
                f"{part}: vectors have width {vector_size}, not {len(features)}"
            )
