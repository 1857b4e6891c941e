"""Persistence for fitted classifiers. Each save publishes a new model version with its training metadata."""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shopsignal.operators.classifiers import Classifier
from shopsignal.operators.forests import Forest, load_forest
from shopsignal.sources.files import exists
from shopsignal.sources.schemas import SchemaError
from shopsignal.sources.versions import new_version, iter_published_versions


def save_classifier(
    spark: SparkSession, classifier: Classifier, folder: str, **metadata: Any
) -> None:
    """Publish a classifier with its feature names and any ``metadata``, such as its settings and training date."""
    constant_class = classifier.model if isinstance(classifier.model, int) else None
    metadata_json = json.dumps(
        {
            "features": list(classifier.features),
            "only_class": constant_class,
            **metadata,
        },
        default=str,
    )
    with new_version(spark, folder) as version_path:
        spark.range(1, numPartitions=1).select(F.lit(metadata_json)).write.text(
            f"{version_path}/description"
        )
        if isinstance(classifier.model, Forest):
            classifier.model.nodes.write.parquet(f"{version_path}/nodes")
        elif constant_class is None:
            PipelineModel([classifier.model]).save(f"{version_path}/model")


def load_classifier(
    spark: SparkSession, folder: str, features: Sequence[str]
) -> tuple[Classifier, dict[str, Any]]:
    """Load the latest classifier and its metadata. Raise ``SchemaError`` if none exists or its features differ."""
    version_path = next(iter_published_versions(spark, folder), None)
    if version_path is None:
        raise SchemaError(f"{folder} holds no model")
    metadata = json.loads(spark.read.text(f"{version_path}/description").first().value)
    if metadata.pop("features") != list(features):
        raise SchemaError(f"the model in {version_path} was trained on other features")
    constant_class = metadata.pop("only_class")
    if exists(spark, f"{version_path}/nodes"):
        return (
            Classifier(
                load_forest(spark.read.parquet(f"{version_path}/nodes")), features
            ),
            metadata,
        )
    model = (
        PipelineModel.load(f"{version_path}/model").stages[0]
        if constant_class is None
        else constant_class
    )
    return Classifier(model, features), metadata
