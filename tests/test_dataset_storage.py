"""Test that a saved dataset uses no disk space beyond its own files."""

from shopsignal.sources.datasets import Dataset, load_dataset, save_dataset
from tests.disk import measure_remaining_shuffle_bytes


def test_save_dataset_cleans_up_shuffle_files(spark, tmp_path):
    examples_df = spark.range(500).selectExpr(
        "date '2014-12-01' AS as_of", "id AS user_id", "int(id % 2) AS label"
    )
    examples_df = examples_df.repartition(3, "user_id")
    dataset = Dataset(
        examples_df,
        examples_df,
        spark.range(3).toDF("item_id"),
        spark.range(3).toDF("user_id"),
    )
    assert (
        measure_remaining_shuffle_bytes(
            spark, lambda: save_dataset(dataset, str(tmp_path))
        )
        == 0
    )
    assert (
        load_dataset(
            spark, str(tmp_path), ["user_id"], [], for_training=False
        ).score.count()
        == 500
    )
