"""Per-feature one-way analysis of variance (ANOVA) between two classes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.operators.joins import union_all


def compute_feature_anova(
    training_df: DataFrame, scoring_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the training class sizes and means, the ``scoring_df`` mean and the ``f_value`` for each ``feature``.

    Means are null for empty groups. ``f_value`` is null if a class is empty or the feature is constant within both.
    Variance is accumulated around a running mean, so it is numerically stable for values as large as epoch times.
    """
    values = F.array(*(F.col(name).cast("double") for name in features))
    examples = union_all(
        training_df.select("label", values.alias("values")),
        scoring_df.select(values.alias("values")),
    )
    # Merging partial variances introduces floating-point error, so force the variance of a constant to 0.
    variance = F.when(F.min("value") < F.max("value"), F.var_pop("value")).otherwise(
        0.0
    )
    moments = (
        examples.select("label", F.posexplode("values").alias("place", "value"))
        .groupBy("place", "label")
        .agg(
            F.count("*").alias("size"),
            F.avg("value").alias("mean"),
            variance.alias("variance"),
        )
    )
    feature_names = training_df.sparkSession.range(1).select(
        F.posexplode(F.lit(list(features))).alias("place", "feature")
    )

    def get_class_stat(label: int | None, name: str) -> Column:
        return F.max(F.when(F.col("label").eqNullSafe(label), F.col(name)))

    per_feature = union_all(moments, feature_names).groupBy("place")
    class_stats = per_feature.agg(
        F.max("feature").alias("feature"),
        F.coalesce(get_class_stat(1, "size"), F.lit(0)).alias("positives"),
        F.coalesce(get_class_stat(0, "size"), F.lit(0)).alias("negatives"),
        get_class_stat(1, "mean").alias("positive_mean"),
        get_class_stat(0, "mean").alias("negative_mean"),
        get_class_stat(None, "mean").alias("score_mean"),
        F.expr("sum(size * variance) FILTER (WHERE label IS NOT NULL) AS within"),
    )
    row_count = F.col("positives") + F.col("negatives")
    ss_between = (
        F.col("positives")
        / row_count
        * F.col("negatives")
        * (F.col("positive_mean") - F.col("negative_mean")) ** 2
    )
    return class_stats.withColumn(
        "f_value", F.try_divide(ss_between * (row_count - 2), "within")
    ).drop("place", "within")
