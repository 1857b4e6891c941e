"""Join helpers that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.numbers import hash_bucket
from shopsignal.session import get_shuffle_partitions


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table with few rows per key, using null-safe equality.

    Adaptive query execution splits a skewed partition only if the join does not share its shuffle with another
    operator. A plain equi-join shares it with the ``groupBy`` that built the lookup table, or with a downstream one,
    and then sends all rows of a hot key to one task. A null-safe join has its own partitioning, so it can always
    be split. Spark still broadcasts the lookup table if runtime statistics show that it is small.
    """
    key_aliases = {key: f"matched_{key}" for key in join_keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def cross_join_totals(*totals: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    union_df = union_all(*totals)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def tiled_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], tile: int = 1000
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys on both sides to split them into tiles of bounded size.

    If a side has more than ``tile`` rows for a key, they are hashed into salt buckets (the ``*_band`` columns) and
    the other side is replicated to each bucket. Every match then falls in exactly one tile, a pair of left and right
    buckets, and the tiles of a hot key are distributed across the cluster. Both inputs are read twice.
    """
    keys_df = union_all(
        left.selectExpr(*join_keys, "true AS is_left"),
        right.selectExpr(*join_keys, "false AS is_left"),
    )
    hot_keys_df = (
        keys_df.groupBy(*join_keys)
        .agg(
            F.ceil(F.count_if("is_left") / tile).cast("int").alias("left_bands"),
            F.ceil(F.count_if(~F.col("is_left")) / tile)
            .cast("int")
            .alias("right_bands"),
        )
        .filter(
            "least(left_bands, right_bands) > 0 AND greatest(left_bands, right_bands) > 1"
        )
    )
    salted_keys = [*join_keys, "left_band", "right_band"]

    def salt_and_replicate(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_buckets = {
            side: F.coalesce(f"{side}_bands", F.lit(1))
            for side in (this_side, other_side)
        }
        salted_df = lookup_join(df, hot_keys_df, join_keys, "left").select(
            *df.columns,
            hash_bucket(num_buckets[this_side], *df.columns).alias(f"{this_side}_band"),
            F.explode(F.sequence(F.lit(0), num_buckets[other_side] - 1)).alias(
                f"{other_side}_band"
            ),
        )
        # An explicit partition count stops Spark from coalescing partitions that are small now but fan out in the join.
        return salted_df.repartition(
            get_shuffle_partitions(df.sparkSession), *salted_keys
        )

    return (
        salt_and_replicate(left, "left", "right")
        .join(salt_and_replicate(right, "right", "left"), salted_keys)
        .drop("left_band", "right_band")
    )
