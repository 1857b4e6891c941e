"""Top-k selection and ranking. Callers end each ordering with a key to break ties deterministically."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.functions.behavior import USER_ITEM_KEYS
from shopsignal.functions.numbers import hash_bucket
from shopsignal.session import get_shuffle_partitions
from shopsignal.workspace import checkpoint

Ordering = Sequence[Column | str]

# Cutoffs (k) at which a ranking is evaluated; the last is effectively unlimited.
LIST_LENGTHS = (*range(100, 1501, 100), 99999)


def get_top_k(
    df: DataFrame, order_by: Ordering, limit: int, rows_per_merge: int = 25_000_000
) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based ``rank``.

    Each partition emits only its local top rows. The input may have any number of partitions, so those rows are
    first redistributed across the shuffle partitions, which Spark coalesces if they are small. If a large limit
    would still overload the final task, extra merge stages run with about ``rows_per_merge`` rows per task.
    """

    def get_partition_top_k(input_df: DataFrame) -> DataFrame:
        return input_df.sortWithinPartitions(*order_by).filter(
            _row_index_in_partition() < limit
        )

    df = get_partition_top_k(df).repartition(*df.columns)
    partition_count = get_shuffle_partitions(df.sparkSession)
    fan_in = max(2, rows_per_merge // max(1, limit))
    while partition_count > fan_in:
        partition_count = math.ceil(partition_count / fan_in)
        df = get_partition_top_k(df).repartition(partition_count, *df.columns)
    # The limit already yields one sorted partition. Making that explicit keeps ranks independent of the query plan.
    top_k = (
        df.orderBy(*order_by).limit(limit).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_k.withColumn("rank", (_row_index_in_partition() + 1).cast("int"))


def get_top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Ordering, limit: int
) -> DataFrame:
    """Return each group's top ``limit`` rows with a 1-based ``rank``, without shuffling a whole group to one task.

    Up to the session's window group limit threshold, Spark truncates each group within each task before the
    shuffle. For larger limits, groups are first salted and truncated per salt bucket.
    """
    if not group_cols:
        return get_top_k(df, order_by, limit)

    def rank_and_limit(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn("rank", rank).filter(F.col("rank") <= limit)

    spark = df.sparkSession
    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = rank_and_limit(
            df, *group_cols, hash_bucket(get_shuffle_partitions(spark), *df.columns)
        )
    return rank_and_limit(df, *group_cols)


def with_position(df: DataFrame, order_by: Ordering) -> tuple[DataFrame, int]:
    """Return all rows with their 0-based ``position`` in the sort order, along with the row count.

    The sort is range-partitioned. Rows are indexed within each partition, and only the partition sizes are
    collected to the driver to convert those indexes into global positions.
    """
    index_cols = {"task": F.spark_partition_id(), "position": _row_index_in_partition()}
    indexed = checkpoint(df.orderBy(*order_by).withColumns(index_cols))
    sizes = dict(indexed.groupBy("task").count().collect())
    *offsets, row_count = accumulate(
        (
            sizes.get(partition_id, 0)
            for partition_id in range(max(sizes, default=0) + 1)
        ),
        initial=0,
    )
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[task]"
    return (
        indexed.select(*df.columns, F.expr(f"{offset_sql} + position AS position")),
        row_count,
    )


def keep_top_fraction(df: DataFrame, order_by: Ordering, fraction: float) -> DataFrame:
    """Return the top ``floor(fraction * n)`` rows, where n is the row count."""
    indexed, row_count = with_position(df, order_by)
    return indexed.filter(
        F.col("position") < math.floor(Fraction(str(fraction)) * row_count)
    ).drop("position")


def rank_pairs(
    pairs: DataFrame, score_col: str, limit: int, decimals: int | None = None
) -> DataFrame:
    """Return the ``limit`` highest-scoring pairs with their ``rank``, breaking ties by ascending IDs.

    Floating-point sums vary in their last digits with the order of addition. Rounding scores to
    ``decimals`` places for comparison keeps that noise out of the ranking.
    """
    sort_key = F.col(score_col) if decimals is None else F.round(score_col, decimals)
    return get_top_k(
        pairs.withColumn("merit", sort_key), [F.desc("merit"), *USER_ITEM_KEYS], limit
    ).drop("merit")


def explode_by_cutoff(ranked: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Return each ranked row once per cutoff ``k`` where ``rank <= k``."""
    exploded = ranked.select(F.explode(F.lit(list(cutoffs))).alias("k"), "*")
    return exploded.filter(F.col("rank") <= F.col("k"))


def _row_index_in_partition() -> Column:
    """Return the row's index within its partition, which Spark documents as the lower 33 bits of this ID."""
    return F.monotonically_increasing_id() % (1 << 33)
