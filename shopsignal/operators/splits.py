"""Time-based filters and splits on the ``ts`` column. Boundaries are exclusive unless stated otherwise."""

import math
import operator
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.dates import EPOCH, DateLike, as_utc, timestamp_literal
from shopsignal.sources.schemas import PARTITION_DATE


@dataclass(frozen=True)
class Period:
    """An open time interval. ``include_start`` makes it half-open, so adjacent periods leave no gap."""

    start: DateLike
    end: DateLike
    include_start: bool = False

    def contains(self, ts_col: str = "ts") -> Column:
        """Return a predicate for timestamps in the period that can be pushed down to a Parquet scan."""
        start = timestamp_literal(self.start)
        start_condition = (
            F.col(ts_col) >= start if self.include_start else F.col(ts_col) > start
        )
        return start_condition & (F.col(ts_col) < timestamp_literal(self.end))

    def of(self, df: DataFrame) -> DataFrame:
        """Return the rows within the period."""
        return df.filter(
            _date_partition_filter(df, self.start, self.end) & self.contains()
        )


def before(df: DataFrame, cutoff: DateLike) -> DataFrame:
    """Return the rows strictly before the cutoff."""
    return df.filter(
        _date_partition_filter(df, None, cutoff)
        & (F.col("ts") < timestamp_literal(cutoff))
    )


def after(df: DataFrame, cutoff: DateLike) -> DataFrame:
    """Return the rows strictly after the cutoff."""
    return df.filter(
        _date_partition_filter(df, cutoff, None)
        & (F.col("ts") > timestamp_literal(cutoff))
    )


def tag_split_sides(
    df: DataFrame,
    cutoff: DateLike,
    before_label: str = "before",
    after_label: str = "after",
    include_cut: bool = False,
) -> DataFrame:
    """Tag each row's ``side`` of the cutoff in one scan. ``include_cut`` puts boundary rows on the later side."""
    side = F.when(F.col("ts") < timestamp_literal(cutoff), before_label).otherwise(
        after_label
    )
    has_side = (
        F.isnotnull("ts") if include_cut else F.col("ts") != timestamp_literal(cutoff)
    )
    return df.filter(has_side).select(side.alias("side"), "*")


def tag_periods(df: DataFrame, periods: Mapping[str, Period]) -> DataFrame:
    """Return each row once per period that contains it, with the period's name in ``range_name``, in one scan."""
    conditions = {name: period.contains() for name, period in periods.items()}
    names = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    partition_filter = reduce(
        operator.or_,
        (
            _date_partition_filter(df, period.start, period.end)
            for period in periods.values()
        ),
    )
    tagged = df.filter(
        partition_filter & reduce(operator.or_, conditions.values())
    ).select(F.explode(names).alias("range_name"), "*")
    return tagged.filter(F.isnotnull("range_name"))


def compute_ratio_cutoff(df: DataFrame, ratio: float) -> datetime:
    """Return the timestamp at ``ratio`` of the way through the data's time range, floored to a millisecond.

    Empty input returns the Unix epoch, since any cutoff would produce the same split.
    """
    if not 0 <= ratio <= 1:
        raise ValueError(f"ratio must lie between 0 and 1, not {ratio}")
    min_micros, max_micros = df.agg(
        F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts"))
    ).first()
    if min_micros is None:
        return EPOCH
    cutoff_micros = min_micros + Fraction(str(ratio)) * (max_micros - min_micros)
    return EPOCH + timedelta(milliseconds=math.floor(cutoff_micros / 1000))


def profile_split(df: DataFrame, cutoff: DateLike) -> DataFrame:
    """Return one row with the time range, row counts before, at and after the cutoff, and user and item counts."""
    ts = F.col("ts")
    cutoff_ts = timestamp_literal(cutoff)
    return df.agg(
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        F.max(cutoff_ts).alias("cut_ts"),
        F.count_if(ts < cutoff_ts).alias("train_rows"),
        F.count_if(ts == cutoff_ts).alias("cut_rows"),
        F.count_if(ts > cutoff_ts).alias("holdout_rows"),
        F.count("*").alias("all_rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("item_id").alias("items"),
    )


def _date_partition_filter(
    df: DataFrame, start: DateLike | None, end: DateLike | None
) -> Column:
    """Return a partition pruning predicate for the date range, or true if there is no date partition column."""
    condition = F.lit(True)
    for bound, compare in ((start, operator.ge), (end, operator.le)):
        if bound and PARTITION_DATE in df.columns:
            condition &= compare(F.col(PARTITION_DATE), F.lit(as_utc(bound).date()))
    return condition
